"""Linear and logistic regression with target encoding for high-cardinality factors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from shiftbite.operators.joins import lookup_join
from shiftbite.scratch import stage_as_parquet

_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class KeyedFeatures:
    """Columns that ``add`` derives from ``key`` alone, including those of a model's last entity.

    They are computed once per key and joined to the rows along with that entity's effect, which
    keeps them out of row-level shuffles. Rows with a null key get neither features nor effect.
    """

    key: str
    add: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class EffectsModel:
    """A model of ``label`` from ``entities``, low-cardinality ``categories`` and ``numbers``.

    The number of entities, such as subjects and restaurants, grows with the data, so their effects
    are stored in DataFrames. Each effect is the mean residual left by the preceding entities,
    shrunk towards zero by a pseudo-count of ``prior_rows``. Unseen entities therefore have zero
    effect. MLlib then fits a model on these effects and the remaining features.
    """

    entities: Sequence[Sequence[str]]
    categories: Sequence[str]
    numbers: Sequence[str] = ()
    prior_rows: float = 4.0
    binary: bool = False

    def predict(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        keyed_features: KeyedFeatures | None = None,
    ) -> DataFrame:
        """Fit on the rows with a non-null ``label`` and add a ``prediction`` to all rows.

        Predictions are clipped to the range of the labels, and are 0 if no row is labelled.
        """
        df = stage_as_parquet(df)
        mean_label, min_label, max_label = df.agg(
            avg("label"), F.min("label"), F.max("label")
        ).first()
        enriched_df = keyed_features.add(df) if keyed_features else df
        if min_label == max_label:
            return enriched_df.withColumn("prediction", lit(min_label or 0.0))

        centred_df = df.withColumn("_residual", col("label") - mean_label)
        features_df = self._with_features(centred_df, row_key, keyed_features)
        train_df = features_df.dropna(subset="label").select("label", "features")
        if self.binary:
            model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5).fit(train_df)
            prediction = vector_to_array("probability")[1]
        else:
            model = LinearRegression(regParam=_RIDGE_PENALTY).fit(train_df)
            prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
        return model.transform(features_df).select(
            *enriched_df.columns, prediction.alias("prediction")
        )

    def _with_features(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        keyed_features: KeyedFeatures | None,
    ) -> DataFrame:
        effect_cols = [f"_effect_{i}" for i in range(len(self.entities))]
        # Materialize each join, as later effects, fitting and prediction make multiple passes.
        for entity, effect_col in zip(self.entities, effect_cols):
            is_last = effect_col == effect_cols[-1]
            df = self._with_effect(
                df, entity, effect_col, row_key, keyed_features if is_last else None
            )
            df = stage_as_parquet(df.drop("_residual") if is_last else df)
        level_cols = {
            f"_level_{name}": concat_ws("=", lit(name), name)
            for name in self.categories
        }
        value_cols = {
            f"_value_{name}": coalesce(name, lit(0.0)) for name in self.numbers
        }
        null_flags = {
            f"_absent_{name}": isnull(name).cast("double") for name in self.numbers
        }
        index_cols, dummy_cols = (
            [f"{name}_{suffix}" for name in level_cols]
            for suffix in ("index", "dummies")
        )
        # Each level seen in training gets its own coefficient; unseen levels encode as all zeros.
        stages = [
            StringIndexer(
                inputCols=list(level_cols),
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=dummy_cols),
            VectorAssembler(
                inputCols=[*effect_cols, *value_cols, *null_flags, *dummy_cols],
                outputCol="features",
            ),
        ]
        prepared_df = df.withColumns(level_cols | value_cols | null_flags)
        return (
            Pipeline(stages=stages)
            .fit(prepared_df.dropna(subset="label"))
            .transform(prepared_df)
        )

    def _with_effect(
        self,
        df: DataFrame,
        entity: Sequence[str],
        effect_col: str,
        row_key: Sequence[str],
        keyed_features: KeyedFeatures | None,
    ) -> DataFrame:
        join_keys = [keyed_features.key] if keyed_features else entity
        has_label = expr("label IS NOT NULL AND NOT isnan(label)")
        totals = df.groupBy(*join_keys).agg(
            F.sum(when(has_label, col("_residual"))).alias("_sum"),
            count_if(has_label).alias("_count"),
        )
        if keyed_features:
            per_key = stage_as_parquet(keyed_features.add(totals))
            sum_cols = ["_sum", "_count"]
            per_entity = per_key.groupBy(*entity).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            )
            totals = lookup_join(per_key.drop(*sum_cols), per_entity, entity)
        # Leave-one-out: exclude each training row from its own effect to prevent target leakage.
        effect = expr(
            "coalesce((_sum - coalesce(_residual, 0))"
            f" / (nullif(_count, 0) - int(label IS NOT NULL) + {self.prior_rows}), 0)"
        )
        return (
            lookup_join(df, stage_as_parquet(totals), join_keys, spread_by=row_key)
            .withColumns({effect_col: effect, "_residual": col("_residual") - effect})
            .drop("_sum", "_count")
        )
