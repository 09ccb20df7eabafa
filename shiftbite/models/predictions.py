"""Order propensity, order value and delivery time models, with holdout evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expm1,
    lag,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from shiftbite.functions.calendar import rent_cycle_columns
from shiftbite.functions.cells import flag, normalize_name
from shiftbite.models.regression import KeyedFeatures, EffectsModel
from shiftbite.operators.cashflow import with_cycles
from shiftbite.operators.cleaning import filter_dated
from shiftbite.operators.food_context import with_profile
from shiftbite.operators.menus import RATIO_COLUMNS
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY
from shiftbite.operators.sequences import with_running_total
from shiftbite.operators.summaries import median, summarize

# Models are trained on data before this date and evaluated on data from this date onwards.
HOLDOUT_START = date(2024, 11, 1)
# One in every N known delivery times is held out for testing.
DELIVERY_TEST_EVERY = 5

PROPENSITY_MODEL = EffectsModel(
    entities=[PERSON_KEY, (*PERSON_KEY, "day_type")],
    categories=["day_type", "type_before", "weekday", "is_near_rent_due"],
    prior_rows=15.0,
    binary=True,
)
ORDER_VALUE_MODEL = EffectsModel(
    entities=[PERSON_KEY, ("kitchen",)],
    categories=["platform", "shift_type", "order_hour", "weekday", "is_near_rent_due"],
    numbers=["menu_price", *RATIO_COLUMNS],
)
DELIVERY_TIME_MODEL = EffectsModel(
    entities=[("kitchen",), PERSON_KEY],
    categories=["platform", "order_hour", "order_weekday"],
    numbers=["food_cost", "delivery_fee"],
)


def predict_order_propensities(
    days: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the ``probability`` of ``did_order`` per rostered day, flagging ``held_out`` days."""
    prev_day_type = lag("day_type").over(
        Window.partitionBy(*PERSON_KEY).orderBy("shift_date")
    )
    did_order = flag(col("orders") > 0)
    is_holdout = col("shift_date") >= holdout_start
    dataset = days.select(
        *PERSON_KEY,
        "shift_date",
        "day_type",
        "weekday",
        prev_day_type.alias("type_before"),
        rent_cycle_columns("shift_date")["is_near_rent_due"].alias("is_near_rent_due"),
        did_order.alias("did_order"),
        is_holdout.alias("held_out"),
        when(~is_holdout, did_order.cast("double")).alias("label"),
    )
    predictions = PROPENSITY_MODEL.predict(dataset, row_key=[*PERSON_KEY, "shift_date"])
    return predictions.withColumnRenamed("prediction", "probability")


def predict_order_values(
    enriched_orders: DataFrame, profile: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return orders with a positive total, with ``predicted_paid`` and a ``held_out`` flag.

    The target is log-transformed, so predictions estimate a typical total rather than the mean.
    """
    menu_features = profile.select(
        "restaurant", *RATIO_COLUMNS, log1p("avg_item_price").alias("menu_price")
    )

    def with_menu_features(df: DataFrame) -> DataFrame:
        return with_profile(df, menu_features).withColumn(
            "kitchen", normalize_name("restaurant")
        )

    paid_orders = with_cycles(enriched_orders.filter(col("total_paid") > 0))
    is_holdout = col("order_date") >= holdout_start
    dataset = paid_orders.select(
        *ORDER_KEY,
        *PERSON_KEY,
        *ORDER_VALUE_MODEL.categories,
        "restaurant",
        "total_paid",
        is_holdout.alias("held_out"),
        when(~is_holdout, log("total_paid")).alias("label"),
    )
    predictions = ORDER_VALUE_MODEL.predict(
        dataset, ORDER_KEY, KeyedFeatures("restaurant", with_menu_features)
    )
    return predictions.withColumn("predicted_paid", exp("prediction"))


def predict_delivery_times(orders: DataFrame) -> DataFrame:
    """Return each dated order with ``estimated_minutes`` and its ``split``: fill, test or train."""
    split = (
        when(col("delivery_minutes").isNull() | col("delivery_minutes_outlier"), "fill")
        .when(col("source_seq") % DELIVERY_TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    dataset = filter_dated(orders).select(
        *ORDER_KEY,
        *PERSON_KEY,
        *DELIVERY_TIME_MODEL.categories,
        *(log1p(name).alias(name) for name in DELIVERY_TIME_MODEL.numbers),
        normalize_name("restaurant").alias("kitchen"),
        "delivery_minutes",
        split.alias("split"),
        (split == "test").alias("held_out"),
        when(split == "train", log1p("delivery_minutes")).alias("label"),
    )
    return DELIVERY_TIME_MODEL.predict(dataset, ORDER_KEY).withColumn(
        "estimated_minutes", expm1("prediction")
    )


def evaluate_mae(
    predictions: DataFrame, actual_col: str, prediction_col: str
) -> DataFrame:
    """Compute the holdout mean absolute error of the model and of a training-median baseline."""
    train_median = summarize(
        predictions.dropna(subset="label"), [], {"median": median()}, actual_col
    )

    def mae(prediction: Column) -> Column:
        return avg(F.abs(col(actual_col) - prediction))

    return predictions.filter("held_out").agg(
        count("*").alias("held_out_rows"),
        mae(col(prediction_col)).alias("mean_absolute_error"),
        mae(lit(train_median.first().median).cast("double")).alias("baseline_error"),
    )


def evaluate_propensity(predictions: DataFrame) -> DataFrame:
    """Compute the holdout ROC AUC and Brier score, and the Brier score of a base-rate baseline."""
    base_rate = lit(predictions.agg(avg("label")).first()[0]).cast("double")
    positives = col("ordered")
    negatives = col("skipped")
    score_counts = (
        predictions.filter("held_out")
        .groupBy("probability")
        .agg(
            F.sum("did_order").alias("ordered"),
            F.sum(1.0 - col("did_order")).alias("skipped"),
        )
    )

    def brier_score(prob: Column) -> Column:
        return F.sum(positives * (1 - prob) ** 2 + negatives * prob**2) / F.sum(
            positives + negatives
        )

    u_statistic = F.sum(positives * (col("skipped_so_far") - negatives / 2))
    return with_running_total(
        score_counts, [], ["probability"], "skipped", "skipped_so_far"
    ).agg(
        F.sum(positives + negatives).cast("long").alias("held_out_rows"),
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
        brier_score(col("probability")).alias("mean_squared_error"),
        brier_score(base_rate).alias("baseline_error"),
    )
