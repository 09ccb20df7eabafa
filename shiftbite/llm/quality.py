"""Score document quality by perplexity under a language model trained on trusted text."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    percentile,
    pmod,
    struct,
    xxhash64,
)

from shiftbite.llm.corpus import IdSet, row_key, row_struct
from shiftbite.llm.kneser_ney import compute_log_perplexities, train_language_model
from shiftbite.scratch import stage_as_parquet


@dataclass(frozen=True)
class QualityConfig:
    """Configuration for the language model and the per-language perplexity thresholds.

    One in ``held_out_every`` trusted texts, along with its duplicates, is held out from training to
    measure how unseen good text scores. A language's threshold is ``tolerance`` times the
    ``quantile`` of those scores. Because it is calibrated on good text, a clean corpus loses very
    few documents while a noisy one loses many.

    Small samples tend to underestimate a high quantile. A threshold below the global one is
    therefore shrunk towards it, weighted by the probability that all of the language's held-out
    texts fall below the true quantile, which decays with sample size. Only languages with no
    held-out text fall back to the global threshold.
    """

    order: int = 3
    held_out_every: int = 4
    quantile: float = 0.95
    tolerance: float = 2.5


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``keep`` for each input row.

    ``trusted_ids`` lists the ``doc_id`` of documents known to be good. A document is kept if its
    perplexity is at most its language's threshold. A null ``lang`` is a separate language.

    A null or blank text has no perplexity and is not kept. If there is no held-out trusted text,
    the threshold is null and all other texts are kept. Duplicate rows get the same result, and rows
    with a null id are scored but never trusted. Empty input returns an empty result.
    """
    return _evaluate_documents(docs, trusted_ids, config).drop("key")


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` keeps, with all their columns."""
    scored_docs = _evaluate_documents(docs, trusted_ids, config)
    rejected_keys = stage_as_parquet(
        scored_docs.filter("NOT keep").select(struct("key", "lang").alias("identity"))
    )
    keyed_docs = docs.select(
        struct(row_key().alias("key"), "lang").alias("identity"), row_struct()
    )
    return keyed_docs.join(rejected_keys, "identity", "left_anti").select("row.*")


def _evaluate_documents(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig
) -> DataFrame:
    docs = docs.select("doc_id", "lang", "text")
    trusted = IdSet(trusted_ids)
    is_held_out = pmod(xxhash64("text"), lit(config.held_out_every)) == 0
    training_docs = trusted.members(docs).filter(~is_held_out)
    model = train_language_model(training_docs, config.order)

    keyed_docs = docs.select(
        "doc_id", "lang", row_key().alias("key"), is_held_out.alias("held_out")
    )
    scored_docs = stage_as_parquet(
        keyed_docs.join(compute_log_perplexities(docs, model), "key", "left")
    )
    held_out_docs = trusted.members(
        scored_docs.filter("held_out AND log_perplexity IS NOT NULL")
    )
    global_threshold = lit(
        held_out_docs.agg(_log_perplexity_threshold(config)).first()[0]
    ).cast("double")
    lang_threshold = _log_perplexity_threshold(config)
    shrinkage = F.pow(config.quantile, count("*"))
    thresholds = held_out_docs.groupBy(col("lang").alias("language")).agg(
        (
            lang_threshold
            + shrinkage * greatest(global_threshold - lang_threshold, lit(0.0))
        ).alias("limit")
    )

    score = col("log_perplexity")
    threshold = coalesce("limit", global_threshold)
    return scored_docs.join(
        stage_as_parquet(thresholds), col("lang").eqNullSafe(col("language")), "left"
    ).select(
        "doc_id",
        "lang",
        exp(score).alias("perplexity"),
        exp(threshold).alias("threshold"),
        (score.isNotNull() & (threshold.isNull() | (score <= threshold))).alias("keep"),
        "key",
    )


def _log_perplexity_threshold(config: QualityConfig) -> Column:
    """Return the threshold in log space. Rounding bounds the exact percentile's histogram size."""
    return percentile(F.round("log_perplexity", 3), config.quantile) + math.log(
        config.tolerance
    )
