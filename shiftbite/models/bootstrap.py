"""Confidence intervals for differences of medians, using a cluster bootstrap over subjects."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    percentile,
    percentile_approx,
    sqrt,
    when,
)

from shiftbite.operators.cashflow import EFFECTS, label_effect_groups
from shiftbite.operators.sizes import estimate_task_count
from shiftbite.operators.summaries import median, summarize
from shiftbite.scratch import checkpoint_df, stage_as_parquet

_GROUP_KEYS = ["effect", "inside"]
_OBSERVED_SAMPLE_ID = 0
# Aggregating several resamples per row avoids most of the hash table lookups.
_RESAMPLES_PER_ROW = 16


def bootstrap_median_differences(
    orders: DataFrame, num_resamples: int = 300, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return each effect's inside and outside median totals and a percentile CI of the difference.

    Uses a Poisson bootstrap: each subject gets a Poisson weight per resample, which approximates
    sampling with replacement without collecting the subjects. Weights are derived from hashes, so
    results are reproducible.

    A resample's median is close to the observed median, so only the counts of the tail amounts
    matter. The tails are collapsed into buckets before rows are exploded across resamples. If a
    median lands in a tail bucket, the computation is retried with twice the margin, so the result
    is the same as resampling every amount.
    """
    amounts = stage_as_parquet(label_effect_groups(orders))
    margin = _likely_margin(amounts)
    num_partitions = estimate_task_count(amounts, growth=num_resamples // 10)
    while True:
        medians = checkpoint_df(
            _resampled_medians(
                _collapse_tails(amounts, margin), num_resamples, seed, num_partitions
            )
        )
        if medians.filter(~(F.abs("median") < math.inf)).isEmpty():
            break
        margin *= 2

    median_in, median_out = (
        F.max(when(col("inside") == is_inside, col("median")))
        for is_inside in (True, False)
    )
    differences = medians.groupBy("effect", "resample").agg(
        median_in.alias("median_in"),
        median_out.alias("median_out"),
        (median_in - median_out).alias("gap"),
    )
    is_observed = col("resample") == _OBSERVED_SAMPLE_ID
    tail_prob = (1 - confidence) / 2
    intervals = differences.groupBy("effect").agg(
        *(
            F.max(when(is_observed, col(name))).alias(name)
            for name in ("median_in", "median_out")
        ),
        percentile(when(~is_observed, col("gap")), tail_prob).alias("gap_low"),
        percentile(when(~is_observed, col("gap")), 1 - tail_prob).alias("gap_high"),
    )
    effects = orders.sparkSession.range(1).select(
        explode(lit(list(EFFECTS))).alias("effect")
    )
    return effects.join(intervals, "effect", "left")


def _likely_margin(amounts: DataFrame) -> float:
    """Estimate the quantile margin as three standard errors of the median's rank.

    Assumes the worst case, in which all of a subject's amounts fall on one side of the median.
    """
    subject_counts = amounts.groupBy(*_GROUP_KEYS, "subject_id").count()
    std_errors = subject_counts.groupBy(*_GROUP_KEYS).agg(
        (0.5 * sqrt(F.sum(col("count") ** 2)) / F.sum("count")).alias("error")
    )
    return max(3 * (std_errors.agg(F.max("error")).first()[0] or 0.0), 0.0005)


def _collapse_tails(amounts: DataFrame, margin: float) -> DataFrame:
    """Count rows per subject and amount, mapping quantiles beyond 0.5 +/- ``margin`` to +/-inf."""
    amount = col("total_paid")
    if margin < 0.5:
        bounds = amounts.groupBy(*_GROUP_KEYS).agg(
            percentile_approx(amount, [0.5 - margin, 0.5 + margin]).alias("edges")
        )
        # Safe to broadcast: there are only two rows per effect.
        amounts = amounts.join(broadcast(checkpoint_df(bounds)), _GROUP_KEYS)
        amount = (
            when(amount < col("edges")[0], -math.inf)
            .when(amount > col("edges")[1], math.inf)
            .otherwise(amount)
        )
    return amounts.groupBy(*_GROUP_KEYS, "subject_id", amount.alias("amount")).count()


def _resampled_medians(
    counts: DataFrame, num_resamples: int, seed: int, num_partitions: int
) -> DataFrame:
    """Compute the median per group and resample. Resample 0 gives every subject a weight of 1."""
    hash_cols = {
        f"lot_{offset}": expr(f"xxhash64({seed:d}, subject_id, first + {offset})")
        for offset in range(_RESAMPLES_PER_ROW)
    }
    weights = list(map(_poisson_from_hash, hash_cols))
    weights[0] = when(col("first") == _OBSERVED_SAMPLE_ID, 1).otherwise(weights[0])
    # Co-locate equal amounts for map-side aggregation. Salt the two tail buckets to avoid skew.
    tail_salt = when(F.abs("amount") == math.inf, col("subject_id"))
    resampled = (
        counts.repartition(num_partitions, col("amount"), tail_salt)
        .selectExpr(
            "*",
            f"explode(sequence(0, {num_resamples:d}, {_RESAMPLES_PER_ROW})) AS first",
        )
        .withColumns(hash_cols)
        .groupBy(*_GROUP_KEYS, "amount", "first")
        .agg(
            array(*(F.sum(col("count") * weight) for weight in weights)).alias(
                "all_times"
            )
        )
        .selectExpr(
            *_GROUP_KEYS, "amount", "first", "posexplode(all_times) AS (place, times)"
        )
        .withColumn("resample", expr("first + place"))
        .filter(f"times > 0 AND resample <= {num_resamples:d}")
    )
    return summarize(
        resampled,
        [*_GROUP_KEYS, "resample"],
        {"median": median()},
        "amount",
        frequency="times",
    )


def _poisson_from_hash(lot: str) -> Column:
    """Map the uniform 64-bit hash column ``lot`` to Poisson(1), truncated at the hash precision."""
    branches = []
    for k in itertools.count():
        tail_prob = sum(math.exp(-1) / math.factorial(i) for i in range(k + 1, k + 20))
        if tail_prob * 2**64 < 1:
            return expr(f"CASE {' '.join(branches)} ELSE {k} END")
        branches.append(f"WHEN {lot} < {2**63 - int(tail_prob * 2**64)} THEN {k}")
