"""Test that skew-handling operators match their built-in Spark equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lit,
    median,
    percentile,
    spark_partition_id,
)

from shiftbite.operators import joins, sequences, summaries
from tests.comparison import assert_same_rows, values

NUM_ROWS = 6000


def group() -> WindowSpec:
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(scope="module")
def skewed(spark_at_scale):
    """Skewed data where half the rows share one key and time. Some keys and most values are null."""
    return spark_at_scale.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 50 ELSE nullif(id % 101, 7) END AS key",
        "CASE WHEN id % 2 = 0 THEN 0 ELSE id * 7919 % 13 END AS time",
        "CASE WHEN id % 1499 < 3 THEN id END AS rare",
        "CASE WHEN id % 5 > 0 AND id % 101 <> 9 THEN sin(id % 700) END AS amount",
    )


def test_lag_crosses_block_boundaries(skewed):
    actual = sequences.with_lag(skewed, ["key"], ["time", "id"], "amount", "previous")
    assert_same_rows(
        actual.toArrow(),
        skewed.withColumn("previous", lag("amount").over(group())).toArrow(),
    )


def test_running_and_group_totals_cross_block_boundaries(skewed):
    actual = sequences.with_running_total(
        skewed, ["key"], ["time", "id"], "id", "so_far", "all"
    )
    expected = skewed.withColumns(
        {
            "so_far": F.sum("id").over(group()),
            "all": F.sum("id").over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_forward_fill_crosses_all_null_blocks(skewed):
    actual = sequences.with_forward_fill(
        skewed, ["key"], ["time", "id"], "rare", "latest"
    )
    expected = skewed.withColumn("latest", last("rare", ignorenulls=True).over(group()))
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_global_row_number_uses_multiple_partitions(skewed):
    numbered = sequences.with_row_number(skewed, [], [desc("id")], "number")
    pdf = numbered.withColumn("task", spark_partition_id()).toPandas()
    assert (pdf.number == NUM_ROWS - pdf.id).all()
    assert pdf.task.value_counts().max() < NUM_ROWS / 2


@pytest.mark.parametrize(
    ("keys", "split_groups"), [(["key"], False), (["key"], True), ([], True)]
)
def test_summaries_are_exact(skewed, keys, split_groups):
    measures = {
        "rows": summaries.count(),
        "sum": summaries.total("amount"),
        "mean": summaries.mean("rare"),
        "median": summaries.median(),
        "top": summaries.quantile(0.995),
    }
    expected = skewed.groupBy(keys).agg(
        count("*").alias("rows"),
        coalesce(F.sum("amount"), lit(0.0)).alias("sum"),
        avg("rare").alias("mean"),
        median("amount").alias("median"),
        percentile("amount", 0.995).alias("top"),
    )
    summary = summaries.summarize(skewed, keys, measures, "amount", split_groups)
    assert_same_rows(summary.toArrow(), expected.toArrow())


def test_frequency_weighted_median_matches_percentile(skewed):
    frequency = col("id") % 3 + 1
    summary = summaries.summarize(
        skewed, ["key"], {"m": summaries.median()}, "amount", frequency=frequency
    )
    expected = skewed.groupBy("key").agg(
        percentile("amount", 0.5, frequency).alias("m")
    )
    assert_same_rows(summary.toArrow(), expected.toArrow())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_distributes_hot_key_and_matches_plain_join(
    skewed, spark_at_scale, how
):
    lookup_df = spark_at_scale.range(80).selectExpr(
        "int(id) AS key", "id * 2 AS looked_up"
    )
    salted = joins.lookup_join(skewed, lookup_df, ["key"], ["id"], how).withColumn(
        "task", spark_partition_id()
    )
    actual = salted.toArrow()
    assert_same_rows(actual, skewed.join(lookup_df, "key", how).toArrow())
    assert actual.to_pandas().query("key == 50").task.nunique() > 3


def test_unsalted_lookup_allows_aqe_skew_join(spark_at_scale, capsys):
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "4k")
    df = session.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "id % 2 * id % 999 AS key"
    )
    joined = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 40_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_semi_and_anti_joins_are_null_safe(spark_at_scale):
    left_df = spark_at_scale.createDataFrame(
        [(1, 1, None), (2, 1, "a"), (3, None, "a")], "id int, a int, b string"
    )
    right_df = left_df.where("id = 1").union(left_df.where("id = 1"))
    assert values(joins.semi_join(left_df, right_df, ["a", "b"], ["id"]), "id") == [1]
    assert values(joins.anti_join(left_df, right_df, ["a", "b"]), "id") == [2, 3]
