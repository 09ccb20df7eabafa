"""Tests that a skewed join key (one large restaurant chain) is spread across multiple tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count, spark_partition_id

from shiftbite.operators import star


@pytest.fixture
def orders(spark_at_scale):
    return spark_at_scale.range(4000).selectExpr(
        "1 AS source_no",
        "id AS source_seq",
        "id % 2 * id % 99 AS restaurant_id",
        "string(id % 2 * id % 99) AS restaurant",
        "1 AS is_workday",
    )


@pytest.fixture
def names(spark_at_scale):
    return spark_at_scale.range(99).selectExpr(
        "string(id) AS restaurant", "id AS restaurant_id"
    )


def assert_matched_and_distributed(joined_df) -> None:
    pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(pdf) == 4000 and (pdf.restaurant.astype(int) == pdf.restaurant_id).all()
    assert pdf.query("restaurant_id == 0").task.nunique() > 3


@pytest.mark.parametrize("counted", [False, True])
def test_dimension_join_spreads_skewed_key_across_tasks(orders, names, counted):
    key_counts_df = (
        orders.groupBy("restaurant").agg(count("*").alias("orders"))
        if counted
        else None
    )
    assert_matched_and_distributed(
        star.RESTAURANTS.attach(orders.drop("restaurant_id"), names, key_counts_df)
    )
