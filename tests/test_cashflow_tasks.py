"""Test that cash-flow summaries scale with order volume by adding partitions of bounded size."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from shiftbite.operators import cashflow


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(cashflow, "_AMOUNTS_PER_TASK", 400)


@pytest.mark.parametrize("people", [500, 2000])
def test_partition_size_stays_bounded_as_subject_count_grows(spark, people):
    orders_df = spark.range(people).selectExpr(
        "id AS subject_id",
        "date'2024-03-01' AS order_date",
        "id AS total_paid",
        "id AS food_cost",
    )
    summaries_df = cashflow.cycle_summaries(cashflow.with_cycles(orders_df))
    summaries_pdf = summaries_df.withColumn("task", spark_partition_id()).toPandas()
    assert (
        len(summaries_pdf) == 8 * people
        and (summaries_pdf.median_amount == summaries_pdf.subject_id).all()
    )
    assert summaries_pdf.task.value_counts().max() < 600
