"""Tests for the steps that dominate the runtime of incremental jobs."""

from __future__ import annotations

from datetime import datetime
from threading import Barrier

import pytest

from shiftbite.operators import star, summaries
from shiftbite.plans import incremental
from shiftbite.sources.maintained import split_loads_by_period
from tests.comparison import values
from tests.inputs import order, write_inputs


def test_loads_are_parsed_concurrently(spark, tmp_path, monkeypatch):
    orders = [
        order("1/1/2024 9:00", exported_at=datetime(2024, month, 2)) for month in (1, 4)
    ]
    barrier = Barrier(2, timeout=30)
    original_as_orders = star.as_orders

    def parse_after_barrier(exports):
        barrier.wait()
        return original_as_orders(exports)

    monkeypatch.setattr(star, "as_orders", parse_after_barrier)
    kpis_df = incremental.incremental_monthly_kpis(
        spark, write_inputs(tmp_path, otter=orders)
    )
    assert values(kpis_df, "month", "orders_cnt", "loads") == [("2024-01", 2, 2)]


def test_load_name_changes_when_text_moves_between_columns(spark):
    def get_load_name(fields: tuple) -> str:
        row = (datetime(2024, 1, 2), *fields)
        df = spark.createDataFrame([row], "came timestamp_ntz, a string, b string")
        return next(split_loads_by_period(df, "came", "year")).name

    assert (
        len({*map(get_load_name, [("xy", None), (None, "xy"), ("x", "y"), ("x", "y")])})
        == 3
    )


@pytest.mark.parametrize("split_groups", [False, True])
def test_count_distinct_avoids_a_set_per_histogram_row(
    spark_at_scale, capsys, split_groups
):
    df = spark_at_scale.range(60).selectExpr(
        "id DIV 60 AS key", "id % 4 AS amount", "nullif(id % 5, 0) AS batch"
    )
    measures = {
        "batches": summaries.count_distinct_measure("batch"),
        "median": summaries.median(),
    }
    summary_df = summaries.summarize(df, ["key"], measures, "amount", split_groups)
    summary_df.explain()
    assert capsys.readouterr().out.count("ObjectHashAggregate") <= 2
    assert values(summary_df, "batches", "median") == [(4, 1.5)]
