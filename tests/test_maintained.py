"""Tests for the cost and correctness of incremental materialized view maintenance."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count

from shiftbite.sources.maintained import MaterializedView
from shiftbite.sources.tables import Table, Warehouse
from tests.comparison import values

SCHEMA = "id int, month int, a string, b string"


@pytest.fixture
def counts(spark_at_scale, tmp_path) -> MaterializedView:
    warehouse = Warehouse(spark_at_scale, tmp_path)
    group_cols = ["month", "a", "b"]
    return MaterializedView(
        history=warehouse.table("history", "month"),
        result=warehouse.table("counts", "month"),
        identity=["id"],
        group=group_cols,
        compute=lambda df: df.groupBy(group_cols).agg(count("*").alias("n")),
    )


def test_new_partition_is_computed_without_a_join(
    spark_at_scale, counts, monkeypatch, capsys
):
    original_write = Table._write

    def explain_and_write(table, df, previous_snapshot):
        df.explain()
        return original_write(table, df, previous_snapshot)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    for month in (1, 2):
        counts.apply(
            spark_at_scale.createDataFrame([(month, month, "x", "y")], SCHEMA),
            str(month),
        )
    assert "Join" not in capsys.readouterr().out
    assert values(counts.result.read(), "month", "n") == [(1, 1), (2, 1)]


def test_bitmap_filter_false_positives_do_not_affect_results(
    spark_at_scale, counts, monkeypatch
):
    monkeypatch.setattr("shiftbite.operators.joins._SIEVE_WORDS", 1)
    for ids in (range(60), range(40, 100)):
        batch_df = spark_at_scale.createDataFrame(
            [(n, 1, str(n % 80), None) for n in ids], SCHEMA
        )
        counts.apply(batch_df, str(ids))
    assert dict(values(counts.result.read(), "a", "n")) == {
        str(n): 1 + (n < 20) for n in range(80)
    }


def test_hash_collisions_do_not_merge_groups(spark_at_scale, counts):
    # Spark's hash functions skip nulls, so the first two groups collide.
    loads = [
        [(1, 1, "x", None), (2, 1, None, "x"), (3, 1, "y", "y")],
        [(4, 1, "x", None)],
    ]
    for load_id, rows in enumerate(loads):
        counts.apply(spark_at_scale.createDataFrame(rows, SCHEMA), str(load_id))
    actual = values(counts.result.read(), "a", "b", "n")
    assert actual == [(None, "x", 1), ("x", None, 2), ("y", "y", 1)]
