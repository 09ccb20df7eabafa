"""Tests for physical plan properties that determine whether a job scales to large data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shiftbite.catalog import discover_jobs
from shiftbite.plans.inputs import read_exports, read_orders
from shiftbite.sources.maintained import split_loads_by_period


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "kpi_overall",
        "roster_conflicts",
        "roster_coverage",
        "overnight_shift_match",
        "last_finished_shift",
        "shift_order_rates",
        "dashboard_cube",
        "ordering_heatmap",
        "dim_restaurant",
        "repurchase_gaps",
        "synonym_menu_labels",
        "upload_columns",
    ],
)
def test_no_cross_join_python_udf_or_single_partition(
    spark_at_scale, awkward_dir, capsys, name
):
    plan = get_query_plan(discover_jobs()[name](spark_at_scale, awkward_dir), capsys)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan)


def test_columns_are_pruned_and_parsed_once(spark, awkward_dir, capsys):
    plan = get_query_plan(discover_jobs()["rolling_spend"](spark, awkward_dir), capsys)
    assert (
        re.findall("ReadSchema: (.*)", plan)
        == ["struct<subject_id:bigint,ordered_time:string,total_paid:string>"] * 2
    )
    assert plan.count("regexp_replace(ordered_time") == 1


def test_load_period_filter_is_pushed_down(spark, awkward_dir, capsys):
    load = next(
        split_loads_by_period(
            read_exports(spark, awkward_dir), "exported_at", "quarter"
        )
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(exported_at",
                get_query_plan(load.rows, capsys),
            )
        )
        == 2
    )


def test_subject_filter_is_pushed_down(spark, awkward_dir, capsys):
    plan = get_query_plan(
        read_orders(spark, awkward_dir, where="subject_id = 7"), capsys
    )
    assert len(re.findall(r"PushedFilters: .*EqualTo\(subject_id,7\)", plan)) == 2


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("clean_orders", 2),
        ("star_schema", 2),
        ("order_kpis", 1),
        ("behavior_metrics", 1),
        ("roster_enrichment", 2),
        ("finance_context", 2),
        ("cashflow_kpis", 1),
        ("menu_features", 0),
        ("food_context", 2),
        ("template_shift_timing", 2),
        ("fact_audit", 2),
        ("executive_overview", 1),
        ("post_shift_ordering", 1),
        ("comfort_food_score", 1),
    ],
)
def test_export_is_scanned_at_most_twice_without_broadcast_joins(
    spark, awkward_dir, monkeypatch, name, passes
):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def capture_plans(target_cls: type, action: str, get_df) -> None:
        original_action = getattr(target_cls, action)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(target_cls, action, wrapper)

    for action in ("collect", "count", "checkpoint", "isEmpty"):
        capture_plans(type(session.range(0)), action, lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    discover_jobs()[name](session, awkward_dir).collect()
    assert sum("otter_export.parquet" in plan for plan in plans) == passes
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", "".join(plans))
