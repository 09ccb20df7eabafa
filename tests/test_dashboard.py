"""Tests for sketch accuracy against exact results and for per-subject insight reports."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from shiftbite.operators import sketches
from shiftbite.plans import dashboard
from tests.comparison import get_expected_rows, values
from tests.inputs import order, make_shift_row, write_inputs


@pytest.fixture(scope="module")
def orders(awkward_dir) -> pd.DataFrame:
    orders_pdf = get_expected_rows("named_orders", awkward_dir).to_pandas()
    return orders_pdf.assign(month=orders_pdf.ordered_time.dt.strftime("%Y-%m"))


def test_delivery_quantiles_are_within_rank_error(spark, awkward_dir, orders):
    delivered = orders.dropna(subset="delivery_minutes")
    groups = dict(iter(delivered.groupby(["platform", "month"]))) | {
        ("All", "All"): delivered
    }
    rows = dashboard.approx_delivery_quantiles(spark, awkward_dir).collect()
    assert {(row.platform, row.month): row.deliveries for row in rows} == {
        k: len(g) for k, g in groups.items()
    }
    for row in rows:
        minutes = np.sort(groups[row.platform, row.month].delivery_minutes)
        for name, quantile in sketches.DELIVERY_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.001) * len(minutes)), 1)
            max_rank = min(
                math.ceil((quantile + 0.001) * len(minutes)) + 1, len(minutes)
            )
            assert minutes[min_rank - 1] <= row[name] <= minutes[max_rank - 1]


def test_approx_active_counts_are_within_tolerance(spark, awkward_dir, orders):
    dated_orders = orders.dropna(subset="ordered_time")
    exact_counts = {
        (grain, period): (
            len(group),
            group.subject_id.nunique(),
            group.restaurant.nunique(),
        )
        for grain, date_format in {
            "day": "%Y-%m-%d",
            "month": "%Y-%m",
            "all": "all",
        }.items()
        for period, group in dated_orders.groupby(
            dated_orders.ordered_time.dt.strftime(date_format)
        )
    }
    estimates = {
        row[:2]: row[2:]
        for row in dashboard.approx_active_counts(spark, awkward_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for period, (order_count, *distinct_counts) in exact_counts.items():
        assert estimates[period][0] == order_count
        assert estimates[period][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_top_restaurant_counts_are_exact_at_low_cardinality(spark, awkward_dir, orders):
    counts = orders.groupby(["platform", "restaurant"]).size()
    shares = counts / counts.groupby("platform").transform("sum")
    rows = dashboard.approx_top_restaurants(spark, awkward_dir).collect()
    assert (
        set(shares[shares >= 0.005].index)
        <= {row[:2] for row in rows}
        <= set(shares[shares >= 0.004].index)
    )
    assert all(row.estimated_orders == counts[row[:2]] for row in rows)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "if(id % 200 = 0, 'just in', if(id % 256 = 1, 'just out', string(id)))"
    orders_df = spark.range(400_000).selectExpr(
        "'one' AS platform", f"{name_expr} AS restaurant"
    )
    [(restaurant, estimate)] = values(
        sketches.find_heavy_hitter_restaurants(orders_df),
        "restaurant",
        "estimated_orders",
    )
    assert restaurant == "just in"
    assert estimate == pytest.approx(2000, abs=200)


def test_insight_reports_render_per_subject_metrics(spark, tmp_path):
    friday_orders = [
        order(f"{day}/3/2024 19:00", paid, restaurant_name="Blue Door")
        for day, paid in [(1, 30), (8, 31)]
    ]
    monday_orders = [
        order(f"{day}/3/2024 23:00", paid) for day, paid in [(4, 10), (11, 11)]
    ]
    input_dir = write_inputs(
        tmp_path,
        otter=[*friday_orders, *monday_orders, order(None, None, subject_id=2)],
        roster=[make_shift_row("4/3/2024", None, None, "day off")],
    )
    reports = {
        (row.subject_id, row.report): row.markdown
        for row in dashboard.insight_reports(spark, input_dir).collect()
    }

    assert reports[1, "baseline"].startswith(
        "# Baseline spend\n\n- Orders: 4\n- Spend: 82.00\n"
    )
    assert "- Most used restaurant: Blue Door (2 orders)" in reports[1, "baseline"]
    assert "- PeckishOtter: 4 orders, 82.00 spent" in reports[1, "baseline"]
    assert "- Placed at dinner time: 50.0%" in reports[1, "behavior"]
    assert "- Not placed on a rostered day off: 75.0%" in reports[1, "work_context"]
    assert (
        "2 orders averaged 30.50, against 10.50 on other days: clearly more"
        in reports[1, "cash_flow"]
    )
    assert "- Average order value: n/a" in reports[2, "baseline"]
    assert not any("null" in text for text in reports.values())
