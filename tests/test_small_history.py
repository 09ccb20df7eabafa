"""Test reports on a small synthetic order history against hand-calculated values.

Subject 1 works mornings on Thursday 29 February and Friday 1 March 2024, covers a second shift on
the Friday, and has the Saturday off. Subject 2 has no roster, is paid on Mondays and owes rent on
the 31st.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shiftbite.catalog import discover_jobs
from shiftbite.parallel import map_concurrently
from tests.comparison import values
from tests.inputs import item, order, make_shift_row, write_inputs

WOK = {"restaurant_name": "Wok"}
DELI = {"restaurant_name": "Deli"}
TABLES = {
    "forkwing": [
        order(
            "29/2/2024 12:00",
            10,
            delivered_time="29/2/2024 12:20",
            food_cost="8",
            delivery_fee="1",
            items_count="2",
            paid_with_visa="10",
            **WOK,
        ),
        order(
            "1/3/2024 19:00", 20, delivered_time="1/3/2024 19:40", food_cost="20", **WOK
        ),
        order("2/3/2024 23:00", 60, food_cost="12,50", paid_with_visa="50", **DELI),
        order("never", None, order_status="Failed", **WOK),
    ],
    "otter": [
        order("18/3/2024 9:00", 30, **DELI),
        order("27/2/2024 9:00", 40, subject_id=2, **WOK),
    ],
    "roster": [
        make_shift_row("29/2/2024", "7am", "3pm", "morning shift"),
        make_shift_row("1/3/2024", "7am", "3pm", "morning shift"),
        make_shift_row("1/3/2024", "14:30", "18:30", "cover shift"),
        make_shift_row("2/3/2024", None, None, "day off"),
    ],
    "menu": [item("Wok", "fried rice"), item("Wok", "soup")],
    "pay_settings": [{"subject_id": 2, "payday_weekday": 0, "rent_due_day": 31}],
}


def friday(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 3, 1, hour, minute)


# Job name -> (filter predicate, expected rows with all output columns).
EXPECTED = {
    "payment_reconciliation": ("true", [(1, 1, 1, 10, 1, 0), (1, 3, 1, 60, None, 10)]),
    "coerce_amounts": (
        "source_no = 1 AND field IN ('food_cost', 'total_paid')",
        [(1, "food_cost", 1, 2, 1, 28), (1, "total_paid", 1, 3, 0, 90)],
    ),
    "roster_conflicts": (
        "true",
        [(1, friday(7), friday(15), friday(14, 30), friday(18, 30), 30)],
    ),
    "roster_coverage": (
        "true",
        [
            (1, "date_not_rostered", 1, 0.25),
            (1, "day_off", 1, 0.25),
            (1, "in_shift", 1, 0.25),
            (1, "outside_shift", 1, 0.25),
            (2, "no_roster", 1, 1),
        ],
    ),
    "shift_order_rates": (
        "true",
        [("cover shift", 1, 0, 4, 0, 0), ("morning shift", 2, 1, 16, 1, 6.25)],
    ),
    "work_streak_spend": (
        "true",
        [(0, 1, 1, 1, 60), (1, 1, 1, 1, 10), (2, 1, 1, 1, 20)],
    ),
    "context_versus_calendar": (
        "true",
        [
            (1, "day_type", 3, 2, 50 / 1400),
            (1, "weekday", 3, 3, 0),
            (1, "weekend", 3, 2, 50 / 1400),
        ],
    ),
    "post_shift_ordering": ("true", [("cover shift", 1, 1, 20, 30, 30)]),
    "comfort_food_score": (
        "true",
        [
            (1, "day_off", 1, 0, None),
            (1, "in_shift", 1, 1, 0.5),
            (1, "other", 1, 0, None),
            (1, "post_shift", 1, 1, 0.5),
            (2, "other", 1, 1, 0.5),
        ],
    ),
    "dashboard_cube": (
        "platform IS NULL AND shift_type IS NULL AND is_near_rent_due IS NULL",
        [
            (None, None, None, None, None, 5, 2, 160, 32),
            (None, None, None, 0, None, 4, 2, 140, 35),
            (None, None, None, 1, None, 1, 1, 20, 20),
            ("2024-02", None, None, None, None, 2, 2, 50, 25),
            ("2024-02", None, None, 0, None, 2, 2, 50, 25),
            ("2024-03", None, None, None, None, 3, 1, 110, 110 / 3),
            ("2024-03", None, None, 0, None, 2, 1, 90, 45),
            ("2024-03", None, None, 1, None, 1, 1, 20, 20),
        ],
    ),
    "ordering_heatmap": (
        "orders > 0",
        [
            (0, 5, 23, "late_night", 1, 60, 1),
            (1, 0, 9, "day", 1, 30, 0.25),
            (1, 1, 9, "day", 1, 40, 0.25),
            (1, 3, 12, "day", 1, 10, 0.25),
            (1, 4, 19, "dinner", 1, 20, 0.25),
        ],
    ),
    "restaurant_scorecard": (
        "true",
        [
            ("Deli", 2, 1, 1, 0, None, None, 0, None),
            ("Wok", 4, 2, 1, 0.25, 30, 38, 0.1 / 3, 4),
        ],
    ),
    "executive_overview": (
        "true",
        [
            ("All", 6, 160, 32, 30, 1),
            ("PeckishOtter", 2, 70, 35, None, 2 / 6),
            ("Unknown", 4, 90, 30, 30, 4 / 6),
        ],
    ),
    "rolling_spend": (
        "subject_id = 1",
        [
            (1, date(2024, 2, 29), 1, 10, 1, 10, 10),
            (1, date(2024, 3, 1), 2, 30, 2, 30, 20),
            (1, date(2024, 3, 2), 3, 90, 3, 90, 80),
            (1, date(2024, 3, 18), 1, 30, 4, 120, 110),
        ],
    ),
    "weekly_order_trend": (
        "subject_id = 1",
        [
            (1, date(2024, 2, 26), 3, 90, None),
            (1, date(2024, 3, 4), 0, 0, 90),
            (1, date(2024, 3, 11), 0, 0, 0),
            (1, date(2024, 3, 18), 1, 30, 0),
        ],
    ),
    "repurchase_cohorts": (
        "true",
        [("2024-02", 0, 2, 2, 1), ("2024-02", 1, 2, 1, 0.5), ("2024-03", 0, 1, 1, 1)],
    ),
    "extreme_spend_days": (
        "subject_id = 1 AND place <= 2",
        [
            (1, "bottom", 1, 29, 1, 10),
            (1, "bottom", 2, 1, 1, 20),
            (1, "top", 1, 2, 1, 60),
            (1, "top", 2, 18, 1, 30),
        ],
    ),
    "personal_cycle_spend": (
        "true",
        [
            ("pay", 0, 1, 20, 20, 20),
            ("pay", 1, 2, 50, 50, 100),
            ("pay", 3, 1, 30, 30, 30),
            ("pay", 6, 1, 10, 10, 10),
            ("rent", 0, 1, 10, 10, 10),
            ("rent", 2, 1, 40, 40, 40),
            ("rent", 12, 1, 30, 30, 30),
            ("rent", 28, 1, 60, 60, 60),
            ("rent", 29, 1, 20, 20, 20),
        ],
    ),
    "cashflow_kpis": (
        "cycle = 'is_payday'",
        [
            (1, "is_payday", 0, "food_cost", 1, 8, 8, 8),
            (1, "is_payday", 0, "total_paid", 3, 100 / 3, 30, 100),
            (1, "is_payday", 1, "food_cost", 1, 20, 20, 20),
            (1, "is_payday", 1, "total_paid", 1, 20, 20, 20),
            (2, "is_payday", 0, "food_cost", 0, None, None, 0),
            (2, "is_payday", 0, "total_paid", 1, 40, 40, 40),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    input_dir = write_inputs(tmp_path_factory.mktemp("history"), **TABLES)

    def run_job(name: str) -> list:
        df = discover_jobs()[name](spark, input_dir).filter(EXPECTED[name][0])
        return values(df, *df.columns)

    return dict(zip(EXPECTED, map_concurrently(spark, run_job, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_values(results, name):
    for row, expected in zip(results[name], EXPECTED[name][1], strict=True):
        assert row == tuple(
            pytest.approx(v) if isinstance(v, int | float) else v for v in expected
        )
