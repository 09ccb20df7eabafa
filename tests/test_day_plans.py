"""Tests that day plans stay small and match a brute-force search on a shared account's roster."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import size

from shiftbite.operators import shift_matching
from tests.comparison import values

MIDNIGHT = datetime(2024, 3, 4)
STEP = timedelta(minutes=30)
POST_SHIFT_WINDOW = timedelta(minutes=shift_matching.POST_SHIFT_MINUTES)
ALL_SHIFTS = [
    (MIDNIGHT + start * STEP, MIDNIGHT + (start + length) * STEP, shift_type)
    for start in range(96)
    for length in range(1, 49)
    for shift_type in ("bar", "kitchen")
]


def create_roster_df(spark, shifts: list[tuple]):
    rows = [
        (1, start.date(), shift_type, start, end, 8.0)
        for start, end, shift_type in shifts
    ]
    return spark.createDataFrame(
        rows * 2,
        "subject_id long, shift_date date, shift_type string,"
        "shift_start_dt timestamp_ntz, shift_end_dt timestamp_ntz, work_hours double",
    )


def test_day_plan_size_scales_with_distinct_times_not_start_end_pairs(spark):
    plans_df = shift_matching.build_day_plans(create_roster_df(spark, ALL_SHIFTS))
    assert values(plans_df.select(size("day_plan").alias("entries")), "entries") == [
        95,
        95,
    ]


@pytest.mark.parametrize("lines", [40, 600, len(ALL_SHIFTS)])
def test_shift_matches_equal_brute_force_results(spark, lines):
    shifts = random.Random(lines).sample(ALL_SHIFTS, lines)
    order_times = [MIDNIGHT + n * STEP / 2 for n in range(310)]
    orders_df = spark.createDataFrame(
        [(1, time) for time in order_times],
        "subject_id long, ordered_time timestamp_ntz",
    )
    lookback_minutes = shift_matching.POST_SHIFT_MINUTES
    matched_df = shift_matching.with_day_plan(
        orders_df, create_roster_df(spark, shifts), reach_minutes=lookback_minutes
    ).select(
        "ordered_time",
        shift_matching.current_shift(),
        shift_matching.current_shift(overnight=True),
        shift_matching.recent_shift(lookback_minutes),
    )

    def pick_latest_shift(candidates: list[tuple]) -> tuple | None:
        return min(
            candidates,
            key=lambda shift: (MIDNIGHT - shift[0], *shift[1:]),
            default=None,
        )

    def as_tuple(shift) -> tuple | None:
        return shift and (shift.shift_start_dt, shift.shift_end_dt, shift.shift_type)

    rows = matched_df.collect()
    assert len(rows) == len(order_times)
    for time, same_day, overnight, recent in rows:
        active_shifts = [shift for shift in shifts if shift[0] <= time <= shift[1]]
        assert as_tuple(overnight) == pick_latest_shift(active_shifts)
        assert as_tuple(same_day) == pick_latest_shift(
            [s for s in active_shifts if s[0].date() == time.date()]
        )
        ended_shifts = [
            ((time - end).total_seconds() / 60, time - start, shift_type)
            for start, end, shift_type in shifts
            if time - POST_SHIFT_WINDOW <= end <= time
        ]
        assert (recent and tuple(recent)) == min(ended_shifts, default=None)
