"""Test streaming jobs with small micro-batches, late-arriving data and restarts."""

from __future__ import annotations

from datetime import datetime

import pytest

from shiftbite.streaming import jobs
from tests.comparison import assert_same_rows, get_expected_rows, values
from tests.inputs import append_input_file, order, make_shift_row, write_inputs


@pytest.fixture
def input_dir(tmp_path) -> str:
    """Two batches. The second merges two meals across a quarter boundary and duplicates an order."""
    path = write_inputs(
        tmp_path / "in",
        forkwing=[
            order("31/03/2024 23:40", 100),
            order("01/04/2024 00:40", 60),
            order("5/5/2024 9:00"),
        ],
        otter=[order("not sure"), order("01/01/2030 12:00")],
        roster=[make_shift_row("1/4/2024", "12am", "8am", "night shift")],
    )
    append_input_file(
        path,
        "forkwing",
        [order("01/04/2024 00:10", 1), order("01/04/2024 0;40", "60.0")],
    )
    append_input_file(
        path, "roster", [make_shift_row("31/3/2024", "3pm", "23:40", "evening shift")]
    )
    return path


def add_late_rows(input_dir: str) -> None:
    append_input_file(
        input_dir,
        "forkwing",
        [order("31/03/2024 23:10", 50), order("31/03/2024 23:40", 100)],
    )
    append_input_file(
        input_dir, "otter", [order("5/5/2024 9:31"), order("31/03/2024 22:45", None)]
    )
    append_input_file(
        input_dir,
        "roster",
        [
            make_shift_row("1/4/2024", "0:00", "8:00", "Night Shift"),
            make_shift_row("5/5/2024", "9am", "5pm", "day shift"),
        ],
    )


def test_intake_ingests_exactly_once_and_quarantines_rejects_with_raw_cells(
    spark, input_dir, tmp_path
):
    jobs.stream_order_intake(spark, input_dir, str(tmp_path / "out"), files_per_batch=1)
    add_late_rows(input_dir)
    df = jobs.stream_order_intake(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(df.toArrow(), get_expected_rows("stream_order_intake", input_dir))
    quarantine = spark.read.parquet(str(tmp_path / "out" / "intake_quarantine"))
    assert values(quarantine, "outcome", "raw_cells.ordered_time") == [
        ("future", "01/01/2030 12:00"),
        ("undated", "not sure"),
    ]


def test_late_arriving_order_moves_alert_earlier(spark, tmp_path):
    path = write_inputs(
        tmp_path / "in",
        otter=[order("4/3/2024 12:00", 0.1), order("7/3/2024 12:00", 0.7)],
    )

    def run_alert_job():
        alerts_df = jobs.stream_pay_week_alerts(
            spark, path, str(tmp_path / "out"), budget=0.8
        )
        return values(alerts_df, "reached_at", "orders")

    assert run_alert_job() == [(datetime(2024, 3, 7, 12), 2)]
    append_input_file(
        path, "otter", [order("1/3/2024 12:00", 0.7), order("29/2/2024 12:00", 0.7)]
    )
    assert run_alert_job() == [(datetime(2024, 3, 4, 12), 3)]
