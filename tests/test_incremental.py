"""Tests for incremental jobs with interruptions, reruns, and late-arriving or appended data."""

from __future__ import annotations

from datetime import datetime

import pytest

from shiftbite.parallel import map_concurrently
from shiftbite.plans import incremental
from shiftbite.sources.tables import Table, Warehouse
from shiftbite.streaming import jobs as streaming
from tests.comparison import assert_same_rows, get_expected_rows, values
from tests.inputs import append_input_file, item, order, make_shift_row, write_inputs

EARLY = datetime(2023, 12, 1)
MIDDLE = datetime(2024, 6, 1)
LATE = datetime(2025, 1, 1)


@pytest.fixture
def input_dir(tmp_path) -> str:
    return write_inputs(
        tmp_path / "in",
        forkwing=[
            order("5/11/2023 18:00", "20", restaurant_name="Second", exported_at=LATE),
            order("5/11/2023 18:00", "10", restaurant_name="First", exported_at=MIDDLE),
            order("5/11/2023 18:00", None, restaurant_name="First", exported_at=LATE),
            order("1/5/2024 12:00", "7", restaurant_name="First", exported_at=MIDDLE),
            order("never", "1", exported_at=MIDDLE),
        ],
        roster=[
            make_shift_row("5/11/2023", "7am", "3pm", "morning shift", saved_at=MIDDLE),
            make_shift_row("5/11/2023", "5pm", "9pm", "cover shift", saved_at=MIDDLE),
            make_shift_row("2023-11-05", None, None, "day off", saved_at=LATE),
            make_shift_row("someday", None, None, "day off", saved_at=LATE),
        ],
        menu=[
            item("First", "Soup", 5, listed_at=MIDDLE),
            item("First", "Soup", 6, listed_at=LATE),
        ],
    )


def test_surrogate_keys_are_stable_across_loads(
    spark, input_dir, tmp_path, stopping_before
):
    warehouse = Warehouse(spark, tmp_path / "out")
    with stopping_before("fact_orders", 2):
        incremental.incremental_star_load(spark, input_dir, warehouse.root)
    fact_df = incremental.incremental_star_load(spark, input_dir, warehouse.root)
    assert_same_rows(
        fact_df.toArrow(), get_expected_rows("incremental_star_load", input_dir)
    )

    append_input_file(
        input_dir,
        "otter",
        [order(None, restaurant_name="Latecomer", exported_at=MIDDLE)],
    )
    fact_df = incremental.incremental_star_load(spark, input_dir, warehouse.root)
    assert values(fact_df, "restaurant_id", "restaurant") == [
        *[(1, "First")] * 3,
        (2, "Unknown"),
        (3, "Second"),
        (4, "Latecomer"),
    ]
    with pytest.raises(ValueError, match="is partitioned by"):
        incremental.incremental_star_load(
            spark, input_dir, warehouse.root, period="year"
        )


def test_load_does_not_rewrite_unaffected_month_partitions(spark, input_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "out")
    incremental.incremental_monthly_kpis(spark, input_dir, warehouse.root)
    partition_dirs = warehouse.table("kpi_monthly_current").current().folders
    version_by_month = {
        part.split("_")[0]: dirs[0].split("-")[0]
        for part, dirs in partition_dirs.items()
    }
    assert version_by_month == {
        "2023-11-01": "v000002",
        "2024-05-01": "v000001",
        "none": "v000001",
    }


def test_same_size_batches_in_one_period_are_all_loaded(spark, tmp_path):
    batch_dirs = [
        write_inputs(
            tmp_path / f"in{ids[0]}",
            otter=[order("1/3/2024 9:00", source_seq=n, subject_id=n) for n in ids],
            forkwing=[order("never", source_seq=n, subject_id=n) for n in ids],
            roster=[
                make_shift_row(day, None, None, "day off", subject_id=n)
                for n in ids
                for day in ("1/3/2024", "someday")
            ],
            menu=[item("Wok", f"dish {n}") for n in ids],
        )
        for ids in ([1, 2], [3, 4], [5])
    ]
    warehouse = Warehouse(spark, tmp_path / "out")
    expected_counts = {
        "incremental_star_load": 10,
        "incremental_monthly_kpis": 10,
        "upsert_order_corrections": 5,
        "roster_amendment_merge": 5,
        "menu_price_history": 5,
    }

    def load_and_count(job_name: str) -> int:
        job = getattr(incremental, job_name)
        return [job(spark, batch_dir, warehouse.root) for batch_dir in batch_dirs][
            -1
        ].count()

    assert (
        dict(
            zip(
                expected_counts,
                map_concurrently(spark, load_and_count, expected_counts),
            )
        )
        == expected_counts
    )
    for quarantine_table in ("quarantine_undated_orders", "quarantine_roster_rows"):
        assert warehouse.read(quarantine_table).count() == 5


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (incremental.upsert_order_corrections, "orders_current"),
        (streaming.stream_meal_sessions, "meals"),
    ],
)
def test_new_order_scans_and_rewrites_only_its_bucket(
    spark, tmp_path, monkeypatch, job, name
):
    history = [
        order(f"15/{month}/2024 12:00", subject_id=n)
        for n in range(40)
        for month in (1, 2)
    ]
    input_path = write_inputs(tmp_path / "in", otter=history)
    warehouse = Warehouse(spark, tmp_path)
    job(spark, input_path, warehouse.root)
    dirs_before = set(warehouse.table(name).folders())
    original_scan = Table._scan
    scans = []

    def spy_scan(table, schema, paths):
        scans.append({path.rsplit("/", 1)[1] for path in paths})
        return original_scan(table, schema, paths)

    monkeypatch.setattr(Table, "_scan", spy_scan)
    append_input_file(input_path, "otter", [order("16/2/2024 12:00", exported_at=LATE)])
    assert job(spark, input_path, warehouse.root).count() == 81
    *load_scans, result_scan = scans
    assert (len(set.union(*load_scans)), len(result_scan)) == (1, 8)
    assert len(dirs_before - set(warehouse.table(name).folders())) == 1
