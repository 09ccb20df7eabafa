"""Tests for the full refresh, using synthetic CSV files for a single subject."""

from __future__ import annotations

import gzip
import time
from pathlib import Path

import pytest

from shiftbite.errors import MalformedRecordError, MissingColumnError, MissingInputError
from shiftbite.plans import refresh
from shiftbite.scratch import short_lived_shuffles
from shiftbite.sources.csv_files import MULTI_LINE_SETTING, RECORD_NO_COLUMN, read_csv
from shiftbite.sources.raw import EXPORTS_SETTING
from shiftbite.sources.tables import Warehouse
from tests.comparison import values

FILES = {
    "alpha eats.csv": (
        "\N{BYTE ORDER MARK}"
        " Ordered Time,Delivered Time,Restaurant Name,Total Paid,Platform,Note\r\n"
        '01/03/2024 18;30,01/03/2024 19:00,Café,20,,"two\r\nlines"\r\n'
        "not sure,,Blue Door,5,#N/A,\r\n"
    ).encode(),
    "beta.csv": (
        b"platform,order_time,restaurant,total_paid,discount\n"
        b"Forkwing,2/3/2024 9:05,Blue Door,10,1\n"
    ),
    "roster_rows.csv": (
        b" Date, Shift Start, Shift End, Shift Type,,, Shift Start\n"
        b"01-03-2024,3pm,11pm,evenning shift,,,7am\n02-03-2024,,,day off,,,3pm\n,,,,,,\n"
    ),
    "menu_items.csv": "restaurant,item_name,price\nCafé,Fried Rice,8\nCafé,Tea,2\n".encode(
        "latin-1"
    ),
}
ALL_TABLES = [stage.table for layer in refresh.LAYERS for stage in layer]


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(EXPORTS_SETTING, "alpha eats, beta")
    return session


@pytest.fixture
def input_dir(tmp_path) -> Path:
    directory = tmp_path / "in"
    directory.mkdir()
    for name, content in FILES.items():
        (directory / name).write_bytes(content)
    return directory


def test_refresh_resumes_after_failure_and_rebuilds_only_stale_tables(
    session, input_dir, tmp_path, stopping_before
):
    warehouse = Warehouse(session, tmp_path / "out")

    def get_rebuilt_tables() -> set[str]:
        return {
            name for name in ALL_TABLES if warehouse.table(name).current().version != 1
        }

    with stopping_before("orders_enriched", 1):
        refresh.full_refresh(session, str(input_dir), warehouse.root)
    assert not warehouse.table("orders_enriched").exists()

    summary_df = refresh.full_refresh(session, str(input_dir), warehouse.root)
    dated_order_stages = [
        "roster_enrichment",
        "finance_context",
        "food_context",
        "template_shift_timing",
    ]
    two_row_stages = [
        "dim_platform",
        "dim_date",
        "dim_restaurant",
        "order_kpis",
        "kpi_monthly",
        "menu_features",
    ]
    assert {row.stage: (row.row_count, row.spend) for row in summary_df.collect()} == {
        **dict.fromkeys(["clean_orders", "star_schema"], (3, 35.0)),
        **dict.fromkeys(dated_order_stages, (2, 30.0)),
        **dict.fromkeys([*two_row_stages, "workday_food_prefs"], (2, None)),
        "behavior_metrics": (7, None),
        "cashflow_kpis": (14, None),
        "restaurant_profile": (1, None),
    }
    assert get_rebuilt_tables() == set()
    assert values(
        warehouse.read("orders_shift_timing"),
        "platform",
        "shift_type_norm",
        "rice_ratio",
    ) == [
        ("Forkwing", "day off", None),
        ("alpha eats", "evening shift", 0.5),
    ]
    assert "deliver_address" not in warehouse.read("fact_orders").columns
    assert values(warehouse.csv("orders_clean").read(), "ordered_time") == [
        None,
        "01/03/2024 18:30",
        "02/03/2024 09:05",
    ]
    part_files = list((tmp_path / "out" / "csv" / "fact_orders").glob("part-*"))
    assert {gzip.decompress(part.read_bytes())[:10] for part in part_files} == {
        b"source_no,"
    }

    (input_dir / "menu_items.csv").write_bytes(
        FILES["menu_items.csv"] + b"Blue Door,Soup,4\n"
    )
    refresh.full_refresh(session, str(input_dir), warehouse.root)
    assert get_rebuilt_tables() == {
        "menu_features",
        "restaurant_profile",
        "orders_food_context",
        "kpi_workday_food_prefs",
        "orders_shift_timing",
        "template_coverage",
    }


def test_invalid_input_fails_refresh_before_any_write(session, input_dir, tmp_path):
    (input_dir / "menu_items.csv").write_bytes(b"restaurant,price\nCafe,8\n")
    with pytest.raises(MissingColumnError, match="menu_items lacks item_name"):
        refresh.full_refresh(session, str(input_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_single_table_refresh_requires_upstream_tables(spark, tmp_path):
    with pytest.raises(MissingInputError, match="fact_orders"):
        refresh.full_refresh(spark, "unused", str(tmp_path), only="kpi_orders_daily")


def test_csv_files_in_a_directory_must_have_the_same_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,,b\n1,x,2\n")
    (tmp_path / "2.csv").write_text("a,,b\n3,,N/A\n")
    records_df = read_csv(spark, str(tmp_path), with_origin=True)
    assert values(records_df, RECORD_NO_COLUMN, "a", "b") == [
        (1, "1", "2"),
        (2, "3", None),
    ]
    (tmp_path / "3.csv").write_text("b,a\n5,6\n")
    with pytest.raises(MissingColumnError, match="lacks the header"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("multi_line", ["true", "false"])
@pytest.mark.parametrize("record", ["Cafe,12,50", "Fish, Chips,8", '"A, B",8,'])
def test_rejects_record_with_extra_delimiter(spark, tmp_path, record, multi_line):
    session = spark.newSession()
    session.conf.set(MULTI_LINE_SETTING, multi_line)
    valid_csv = 'name,total\nShort\n"Fish, ""Chips"", Peas",8\n"a,b,c"\n'
    (tmp_path / "sound.csv").write_text(valid_csv)
    assert values(read_csv(session, f"{tmp_path}/sound.csv"), "total") == [
        None,
        None,
        "8",
    ]
    (tmp_path / "stray.csv").write_text(f"{valid_csv}{record}\nLast,1\n")
    with pytest.raises(MalformedRecordError, match="more than 2 cells"):
        read_csv(session, f"{tmp_path}/stray.csv")


def test_csv_export_leaves_no_stale_rows_when_compression_changes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for compression, num_partitions in [
        ("none", 4),
        ("gzip", 3),
        ("gzip", 2),
        ("none", 1),
    ]:
        df = spark.range(
            10 * num_partitions, 11 * num_partitions, numPartitions=num_partitions
        )
        exported_df = warehouse.csv("numbers", compression).replace(df)
        assert values(exported_df, "id") == [
            *range(10 * num_partitions, 11 * num_partitions)
        ]


def test_shuffle_files_are_cleaned_up_after_table_write(spark, tmp_path):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    with short_lived_shuffles(spark):
        Warehouse(spark, tmp_path).replace("numbers", spark.range(1000).repartition(3))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert {value for _, value in spark.conf.getAll.items() - conf_before.items()} <= {
        "false"
    }
