"""Test the unified star schema of exported and uploaded orders, using synthetic uploads."""

from __future__ import annotations

from datetime import datetime

import pytest

from shiftbite.operators.star import ALIASES_SETTING
from shiftbite.plans import star, steps
from shiftbite.sources.tables import Warehouse
from tests.comparison import values
from tests.inputs import order, write_inputs
from tests.test_uploads import make_upload_row

KEY_COLUMNS = ("source_no", "source_seq", "record_no")


def test_uploads_are_ordered_after_exports_and_rerun_is_idempotent(spark, tmp_path):
    slow_delivery_csv = (
        "order_time,delivered_time,restaurant\n"
        "2/3/2024 9:00:30,2/3/2024 11:00,Zed\n1/3/2024 8:00,,Old"
    )
    input_dir = write_inputs(
        tmp_path / "in",
        otter=[
            order(
                "1/3/2024 9:00", delivered_time="1/3/2024 9:30", restaurant_name="Old"
            )
        ],
        uploads=[
            make_upload_row("orders", slow_delivery_csv, "Nibble Cart.csv"),
            make_upload_row(
                "orders",
                "platform,ordered_time,restaurant\n,never,Abe\nforkwing,never,Abe",
            ),
            make_upload_row("orders", ""),
        ],
    )
    first_run, rerun = (
        star.unified_order_history(spark, input_dir, f"{tmp_path}/out")
        for _ in range(2)
    )
    assert values(first_run, *first_run.columns) == values(rerun, *rerun.columns)
    assert values(
        rerun, *KEY_COLUMNS, "platform", "platform_id", "restaurant_id", "date_id"
    ) == [
        (2, 1, 0, "PeckishOtter", 1, 1, 1),
        (3, 1, 1, "NibbleCart", 2, 2, 2),
        (3, 1, 2, "NibbleCart", 2, 1, 1),
        (3, 2, 1, "Unknown", 3, 3, None),
        (3, 2, 2, "Forkwing", 4, 3, None),
    ]
    outliers = rerun.filter("delivery_minutes_outlier")
    assert values(outliers, "ordered_time", "delivered_time", "delivery_minutes") == [
        (datetime(2024, 3, 2, 9), None, 119.5)
    ]
    assert len(set(values(rerun, "order_id"))) == 5
    quarantine = Warehouse(spark, tmp_path / "out").read("quarantine_orders_files")
    assert values(quarantine, "upload_id") == [3]


def test_platform_aliases_are_configurable(spark, tmp_path):
    input_dir = write_inputs(tmp_path, forkwing=[order(None, platform="FW")])
    session = spark.newSession()
    session.conf.set(ALIASES_SETTING, "fw = Forkwing, other=Other")
    assert values(star.dim_platform(session, input_dir), "platform") == ["Forkwing"]
    session.conf.set(ALIASES_SETTING, "fw")
    with pytest.raises(ValueError, match="spelling=Name"):
        star.dim_platform(session, input_dir)


def test_duplicates_share_fingerprint_but_have_distinct_ids(spark, tmp_path):
    orders = [
        order("1/3/2024 9:00", 5),
        order("1/3/2024 9:00", 6),
        order("01/03/2024 9;00", "5.0"),
    ]
    df = steps.row_fingerprint(spark, write_inputs(tmp_path, otter=orders))
    first, other, duplicate = values(df, "fingerprint", by="source_seq")
    assert first == duplicate != other
    assert values(df, "order_id", by="source_seq") == [
        f"{first}-1",
        f"{other}-1",
        f"{first}-2",
    ]
