"""Tests for assigning record numbers when reading CSV files."""

from __future__ import annotations

import re

import pytest

from shiftbite.sources.csv_files import MULTI_LINE_SETTING, RECORD_NO_COLUMN, read_csv
from tests.comparison import values


@pytest.mark.parametrize(("multi_line", "split"), [("true", "1m"), ("false", "500")])
def test_records_are_numbered_in_file_order_without_a_shuffle(
    spark, tmp_path, capsys, multi_line, split
):
    session = spark.newSession()
    session.conf.set(MULTI_LINE_SETTING, multi_line)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for name, value in {"maxPartitionBytes": split, "openCostInBytes": "0"}.items():
        session.conf.set(f"spark.sql.files.{name}", value)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    for name, ids in {
        "a": range(1, 4),
        "b": [],
        "c": range(4, 900),
        "d": [900],
    }.items():
        (tmp_path / f"{name}.csv").write_text("id\n" + "".join(f"{n}\n" for n in ids))

    records_df = read_csv(session, str(tmp_path), with_origin=True)
    assert values(records_df, RECORD_NO_COLUMN, "id") == [
        (n, str(n)) for n in range(1, 901)
    ]
    records_df.explain()
    assert not re.search("Exchange (hash|range)partitioning", capsys.readouterr().out)
