"""Tests for published datasets as read by external tools and downstream jobs."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pytest
from shiftbite.sources.published import PublishedDataset
from tests.comparison import values


def read_records(directory: Path) -> list[dict]:
    records = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_replace_removes_stale_rows_and_preserves_unrelated_files(spark, tmp_path):
    output_dir = tmp_path / "numbers"
    dataset = PublishedDataset(spark, str(output_dir))
    dataset.replace(spark.range(0, 9, numPartitions=3))
    (output_dir / "_notes.txt").write_text("mine")
    with pytest.raises(Exception, match="lost executor"):
        dataset.replace(
            spark.range(1).selectExpr("string(raise_error('lost executor')) AS id")
        )
    assert len(read_records(output_dir)) == 9

    special_chars = 'a,"b"\r\nç'
    single_partition_df = spark.createDataFrame([(special_chars,)], ["word"]).coalesce(
        1
    )
    assert values(dataset.replace(single_partition_df), "word") == [special_chars]
    assert read_records(output_dir) == [{"word": special_chars}]
    assert (output_dir / "_notes.txt").exists()
    assert list(tmp_path.iterdir()) == [output_dir]
