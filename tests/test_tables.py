"""Test warehouse tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from shiftbite.errors import MissingInputError
from shiftbite.files import StoragePath
from shiftbite.scratch import get_shared_dir, stage_as_parquet
from shiftbite.sources.tables import Warehouse
from tests.comparison import values


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("numbers")
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(spark.range(2))
    first_version_dirs = table.folders()
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('lost executor')) AS id"
            )
        )
    assert values(table.read(), "id") == [0, 1]

    assert values(table.replace(spark.range(5, 6)), "id") == [5]
    assert set(first_version_dirs) <= set(table.superseded())
    assert not set(table.folders()) & set(table.superseded())


def test_append_is_idempotent_after_compaction(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("numbers")
    for load_id in "abacde":
        table.append(spark.range(1), load_id)
    table.compact()
    table.append(spark.range(1), "a")
    assert values(table.read(), "id") == [0] * 5
    assert (table.current().version, len(table.folders())) == (6, 1)


def test_commit_metadata_stays_small_over_many_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shiftbite.sources.tables._FOLDERS_PER_MERGE", 3)
    monkeypatch.setattr("shiftbite.sources.tables._LOADS_REMEMBERED", 2)
    table = Warehouse(spark, tmp_path).table("numbers", "id >= 0")
    for load_id in range(10):
        table.append(spark.range(load_id, load_id + 1, numPartitions=1), str(load_id))
    assert values(table.read(), "id") == list(range(10))
    assert (len(table.folders()), table.current().loads) == (2, ["8", "9"])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("words", "id % 2")
    schema = "id int, word string"
    table.upsert(
        spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], schema),
        ["id"],
        "1",
    )
    dirs_before = set(table.folders())
    table.upsert(spark.createDataFrame([(1, "new"), (None, None)], schema), ["id"], "2")
    assert values(table.read(), "id", "word") == [
        (None, None),
        (1, "new"),
        (2, "b"),
        (3, "c"),
    ]
    assert [Path(path).name for path in dirs_before & set(table.folders())] == [
        "part=0"
    ]

    with pytest.raises(ValueError, match="partitioned by id % 2"):
        Warehouse(spark, tmp_path).table("words", "id % 3").append(table.read())


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    commit_path = StoragePath(spark, str(tmp_path)) / "commit.json"
    commit_path.create_text("first")
    with pytest.raises(FileExistsError):
        commit_path.create_text("second")
    assert commit_path.read_text() == "first"


def test_staged_files_are_written_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in stage_as_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
