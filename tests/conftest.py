from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shiftbite.session import build_session
from shiftbite.sources.tables import Table
from tests.awkward import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose accidental conversions of wall-clock times.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-data plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an input directory holding the smallest sample dataset plus edge-case rows."""
    return write_edge_case_inputs(
        tmp_path_factory.mktemp("awkward"), data_dir / "sf0.001"
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stopping_before(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that injects and expects a failure before a table version commits."""

    @contextmanager
    def fail_before_commit(table: str, version: int):
        original_commit = Table._commit

        def commit_or_fail(self: Table, previous_snapshot, *args):
            if (
                self.path.endswith(f"/{table}")
                and previous_snapshot.version + 1 == version
            ):
                raise SimulatedJobFailure("stopped on purpose")
            original_commit(self, previous_snapshot, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Table, "_commit", commit_or_fail)
            yield

    return fail_before_commit
