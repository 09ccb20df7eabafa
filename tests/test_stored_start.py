"""Test running analysis jobs from stored tables instead of the raw exports."""

from __future__ import annotations

from pathlib import Path

import pytest

from shiftbite.catalog import discover_jobs
from shiftbite.errors import MissingInputError
from shiftbite.operators.cashflow import SUMMARY_TABLES
from tests.comparison import values


@pytest.fixture(scope="module")
def without_exports(awkward_dir, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("roster-and-menus")
    for name in ("roster_rows.parquet", "menu_items.parquet"):
        (input_dir / name).symlink_to(Path(awkward_dir, name))
    return str(input_dir)


@pytest.fixture(scope="module")
def stored_dir(spark, awkward_dir, without_exports, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("stored"))
    discover_jobs()["clean_orders"](spark, awkward_dir, output_dir)
    discover_jobs()["star_schema"](spark, awkward_dir, output_dir)
    discover_jobs()["roster_enrichment"](
        spark, without_exports, output_dir, stored_dir=output_dir
    )
    return output_dir


def test_missing_stored_table_raises_with_table_name(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingInputError, match="orders_enriched"):
        discover_jobs()["finance_context"](spark, awkward_dir, stored_dir=str(tmp_path))
