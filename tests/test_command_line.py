"""Test running jobs from the command line."""

from __future__ import annotations

import pytest

from shiftbite.__main__ import build_arg_parser, main
from shiftbite.sources.tables import Warehouse
from tests.comparison import values
from tests.inputs import order, write_inputs


def test_help_describes_jobs():
    assert "Rebuild every clean and derived table" in " ".join(
        build_arg_parser().format_help().split()
    )


def test_output_table_is_named_after_job(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", otter=[order("4/3/2024 9:00")])
    main(
        [
            "pay_cycle_features",
            input_dir,
            "--output-dir",
            str(tmp_path / "out"),
            "--payday",
            "0",
        ]
    )
    assert values(
        Warehouse(spark, tmp_path / "out").read("pay_cycle_features"), "is_payday"
    ) == [1]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["menu_features", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "menu_items is missing" in capsys.readouterr().err
