"""Helpers for building small raw input directories. All test rows are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shiftbite.sources import raw

TABLES = {
    "forkwing": raw.FORKWING_EXPORT,
    "otter": raw.OTTER_EXPORT,
    "roster": raw.ROSTER_ROWS,
    "menu": raw.MENU_ITEMS,
    "uploads": raw.UPLOADS,
    "pay_settings": raw.PAY_SETTINGS,
    "food_terms": raw.FOOD_TERMS,
}
DEFAULT_INGESTION_TIME = datetime(2024, 12, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "binary": pa.binary(),
}


def order(time: str | None, paid: object = "10", **cells: object) -> dict:
    return {
        "ordered_time": time,
        "total_paid": None if paid is None else str(paid),
        **cells,
    }


def make_shift_row(
    day: str | None, start: str | None, end: str | None, kind: str | None, **cells
) -> dict:
    return {
        "shift_date": day,
        "shift_start": start,
        "shift_end": end,
        "shift_type": kind,
        **cells,
    }


def item(
    restaurant: str | None, name: str | None, price: object = "5", **cells: object
) -> dict:
    return {"restaurant": restaurant, "item_name": name, "price": str(price), **cells}


def write_inputs(input_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all raw tables to ``input_dir`` and return its path. Omitted tables are empty."""
    for table in TABLES:
        append_input_file(input_dir, table, rows.get(table, []))
    return str(input_dir)


def append_input_file(input_dir: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table.

    By default, IDs auto-increment, ``subject_id`` is 1 and timestamps are ``DEFAULT_INGESTION_TIME``.
    """
    table_def = TABLES[table]
    column_types = {
        **table_def.typed_columns,
        **dict.fromkeys(table_def.cells, "string"),
    }
    if table == "otter":
        del column_types["platform"]
    table_dir = Path(input_dir) / f"{table_def.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_row_counts = [pq.read_metadata(file).num_rows for file in table_dir.iterdir()]
    default_times = {
        name: DEFAULT_INGESTION_TIME
        for name, dtype in column_types.items()
        if dtype == "timestamp_ntz"
    }
    records = [
        {
            "source_seq": row_id,
            "upload_id": row_id,
            "subject_id": 1,
            **default_times,
            **row,
        }
        for row_id, row in enumerate(rows, start=sum(file_row_counts) + 1)
    ]
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(file_row_counts)}.parquet",
    )
