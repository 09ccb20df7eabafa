"""Test validation and ingestion of uploaded CSV files. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from shiftbite.functions.cells import NULL_MARKERS, WHITE_SPACE
from shiftbite.operators.schema import normalize_header_names
from shiftbite.plans import uploads
from shiftbite.sources.tables import Warehouse
from tests.comparison import values
from tests.inputs import append_input_file, write_inputs


def make_upload_row(
    kind: str, content: str | bytes | None, name: str = "file.csv"
) -> dict:
    data = content.encode() if isinstance(content, str) else content
    return {"file_kind": kind, "file_name": name, "file_bytes": data}


def test_validation_assigns_first_matching_status(spark, tmp_path):
    cases = [
        (make_upload_row("receipts", "a\n1"), "unreadable", None, None),
        (make_upload_row("orders", None), "unreadable", None, None),
        (
            make_upload_row("orders", "ordered_time\n1".encode("utf-16")),
            "unreadable",
            None,
            None,
        ),
        (make_upload_row("menu", "\r\n\n"), "unreadable", None, None),
        (
            make_upload_row("menu", "restaurant,item_name\na,b,"),
            "unreadable",
            None,
            None,
        ),
        (make_upload_row("roster", "notes\n\n"), "empty", None, 0),
        (
            make_upload_row("roster", "shift_start.1,notes\n,"),
            "missing_column",
            "date,shift_end,shift_type",
            1,
        ),
        (
            make_upload_row("orders", "ordered_time,total_paid\n#N/A,5"),
            "missing_column",
            "ordered_time",
            1,
        ),
        (
            make_upload_row(
                "orders",
                'Order Time\r\n\r\n"x\r\n\r\ny"\r\n \r\n""'.encode("utf-8-sig"),
            ),
            "accepted",
            None,
            3,
        ),
        (
            make_upload_row(
                "menu", 'restaurant,item_name\n12" pizza,c\rd\n"never closed,b'
            ),
            "accepted",
            None,
            2,
        ),
    ]
    input_dir = write_inputs(tmp_path / "in", uploads=[case[0] for case in cases])
    validation_df = uploads.upload_validation(spark, input_dir, str(tmp_path / "out"))
    assert values(
        validation_df, "status", "missing_names", "record_count", by="upload_id"
    ) == [case[1:] for case in cases]
    quarantine = Warehouse(spark, tmp_path / "out").read("quarantine_uploads")
    assert values(quarantine, "file_bytes", "status", by="upload_id") == [
        (file["file_bytes"], status) for file, status, *_ in cases[:-2]
    ]


def test_unnamed_duplicate_and_empty_columns_are_dropped(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, uploads=[make_upload_row("orders", " A ,a.1,a,,, b c\n1,2,3,4\n5")]
    )
    columns = uploads.upload_columns(spark, input_dir)
    assert values(columns, "column_name", "filled_cells", "kept", by="column_no") == [
        ("a", 2, True),
        ("a_1", 1, True),
        ("a_1", 1, False),
        ("unnamed", 1, False),
        ("unnamed_1", 0, False),
        ("b_c", 0, False),
    ]


def test_sample_file_parsing_matches_stdlib_csv(spark, data_dir):
    expected = []
    for file in pq.read_table(data_dir / "sf0.01" / "uploads.parquet").to_pylist():
        try:
            text = file["file_bytes"].decode(
                "latin-1" if file["file_kind"] == "menu" else "utf-8-sig"
            )
            header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        except ValueError:
            continue
        if all(len(record) <= len(header) for record in records):
            for index, name in enumerate(normalize_header_names(header)):
                cells = [
                    record[index].strip(WHITE_SPACE)
                    for record in records
                    if index < len(record)
                ]
                non_null_count = sum(cell not in NULL_MARKERS for cell in cells)
                expected.append((file["upload_id"], index + 1, name, non_null_count))
    columns = uploads.upload_columns(spark, str(data_dir / "sf0.01"))
    assert values(
        columns, "upload_id", "column_no", "column_name", "filled_cells"
    ) == sorted(expected)


def test_order_files_are_parsed_with_per_file_headers(spark, tmp_path):
    address = '1 "Made-up" Row,\r\n' + 'say ""hi"" ' * 20_000 + "end"
    escaped_address = address.replace('"', '""')
    files = [
        make_upload_row(
            "orders",
            "ORDER_TIME,restaurant,restaurant_name_std,deliver_address,total_paid,platform\n"
            f'05/03/2024 18;30;15,raw,Standard,"{escaped_address}","12.5",\n'
            "junk,raw\n",
            name="Peckish Otter.csv",
        ),
        make_upload_row(
            "orders",
            "platform,ordered_time,restaurant\n,x,raw\n OTHER ,x,",
            name="forkwing.csv",
        ),
    ]
    loaded = uploads.ingest_order_files(spark, write_inputs(tmp_path, uploads=files))
    columns = [
        "upload_id",
        "record_no",
        "platform",
        "restaurant",
        "ordered_time",
        "total_paid",
    ]
    assert values(loaded, *columns, "deliver_address") == [
        (
            1,
            1,
            "PeckishOtter",
            "Standard",
            datetime(2024, 3, 5, 18, 30, 15),
            12.5,
            address,
        ),
        (1, 2, "PeckishOtter", "Unknown", None, None, None),
        (2, 1, "Unknown", "raw", None, None, None),
        (2, 2, "other", "Unknown", None, None, None),
    ]


def test_large_file_is_validated_and_numbered_as_a_whole(spark_at_scale, tmp_path):
    lines = ["ordered_time,total_paid", *(f",{number}" for number in range(1, 1025))]
    files = [
        make_upload_row("orders", "\n".join([*lines, last]))
        for last in ("x,1025", "x,1025,extra", "")
    ]
    loaded = uploads.ingest_order_files(
        spark_at_scale, write_inputs(tmp_path, uploads=files)
    )
    assert values(loaded, "upload_id", "record_no", "total_paid") == [
        (1, number, number) for number in range(1, 1026)
    ]


def test_legend_column_is_used_only_when_primary_column_is_missing(spark, tmp_path):
    roster_csv = (
        "Date,Shift Start,shift_end.1,shift_type,,shift_start\n"
        "1-3-2024,11pm,7am,Night Shift,,9am\n"
        "01/03/2024,23:00,7am,night shift,,\n"
        "2-3-2024,,3pm,,,7am\n"
        ",7am,3pm,morning shift,,\n"
    )
    shifts = uploads.ingest_roster_files(
        spark, write_inputs(tmp_path, uploads=[make_upload_row("roster", roster_csv)])
    )
    assert values(shifts, "shift_date", "shift_type", "shift_end_dt", "work_hours") == [
        (date(2024, 3, 1), "night shift", datetime(2024, 3, 2, 7), 8.0),
        (date(2024, 3, 2), "unknown", None, None),
    ]


@pytest.mark.parametrize(
    ("encoding", "read_as"), [("latin-1", "Café"), ("utf-8", "CafÃ©")]
)
def test_menus_are_decoded_as_latin_1_and_ingested_once(
    spark, tmp_path, encoding, read_as
):
    menu = make_upload_row(
        "menu", "price,item_name,restaurant\n4.5,,Café\n".encode(encoding)
    )
    input_dir = write_inputs(
        tmp_path / "in", uploads=[menu, make_upload_row("menu", "")]
    )
    uploads.ingest_menu_files(spark, input_dir, str(tmp_path / "out"))
    append_input_file(input_dir, "uploads", [menu])
    items = uploads.ingest_menu_files(spark, input_dir, str(tmp_path / "out"))
    assert values(items, *items.columns) == [
        (id_, 1, read_as, None, None, 4.5) for id_ in (1, 3)
    ]
    assert values(
        Warehouse(spark, tmp_path / "out").read("quarantine_menu_files"), "upload_id"
    ) == [2]
