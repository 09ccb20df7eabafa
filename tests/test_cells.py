"""Test parsing of individual cell values. The malformed inputs are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime

from pyspark.sql.functions import lit

from shiftbite.functions import calendar, cells, times
from tests.awkward import NBSP, FULLWIDTH_COLON, FULLWIDTH_SPACE


def read_as(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "cell string")
    return dict(df.select("cell", parser("cell")).collect())


def test_text_is_trimmed_and_missing_value_markers_become_null(spark):
    expected = {
        f"\t Blue  Door{NBSP}{FULLWIDTH_SPACE}": "Blue  Door",
        "Café": "Café",
        "Nancy": "Nancy",
        "none": "none",
        "\x01x": "\x01x",
        **dict.fromkeys([None, "", " \n", " #N/A ", "NA", "nan", "None"]),
    }
    assert read_as(spark, cells.text_value, expected) == expected


def test_parses_only_finite_ascii_numbers(spark):
    expected = {
        "12": 12.0,
        f" -3.5{NBSP}": -3.5,
        ".5": 0.5,
        "4.": 4.0,
        "+1.2E+01": 12.0,
        "1" + "0" * 20: 1e20,
        **dict.fromkeys(
            ["12,50", "£4", "1d", "inf", "NaN", "1e999", "9" * 400, "0x1p3", "-", None]
        ),
    }
    assert read_as(spark, cells.number, expected) == expected


def test_parses_dates_day_first_and_rejects_invalid_dates(spark):
    expected = {
        "5/3/2024": date(2024, 3, 5),
        " 05-03-2024\t": date(2024, 3, 5),
        "2024-3-5": date(2024, 3, 5),
        "1/1/1678": date(1678, 1, 1),
        "31/12/2261": date(2261, 12, 31),
        **dict.fromkeys(
            ["31/12/1677", "1/1/2262", "29/2/2023", "5/3-2024", "5/3/2024 10:00", ""]
        ),
    }
    assert read_as(spark, times.calendar_date, expected) == expected


def test_repairs_typos_in_order_timestamps(spark):
    typos = ["18;30", f"18{FULLWIDTH_COLON}30", "18..30", "18::30", " 18:30:00"]
    repairable = ["05/03/202418:30", *(f"05/03/2024 {typo}" for typo in typos)]
    unparseable = [
        "31/02/2024 10:00",
        "05/03/2024 6:30pm",
        "2024-03-05T18:30",
        "5/3/202418:30",
        "05/03/2024",
    ]
    expected = {
        **dict.fromkeys(repairable, datetime(2024, 3, 5, 18, 30)),
        **dict.fromkeys(unparseable),
    }
    assert read_as(spark, times.repaired_time, expected) == expected


def test_single_regex_repair_matches_stepwise_reference(spark):
    def reference_repair(text: str) -> datetime | None:
        text = re.sub(r"[^0-9/\-\s]+", ":", text.strip())
        text = " ".join(re.sub(r"^(\d\d/\d\d/\d{4})(?=\d)", r"\1 ", text).split())
        if text.count(" ") != 1:
            return None
        for date_format in ("%d/%m/%Y", "%d-%m-%Y", "%Y-%m-%d"):
            for time_format in ("%H:%M", "%H:%M:%S"):
                try:
                    timestamp = datetime.strptime(text, f"{date_format} {time_format}")
                except ValueError:
                    continue
                return timestamp if 1678 <= timestamp.year <= 2261 else None
        return None

    rng = random.Random(0)

    def generate_corrupted_timestamp() -> str:
        text = rng.choice(["10/03/2024 02:30", "1-2-2023 9:5:59", "2024-12-31 23:59"])
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *f"0126:;./- \n{NBSP}{FULLWIDTH_COLON}T🍜"])
            text = text[:index] + replacement + text[index + rng.randint(0, 1) :]
        return text

    expected = {
        text: reference_repair(text)
        for text in (generate_corrupted_timestamp() for _ in range(6000))
    }
    assert sum(timestamp is not None for timestamp in expected.values()) > 200
    assert read_as(spark, times.repaired_time, expected) == expected


def test_converts_clock_times_to_seconds_since_midnight(spark):
    expected = {
        "12am": 0,
        "12pm": 43200,
        "7 a.m.": 25200,
        "07:30 PM": 70200,
        "15:00": 54000,
        "0:00:59": 59,
        **dict.fromkeys(
            ["13pm", "0am", "24:00", "7", "7:5", "7:00:00am", "#N/A", "9" * 30, None]
        ),
    }
    df = spark.createDataFrame([(text,) for text in expected], "cell string")
    normalized_df = df.withColumn("clock", times.normalize_clock_time("cell"))
    assert (
        dict(
            normalized_df.select(
                "cell", times.seconds_since_midnight("clock")
            ).collect()
        )
        == expected
    )


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 3, 10, 1, 0), datetime(2024, 3, 10, 2, 30, 30))],
        "start timestamp_ntz, end timestamp_ntz",
    )
    assert df.select(
        times.minutes_between("start", "end"),
        times.truncate_to_minute("end"),
        times.format_day_first("end"),
    ).first() == (90.5, datetime(2024, 3, 10, 2, 30), "10/03/2024 02:30")


def test_pay_and_rent_cycles_around_month_ends(spark):
    days_df = spark.createDataFrame(
        [(date(2024, m, d),) for m, d in [(2, 29), (3, 29), (3, 31)]], "day date"
    )
    rent_columns = calendar.rent_cycle_columns("day")
    assert days_df.select(
        calendar.days_since_payday("day"),
        rent_columns["days_to_rent_due"],
        rent_columns["is_near_rent_due"],
        calendar.days_until_rent("day", lit(30)),
    ).collect() == [(6, 1, 1, 0), (0, 1, 1, 1), (2, -1, 0, 30)]
