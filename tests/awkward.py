"""Edge-case rows for the raw tables. All data is synthetic and deliberately corrupted."""

from __future__ import annotations

import random
import shutil
from datetime import datetime
from pathlib import Path

from tests.inputs import TABLES, append_input_file, item, order, make_shift_row

NBSP = "\N{NO-BREAK SPACE}"
FULLWIDTH_SPACE = "\N{IDEOGRAPHIC SPACE}"
FULLWIDTH_COLON = "\N{FULLWIDTH COLON}"

NULL_LIKE_VALUES = [None, "", " \t", "#N/A", f"{NBSP}null", "None "]
SUBJECT_IDS = [7, 7, 7, 8, -3, 2**62 + 63]
# Covers both DST transitions in the test session's time zone, a leap day, and month and year ends.
VALID_DATES = [
    "10/03/2024",
    "9/3/2024",
    "2024-11-03",
    "29-02-2024",
    "31/03/2024",
    "1/4/2024",
    "31/12/2023",
]
INVALID_DATES = [
    "30/02/2024",
    "1/1/1677",
    "1/1/2262",
    "1/2-2024",
    "2024/03/10",
    "10/03/24",
    "0/1/2024",
]
ORDER_TIMES = [
    "2:30",
    "01:59:59",
    "3:0",
    "23:00",
    "23:45",
    "0:10",
    "7:00",
    "15:00:30",
    "15:30",
    "18:00",
]
VALID_AMOUNTS = [
    "12.50",
    "7",
    "0",
    "-0",
    "-3.5",
    ".5",
    "4.",
    "+1.2E+01",
    f"\t80.10{NBSP}",
    "149.99",
    "0.01",
]
INVALID_AMOUNTS = [
    "12,50",
    "1d",
    "inf",
    "1e999",
    "0x10",
    "\N{ARABIC-INDIC DIGIT THREE}",
    ".",
    "1 2",
]
RESTAURANTS = [
    "Blue Door",
    "blue  door",
    " Blue Door\n",
    "Blue Dor",
    "Unknown",
    "金",
    "金龍",
    "Café 🍜",
]
ADDRESSES = [
    '1 "Made-up" Row,\nFlat 2',
    '1 "MADE-UP" ROW,\nFLAT 2',
    "2 Sham St\r\n\\",
    '"',
    "x" * 9000,
]
SHIFT_TIMES = [
    "7am",
    "3 p.m.",
    "11PM",
    "12am",
    "12 pm",
    "02:30",
    "15:00:30",
    "23:45",
    "7:00 A.M.",
]
INVALID_SHIFT_TIMES = ["13pm", "0am", "24:00", "7", "7:5", "7:00:00am", "noon", None]
SHIFT_TYPES = [
    "day off",
    " Day Off",
    "night shift",
    "Evenning Shift",
    "evening shift",
    "morning shift",
]
DISHES = [
    "Half Price Hotpot",
    "duck CHOW  mein",
    "Stir Fry",
    "tom",
    "Jalapeño 2x",
    "123",
    "eggplant",
]


def write_edge_case_inputs(output_dir: Path, sample_dir: Path) -> str:
    """Copy the sample tables and append a file of edge-case rows to each."""
    choice = random.Random(1).choice
    rows_by_table = {
        "forkwing": _generate_order_rows(choice),
        "otter": _generate_order_rows(choice),
        "roster": _generate_roster_rows(choice),
        "menu": _generate_menu_rows(choice),
        "uploads": [],
        "pay_settings": [
            {"subject_id": 7, "payday_weekday": 0, "rent_due_day": 31},
            {"subject_id": 8, "payday_weekday": 7, "rent_due_day": 0},
            {"subject_id": -3},
        ],
        "food_terms": [
            {"term": "half price hotpot", "food_label": " Bargain"},
            {"term": "N/A", "food_label": "none"},
            {"term": "42", "food_label": "rice"},
            {"term": "duck", "food_label": "#N/A"},
            {},
        ],
    }
    for table, table_def in TABLES.items():
        table_dir = output_dir / f"{table_def.name}.parquet"
        table_dir.mkdir()
        shutil.copyfile(sample_dir / table_dir.name, table_dir / "part-0.parquet")
        append_input_file(output_dir, table, rows_by_table[table])
    return str(output_dir)


def _random_ingestion_time(choice) -> datetime:
    return choice(
        [
            datetime(2023, 12, 31, 23, 59, 59, 999999),
            datetime(2024, 3, 10, 2, 30),
            datetime(2025, 1, 1),
        ]
    )


def _generate_order_rows(choice) -> list[dict]:
    def random_timestamp(day: str) -> str | None:
        time_of_day = choice(ORDER_TIMES).replace(
            ":", choice([":", ":", ":", ";", FULLWIDTH_COLON, "..", "h"])
        )
        timestamp = (
            f"{day}{choice([' ', ' ', ' ', '', NBSP + FULLWIDTH_SPACE])}{time_of_day}"
        )
        malformed = [
            f"{choice(INVALID_DATES)} 10:00",
            f"{day} 24:00",
            f"{day} 6:30pm",
            day,
            choice(NULL_LIKE_VALUES),
        ]
        return choice([timestamp] * 30 + malformed)

    def random_amount() -> str | None:
        return choice(VALID_AMOUNTS * 4 + INVALID_AMOUNTS + NULL_LIKE_VALUES)

    def random_order() -> dict:
        day = choice(VALID_DATES)
        amount_columns = [
            "food_cost",
            "service_fee",
            "delivery_fee",
            "discount",
            "paid_with_visa",
        ]
        return order(
            random_timestamp(day),
            random_amount(),
            subject_id=choice(SUBJECT_IDS),
            exported_at=_random_ingestion_time(choice),
            delivered_time=random_timestamp(
                choice([day] * 9 + [choice(VALID_DATES), "10/03/2026"])
            ),
            platform=choice(
                ["Forkwing", " PECKISHOTTER", "All", "Unknown", *NULL_LIKE_VALUES[:2]]
            ),
            order_number=choice(["1", None]),
            order_status=choice(["delivered", "FAILED ", "Rejected", None]),
            restaurant_name=choice(RESTAURANTS + NULL_LIKE_VALUES[:2]),
            restaurant_category=choice(["Thai", "thai", "greek", None]),
            restaurant_name_1=choice(["Only Listed", None]),
            restaurant_type_1=choice(["Kiosk", None]),
            payment_type=choice(["Card 0000", "0000", f"00{NBSP}cash", None]),
            deliver_address=choice(ADDRESSES + NULL_LIKE_VALUES[:2]),
            items_count=choice(["0", "2", None]),
            **{name: random_amount() for name in amount_columns},
        )

    rows = [random_order() for _ in range(200)]
    duplicate_order = order(
        "10/03/2024 02:30", "9.99", subject_id=7, restaurant_name="Blue Door"
    )
    undated_order = order(None, None, subject_id=9)
    zero_variance_orders = [
        order(f"0{day}/03/2024 12:00", "0.1", subject_id=10) for day in (1, 2, 3, 8, 8)
    ]
    return [
        *rows,
        *rows[:10],
        *[duplicate_order] * 100,
        undated_order,
        *zero_variance_orders,
    ]


def _generate_roster_rows(choice) -> list[dict]:
    rows = [
        make_shift_row(
            choice(VALID_DATES * 6 + INVALID_DATES + NULL_LIKE_VALUES),
            choice(SHIFT_TIMES * 5 + INVALID_SHIFT_TIMES),
            choice(SHIFT_TIMES * 5 + INVALID_SHIFT_TIMES),
            choice(SHIFT_TYPES * 2 + NULL_LIKE_VALUES[:2]),
            shift_hours=choice(["8", "0", "7.5", "eight", None]),
            subject_id=choice(SUBJECT_IDS[:-1]),
            saved_at=_random_ingestion_time(choice),
            shift_start_1="9am",
        )
        for _ in range(120)
    ]
    shifts_without_orders = [
        make_shift_row(f"{day}/3/2024", "7am", "7am", "day shift", subject_id=11)
        for day in (1, 2, 4)
    ]
    return [*rows, *rows[:10], *shifts_without_orders]


def _generate_menu_rows(choice) -> list[dict]:
    rows = [
        item(
            choice([*RESTAURANTS[::2], None]),
            choice(DISHES + NULL_LIKE_VALUES[:2]),
            choice(VALID_AMOUNTS[:4] * 2 + INVALID_AMOUNTS[:4]),
            tags=choice(
                ["yum", "SOUP|plant-based", "word " * 2000 + "udon", None, "NA"]
            ),
            listed_at=_random_ingestion_time(choice),
        )
        for _ in range(120)
    ]
    return [*rows, *rows[:10], item("Wordless", "123")]
