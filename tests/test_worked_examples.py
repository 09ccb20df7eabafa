"""Test the most error-prone business rules with small, hand-calculated examples."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shiftbite.errors import MissingColumnError, MissingInputError
from shiftbite.operators import (
    cashflow,
    cleaning,
    kpis,
    menus,
    quality,
    roster,
    shift_matching,
    star,
)
from shiftbite.plans.inputs import read_exports, read_orders, read_shifts
from tests.comparison import values
from tests.inputs import order, make_shift_row, write_inputs


@pytest.fixture(scope="module")
def working_week(spark, tmp_path_factory):
    times = [
        "1/3/2024 15:00",
        "1/3/2024 23:00",
        "1/3/2024 23:01",
        "3/3/2024 1:00",
        "4/3/2024 12:00",
    ]
    input_dir = write_inputs(
        tmp_path_factory.mktemp("week"),
        forkwing=[order(time) for time in [*times, None]],
        roster=[
            make_shift_row("1/3/2024", "12:00", "18:30", "cover shift"),
            make_shift_row("1/3/2024", "3pm", "11pm", "Evenning Shift"),
            make_shift_row("2/3/2024", "11pm", "7am", "night shift"),
            make_shift_row("4/3/2024", None, None, "day off", shift_hours="8"),
            make_shift_row("4/3/2024", "7am", "3pm", "day off", shift_hours="0"),
            make_shift_row("5/3/2024", "7am", "7am", "#N/A"),
        ],
    )
    return read_orders(spark, input_dir), read_shifts(spark, input_dir)


def test_shifts_can_cross_midnight_and_last_24_hours(working_week):
    _, shifts = working_week
    overnight_shifts = shifts.filter("date(shift_end_dt) > shift_date")
    assert values(overnight_shifts, "shift_type", "work_hours") == [
        ("night shift", 8.0),
        ("unknown", 24.0),
    ]


def test_order_matches_latest_started_shift_or_falls_back_to_day_off(working_week):
    enriched = shift_matching.enrich_orders(*working_week)
    assert values(
        enriched,
        "shift_type",
        "work_hours",
        "is_workday",
        "is_after_shift",
        by="source_seq",
    ) == [
        ("evenning shift", 8.0, 1, 0),
        ("evenning shift", 8.0, 1, 1),
        (None, None, 1, None),
        (None, None, 1, None),
        ("day off", 0.0, 0, None),
    ]


def test_overnight_option_matches_orders_after_midnight(working_week):
    enriched = shift_matching.enrich_orders(*working_week, overnight=True)
    assert values(enriched.filter("source_seq = 4"), "shift_type") == ["night shift"]


def test_subject_column_is_optional_for_single_subject(working_week):
    orders, shifts = (df.drop("subject_id") for df in working_week)
    enriched = shift_matching.with_last_finished_shift(orders, shifts, by=())
    assert values(enriched, "mins_since_shift_end", by="source_seq") == [
        None,
        0,
        1,
        26 * 60,
        29 * 60,
    ]
    assert (
        shift_matching.enrich_orders(orders, shifts, by=())
        .filter("is_workday = 0")
        .count()
        == 1
    )


def test_cleaning_nulls_outlier_delivered_time_but_keeps_duration(spark, tmp_path):
    delivered_times = [
        "1/1/2024 0:00",
        "1/1/2024 0:10",
        "1/1/2024 16:30",
        "31/12/2023 9:00",
        None,
    ]
    rows = [order("31/12/2023 23:50", delivered_time=time) for time in delivered_times]
    exports = read_exports(spark, write_inputs(tmp_path, otter=rows))
    clean_df = cleaning.clean_orders(exports).selectExpr(
        "*", "delivered_time IS NULL AS blank"
    )
    flags = ["year_mismatch", "delivery_time_bad", "delivery_minutes_outlier", "blank"]
    assert values(clean_df, "delivery_minutes", *flags, by="source_seq") == [
        (10.0, True, False, False, False),
        (20.0, True, False, False, False),
        (1000.0, True, False, True, True),
        (None, False, True, False, True),
        (None, True, False, False, True),
    ]
    masked_df = cleaning.clean_orders(exports, mask_duration=True)
    assert values(masked_df.dropna(subset="delivery_minutes"), "delivery_minutes") == [
        10.0,
        20.0,
    ]


def test_surrogate_keys_follow_first_occurrence_and_break_ties(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        forkwing=[
            order(None, restaurant_name=name, source_seq=seq)
            for name, seq in [("A", 9), ("Z", 5)]
        ],
        otter=[order(None, restaurant_name=name) for name in ["None", "A", "Z"]],
    )
    orders = read_orders(spark, input_dir)
    restaurants = star.RESTAURANTS.build(orders)
    assert values(restaurants, "restaurant", by="restaurant_id") == [
        "Z",
        "A",
        "Unknown",
    ]
    assert values(kpis.headline_figures(orders, restaurants), "top_restaurant") == ["Z"]


def test_fingerprints_depend_on_values_and_their_columns(spark, tmp_path):
    rows = [
        order("1/3/2024 9:00", "0", food_cost="5"),
        order(
            "01/03/2024 9;00",
            "-0.0",
            food_cost="5.0",
            restaurant_name_1="pasted beside",
        ),
        order("1/3/2024 9:00", "0", service_fee="5"),
    ]
    clean_df = cleaning.clean_orders(
        read_exports(spark, write_inputs(tmp_path, forkwing=rows))
    )
    first, duplicate, other = values(
        quality.compute_fingerprints(clean_df), "fingerprint", by="source_seq"
    )
    assert first == duplicate != other


def test_kpis_accept_fact_table_with_string_timestamps(spark):
    fact_df = spark.createDataFrame(
        [("2024-03-02 23:00:00", "maybe"), ("2024-03-04 12:00:00", "1.0")],
        "ordered_time string, is_weekend string",
    )
    assert values(
        kpis.daily_kpis(fact_df, by=()),
        "order_date",
        "total_spend",
        "aov",
        "weekend_share",
    ) == [
        (date(2024, 3, 2), 0.0, None, 1.0),
        (date(2024, 3, 4), 0.0, None, 1.0),
    ]


def test_fact_columns_tolerate_missing_optional_columns(spark):
    clean_df = spark.createDataFrame(
        [(1, 1, "02/03/2024 10:00", "02/03/2024 10:30", None, "ignored", 8.0)],
        "source_no int, source_seq long, ordered_time string, delivered_time string,"
        " restaurant_name_std string, restaurant_name string, total_paid double",
    )
    columns = ["platform", "restaurant", "delivery_minutes", "total_fees", "is_weekend"]
    assert values(star.with_fact_columns(clean_df), *columns) == [
        ("Unknown", "Unknown", 30, None, 1)
    ]


def test_template_timing_accepts_order_time_alias(spark):
    orders = spark.createDataFrame(
        [("2024-03-01 23:00", " Evenning Shift", "kept")],
        "order_time string, shift_type string, note string",
    )
    timing_df = shift_matching.template_timing(orders)
    assert values(timing_df, "note", "shift_start_dt", "is_after_shift_fixed") == [
        ("kept", datetime(2024, 3, 1, 15), 1)
    ]


def test_cycles_derive_missing_date_from_timestamp(spark):
    orders = spark.createDataFrame(
        [(datetime(2024, 3, 29, 23),)], "ordered_time timestamp_ntz"
    )
    assert values(cashflow.with_cycles(orders), "is_payday", "days_to_rent_due") == [
        (1, 1)
    ]


def test_keywords_match_substrings_and_tags_are_optional(spark):
    menu = spark.createDataFrame(
        [("A", "Half Price Hotpot"), ("A", "chow mein")],
        "restaurant string, item_name string",
    )
    features = menus.menu_features(menus.type_items(menu))
    assert values(features, "spicy", "rice", "noodles", by="item_name") == [
        (1, 1, 0),
        (0, 0, 0),
    ]
    custom_features = menus.menu_features(
        menus.type_items(menu), {"noodles": ["Chow Mein"]}
    )
    assert values(
        menus.restaurant_profile(custom_features, ["noodles"]), "noodles_ratio"
    ) == [0.5]


@pytest.mark.parametrize(
    ("operator", "missing"),
    [
        (kpis.daily_kpis, "ordered_time"),
        (roster.shift_intervals, "shift_date, shift_start, shift_end, shift_type"),
        (shift_matching.template_timing, "ordered_time or order_time"),
        (menus.type_items, "restaurant, item_name"),
    ],
)
def test_missing_columns_raise_with_column_names(spark, operator, missing):
    with pytest.raises(MissingColumnError, match=missing):
        operator(spark.range(1))


def test_missing_export_raises_with_export_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="forkwing_export"):
        read_exports(spark, str(tmp_path))
