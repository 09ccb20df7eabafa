"""Jobs that extract food signals from menus and join them to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftbite.operators import food_context as food
from shiftbite.operators import menus, restaurants
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY
from shiftbite.plans.inputs import (
    read_enriched,
    read_items,
    read_orders,
    read_profile,
    read_shifts,
)
from shiftbite.plans.upstream import UpstreamTables
from shiftbite.scratch import stage_as_parquet
from shiftbite.sources import raw
from shiftbite.sources.tables import Warehouse


def menu_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tag every menu item with six food signals, and aggregate them into restaurant profiles.

    Writes ``menu_features`` and ``restaurant_profile``.
    """
    warehouse = Warehouse(spark, output_dir)
    features = warehouse.replace(
        "menu_features", menus.menu_features(read_items(spark, input_dir))
    )
    warehouse.replace("restaurant_profile", menus.restaurant_profile(features))
    return features


def restaurant_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each restaurant's share of menu items per food signal and its mean price."""
    return read_profile(spark, input_dir)


def food_context(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Join each restaurant's food profile to the enriched orders.

    Writes ``orders_food_context`` with all enriched columns, and ``kpi_workday_food_prefs``.
    Reads ``orders_enriched`` and ``dim_restaurant`` from ``stored_dir`` if provided.
    """
    warehouse = Warehouse(spark, output_dir)
    profile = read_profile(spark, input_dir)
    upstream = UpstreamTables(spark, input_dir, stored_dir)
    enriched, dim_restaurant = upstream.enriched_with_restaurants()
    orders = food.profile_orders(
        enriched, dim_restaurant, profile, upstream.restaurant_counts()
    )
    stored_df = warehouse.replace("orders_food_context", orders)
    warehouse.replace("kpi_workday_food_prefs", food.workday_preferences(stored_df))
    return stored_df.select(
        *ORDER_KEY, *PERSON_KEY, "shift_type", "is_workday", *profile.columns
    )


def respelled_food_context(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join food profiles to orders, fuzzy matching misspelled restaurant names to menus."""
    orders = read_orders(spark, input_dir)
    menu_matches = restaurants.fuzzy_match_menus(orders, read_items(spark, input_dir))
    profiles = food.with_respelled_profiles(
        stage_as_parquet(read_profile(spark, input_dir)), menu_matches
    )
    return food.with_profile(
        orders.select(*ORDER_KEY, *PERSON_KEY, "restaurant"), stage_as_parquet(profiles)
    )


def workday_food_prefs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the food signals of each person's orders on workdays and on days off."""
    enriched = read_enriched(spark, input_dir)
    profile = read_profile(spark, input_dir)
    return food.workday_preferences(food.with_profile(enriched, profile))


def comfort_food_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score how much rice, fried food and soup each person orders in each work context."""
    orders = read_orders(spark, input_dir)
    profile = read_profile(spark, input_dir)
    return food.comfort_scores(orders, read_shifts(spark, input_dir), profile)


def synonym_menu_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label dishes by whole-word matching against the editable synonym list."""
    return menus.label_dishes_by_synonym(
        read_items(spark, input_dir), raw.FOOD_TERMS.read(spark, input_dir)
    )


def menu_term_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the terms in each menu."""
    return menus.compute_tf_idf(read_items(spark, input_dir))


def vocabulary_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the terms used in unlabeled dishes, to identify gaps in the synonym list."""
    items = read_items(spark, input_dir)
    terms = raw.FOOD_TERMS.read(spark, input_dir)
    return menus.find_vocabulary_gaps(items, terms, read_orders(spark, input_dir))
