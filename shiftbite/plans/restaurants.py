"""Restaurant master data and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftbite.operators import restaurants
from shiftbite.plans.inputs import read_items, read_orders


def restaurant_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each restaurant its most frequent category and shop type."""
    return restaurants.build_directory(read_orders(spark, input_dir))


def unprofiled_restaurant_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fuzzy-match restaurants that have orders but no menu to the most likely name in the menus."""
    return restaurants.fuzzy_match_menus(
        read_orders(spark, input_dir), read_items(spark, input_dir)
    )


def restaurant_name_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster each restaurant's name variants in orders and menus under one canonical name."""
    return restaurants.cluster_names(
        read_orders(spark, input_dir), read_items(spark, input_dir)
    )


def restaurant_switch_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank restaurants based on customer transitions from one restaurant to another."""
    return restaurants.rank_by_switches(read_orders(spark, input_dir))
