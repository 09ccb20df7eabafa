"""Typed views of the raw tables, used as job inputs.

The views are lazy, so a job reads and parses only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from shiftbite.operators import cleaning, menus, roster, shift_matching, star
from shiftbite.parallel import map_concurrently
from shiftbite.sources import raw


def read_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union all order exports into one DataFrame of unparsed string values."""
    exports = map_concurrently(
        spark, lambda table: table.read(spark, input_dir), raw.get_export_tables(spark)
    )
    return cleaning.union_exports(exports)


def read_orders(
    spark: SparkSession, input_dir: str, where: Column | str = "true"
) -> DataFrame:
    """Read orders with all cleaned and fact columns except the outlier flag and dimension IDs.

    ``where`` is a predicate on raw columns (e.g. ``subject_id = 7``), pushed down to the scan.
    """
    return star.as_orders(read_exports(spark, input_dir).filter(where))


def read_shifts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the shift interval of every dated roster row, including duplicates."""
    return roster.build_line_intervals(raw.ROSTER_ROWS.read(spark, input_dir))


def read_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the dated orders from :func:`read_orders`, enriched with their shift or day off."""
    orders = read_orders(spark, input_dir)
    shifts = read_shifts(spark, input_dir)
    return shift_matching.enrich_orders(orders, shifts)


def read_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the menu items with typed columns."""
    return menus.type_items(raw.MENU_ITEMS.read(spark, input_dir))


def read_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each restaurant's food profile from its menu items."""
    return menus.restaurant_profile(menus.menu_features(read_items(spark, input_dir)))
