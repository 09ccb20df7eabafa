"""Normalize platform and restaurant names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, lower, try_element_at

UNKNOWN = "Unknown"

# Maps lowercase spellings of each delivery platform to its canonical name.
PLATFORM_NAMES = {
    "forkwing": "Forkwing",
    "peckish otter": "PeckishOtter",
    "peckishotter": "PeckishOtter",
}

# Columns that may hold the restaurant name in an export, in order of preference.
RESTAURANT_COLUMNS = ("restaurant_name_std", "restaurant_name", "restaurant")


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), key) if entries else lit(None)


def normalize_platform_name(
    platform: Column | str, aliases: Mapping[str, str] = PLATFORM_NAMES
) -> Column:
    """Return the canonical name, the lowercased input if unrecognized, or ``Unknown`` if null."""
    lowercased = lower(platform)
    return coalesce(map_lookup(lowercased, aliases), lowercased, lit(UNKNOWN))


def restaurant_name(restaurant: Column | str) -> Column:
    """Return the restaurant name unchanged, or ``Unknown`` if it is null."""
    return coalesce(restaurant, lit(UNKNOWN))
