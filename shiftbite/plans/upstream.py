"""Order inputs for analysis jobs, read from upstream tables or built from the raw exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shiftbite.operators import shift_matching, star
from shiftbite.plans.inputs import read_orders, read_shifts
from shiftbite.plans.star import build_fact
from shiftbite.scratch import stage_as_parquet
from shiftbite.sources.tables import Warehouse


class UpstreamTables:
    """Provides the upstream tables that analysis jobs depend on.

    If ``stored_dir`` is set, tables are read as last written by upstream jobs or ``full_refresh``,
    and no exports are read. Otherwise, only the requested tables are built from ``input_dir``.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, stored_dir: str | None = None
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._is_stored = bool(stored_dir)
        self._tables = (
            Warehouse(spark, stored_dir) if stored_dir else Warehouse.in_scratch(spark)
        )

    def orders(self) -> DataFrame:
        """Return orders without building the star schema, for jobs that need no dimension keys."""
        return (
            self.fact()
            if self._is_stored
            else read_orders(self._spark, self._input_dir)
        )

    def itemised_orders(self) -> DataFrame:
        """Return :meth:`orders` plus cleaned columns the fact table omits, such as item counts."""
        if self._is_stored:
            return star.with_fact_columns(self._tables.read("orders_clean"))
        return self.orders()

    def fact(self) -> DataFrame:
        """Return the full fact table."""
        if self._is_stored:
            return self._tables.read("fact_orders")
        return build_fact(self.orders(), self._tables, self._census)

    def enriched(self) -> DataFrame:
        """Return the dated fact rows enriched with work context."""
        if self._is_stored:
            return self._tables.read("orders_enriched")
        return shift_matching.enrich_orders(
            self.fact(), read_shifts(self._spark, self._input_dir)
        )

    def enriched_with_restaurants(self) -> tuple[DataFrame, DataFrame]:
        """Return :meth:`enriched` and the restaurant dimension it references."""
        return self.enriched(), self._tables.read("dim_restaurant")

    def restaurant_counts(self) -> DataFrame | None:
        """Return order counts per ``restaurant_id``. The fact table must be built first.

        Returns ``None`` for stored tables, which are cheap to count directly.
        """
        if self._is_stored:
            return None
        dim_restaurant = self._tables.read("dim_restaurant")
        return star.RESTAURANTS.counts(self._census).join(dim_restaurant, "restaurant")

    @cached_property
    def _census(self) -> DataFrame:
        return stage_as_parquet(star.build_value_counts(self.orders()))
