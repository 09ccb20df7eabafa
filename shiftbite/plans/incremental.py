"""Incremental jobs that merge new rows into stored tables, one load per arrival ``period``.

A rerun with the same ``output_dir`` skips committed loads and processes the rest. The input
directory may contain the full history or only new rows: loads are additive, and an export row is
identified by its source and ``source_seq``, which must therefore keep increasing across deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiftbite.functions.calendar import month_label
from shiftbite.functions.times import calendar_date, repaired_time
from shiftbite.operators import cleaning, kpis, menus, revisions, roster, star
from shiftbite.operators.schema import ORDER_KEY, PERSON_KEY
from shiftbite.operators.summaries import count_distinct_measure, max_measure
from shiftbite.parallel import MAX_CONCURRENT_ACTIONS, map_concurrently
from shiftbite.plans.inputs import read_exports
from shiftbite.scratch import briefly_staged
from shiftbite.sources import raw
from shiftbite.sources.maintained import Load, MaterializedView, split_loads_by_period
from shiftbite.sources.tables import Table, Warehouse


def incremental_star_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period: str = "quarter",
) -> DataFrame:
    """Append new exports to a stored star schema, preserving existing surrogate keys.

    Maintains ``star/fact_orders`` and its three dimension tables.
    """
    warehouse = Warehouse(spark, output_dir).section("star")
    key_columns = [*ORDER_KEY, *PERSON_KEY]
    natural_keys = ["platform", "restaurant", "order_date"]
    surrogate_keys = ["platform_id", "restaurant_id", "date_id"]
    columns = [*key_columns, "load_start", *natural_keys, *surrogate_keys, "total_paid"]
    fact = warehouse.table("fact_orders", _load_partition_expr(period))

    for load in split_loads_by_period(
        read_exports(spark, input_dir), "exported_at", period
    ):
        if fact.has_load(load.name):
            continue
        orders = star.as_orders(load.rows).select(
            *key_columns, "load_start", *natural_keys, "total_paid"
        )
        with briefly_staged(spark, orders) as staged_df:
            # Write dimensions first, so a stored fact row never references a missing member.
            dimensions = _extend_dimensions(warehouse, staged_df, load.name)
            fact_df = star.with_dimension_ids(staged_df, dimensions).select(columns)
            _append_load(fact, fact_df, ORDER_KEY, load)
    return fact.read()


def incremental_monthly_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period: str = "quarter",
) -> DataFrame:
    """Update each person's monthly KPIs, recomputing only the months affected by a load.

    Maintains ``kpi_monthly_current``, and ``kpi_monthly_orders`` for recomputing medians.
    """
    warehouse = Warehouse(spark, output_dir)
    partition = warehouse.in_buckets(warehouse.period_of("month"), *PERSON_KEY)
    load_measures = {
        "loads": count_distinct_measure("load_start"),
        "last_load_start": max_measure("load_start"),
    }
    view = MaterializedView(
        history=warehouse.table("kpi_monthly_orders", partition),
        result=warehouse.table("kpi_monthly_current", partition),
        identity=ORDER_KEY,
        group=[*PERSON_KEY, "month"],
        compute=lambda orders: kpis.monthly_kpis(orders, extra_measures=load_measures),
    )

    def prepare_orders(load: Load) -> DataFrame:
        return star.as_orders(load.rows).select(
            *ORDER_KEY,
            *PERSON_KEY,
            month_label("ordered_time").alias("month"),
            "load_start",
            "ordered_time",
            *kpis.FACT_MEASURES,
        )

    loads = split_loads_by_period(read_exports(spark, input_dir), "exported_at", period)
    return _apply_pending_loads(view, loads, prepare_orders)


def upsert_order_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Upsert repeated or corrected orders from later exports, keeping one current row per order.

    Maintains ``orders_current`` and ``order_versions``. Undated rows cannot be deduplicated, so
    they are written unchanged to ``quarantine_undated_orders``.
    """
    warehouse = Warehouse(spark, output_dir)
    partition = warehouse.in_buckets(
        warehouse.period_of("ordered_time"), *PERSON_KEY, "ordered_time"
    )
    view = MaterializedView(
        history=warehouse.table("order_versions", partition),
        result=warehouse.table("orders_current", partition),
        identity=ORDER_KEY,
        group=revisions.ORDER_DEDUP_KEY,
        compute=revisions.current_versions,
    )

    def prepare_versions(load: Load) -> DataFrame:
        orders = cleaning.filter_dated(star.as_orders(load.rows))
        return orders.select(*revisions.ORDER_DEDUP_KEY, *revisions.VERSION_COLUMNS)

    def quarantine_undated(load: Load) -> None:
        undated_df = load.rows.filter(repaired_time("ordered_time").isNull())
        quarantine_table = warehouse.table(
            "quarantine_undated_orders", _load_partition_expr(period)
        )
        _append_load(quarantine_table, undated_df, ORDER_KEY, load)

    loads = split_loads_by_period(read_exports(spark, input_dir), "exported_at", period)
    return _apply_pending_loads(view, loads, prepare_versions, quarantine_undated)


def roster_amendment_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Merge roster amendments, keeping only the latest saved version of each roster day.

    Maintains ``roster_current`` and ``roster_saves``. Rows without a valid date are written to
    ``quarantine_roster_rows``.
    """
    warehouse = Warehouse(spark, output_dir)
    partition = warehouse.in_buckets(
        warehouse.period_of("shift_date"), *revisions.ROSTER_DAY_KEY
    )
    version_key = [*PERSON_KEY, "saved_at"]
    view = MaterializedView(
        history=warehouse.table("roster_saves", partition),
        result=warehouse.table("roster_current", partition),
        identity=[*version_key, *roster.SHIFT_COLUMNS],
        group=revisions.ROSTER_DAY_KEY,
        compute=revisions.latest_saves,
    )

    def quarantine_undated(load: Load) -> None:
        undated_df = load.rows.filter(calendar_date("shift_date").isNull())
        quarantine_table = warehouse.table(
            "quarantine_roster_rows", _load_partition_expr(period)
        )
        _append_load(quarantine_table, undated_df, undated_df.columns, load)

    loads = split_loads_by_period(
        raw.ROSTER_ROWS.read(spark, input_dir), "saved_at", period
    )
    return _apply_pending_loads(
        view,
        loads,
        lambda load: roster.shift_intervals(load.rows, version_key),
        quarantine_undated,
    )


def menu_price_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period: str = "year",
    buckets: int = 64,
) -> DataFrame:
    """Merge repeated menu listings into price validity periods for each dish.

    Maintains ``menu_price_history`` and ``menu_listings``, hash-partitioned by dish into
    ``buckets`` buckets. A load reads and rewrites only the buckets that contain its dishes, so a
    large history needs a high bucket count.
    """
    warehouse = Warehouse(spark, output_dir)
    bucket_expr = f"pmod(xxhash64(restaurant, item_name), {buckets:d})"
    listing_key = [*menus.DISH_KEY, "listed_at", "item_price"]
    view = MaterializedView(
        history=warehouse.table("menu_listings", bucket_expr),
        result=warehouse.table("menu_price_history", bucket_expr),
        identity=listing_key,
        group=menus.DISH_KEY,
        compute=revisions.price_periods,
    )

    def prepare_listings(load: Load) -> DataFrame:
        return menus.type_items(load.rows).select(listing_key).dropna().distinct()

    loads = split_loads_by_period(
        raw.MENU_ITEMS.read(spark, input_dir), "listed_at", period
    )
    return _apply_pending_loads(view, loads, prepare_listings)


def _apply_pending_loads(
    view: MaterializedView,
    loads: Iterable[Load],
    prepare: Callable[[Load], DataFrame],
    quarantine: Callable[[Load], None] = lambda load: None,
) -> DataFrame:
    """Apply pending loads to the view. A load is committed only after all its data is written.

    A single load may span too few files to use all cores, so several loads are parsed concurrently
    and then applied sequentially.
    """
    spark = view.result.spark

    def stage_load(stack: ExitStack, load: Load) -> DataFrame:
        return stack.enter_context(briefly_staged(spark, prepare(load)))

    pending = [load for load in loads if not view.result.has_load(load.name)]
    for offset in range(0, len(pending), MAX_CONCURRENT_ACTIONS):
        batch = pending[offset : offset + MAX_CONCURRENT_ACTIONS]
        with ExitStack() as stack:
            for load, staged_df in zip(
                batch, map_concurrently(spark, partial(stage_load, stack), batch)
            ):
                quarantine(load)
                view.apply(staged_df, load.name)
    return view.result.read()


def _load_partition_expr(period: str) -> str:
    """Return a SQL expression that gives each load its own partition.

    The expression includes ``period``, so a table rejects loads that use a different period.
    """
    return f"trunc(load_start, '{period}')"


def _append_load(
    table: Table, rows: DataFrame, identity: Sequence[str], load: Load
) -> None:
    table.append_unseen(rows, identity, [str(load.start)], load.name)


def _extend_dimensions(
    warehouse: Warehouse, orders: DataFrame, load: str
) -> dict[str, DataFrame]:
    """Append new members to each dimension table, and return the dimensions by table name."""

    def append_new_members(dimension: star.Dimension) -> tuple[str, DataFrame]:
        table = warehouse.table(dimension.table)
        table.append(
            dimension.build(orders, table.read() if table.exists() else None), load
        )
        return dimension.table, table.read()

    return dict(map_concurrently(warehouse.spark, append_new_members, star.DIMENSIONS))
