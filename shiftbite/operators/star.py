"""The star schema: one fact row per order, with platform, date and restaurant dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    min_by,
    month,
    nullif,
    weekday,
    year,
)

from shiftbite.functions.calendar import is_weekend
from shiftbite.functions.names import (
    PLATFORM_NAMES,
    RESTAURANT_COLUMNS,
    UNKNOWN,
    normalize_platform_name,
    restaurant_name,
)
from shiftbite.operators.cleaning import (
    TIME_COLUMNS,
    parse_and_validate_orders,
    with_calendar_parts,
    with_validated_times,
    with_delivery_minutes,
)
from shiftbite.operators.joins import lookup_join_orders
from shiftbite.operators.schema import (
    ORDER_KEY,
    PERSON_KEY,
    require_columns,
    add_missing_columns,
    cast_to_double,
    with_standard_names,
    parse_timestamp_columns,
)
from shiftbite.operators.sequences import with_row_number

# Config key for additional platform aliases, as comma-separated "spelling=Name" pairs.
ALIASES_SETTING = "spark.shiftbite.platform.aliases"

_MEASURES = (
    "food_cost",
    "delivery_fee",
    "service_fee",
    "total_paid",
    "delivery_minutes",
    "total_fees",
    "fees_ratio",
)
# Addresses and payment details are deliberately excluded because the fact table is widely read.
FACT_COLUMNS = (
    *ORDER_KEY,
    *PERSON_KEY,
    "order_id",
    "platform",
    "restaurant",
    "platform_id",
    "restaurant_id",
    "date_id",
    "ordered_time",
    "delivered_time",
    "order_date",
    "order_hour",
    "order_weekday",
    *_MEASURES,
    "delivery_time_bad",
    "delivery_minutes_outlier",
    "is_weekend",
)
_OPTIONAL_COLUMNS = {
    "platform": "string",
    "restaurant_name": "string",
    "delivered_time": "timestamp_ntz",
    "delivery_fee": "double",
    "service_fee": "double",
    "total_paid": "double",
}


def get_platform_aliases(spark: SparkSession, if_unset: str = "") -> dict[str, str]:
    """Map lowercase aliases to canonical platform names, including aliases in the session config."""
    aliases = dict(PLATFORM_NAMES)
    for entry in filter(
        str.strip, spark.conf.get(ALIASES_SETTING, if_unset).split(",")
    ):
        alias, _, name = map(str.strip, entry.partition("="))
        if not alias or not name:
            raise ValueError(
                f'{ALIASES_SETTING} needs "spelling=Name" pairs, not "{entry}"'
            )
        aliases[alias.lower()] = name
    return aliases


def with_fact_columns(
    orders: DataFrame, platform_aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the fact table's names and measures to clean orders, excluding the dimension ids.

    Only the order key and time are required. A missing platform or restaurant becomes ``Unknown``,
    and fees are null if the total column or both fee columns are missing.
    """
    require_columns(orders, [*ORDER_KEY, "ordered_time"], "The clean orders table")
    input_columns = set(orders.columns)
    platform_aliases = platform_aliases or get_platform_aliases(orders.sparkSession)
    orders = with_standard_names(
        parse_timestamp_columns(orders, TIME_COLUMNS),
        {"restaurant_name": RESTAURANT_COLUMNS},
    )
    orders = add_missing_columns(orders, _OPTIONAL_COLUMNS)
    if "delivery_minutes" not in input_columns:
        orders = with_delivery_minutes(orders)

    has_fees = "total_paid" in input_columns and not input_columns.isdisjoint(
        ["delivery_fee", "service_fee"]
    )
    fees_sql = (
        "(coalesce(delivery_fee, 0) + coalesce(service_fee, 0))"
        if has_fees
        else "double(NULL)"
    )
    return orders.withColumns(
        {
            "order_id": (
                col("order_id")
                if "order_id" in input_columns
                else concat_ws("-", *ORDER_KEY)
            ),
            "platform": normalize_platform_name("platform", platform_aliases),
            "restaurant": restaurant_name("restaurant_name"),
            "total_fees": expr(fees_sql),
            "fees_ratio": expr(
                f"CASE WHEN total_paid > 0 THEN {fees_sql} / total_paid END"
            ),
            "is_weekend": is_weekend("ordered_time"),
        }
    )


def as_orders(exports: DataFrame) -> DataFrame:
    """Convert raw batch or streaming exports to orders with all row-level clean and fact columns."""
    return with_fact_columns(parse_and_validate_orders(exports))


def conform_uploaded_orders(
    records: DataFrame, source_no: int, platform_aliases: Mapping[str, str]
) -> DataFrame:
    """Conform uploaded records to orders from an additional source, keyed by upload and record."""
    keyed_records = records.withColumnsRenamed({"upload_id": "source_seq"}).withColumns(
        {
            "source_no": lit(source_no),
            "order_id": concat_ws("-", lit(source_no), "source_seq", "record_no"),
            "platform": nullif("platform", lit(UNKNOWN)),
        }
    )
    return with_fact_columns(with_validated_times(keyed_records), platform_aliases)


def parse_text_fact(cells: DataFrame) -> DataFrame:
    """Restore the types of a fact table stored as text. Orders with unparseable times are undated."""
    require_columns(cells, [*PERSON_KEY, "ordered_time"], "The fact table")
    column_types = {
        "source_no": "int",
        **dict.fromkeys(
            ["source_seq", *PERSON_KEY, *(dimension.id for dimension in DIMENSIONS)],
            "long",
        ),
        **dict.fromkeys(["delivery_time_bad", "delivery_minutes_outlier"], "boolean"),
    }
    cast_df = add_missing_columns(cells, column_types).withColumns(
        {
            name: col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )
    typed_df = with_calendar_parts(
        parse_timestamp_columns(cast_to_double(cast_df, _MEASURES), TIME_COLUMNS)
    )
    return typed_df.withColumn("is_weekend", is_weekend("ordered_time"))


def get_first_occurrences(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with the ``source_no`` and ``source_seq`` of its first row."""
    # Two numeric minimums use hash aggregation, whereas the minimum of a struct would sort all rows.
    per_source = rows.groupBy(*keys, "source_no").agg(
        F.min("source_seq").alias("source_seq")
    )
    return per_source.groupBy(*keys).agg(
        F.min("source_no").alias("source_no"),
        min_by("source_seq", "source_no").alias("source_seq"),
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension with consecutive surrogate keys, assigned from 1 in order of first appearance."""

    table: str
    member: str
    id: str
    attributes: Callable[[], Mapping[str, Column]] = dict

    def build(self, orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
        """Build the dimension. Given ``existing``, return only new members, continuing its ids."""
        members = get_first_occurrences(
            orders.dropna(subset=self.member), [self.member]
        )
        max_id = lit(0)
        if existing is not None:
            members = members.join(existing, self.member, "left_anti")
            max_id = existing.agg(coalesce(F.max(self.id), lit(0))).scalar()
        return with_row_number(members, [], ORDER_KEY, self.id).select(
            self.member,
            (col(self.id) + max_id).alias(self.id),
            *(column.alias(name) for name, column in self.attributes().items()),
        )

    def attach(
        self, orders: DataFrame, members: DataFrame, census: DataFrame | None = None
    ) -> DataFrame:
        """Add this dimension's id to each order. Passing value counts as ``census`` saves a scan."""
        counts = None if census is None else self.counts(census)
        return lookup_join_orders(
            orders, members.select(self.member, self.id), self.member, counts
        )

    def counts(self, census: DataFrame) -> DataFrame:
        """Return each member's per-source order ``count`` from :func:`build_value_counts` output."""
        return census.dropna(subset=self.member).select(
            self.member, col("orders").alias("count")
        )


def _date_attributes() -> dict[str, Column]:
    return {
        "year": year("order_date"),
        "month": month("order_date"),
        "weekday": weekday("order_date"),
        "is_weekend": is_weekend("order_date"),
    }


RESTAURANTS = Dimension("dim_restaurant", "restaurant", "restaurant_id")
PLATFORMS = Dimension("dim_platform", "platform", "platform_id")
DATES = Dimension("dim_date", "order_date", "date_id", _date_attributes)
DIMENSIONS = (RESTAURANTS, PLATFORMS, DATES)


def build_value_counts(orders: DataFrame) -> DataFrame:
    """Return the order count and first row of each dimension member and delivery time, per source.

    A single scan yields a small table that replaces the orders when building the dimensions and
    computing the outlier cap. In each row, at most one of the four value columns is non-null.
    """
    value_columns = [
        *(dimension.member for dimension in DIMENSIONS),
        "delivery_minutes",
    ]
    grouped = orders.groupingSets(
        [["source_no", name] for name in value_columns], "source_no", *value_columns
    )
    return grouped.agg(
        F.min("source_seq").alias("source_seq"), count("*").alias("orders")
    )


def build_dimension_tables(orders: DataFrame) -> dict[str, DataFrame]:
    """Build the three dimensions from :func:`with_fact_columns` output, keyed by table name."""
    return {dimension.table: dimension.build(orders) for dimension in DIMENSIONS}


def with_dimension_ids(
    orders: DataFrame,
    dimensions: Mapping[str, DataFrame],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the three dimension ids. Undated orders get a null ``date_id``."""
    for dimension in DIMENSIONS:
        orders = dimension.attach(orders, dimensions[dimension.table], census)
    return orders


def project_fact(orders: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select the available fact columns in schema order, followed by ``extra_columns``."""
    return orders.select(
        *(name for name in FACT_COLUMNS if name in orders.columns), *extra_columns
    )


def build_fact_table(
    orders: DataFrame,
    dimensions: Mapping[str, DataFrame],
    extra_columns: Sequence[str] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table, with names denormalized alongside ids to save most readers a join."""
    return project_fact(with_dimension_ids(orders, dimensions, census), extra_columns)
