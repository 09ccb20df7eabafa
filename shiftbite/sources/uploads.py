"""Validation and parsing of uploaded CSV files, stored one per row, each with its own header.

File sizes can be heavily skewed, so the task that reads a file only decodes it and splits it into
lines. The lines are then repartitioned in chunks and parsed into fields across the cluster.
Malformed files never fail the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    decode,
    expr,
    first,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from shiftbite.functions import csv_text
from shiftbite.functions.cells import number, text_value, text_values
from shiftbite.functions.names import (
    RESTAURANT_COLUMNS,
    normalize_platform_name,
    restaurant_name,
)
from shiftbite.functions.times import repaired_time
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.roster import shift_intervals
from shiftbite.operators.schema import ORDER_TIME_COLUMNS
from shiftbite.operators.sizes import estimate_task_count

ACCEPTED = "accepted"
UNREADABLE = "unreadable"

_LINES_PER_CHUNK = 256

ORDER_AMOUNTS = ("food_cost", "delivery_fee", "service_fee", "discount", "total_paid")

# Required columns for each file kind, mapped to their accepted header aliases in priority order.
REQUIRED_COLUMNS = {
    "orders": {"ordered_time": ORDER_TIME_COLUMNS},
    "menu": {"restaurant": ("restaurant",), "item_name": ("item_name",)},
    "roster": {
        "date": ("date",),
        "shift_start": ("shift_start", "shift_start_1"),
        "shift_end": ("shift_end", "shift_end_1"),
        "shift_type": ("shift_type", "shift_type_1"),
    },
}


def parse_record_chunks(uploads: DataFrame) -> DataFrame:
    """Parse each decodable file into numbered chunks.

    Chunk 0 holds the normalized header in ``names``. Later chunks hold field values in ``records``.
    """
    file_kind = col("file_kind")
    file_bytes = col("file_bytes")
    text = when(file_kind == "menu", decode(file_bytes, "ISO-8859-1")).when(
        file_kind.isin(*REQUIRED_COLUMNS), csv_text.decode_utf8(file_bytes)
    )
    chunk_size = _LINES_PER_CHUNK
    chunks_expr = f"""transform(
        sequence(0, int(ceil((array_size(lines) - 1) / {chunk_size}))),
        no -> if(no = 0, slice(lines, 1, 1), slice(lines, (no - 1) * {chunk_size} + 2, {chunk_size})))"""
    is_header = col("chunk_no") == 0
    header = transform(csv_text.cells(get("chunk", 0)), csv_text.plain_name)
    return (
        uploads.select("upload_id", csv_text.split_records(text).alias("lines"))
        .selectExpr("upload_id", f"posexplode({chunks_expr}) AS (chunk_no, chunk)")
        .repartition(estimate_task_count(uploads), "upload_id", "chunk_no")
        .select(
            "upload_id",
            "chunk_no",
            when(is_header, header).alias("names"),
            when(~is_header, transform("chunk", csv_text.cells)).alias("records"),
        )
        .withColumn("records", text_values("records"))
    )


def inspect_files(uploads: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each upload's metadata, column profiles (``columns``) and validation status."""
    file_stats_df = (
        chunks.withColumn("width", array_max(transform("records", size)))
        .withColumn(
            "filled", transform(expr("sequence(0, width - 1)"), _count_non_null_cells)
        )
        .groupBy("upload_id")
        .agg(
            first("names", ignorenulls=True).alias("names"),
            coalesce(F.sum(array_size("records")), lit(0)).alias("record_count"),
            F.max("width").alias("width"),
            collect_list("filled").alias("filled"),
        )
    )
    profiled_df = (
        uploads.drop("file_bytes")
        .join(file_stats_df, "upload_id", "left")
        .withColumn("names", csv_text.suffix_duplicate_names("names"))
        .withColumn("columns", transform("names", _column_profile))
        .withColumn("unmet", _missing_required_columns())
    )
    status = (
        when(col("names").isNull() | (col("width") > size("names")), UNREADABLE)
        .when(col("record_count") == 0, "empty")
        .when(col("unmet") != "", "missing_column")
        .otherwise(ACCEPTED)
    )
    return profiled_df.withColumn("status", status).select(
        *uploads.drop("file_bytes").columns,
        "columns",
        "status",
        when(col("status") == "missing_column", col("unmet")).alias("missing_names"),
        when(col("status") != UNREADABLE, col("record_count")).alias("record_count"),
    )


def get_rejected_files(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Return the uploads that failed validation, with their original content and the reason."""
    rejections_df = files.filter(col("status") != ACCEPTED).select(
        "upload_id", "status", "missing_names"
    )
    return lookup_join(
        uploads, rejections_df, ["upload_id"], spread_by=["upload_id"], how="inner"
    )


def explode_header_columns(files: DataFrame) -> DataFrame:
    """Return one row per header column of each readable inspected file."""
    readable_columns = when(col("status") != UNREADABLE, col("columns"))
    return files.select("upload_id", inline(readable_columns))


def order_records(files: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return typed records from the accepted order files.

    If a file has no platform column, the platform is derived from the file name.
    """
    file_level_columns = {
        "has_platform": _find_column_position(["platform"]).isNotNull(),
        "file_stem": regexp_replace("file_name", r"\.csv\z", ""),
    }
    unaliased_columns = (
        "platform",
        "delivered_time",
        "deliver_address",
        *ORDER_AMOUNTS,
    )
    records_df = _extract_accepted_records(
        files.withColumns(file_level_columns),
        chunks,
        "orders",
        {
            "restaurant": RESTAURANT_COLUMNS,
            **{name: (name,) for name in unaliased_columns},
        },
        keep=["subject_id", *file_level_columns],
    )
    platform = when(col("has_platform"), col("platform")).otherwise(
        text_value("file_stem")
    )
    return records_df.select(
        "upload_id",
        "record_no",
        "subject_id",
        normalize_platform_name(platform).alias("platform"),
        restaurant_name("restaurant").alias("restaurant"),
        repaired_time("ordered_time").alias("ordered_time"),
        repaired_time("delivered_time").alias("delivered_time"),
        "deliver_address",
        *(number(name).alias(name) for name in ORDER_AMOUNTS),
    )


def roster_records(files: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the distinct shifts in each accepted roster file."""
    records_df = _extract_accepted_records(
        files, chunks, "roster", {"hours": ("hours",)}, keep=["subject_id"]
    )
    return shift_intervals(records_df, by=["upload_id", "subject_id"])


def menu_records(files: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return typed records from the accepted menu files."""
    records_df = _extract_accepted_records(
        files, chunks, "menu", {"tags": ("tags",), "price": ("price",)}
    )
    return records_df.withColumn("item_price", number("price")).drop("price")


def _count_non_null_cells(place: Column) -> Column:
    return size(F.filter("records", lambda record: get(record, place).isNotNull()))


def _column_profile(name: Column, place: Column) -> Column:
    non_null_count = aggregate(
        "filled",
        lit(0).cast("long"),
        lambda acc, chunk_counts: acc + coalesce(get(chunk_counts, place), lit(0)),
    )
    is_retained = (
        ~name.startswith(csv_text.BLANK_HEADER)
        & (array_position("names", name) == place + 1)
        & ((col("file_kind") != "orders") | (non_null_count > 0))
    )
    return struct(
        (place + 1).alias("column_no"),
        name.alias("column_name"),
        non_null_count.alias("filled_cells"),
        is_retained.alias("kept"),
    )


def _find_column_position(headers: Sequence[str]) -> Column:
    """Return the 1-based position of the first of ``headers`` that is a retained column, or null."""

    def find_position(header: str) -> Column:
        matches = F.filter(
            "columns", lambda column: column.kept & (column.column_name == header)
        )
        return get(matches, 0).column_no

    return coalesce(*map(find_position, headers))


def _missing_required_columns() -> Column:
    return concat_ws(
        ",",
        *(
            when(
                (col("file_kind") == file_kind)
                & _find_column_position(required[name]).isNull(),
                name,
            )
            for file_kind, required in REQUIRED_COLUMNS.items()
            for name in sorted(required)
        ),
    )


def _extract_accepted_records(
    files: DataFrame,
    chunks: DataFrame,
    file_kind: str,
    optional_columns: Mapping[str, Sequence[str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record in accepted ``file_kind`` files, with required and optional columns."""
    column_aliases = {**REQUIRED_COLUMNS[file_kind], **optional_columns}
    accepted_df = files.filter(
        (col("file_kind") == file_kind) & (col("status") == ACCEPTED)
    )
    positions_df = accepted_df.select(
        "upload_id",
        *keep,
        *(
            _find_column_position(headers).alias(name)
            for name, headers in column_aliases.items()
        ),
    )
    joined_df = lookup_join(
        chunks, positions_df, ["upload_id"], spread_by=["chunk_no"], how="inner"
    )
    return joined_df.select("*", posexplode("records").alias("place", "record")).select(
        "upload_id",
        expr(f"(chunk_no - 1L) * {_LINES_PER_CHUNK} + place + 1").alias("record_no"),
        *keep,
        *(try_element_at("record", col(name)).alias(name) for name in column_aliases),
    )
