"""Reader for manually maintained CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
)

from shiftbite.errors import MalformedRecordError, MissingColumnError, MissingInputError
from shiftbite.files import StoragePath
from shiftbite.functions.cells import text_value
from shiftbite.operators.schema import drop_unnamed_columns, normalize_headers
from shiftbite.operators.sequences import with_running_total
from shiftbite.scratch import stage_as_parquet

LATIN_1 = "ISO-8859-1"

# Set to false if no field contains a line break, so Spark can split large files across tasks.
MULTI_LINE_SETTING = "spark.shiftbite.csv.multiLine"

RECORD_NO_COLUMN = "_record_no"
FILE_TIME_COLUMN = "_file_time"

_QUOTED_FIELD_PATTERN = r'(?<![^,\r\n])"(?:[^"]++|"")*+"'


def read_csv(
    spark: SparkSession, path: str, encoding: str = "UTF-8", with_origin: bool = False
) -> DataFrame:
    """Read a CSV file with a header, or a directory of files sharing one, as string columns.

    Headers may be padded, duplicated or blank; columns with blank headers are dropped.
    ``with_origin`` adds each record's number in file order and its file's modification time.

    Short records are padded with nulls. A record with more fields than the header raises an error,
    because an unquoted comma, as in ``12,50``, shifts the remaining fields into the wrong columns.
    """
    if not StoragePath(spark, path).exists():
        raise MissingInputError(f"CSV input is missing: expected {path}")
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true")
    options = {"encoding": encoding, "multiLine": multi_line, "escape": '"'}
    header = _read_header(spark.read.options(**options).csv(path), path)
    _validate_record_width(spark.read.options(**options), path, len(header))
    records = spark.read.options(**options).csv(path, header=True)
    metadata_columns = [FILE_TIME_COLUMN, RECORD_NO_COLUMN] if with_origin else []
    if with_origin:
        records = _with_source_metadata(records)
    normalized = drop_unnamed_columns(
        normalize_headers(records, header + metadata_columns)
    )
    return normalized.withColumns(
        {
            name: text_value(name)
            for name in normalized.columns
            if name not in metadata_columns
        }
    )


def _with_source_metadata(records: DataFrame) -> DataFrame:
    """Rename columns by position and append the file modification time and record number.

    Records are not shuffled. Each task reads a file split in order and assigns consecutive ids, so
    only the row counts of the splits need a running total. The driver already lists every split to
    plan the scan, so the per-split offsets are small enough to broadcast. The ids are
    nondeterministic, so they are materialized first to give both sides of the join the same values.
    """
    data_columns = [f"cell_{index}" for index in range(len(records.columns))]
    split_key = ["file", "start"]
    records_with_ids = stage_as_parquet(
        records.select(
            "*",
            col("_metadata.file_modification_time").cast("timestamp_ntz"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        ).toDF(*data_columns, FILE_TIME_COLUMN, *split_key, "id")
    )
    split_sizes = records_with_ids.groupBy(split_key).agg(
        count("*").alias("size"), F.max("id").alias("last_id")
    )
    cumulative_sizes = with_running_total(split_sizes, [], split_key, "size", "last_no")
    offsets = stage_as_parquet(
        cumulative_sizes.selectExpr(*split_key, "last_no - last_id AS shift")
    )
    return records_with_ids.join(broadcast(offsets), split_key).select(
        *data_columns,
        FILE_TIME_COLUMN,
        (col("id") + col("shift")).alias(RECORD_NO_COLUMN),
    )


def _validate_record_width(reader: DataFrameReader, path: str, width: int) -> None:
    """Raise ``MalformedRecordError`` if any record has more than ``width`` fields.

    Spark populates the corrupt record column for such records only if all columns are read.
    """
    data_columns = [f"cell_{index}" for index in range(width)]
    records = reader.schema(
        ", ".join(f"{name} string" for name in [*data_columns, "misfit"])
    ).csv(path, header=True, columnNameOfCorruptRecord="misfit")
    delimiter_count = regexp_count(
        regexp_replace("misfit", _QUOTED_FIELD_PATTERN, ""), lit(",")
    )
    malformed_record = (
        records.filter(delimiter_count >= width)
        .select("*", "_metadata.file_path")
        .first()
    )
    if malformed_record:
        raise MalformedRecordError(
            f"{malformed_record.file_path} has a record of more than {width} cells, which starts with "
            f"{malformed_record[0]!r}. Put cells that hold a comma in double quotes"
        )


def _read_header(records: DataFrame, path: str) -> list[str]:
    """Return the header shared by all files, read as data so Spark does not rename duplicates."""
    header = records.first()
    if header is None:
        raise MissingInputError(f"CSV input has no header: {path}")
    if len(records.inputFiles()) > 1:
        is_header = array(*records.columns).eqNullSafe(lit(list(header)))
        files = records.groupBy("_metadata.file_path").agg(
            F.max(is_header).alias("has_header")
        )
        mismatched_file = files.filter("NOT has_header").first()
        if mismatched_file:
            raise MissingColumnError(
                f"{mismatched_file.file_path} lacks the header {list(header)}"
            )
    return [(name or "").removeprefix("\N{BYTE ORDER MARK}") for name in header]
