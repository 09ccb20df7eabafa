"""Schemas and batch and streaming readers for the raw input tables.

Each table is stored in the input directory as ``<name>.parquet``, either a file or a directory.
Batch jobs also accept ``<name>.csv``, so a single user's exports can be analysed without conversion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from shiftbite.errors import MissingInputError
from shiftbite.files import StoragePath
from shiftbite.functions.names import RESTAURANT_COLUMNS
from shiftbite.operators.cleaning import COLUMN_PARSERS
from shiftbite.operators.roster import ROSTER_HEADERS
from shiftbite.operators.schema import (
    ORDER_TIME_COLUMNS,
    drop_empty_columns,
    require_columns,
    add_missing_columns,
    with_standard_names,
)
from shiftbite.operators.sizes import estimate_size_bytes
from shiftbite.scratch import stage_as_parquet
from shiftbite.sources import csv_files

# Comma-separated list of export names to read instead of the two defaults.
EXPORTS_SETTING = "spark.shiftbite.exports"

# Spark's minimum split size is 4 MB, but parsing is costly enough to justify a task per 128 KB.
_MIN_SPLIT_BYTES = 4 * 1024**2
_MIN_TASK_BYTES = 128 * 1024
_BYTES_PER_TRIGGER = 100 * 1024**3


@dataclass(frozen=True)
class RawTable:
    """A raw input table: typed columns added at ingestion, then unparsed string columns (``cells``).

    A string column missing from the files takes its value from ``defaults``, or is null. The last
    three fields apply only to CSV input.
    """

    name: str
    typed_columns: Mapping[str, str]
    cells: Sequence[str] = ()
    required_cells: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, Sequence[str]] = field(default_factory=dict)
    encoding: str = "UTF-8"
    ignore_empty_columns: bool = False

    def path(self, spark: SparkSession, input_dir: str) -> str:
        """Return the table's Parquet or CSV path. Raise ``MissingInputError`` if neither exists."""
        parquet_path, csv_path = (
            f"{input_dir}/{self.name}.{extension}" for extension in ("parquet", "csv")
        )
        for path in (parquet_path, csv_path):
            if StoragePath(spark, path).exists():
                return path
        raise MissingInputError(
            f"Input table {self.name} is missing: expected {parquet_path} or {csv_path}"
        )

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the table with its declared schema. Raise if it or a required column is missing."""
        path = self.path(spark, input_dir)
        if path.endswith(".csv"):
            return stage_as_parquet(self._from_csv(spark, path))
        source_df = self._checked(spark.read.parquet(path))
        df = spark.read.schema(self._schema).parquet(path)
        return self._with_defaults(
            _repartition_if_small(df, estimate_size_bytes(source_df)), source_df
        )

    def stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's existing and newly arriving Parquet files as a stream."""
        path = self.path(spark, input_dir)
        if path.endswith(".csv"):
            raise MissingInputError(
                f"Streaming needs {self.name} as Parquet, but found only {path}"
            )
        source_df = self._checked(spark.read.parquet(path))
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        reader = spark.readStream.schema(self._schema).options(
            **(rate_limit or {"maxBytesPerTrigger": _BYTES_PER_TRIGGER})
        )
        # The streaming file source rejects a single file path, but a glob matches a file or directory.
        stream_df = reader.parquet(f"{input_dir}/{{{self.name}}}.parquet")
        return self._with_defaults(
            _repartition_if_small(stream_df, estimate_size_bytes(source_df)), source_df
        )

    def fingerprint(self, spark: SparkSession, input_dir: str) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten.

        Only file metadata is read.
        """
        files_df = spark.read.load(
            self.path(spark, input_dir), "binaryFile", recursiveFileLookup=True
        )
        file_count, digest = files_df.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{file_count}:{digest}"

    @property
    def _schema(self) -> str:
        column_types = {**self.typed_columns, **dict.fromkeys(self.cells, "string")}
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    def _checked(self, source_df: DataFrame) -> DataFrame:
        return require_columns(
            source_df, [*self.typed_columns, *self.required_cells], self.name
        )

    def _with_defaults(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        default_columns = {
            name: lit(value)
            for name, value in self.defaults.items()
            if name not in source_df.columns
        }
        return df.withColumns(default_columns) if default_columns else df

    def _from_csv(self, spark: SparkSession, path: str) -> DataFrame:
        """Read CSV input, defaulting ``subject_id`` to 1 and arrival time to the file's mtime."""
        csv_df = csv_files.read_csv(spark, path, self.encoding, with_origin=True)
        if self.ignore_empty_columns:
            required_columns = [
                csv_files.RECORD_NO_COLUMN,
                csv_files.FILE_TIME_COLUMN,
                *self.required_cells,
            ]
            csv_df = drop_empty_columns(csv_df, keep=required_columns)
        fallbacks = {
            "source_seq": col(csv_files.RECORD_NO_COLUMN),
            "subject_id": lit(1),
        }
        for name, data_type in self.typed_columns.items():
            fallback = (
                col(csv_files.FILE_TIME_COLUMN)
                if data_type == "timestamp_ntz"
                else fallbacks.get(name)
            )
            value = col(name) if name in csv_df.columns else fallback
            if value is not None:
                csv_df = csv_df.withColumn(name, value.try_cast(data_type))
        source_df = self._checked(with_standard_names(csv_df, self.headers))
        conformed_df = add_missing_columns(
            self._with_defaults(source_df, source_df),
            dict.fromkeys(self.cells, "string"),
        )
        return conformed_df.select(*self.typed_columns, *self.cells)


def _repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a table that has too few input splits to use the available cores for parsing."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    if num_tasks <= 2 * num_splits:
        return df
    if "source_seq" in df.columns:
        # Exports partitioned by the same column share tasks after a union.
        return df.repartition(num_tasks, "source_seq")
    return df.repartition(num_tasks, "_metadata.file_size", "_metadata.row_index")


def define_order_export(
    name: str, platform: str, lacking: Sequence[str] = ()
) -> RawTable:
    """Define an order export table, using ``platform`` as the default if that column is missing."""
    return RawTable(
        name,
        {
            "source_seq": "bigint",
            "subject_id": "bigint",
            "exported_at": "timestamp_ntz",
        },
        cells=[column for column in COLUMN_PARSERS if column not in lacking],
        required_cells=["ordered_time"],
        defaults={"platform": platform},
        headers={
            "ordered_time": ORDER_TIME_COLUMNS,
            "restaurant_name": RESTAURANT_COLUMNS,
        },
        ignore_empty_columns=True,
    )


FORKWING_EXPORT = define_order_export(
    "forkwing_export", "forkwing", lacking=["discount"]
)
OTTER_EXPORT = define_order_export(
    "otter_export",
    "peckish otter",
    lacking=["order_number", "paid_with_voucher", "paid_with_visa"],
)
ROSTER_ROWS = RawTable(
    "roster_rows",
    {"subject_id": "bigint", "saved_at": "timestamp_ntz"},
    cells=[
        *ROSTER_HEADERS,
        "unnamed_5",
        "shift_start_1",
        "shift_end_1",
        "shift_type_1",
    ],
    required_cells=["shift_date", "shift_start", "shift_end", "shift_type"],
    headers=ROSTER_HEADERS,
)
MENU_ITEMS = RawTable(
    "menu_items",
    {"listed_at": "timestamp_ntz"},
    cells=["restaurant", "item_name", "tags", "price"],
    required_cells=["restaurant", "item_name"],
    encoding=csv_files.LATIN_1,
)
UPLOADS = RawTable(
    "uploads",
    {
        "upload_id": "bigint",
        "subject_id": "bigint",
        "uploaded_at": "timestamp_ntz",
        "file_kind": "string",
        "file_name": "string",
        "file_bytes": "binary",
    },
)
PAY_SETTINGS = RawTable(
    "pay_settings",
    {"subject_id": "bigint", "payday_weekday": "int", "rent_due_day": "int"},
)
FOOD_TERMS = RawTable(
    "food_terms",
    {},
    cells=["term", "food_label"],
    required_cells=["term", "food_label"],
)


def get_export_tables(spark: SparkSession) -> list[RawTable]:
    """Return the order export tables in load order."""
    names = [name.strip() for name in spark.conf.get(EXPORTS_SETTING, "").split(",")]
    return [define_order_export(name, name) for name in names if name] or [
        FORKWING_EXPORT,
        OTTER_EXPORT,
    ]
