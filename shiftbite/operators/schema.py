"""Column validation and alignment for tables with schema drift."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, nanvl, struct

from shiftbite.errors import MissingColumnError
from shiftbite.functions.cells import WHITE_SPACE, number, quote_identifier, text_value
from shiftbite.functions.csv_text import BLANK_HEADER
from shiftbite.functions.times import parse_stored_timestamp

# Identifies the person a row belongs to. Operators group by it; pass ``by=()`` for one person.
PERSON_KEY = ("subject_id",)

# Uniquely identifies an order and defines the load order of rows.
ORDER_KEY = ("source_no", "source_seq")

# Accepted column names for the order timestamp, in priority order.
ORDER_TIME_COLUMNS = ("ordered_time", "order_time")


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnError`` listing the missing required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks {', '.join(missing)}; it has {df.columns}"
        )
    return df


def find_first_column(df: DataFrame, candidates: Sequence[str], table_name: str) -> str:
    """Return the first candidate column that exists, or raise ``MissingColumnError``."""
    for name in candidates:
        if name in df.columns:
            return name
    raise MissingColumnError(
        f"{table_name} lacks {' or '.join(candidates)}; it has {df.columns}"
    )


def with_standard_names(
    df: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Populate each standard column from the first of its aliases that exists, if any.

    The alias is chosen per table, not per row: a later alias never fills nulls in an earlier one.
    """
    for name, candidates in aliases.items():
        present = [candidate for candidate in candidates if candidate in df.columns]
        if present and present[0] != name:
            df = df.withColumn(name, col(present[0]))
    return df


def add_missing_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add each missing column in ``dtypes`` as nulls of the given type."""
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in dtypes.items()
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def cast_to_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to double. Missing columns, NaN and non-numeric strings become null."""
    dtypes = dict(df.dtypes)

    def as_double(name: str) -> Column:
        if name not in dtypes:
            return lit(None).cast("double")
        if dtypes[name] == "string":
            return number(name)
        return nanvl(col(name).try_cast("double"), lit(None))

    return df.withColumns({name: as_double(name) for name in columns})


def parse_timestamp_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string-typed ``columns`` as timestamps, without repair. Invalid values become null."""
    dtypes = dict(df.dtypes)
    parsed = {
        name: parse_stored_timestamp(name)
        for name in columns
        if dtypes.get(name) == "string"
    }
    return df.withColumns(parsed) if parsed else df


def normalize_header_names(headers: Iterable[str | None]) -> list[str]:
    """Normalize headers to lowercase with underscores, suffixing duplicates with ``_1``, ``_2``."""
    seen: Counter[str] = Counter()
    names = []
    for header in headers:
        name = (
            re.sub("[ .]", "_", (header or "").strip(WHITE_SPACE).lower())
            or BLANK_HEADER
        )
        names.append(f"{name}_{seen[name]}" if seen[name] else name)
        seen[name] += 1
    return names


def normalize_headers(
    df: DataFrame, headers: Sequence[str | None] | None = None
) -> DataFrame:
    """Rename columns with :func:`normalize_header_names`, keeping the first if names collide."""
    names = normalize_header_names(df.columns if headers is None else headers)
    positional_df = df.toDF(*(f"_{index}" for index in range(len(names))))
    return positional_df.select(
        [col(f"_{names.index(name)}").alias(name) for name in dict.fromkeys(names)]
    )


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    return df.toDF(*(name.strip(WHITE_SPACE) for name in df.columns))


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop the spreadsheet columns that had no header."""
    return df.drop(*(name for name in df.columns if name.startswith(BLANK_HEADER)))


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns with no values, except those in ``keep``. Triggers one full table scan."""
    values = (
        text_value(name) if dtype == "string" else quote_identifier(name)
        for name, dtype in df.dtypes
    )
    non_null_counts = df.agg(*map(F.count, values)).first()
    empty_columns = {
        name for name, count in zip(df.columns, non_null_counts) if not count
    }
    return df.drop(*empty_columns.difference(keep))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def explode_cases(label_col: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per case, with its name and columns."""
    return inline(
        array(
            *(
                struct(
                    lit(case).alias(label_col),
                    *(column.alias(name) for name, column in columns.items()),
                )
                for case, columns in cases.items()
            )
        )
    )
