"""Shared helpers for document operators: text access, row keys and filtering by id."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shiftbite.scratch import stage_as_parquet

# Broadcast threshold in bitmap words. At 16 bytes each, the hash table is a few tens of megabytes.
_MOST_BROADCAST_WORDS = 1_000_000


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, computed in a single scan."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def row_key() -> Column:
    """Hash id and text into a 64-bit key that distinguishes rows with null or duplicate ids."""
    return xxhash64("doc_id", "text")


def row_struct() -> Column:
    """Wrap all columns in a struct named ``row`` to avoid name collisions with helper columns."""
    return struct("*").alias("row")


def map_texts(func: Callable[[str], object], return_type: pa.DataType) -> Column:
    """Apply ``func`` to each full text with an Arrow UDF, decoding one text at a time."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return arrow_udf(map_batch, from_arrow_type(return_type))(sanitized_text())


class IdSet:
    """A set of integer document ids, stored as a table of 64-bit bitmap words.

    The bitmap is broadcast if its word count is within the threshold, which avoids shuffling the
    documents it is joined to. Larger bitmaps fall back to a shuffle join with the same result.
    """

    def __init__(self, ids: DataFrame):
        bitmap = ids.groupBy(self._word().alias("word")).agg(
            bit_or(self._bit()).alias("bits")
        )
        self._words = stage_as_parquet(bitmap)
        if self._words.count() <= _MOST_BROADCAST_WORDS:
            self._words = broadcast(self._words)

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``doc_id`` is in the set. Null ids never match."""
        keyed_df = df.select(
            row_struct(), self._word().alias("at"), self._bit().alias("bit")
        )
        is_member = (col("at") == col("word")) & (
            col("bit").bitwiseAND(col("bits")) != 0
        )
        return keyed_df.join(self._words, is_member, "left_semi").select("row.*")

    @staticmethod
    def _word() -> Column:
        return expr("shiftright(bigint(doc_id), 6)")

    @staticmethod
    def _bit() -> Column:
        return expr("shiftleft(1L, int(doc_id & 63))")
