"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from shiftbite.operators.schema import ORDER_KEY
from shiftbite.operators.sizes import fits_broadcast, get_shuffle_partitions
from shiftbite.scratch import checkpoint_df

# A key is salted once its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_FRACTION = 0.5
# Maximum 64-bit words in a key bitmap, regardless of key count, so it is safe to broadcast.
_SIEVE_WORDS = 2**19


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] | None = None,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key; ``how`` is left or inner.

    A small lookup table is broadcast. Otherwise adaptive query execution (AQE) splits skewed
    partitions after the shuffle, and ``df`` is computed only once.

    If ``df`` is cheap to read twice or the join fans out, set ``spread_by`` to columns that vary
    within a key. An extra pass then counts the keys, and each hot key is salted in proportion to
    its row count. Salts are hashed from those columns rather than random, so task retries are
    deterministic. Pass ``counts`` to skip the extra pass: it holds one or more rows per key, with
    the row counts in a ``count`` column.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    if spread_by is None:
        # AQE handles skew only when both sides are shuffled for the join, so the lookup table
        # must not reuse the partitioning of an upstream aggregate.
        return df.join(lookup_df.hint("rebalance"), keys, how)

    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    count_source, row_count = (df, lit(1)) if counts is None else (counts, col("count"))
    hot_keys = broadcast(
        _find_hot_keys(
            count_source.select(key_hash.alias("_hash"), row_count.alias("_rows"))
        )
    )
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df, replicated_lookup = (
        side.join(hot_keys, key_hash == col("_hash"), "left")
        .withColumn("_salt", salt)
        .drop("_hash", "_salts")
        for side, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join_orders(
    orders: DataFrame, lookup_df: DataFrame, key: str, counts: DataFrame | None = None
) -> DataFrame:
    """Run a left :func:`lookup_join`, salting hot keys (e.g. restaurant chains) by order key."""
    spread_by = [name for name in ORDER_KEY if name in orders.columns]
    return lookup_join(orders, lookup_df, [key], spread_by or None, counts=counts)


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in ``other_df``, using null-safe equality and salting hot keys."""
    key = struct(*keys).alias("_key")
    distinct_keys = other_df.select(key).distinct()
    return lookup_join(
        df.select("*", key), distinct_keys, ["_key"], spread_by, "inner"
    ).drop("_key")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other_df``. Null-safe; assumes few rows per key."""
    other_keys = other_df.select([col(key).alias(f"_other_{key}") for key in keys])
    join_condition = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return df.join(other_keys, join_condition, "left_anti")


def split_by_key_bitmap(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``other_df`` and rows whose key definitely is not.

    A broadcast bitmap of key hashes acts as a Bloom filter and avoids shuffling ``df``, so only the
    possible matches need to go through :func:`semi_join` or :func:`anti_join`.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        other_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return the hash of each hot key and the number of salts it needs.

    Each hot key holds over half an average partition's rows, so at any data size there are fewer
    than twice as many hot keys as shuffle partitions. That bound makes them safe to broadcast.
    """
    key_counts = key_hashes.groupBy("_hash").agg(F.sum("_rows").alias("_rows"))
    rows_per_salt = key_counts.agg(
        F.sum("_rows") * _HOT_KEY_FRACTION / get_shuffle_partitions(key_hashes)
    ).scalar()
    salt_counts = key_counts.select(
        "_hash", ceil(col("_rows") / rows_per_salt).alias("_salts")
    )
    return checkpoint_df(salt_counts.filter(col("_salts") > 1))
