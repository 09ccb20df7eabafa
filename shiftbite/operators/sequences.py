"""Skew-resistant window functions for groups of any size.

A standard window sorts each group in a single task. Here the rows are first range-partitioned on
the sort order into equally sized blocks. The window runs within each block, and only the boundary
rows are then combined to carry state into later blocks. A task therefore processes one block, or
two rows per block, regardless of how rows are distributed across keys and time.

Rows that tie on ``order_by`` cannot be split across blocks, so end it with a unique key. When the
calendar bounds the group size, as with one row per person and day, a standard window is cheaper
and just as safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shiftbite.scratch import stage_as_parquet

SortOrder = Sequence[Column | str]

_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``value`` within each group, or null for the group's first row."""
    value_struct = struct(value)
    previous = coalesce(
        lag(value_struct).over(_block_window(keys, order_by)), "_handed"
    )[value]
    return (
        _with_block_carry_in(df, keys, order_by, value_struct)
        .withColumn(output_col, previous)
        .drop("_block", "_handed")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column | str,
    output_col: str,
    group_total_col: str | None = None,
) -> DataFrame:
    """Add the running sum of a non-null ``value`` and, optionally, the group total."""
    new_columns = {output_col: coalesce("_others.before", lit(0)) + col("_local")}
    if group_total_col:
        new_columns[group_total_col] = col("_others.overall")
    return (
        _with_block_sums(df, keys, order_by, value)
        .withColumns(new_columns)
        .drop("_local", "_others")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a consecutive row number within each group, starting at 1."""
    return with_running_total(df, keys, order_by, lit(1), output_col)


def with_forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value: str, output_col: str
) -> DataFrame:
    """Add the last non-null ``value`` in the group, up to and including the current row."""
    cumulative_window = _block_window(keys, order_by).rowsBetween(*_CUMULATIVE_FRAME)
    filled_value = coalesce(
        last(value, ignorenulls=True).over(cumulative_window), "_handed"
    )
    blocks = _with_block_carry_in(df, keys, order_by, col(value))
    return blocks.withColumn(output_col, filled_value).drop("_block", "_handed")


def _with_block_carry_in(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value: Column
) -> DataFrame:
    """Partition rows into blocks and add each group's last non-null value from earlier blocks.

    Only the last group in a block can continue into a later one, so the carried state is one row
    per block and is broadcast. Rows are shuffled only for the range partitioning and the window.
    """
    sorted_df = _range_partition(
        stage_as_parquet(df), keys, order_by
    ).sortWithinPartitions(*keys, *order_by)
    blocks = stage_as_parquet(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    group_key = struct(lit(0).alias("_any"), *keys)
    entry = struct(group_key.alias("group"), value.alias("value"))
    last_entry = max_by(entry, when(value.isNotNull(), col("_place")))
    preceding_window = (
        Window.partitionBy(col("_block") >= 0)
        .orderBy("_block")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    carried_entry = last(last_entry, ignorenulls=True).over(preceding_window)
    boundaries = blocks.groupBy("_block").agg(carried_entry.alias("_last"))
    carry_in = when(col("_last.group") == group_key, col("_last.value"))
    joined = blocks.join(broadcast(boundaries), "_block")
    return joined.withColumn("_handed", carry_in).drop("_place", "_last")


def _with_block_sums(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value: Column | str
) -> DataFrame:
    """Add each group's running sum within the block, and its sums over earlier and all blocks."""
    block_window = _block_window(keys, order_by)
    boundary_window = _boundary_window(keys, order_by)
    is_first = row_number().over(block_window) == 1
    local_sums = _range_partition(df, keys, order_by).withColumns(
        {
            "_local": F.sum(value).over(block_window.rowsBetween(*_CUMULATIVE_FRAME)),
            "_whole": when(
                is_first, F.sum(value).over(block_window.rowsBetween(*_FULL_FRAME))
            ),
            "_edge": is_first,
        }
    )
    cross_block_sums = struct(
        F.sum("_whole")
        .over(boundary_window.rowsBetween(*_PRECEDING_FRAME))
        .alias("before"),
        F.sum("_whole")
        .over(boundary_window.rowsBetween(*_FULL_FRAME))
        .alias("overall"),
    )
    # Compute the cross-block sums on each block's first row, then propagate them within the block.
    propagated_sums = first("_others", ignorenulls=True).over(
        block_window.rowsBetween(*_FULL_FRAME)
    )
    return (
        local_sums.withColumn("_others", when(col("_edge"), cross_block_sums))
        .withColumn("_others", propagated_sums)
        .drop("_block", "_whole", "_edge")
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", spark_partition_id()
    )


def _block_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(*order_by)


def _boundary_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    """Return a window that partitions a group's boundary rows together and other rows by block."""
    return Window.partitionBy(*keys, when(~col("_edge"), col("_block"))).orderBy(
        *order_by
    )
