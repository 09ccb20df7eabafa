"""Incremental materialized view maintenance that recomputes only the groups affected by a load."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, trunc, xxhash64

from shiftbite.functions.calendar import validate_period
from shiftbite.functions.cells import quote_identifier
from shiftbite.operators.joins import split_by_key_bitmap, semi_join, anti_join
from shiftbite.sources.tables import Table

_GROUP_COLUMN = "_group"


@dataclass(frozen=True)
class Load:
    """A batch of rows that arrived in one period, with a ``load_start`` column added.

    The name includes a content hash, so a load is skipped only if its rows are identical.
    """

    name: str
    start: date | None
    rows: DataFrame


def split_loads_by_period(
    df: DataFrame, arrival_col: str, period: str
) -> Iterator[Load]:
    """Split rows by the ``year``, ``quarter``, ``month`` or ``week`` of arrival, oldest first.

    Empty input yields a single empty load, so that the job still creates its tables.
    """
    arrival_time = col(arrival_col)
    # xxhash64 ignores nulls, so include a null flag for each column in the hash.
    null_flags = (isnull(quote_identifier(name)) for name in df.columns)
    content_hash = F.sum(xxhash64("*", *null_flags).cast("decimal(38, 0)"))
    period_stats_df = df.groupBy(
        trunc(arrival_time.cast("date"), validate_period(period))
    ).agg(
        content_hash,
        F.min(arrival_time).cast("string"),
        F.max(arrival_time).cast("string"),
    )
    sorted_periods = sorted(period_stats_df.collect())
    if not sorted_periods:
        yield _make_load("no rows", None, df)
    for start, digest, min_time, max_time in sorted_periods:
        # A simple range predicate is pushed down to the scan, which skips other periods' files.
        in_period = arrival_time.between(
            *(lit(time).cast("timestamp_ntz") for time in (min_time, max_time))
        )
        yield _make_load(
            f"{period} {start}, content {digest}", start, df.filter(in_period)
        )


def _make_load(name: str, start: date | None, df: DataFrame) -> Load:
    return Load(name, start, df.withColumn("load_start", lit(start).cast("date")))


@dataclass(frozen=True)
class MaterializedView:
    """Maintains a ``result`` table equal to ``compute`` applied to all rows loaded so far.

    ``compute`` must process each ``group`` independently, and both tables must use the same
    partitioning, determined by the group key. Input rows are stored in ``history``, deduplicated
    on ``identity``. Loads may therefore overlap, repeat or arrive out of order, and exact medians
    can still be computed.
    """

    history: Table
    result: Table
    identity: Sequence[str]
    group: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]

    def apply(self, batch_df: DataFrame, load: str) -> None:
        """Apply a staged batch that is unique on ``identity``. If interrupted, apply it again."""
        partitions = self.history.partitions_of(batch_df)
        history_df = self.history.read(partitions, or_empty=batch_df.schema)
        self.history.append(
            _prefiltered_anti_join(batch_df, history_df, self.identity), load
        )

        # Join on a hash of the group key, which is much narrower than the key columns. Collisions
        # are harmless: the colliding group is dropped and recomputed with the same result.
        group_hash = xxhash64(
            *(col(name).cast(batch_df.schema[name].dataType) for name in self.group)
        )
        batch_keys_df = batch_df.select(group_hash.alias(_GROUP_COLUMN))

        # Partitions with no results yet are computed in full, so they skip the join.
        existing_partitions = self.result.current().folders.keys() & partitions
        affected_df = self.history.read(set(partitions) - existing_partitions)
        if existing_partitions:
            candidates_df, _ = split_by_key_bitmap(
                self.history.read(existing_partitions).withColumn(
                    _GROUP_COLUMN, group_hash
                ),
                batch_keys_df,
                [_GROUP_COLUMN],
            )
            matched_df = semi_join(
                candidates_df, batch_keys_df, [_GROUP_COLUMN], spread_by=self.identity
            )
            affected_df = affected_df.unionByName(matched_df.drop(_GROUP_COLUMN))
        recomputed_df = self.compute(affected_df)
        existing_df = self.result.read(
            existing_partitions, or_empty=recomputed_df.schema
        ).withColumn(_GROUP_COLUMN, group_hash)
        unchanged_df = _prefiltered_anti_join(
            existing_df, batch_keys_df, [_GROUP_COLUMN]
        ).drop(_GROUP_COLUMN)
        self.result.restate(partitions, unchanged_df.unionByName(recomputed_df), load)


def _prefiltered_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run :func:`anti_join` with a bitmap prefilter, so that only candidate matches are shuffled.

    ``left_df`` is scanned twice, so it should already be materialized.
    """
    candidates_df, unmatched_df = split_by_key_bitmap(left_df, right_df, keys)
    return unmatched_df.unionByName(
        anti_join(candidates_df, right_df.select(*keys).distinct(), keys)
    )
