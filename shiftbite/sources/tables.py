"""Parquet tables with atomic commits.

Every write goes to a new directory. A small commit file, written last, lists the table's current
data directories and the loads applied to it. A job that fails midway therefore leaves the
previous version readable, and duplicate loads are detected. This module never deletes data:
:meth:`Table.superseded` lists the directories that a retention policy can remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from shiftbite.errors import MissingInputError
from shiftbite.files import StoragePath
from shiftbite.functions.calendar import validate_period
from shiftbite.operators.joins import anti_join
from shiftbite.parallel import map_concurrently
from shiftbite.scratch import new_shared_path, new_scratch_path
from shiftbite.sources.published import PublishedDataset

# Incremental and streaming jobs partition their tables by period, then bucket each period by key.
PARTITION_PERIOD_SETTING = "spark.shiftbite.partition.period"
PARTITION_BUCKETS_SETTING = "spark.shiftbite.partition.buckets"

# Safe to cap: a stream replays only its last batch, and replaying an older load adds no rows.
_LOADS_REMEMBERED = 1000
_FOLDERS_PER_MERGE = 8

_PARTITION_COLUMN = "part"
_UNPARTITIONED = "all"


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its schema, data directories by partition, and applied loads."""

    version: int = 0
    schema: dict | None = None
    partition: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: list[str] = field(default_factory=list)
    appends: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table that supports one writer at a time.

    ``partition`` is a low-cardinality SQL expression over the table's columns with short values,
    such as a month. Incremental writes read and rewrite only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str | None = None):
        self.spark = spark
        self.path = path
        self._commits = StoragePath(spark, f"{path}/_commits")
        self._partition = partition

    def current(self) -> Commit:
        """Return the latest commit, or version 0 if the table has never been written."""
        # Versions are consecutive, so binary search finds the latest without a directory listing.
        low, high = 0, 1
        while self._commit_file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._commit_file(mid).exists():
                low = mid
            else:
                high = mid
        return (
            Commit(**json.loads(self._commit_file(low).read_text()))
            if low
            else Commit()
        )

    def exists(self) -> bool:
        return self.current().version > 0

    def has_load(self, load: str) -> bool:
        return load in self.current().loads

    def folders(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return self._paths(self.current())

    def superseded(self) -> list[str]:
        """Return directories from old versions and uncommitted writes.

        Call this only while no job is writing to the table.
        """
        folders = self.current().folders.values()
        in_use = {name.split("/")[0] for names in folders for name in names} | {
            "_commits"
        }
        children = StoragePath(self.spark, self.path).children()
        return [f"{self.path}/{name}" for name in children if name not in in_use]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        if self._partition is None:
            return [_UNPARTITIONED]
        return [
            row[0]
            for row in df.select(_partition_label(self._partition)).distinct().collect()
        ]

    def read(
        self,
        partitions: Collection[str] | None = None,
        or_empty: StructType | None = None,
    ) -> DataFrame:
        """Read the latest snapshot. ``or_empty`` is the schema to use before the first write."""
        commit = self.current()
        if not commit.version and or_empty is None:
            raise MissingInputError(
                f"Table {self.path} is missing: run the job that writes it"
            )
        schema = StructType.fromJson(commit.schema) if commit.version else or_empty
        paths = self._paths(commit, partitions)
        return (
            self._scan(schema, paths) if paths else create_empty_df(self.spark, schema)
        )

    def replace(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return it read back from storage."""
        base_commit = self.current()
        self._commit(
            base_commit, df, self._write(df, base_commit), [load] if load else []
        )
        return self.read()

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append ``df``, unless this load has already been applied."""
        self.restate([], df, load)

    def append_unseen(
        self, df: DataFrame, keys: Sequence[str], partitions: Collection[str], load: str
    ) -> None:
        """Append the rows of ``df`` whose keys do not already exist in ``partitions``."""
        existing_df = self.read(partitions, or_empty=df.schema)
        self.append(anti_join(df, existing_df, keys), load)

    def restate(
        self, partitions: Collection[str], df: DataFrame, load: str | None
    ) -> None:
        """Drop ``partitions`` and append ``df``, unless this load has already been applied."""
        base_commit = self.current()
        if load in base_commit.loads:
            return
        if base_commit.version and base_commit.partition != self._partition:
            raise ValueError(
                f"{self.path} is partitioned by {base_commit.partition}, not {self._partition}"
            )
        folders = {
            part: names
            for part, names in base_commit.folders.items()
            if part not in partitions
        }
        append_counts = {part: base_commit.appends.get(part, 0) for part in folders}
        paths_to_compact = []
        for part, names in self._write(df, base_commit).items():
            names, append_counts[part] = (
                folders.get(part, []) + names,
                append_counts.get(part, 0) + 1,
            )
            num_retained = len(names) - _count_folders_to_compact(append_counts[part])
            folders[part] = names[:num_retained]
            paths_to_compact += [f"{self.path}/{name}" for name in names[num_retained:]]
        if paths_to_compact:
            for part, names in self._write(
                self._scan(df.schema, paths_to_compact), base_commit
            ).items():
                folders[part] += names
        loads = [*base_commit.loads, load] if load else base_commit.loads
        self._commit(
            base_commit, df, folders, loads[-_LOADS_REMEMBERED:], append_counts
        )

    def upsert(self, df: DataFrame, keys: Sequence[str], load: str) -> None:
        """Upsert ``df`` on ``keys``, which must determine the partition.

        ``df`` is evaluated three times, so materialize it first.
        """
        partitions = self.partitions_of(df)
        unchanged_df = anti_join(self.read(partitions, or_empty=df.schema), df, keys)
        self.restate(partitions, unchanged_df.unionByName(df), load)

    def compact(self) -> None:
        """Rewrite the table to merge the directories left by many small loads."""
        base_commit, df = self.current(), self.read()
        self._partition = base_commit.partition
        self._commit(base_commit, df, self._write(df, base_commit), base_commit.loads)

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, base_commit: Commit) -> dict[str, list[str]]:
        name = f"v{base_commit.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{name}"
        if self._partition is None:
            df.write.parquet(path)
            return {_UNPARTITIONED: [name]}
        # The rebalance hint avoids small files while still splitting very large partitions.
        labelled_df = df.withColumn(
            _PARTITION_COLUMN, _partition_label(self._partition)
        )
        labelled_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        return {
            child.removeprefix(f"{_PARTITION_COLUMN}="): [f"{name}/{child}"]
            for child in StoragePath(self.spark, path).children()
            if child.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _commit(
        self,
        base_commit: Commit,
        df: DataFrame,
        folders: dict[str, list[str]],
        loads: list[str],
        append_counts: dict[str, int] | None = None,
    ) -> None:
        schema = df.schema.jsonValue()
        commit = Commit(
            base_commit.version + 1,
            schema,
            self._partition,
            folders,
            loads,
            append_counts or {},
        )
        self._commit_file(commit.version).create_text(json.dumps(asdict(commit)))

    def _commit_file(self, version: int) -> StoragePath:
        return self._commits / f"{version:010d}.json"

    def _paths(
        self, commit: Commit, partitions: Collection[str] | None = None
    ) -> list[str]:
        return [
            f"{self.path}/{name}"
            for part, names in commit.folders.items()
            if partitions is None or part in partitions
            for name in names
        ]


class Warehouse:
    """An output directory with one subdirectory per table."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark, "output")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse for temporary tables needed only until the application ends."""
        return cls(spark, new_scratch_path(spark))

    def section(self, name: str) -> Warehouse:
        """Return a warehouse rooted at a subdirectory, for grouping related tables."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def period_of(self, time_expr: str) -> str:
        """Return a partition expression that truncates a date or timestamp, by default to month."""
        period = validate_period(self.spark.conf.get(PARTITION_PERIOD_SETTING, "month"))
        return f"trunc(date({time_expr}), '{period}')"

    def in_buckets(self, period_expr: str, *keys: str) -> str:
        """Return a partition expression that buckets each period by a hash of ``keys``."""
        num_buckets = int(self.spark.conf.get(PARTITION_BUCKETS_SETTING, "4"))
        bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"
        return f"coalesce(string({period_expr}), 'none') || '_' || {bucket_expr}"

    def table(self, name: str, partition: str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{name}", partition)

    def publication(
        self, name: str, file_format: str, compression: str = "none"
    ) -> PublishedDataset:
        return PublishedDataset(
            self.spark, f"{self.root}/{name}", file_format, compression
        )

    def csv(self, name: str, compression: str = "none") -> PublishedDataset:
        return self.publication(f"csv/{name}", "csv", compression)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return it read back from storage."""
        return self.table(name).replace(df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and return them read back from storage."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [lit(None).cast(column.dataType).alias(column.name) for column in schema]
    return spark.range(1).limit(0).select(columns)


def _count_folders_to_compact(append_count: int) -> int:
    """Return how many of a partition's newest directories to merge after ``append_count`` appends.

    Compaction is tiered, following the carries of a base-``_FOLDERS_PER_MERGE`` counter. Write
    amplification and directories per partition are therefore logarithmic in the number of appends.
    """
    levels = 0
    while append_count % _FOLDERS_PER_MERGE ** (levels + 1) == 0:
        levels += 1
    return levels and levels * (_FOLDERS_PER_MERGE - 1) + 1


def _partition_label(partition: str) -> Column:
    return expr(f"coalesce(string({partition}), 'none')")
