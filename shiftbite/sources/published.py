"""Datasets published at fixed paths, for dashboards and other consumers that read files directly."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftbite.errors import MissingInputError
from shiftbite.files import StoragePath

_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "mode": "FAILFAST",
        # Multiline CSV files are not splittable, so limit the size of each file.
        "maxRecordsPerFile": 1_000_000,
    },
    "parquet": {},
    "text": {},
}
# File suffix and write options for each compression codec supported for CSV and text files.
_COMPRESSION_SUFFIXES = {"none": "", "gzip": ".gz"}
_CODEC_OPTIONS = {
    "none": {},
    "gzip": {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
}


def validate_compression(compression: str) -> str:
    """Return ``compression``, or raise ``ValueError`` if the codec is not supported."""
    if compression not in _COMPRESSION_SUFFIXES:
        raise ValueError(
            f"The compression must be {' or '.join(_COMPRESSION_SUFFIXES)}, not {compression}"
        )
    return compression


class PublishedDataset:
    """A directory of CSV, Parquet or text part files: ``part-00000.csv``, ``part-00001.csv``, etc.

    Each new version is written in full to a sibling staging directory, then moved into place one
    file at a time. Nothing is deleted from the target directory, so unrelated files are safe; stale
    part files are overwritten with zero-row files. ``_VERSION`` is empty during the swap.

    With ``compression="gzip"``, CSV part files are named ``part-00000.csv.gz`` and so on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kind: str = "csv",
        compression: str = "none",
    ):
        self.spark = spark
        self.path = path
        self._kind = kind
        self._compression = validate_compression(compression)
        self._folder = StoragePath(spark, path)
        self._version = self._folder / "_VERSION"

    def has_load(self, load: str) -> bool:
        return self._version.exists() and self._version.read_text() == load

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the published files. Without a schema, CSV columns are read as strings."""
        if not self._folder.exists():
            raise MissingInputError(
                f"{self.path} is missing: run the job that writes it"
            )
        if self.has_load(""):
            raise MissingInputError(f"{self.path} is half written: run its job again")
        return self.spark.read.load(
            self.path, self._kind, schema, **_FORMAT_OPTIONS[self._kind]
        )

    def replace(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Overwrite the dataset with ``df`` and return it read back from storage."""
        run_id = uuid.uuid4().hex
        parent, _, name = self.path.rpartition("/")
        staging_dir = StoragePath(self.spark, f"{parent}/_draft-{name}-{run_id}")
        extension = "txt" if self._kind == "text" else self._kind
        extensions_by_codec = {
            codec: f".{extension}{suffix}"
            for codec, suffix in _COMPRESSION_SUFFIXES.items()
        }
        try:
            staged_parts = self._drafted(df, staging_dir / "rows", self._compression)
            part_names = [
                f"part-{index:05d}{extensions_by_codec[self._compression]}"
                for index in range(len(staged_parts))
            ]
            other_files = set(self._folder.children()).difference(part_names)
            self._version.write_bytes(b"")
            for part, file_name in zip(staged_parts, part_names):
                part.move_over(self._folder / file_name)
            for codec, full_extension in extensions_by_codec.items():
                stale_parts = [
                    *filter(
                        re.compile(rf"part-\d+{re.escape(full_extension)}").fullmatch,
                        other_files,
                    )
                ]
                if stale_parts:
                    empty_part_bytes = self._drafted(
                        df.limit(0), staging_dir / codec, codec
                    )[0].read_bytes()
                    for file_name in stale_parts:
                        (self._folder / file_name).write_bytes(empty_part_bytes)
            self._version.write_bytes((load or run_id).encode())
        finally:
            staging_dir.remove()
        return self.read(df.schema)

    def _drafted(
        self, df: DataFrame, staging_dir: StoragePath, codec: str
    ) -> list[StoragePath]:
        df.write.options(**_FORMAT_OPTIONS[self._kind], **_CODEC_OPTIONS[codec]).save(
            staging_dir.path, self._kind
        )
        return [
            staging_dir / name
            for name in staging_dir.children()
            if name.startswith("part-")
        ]
