"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def remove(self) -> None:
        """Delete this directory recursively. Use only on scratch space the caller just created."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_over(self, target: StoragePath) -> None:
        """Rename this file to ``target``, overwriting it atomically if the file system allows."""
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            self._file_system.getUri(), hadoop_conf
        )
        file_context.rename(self._hadoop_path, target._hadoop_path, rename_options)

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = StoragePath(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_bytes(text.encode())
        if self.exists() or not self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"{self.path} was created by another writer")
