"""File operations on any Hadoop-compatible file system accessible to the Spark session."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsentry.session import create_summary_df


class Files:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, for APIs that would otherwise treat the path as local."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a temporary directory in ``parent`` that is deleted when the application exits."""
        temp_dir = self._new_folder(parent, prefix)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def folder_for_block(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary directory in ``parent`` that is deleted when the context exits."""
        temp_dir = self._new_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def _new_folder(self, parent: str, prefix: str) -> str:
        path = f"{parent}/{prefix}-{uuid4().hex}"
        self.make_folder(path)
        return path

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def matches(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``directory``."""
        entries = (
            self._system.globStatus(self._path(f"{literal_path(directory)}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(str(entry.getPath()).split("/")[-depth:]) for entry in entries
        )

    def first_file(self, directory: str) -> str:
        """Return the first non-empty, non-hidden file in a directory, ordered by name."""
        visible = (
            name for name in self.names(directory) if not name.startswith((".", "_"))
        )
        paths = (f"{directory.rstrip('/')}/{name}" for name in visible)
        return next(
            path
            for path in paths
            if self._system.getFileStatus(self._path(path)).getLen()
        )

    def is_file(self, path: str) -> bool:
        return (
            self.exists(path) and self._system.getFileStatus(self._path(path)).isFile()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def partition_values(self, path: str, column: str) -> list[str]:
        """Return the partition values from the ``column=value`` subdirectories of ``path``."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names(path)
            if name.startswith(prefix)
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a staging path and renaming it."""
        staging_path = staging_path_for(path)
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(staging_path, path)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def staging_path_for(path: str) -> str:
    """Return a unique sibling of ``path``, prefixed with an underscore so Spark readers skip it."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"


def append_once(df: DataFrame, directory: str, batch_name: str) -> None:
    """Append ``df`` to a Parquet directory as ``batch_name``, unless that batch already exists.

    The batch is committed by a single rename and its files are immutable, so a stream on the
    directory reads each row exactly once, however often the writer is retried.
    """
    fs = Files(df.sparkSession, directory)
    target = f"{directory}/{batch_name}"
    if not fs.exists(target):
        staging_path = staging_path_for(target)
        df.write.parquet(staging_path)
        fs.move(staging_path, target)


def read_appended(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read all batches appended to a directory. Returns an empty DataFrame if there are none."""
    if not Files(spark, directory).exists(directory):
        return create_summary_df(spark, [], schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(directory)
    )


def watch_appended(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the batches appended to a directory, starting from the earliest, or a single file.

    With ``batch_bytes``, a backlog is read in micro-batches of whole files up to about that size.
    """
    fs = Files(spark, path)
    if fs.is_file(path):
        # Spark's streaming file source accepts a directory or a glob, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    else:
        fs.make_folder(path)
    limits = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **limits)
        .parquet(path)
    )
