"""Parquet tables with atomic commits, for clusters without a table format.

All data processing uses ordinary Spark writes and aggregations. A small manifest file tracks a
table's *base* data; see :mod:`flowsentry.storage.commits`.
"""

import math
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    element_at,
    lit,
    split,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from flowsentry.operators.merging import latest_per_key
from flowsentry.schemas import LONG
from flowsentry.session import TASK_FILE_BYTES, small_tasks, create_summary_df
from flowsentry.storage.commits import CommitLog
from flowsentry.storage.files import staging_path_for

# Merges rows that share a key. Incremental merges must give the same result as a single merge.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

_STORED_AT = "stored_at"
_BATCHES = "batches"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


def _format_partition_value(value: object) -> str:
    """Format a partition value as Spark writes it in the directory name."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


class BatchId(NamedTuple):
    """Identifies a stream's micro-batch. A batch replayed after a restart keeps the same ID."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream}-{self.number:016d}"


@dataclass(frozen=True)
class _TableManifest:
    """The directory of each base partition, and the batches known to be included in the base."""

    number: int = 0
    base: dict[str, str] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)


class Table:
    """A table at a storage location with a declared schema, partitioned by ``partition``."""

    key: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._partition = lit(_DEFAULT_PARTITION) if partition is None else partition
        self._commits = CommitLog(spark, location)
        self._files = self._commits.files

    def create(self) -> None:
        """Create the table with its schema and key if it does not exist."""
        manifest = self._state()
        if manifest.number == 0:
            self._commit(manifest)

    def exists(self) -> bool:
        return self._commits.latest() > 0

    def obsolete_folders(self) -> list[str]:
        """List the directories the table no longer references, for a retention job to delete.

        In-flight readers may still need some of them.
        """
        active_dirs = set(self._state().base.values())
        older = (
            name
            for name in self._commits.folders()
            if name < max(active_dirs, default="")
        )
        return [self._commits.path(name) for name in older if name not in active_dirs]

    def _state(self) -> _TableManifest:
        version = self._commits.latest()
        if version == 0:
            return _TableManifest()
        commit = self._commits.state(version)
        if commit["key"] != list(self.key):
            raise ValueError(f"{self._commits.location} is keyed by {commit['key']}")
        return _TableManifest(version, commit["base"], commit["batches"])

    def _commit(self, manifest: _TableManifest) -> None:
        manifest = replace(manifest, number=manifest.number + 1)
        metadata = {"schema": self.schema.jsonValue(), "key": list(self.key)}
        self._commits.add(manifest.number, metadata | asdict(manifest))

    def _write(self, rows: DataFrame, path: str, **outer_partitions: Column) -> None:
        partitions = outer_partitions | {_PARTITION_COLUMN: self._partition}
        rows.to(self.schema).withColumns(partitions).write.partitionBy(
            *partitions
        ).parquet(path)

    def _write_base(self, rows: DataFrame) -> dict[str, str]:
        base_dir = self._commits.new_folder()
        self._write(rows, path := self._commits.path(base_dir))
        return dict.fromkeys(
            self._files.partition_values(path, _PARTITION_COLUMN), base_dir
        )

    def _base_paths(
        self, manifest: _TableManifest, partitions: Iterable[object] | None = None
    ) -> list[str]:
        selected = (
            manifest.base
            if partitions is None
            else map(_format_partition_value, partitions)
        )
        return [
            f"{manifest.base[part]}/{_PARTITION_COLUMN}={part}"
            for part in sorted(manifest.base.keys() & selected)
        ]

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return create_summary_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._commits.path, directories)
        )


class StoredTable(Table):
    """A single-writer table that supports atomic overwrites of all data or of single partitions."""

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``."""
        return self._scan(self._base_paths(self._state(), partitions))

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self._state().base)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(replace(self._state(), base=self._write_base(rows)))

    def replace_partitions(
        self, rows: DataFrame, emptied: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others in ``emptied``."""
        manifest = self._state()
        dropped = set(map(_format_partition_value, emptied))
        retained = {
            part: path for part, path in manifest.base.items() if part not in dropped
        }
        self._commit(replace(manifest, base=retained | self._write_base(rows)))

    def update(
        self, transform: Callable[[DataFrame], DataFrame], batch_id: BatchId
    ) -> None:
        """Apply ``transform`` to a stream's small state table, skipping a replayed batch."""
        manifest = self._state()
        if batch_id.name not in manifest.batches:
            base = self._write_base(transform(self._scan(self._base_paths(manifest))))
            self._commit(replace(manifest, base=base, batches=[batch_id.name]))


class _BatchPartition(NamedTuple):
    """One partition of an appended batch: a delta to be merged with the base partition."""

    batch: str
    part: str

    @property
    def folder(self) -> str:
        return f"{_BATCHES}/{self.batch}/{_PARTITION_COLUMN}={self.part}"


class KeyedTable(Table):
    """A merge-on-read table: writers append batches and readers merge the rows by key.

    Each batch is a directory committed by a rename. Appends write only their own rows and read no
    existing data, so concurrent writers are safe. :meth:`compact` is a separate job that can run
    alongside them. It merges batches into the base, which needs no merging at read time.

    Without a ``merge`` function, the last write wins. ``partition`` must be determined by the key.
    If it also references only key columns, ``partition_from_key`` avoids a sort on base writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str],
        merge: MergeFunction | None = None,
        partition: Column | None = None,
        partition_from_key: bool = False,
    ):
        timestamp_fields = [] if merge else [StructField(_STORED_AT, LONG)]
        super().__init__(
            spark, location, StructType([*schema, *timestamp_fields]), partition
        )
        self.key = key
        self._merge = merge or (
            lambda rows, key: latest_per_key(rows, key, [_STORED_AT])
        )
        self._partition_from_key = partition_from_key

    def exists(self) -> bool:
        return super().exists() or self._files.exists(self._commits.path(_BATCHES))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the merged rows. Only partitions with pending batches are shuffled."""
        manifest = self._state()
        pending = self._pending(manifest)
        selected = {*manifest.base, *(delta.part for delta in pending)}
        if partitions is not None:
            selected &= set(map(_format_partition_value, partitions))
        pending = [delta for delta in pending if delta.part in selected]
        df = self._scan(
            self._base_paths(manifest, selected - {delta.part for delta in pending})
        )
        if pending:
            df = df.unionByName(self._merged(manifest, pending))
        return df.drop(_STORED_AT)

    def partitions(self) -> list[str]:
        manifest = self._state()
        return sorted(
            {*manifest.base, *(delta.part for delta in self._pending(manifest))}
        )

    def stored_rows(self) -> dict[str, DataFrame]:
        """Return the raw rows in the ``base``, ``folded`` (compacted) and ``pending`` data."""
        manifest = self._state()
        pending = self._pending(manifest)
        directories = {
            "folded": [delta.folder for delta in set(self._pieces()) - set(pending)],
            "base": self._base_paths(manifest),
            "pending": [delta.folder for delta in pending],
        }
        return {
            name: self._scan(paths).drop(_STORED_AT)
            for name, paths in directories.items()
        }

    def merge_tasks(self) -> int:
        """Estimate the tasks needed to merge pending batches with their partitions in memory."""
        manifest = self._state()
        paths = map(
            self._commits.path,
            self._folders_to_merge(manifest, self._pending(manifest)),
        )
        return math.ceil(sum(map(self._files.size, paths)) / TASK_FILE_BYTES)

    def has_batch(self, batch_id: BatchId) -> bool:
        return self._files.exists(self._batch_path(batch_id.name))

    def upsert(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        before_commit: Callable[[DataFrame, list[str]], None] | None = None,
    ) -> None:
        """Append ``rows`` as one batch. This is a no-op if ``batch_id`` was already written.

        ``before_commit`` receives the staged rows and their partitions before readers can see them.
        """
        target = self._batch_path(batch_id.name if batch_id else uuid4().hex)
        if not self._files.exists(target):
            self._write(self._stamped(rows), staging_path := staging_path_for(target))
            if before_commit:
                name = staging_path.rpartition("/")[2]
                parts = self._files.partition_values(staging_path, _PARTITION_COLUMN)
                staged_df = self._scan(
                    [_BatchPartition(name, part).folder for part in parts]
                )
                before_commit(staged_df.drop(_STORED_AT), parts)
            self._files.move(staging_path, target)

    def load(self, rows: DataFrame) -> None:
        """Like :meth:`upsert`, but write directly to the base if the table has none yet."""
        manifest = self._state()
        if manifest.base:
            self.upsert(rows)
        else:
            merged_df = self._base_rows(self._stamped(rows).to(self.schema))
            self._commit(replace(manifest, base=self._write_base(merged_df)))

    def upsert_each(self, rows: DataFrame, increment: Column) -> None:
        """Stage ``rows`` in one pass, then append one batch per ``increment`` value, in order."""
        staging_path = staging_path_for(self._batch_path("increments"))
        with small_tasks(rows.sparkSession):
            self._write(self._stamped(rows), staging_path, increment=increment)
        for value in self._files.partition_values(staging_path, "increment"):
            self._files.move(
                f"{staging_path}/increment={value}", self._batch_path(uuid4().hex)
            )

    def compact(self, settled: Column | None = None) -> None:
        """Compact pending batches into a new base.

        If ``settled`` is given, only batches in which every row satisfies it are compacted. Only
        the affected partitions are rewritten. The new base is committed once its checksum matches
        that of the merged data it replaces.
        """
        manifest = self._state()
        deltas = self._pending(manifest)
        if deltas and settled is not None:
            ineligible_batches = self._batches_with(
                deltas, ~coalesce(settled, lit(False))
            )
            deltas = [
                delta for delta in deltas if delta.batch not in ineligible_batches
            ]
        if not deltas:
            return
        with small_tasks(self.spark, self.merge_tasks()):
            df = self._scan(self._folders_to_merge(manifest, deltas))
            staged = _TableManifest(base=self._write_base(self._base_rows(df)))
            expected_checksum = self._checksum(self._merge(df, self.key))
        if self._checksum(self._scan(self._base_paths(staged))) != expected_checksum:
            raise OSError(
                f"the new base of {self._commits.location} differs from its batches"
            )
        compacted = {*manifest.batches, *(delta.batch for delta in deltas)}
        compacted &= {delta.batch for delta in self._pieces()}
        self._commit(
            replace(
                manifest, base=manifest.base | staged.base, batches=sorted(compacted)
            )
        )

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded bases and compacted batches.

        Each stream's latest batch is excluded because it may be replayed.
        """
        batch_names = sorted({delta.batch for delta in self._pieces()})
        latest_by_stream = {
            name.rpartition("-")[0]: name for name in batch_names if "-" in name
        }
        compacted = set(self._state().batches).intersection(batch_names) - set(
            latest_by_stream.values()
        )
        return [*super().obsolete_folders(), *map(self._batch_path, sorted(compacted))]

    def _batch_path(self, name: str) -> str:
        return self._commits.path(f"{_BATCHES}/{name}")

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_STORED_AT, lit(time.time_ns()))

    def _pieces(self) -> list[_BatchPartition]:
        paths = self._files.matches(
            self._commits.path(_BATCHES), f"[^_]*/{_PARTITION_COLUMN}=*"
        )
        return [
            _BatchPartition(*path.split(f"/{_PARTITION_COLUMN}=")) for path in paths
        ]

    def _pending(self, manifest: _TableManifest) -> list[_BatchPartition]:
        compacted = set(manifest.batches)
        return [delta for delta in self._pieces() if delta.batch not in compacted]

    def _folders_to_merge(
        self, manifest: _TableManifest, deltas: Sequence[_BatchPartition]
    ) -> list[str]:
        base_paths = self._base_paths(manifest, (delta.part for delta in deltas))
        return [*base_paths, *(delta.folder for delta in deltas)]

    def _merged(
        self, manifest: _TableManifest, deltas: Sequence[_BatchPartition]
    ) -> DataFrame:
        return self._merge(
            self._scan(self._folders_to_merge(manifest, deltas)), self.key
        )

    def _base_rows(self, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` by key and add the partition column.

        A merge that sorts by partition and then by key already satisfies the writer's required
        ordering. Otherwise the writer sorts again, and its task buffers every row twice.
        """
        if self._partition_from_key:
            return self._merge(
                rows.withColumn(_PARTITION_COLUMN, self._partition),
                [_PARTITION_COLUMN, *self.key],
            )
        return (
            self._merge(rows, self.key)
            .to(self.schema)
            .withColumn(_PARTITION_COLUMN, self._partition)
        )

    def _write_base(self, rows: DataFrame) -> dict[str, str]:
        """Write the output of :meth:`_base_rows` unchanged, so Spark can reuse its sort order."""
        base_dir = self._commits.new_folder()
        rows.write.partitionBy(_PARTITION_COLUMN).parquet(
            path := self._commits.path(base_dir)
        )
        return dict.fromkeys(
            self._files.partition_values(path, _PARTITION_COLUMN), base_dir
        )

    def _batches_with(
        self, deltas: Sequence[_BatchPartition], condition: Column
    ) -> set[str]:
        batch_name = element_at(split("_metadata.file_path", "/"), -3)
        matching_df = self._scan([delta.folder for delta in deltas]).where(condition)
        return {name for (name,) in matching_df.select(batch_name).distinct().collect()}

    def _checksum(self, rows: DataFrame) -> Row:
        """Return the row count and hash, excluding sketches and sets, which vary by merge order."""
        columns = (
            name
            for name, dtype in rows.dtypes
            if not dtype.startswith(("binary", "array"))
        )
        return rows.agg(count("*"), bit_xor(xxhash64(*columns))).first()


def store(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, location, rows.schema)
    table.replace(rows)
    return table.read()


def read_stored_table(spark: SparkSession, location: str) -> DataFrame:
    """Read an unkeyed table using the schema recorded in its latest commit."""
    commit_log = CommitLog(spark, location)
    if not (version := commit_log.latest()):
        raise FileNotFoundError(f"no table is stored at {location}")
    schema = StructType.fromJson(commit_log.state(version)["schema"])
    return StoredTable(spark, location, schema).read()
