"""Helpers for running this package's batch functions in the executors' Python workers.

The functions take Arrow data and return their output columns in order, each as a list, a NumPy
or Arrow array, or :class:`~flowsentry.llm.arrays.Lists`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from queue import Queue
from threading import Event, Thread
from typing import TypeVar
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsentry.llm.arrays import Lists, find_run_offsets
from flowsentry.storage.files import Files
from flowsentry.storage.scratch import scratch_folder

Batch = TypeVar("Batch")
Columns = Sequence[object]

_MAX_AHEAD = 32
_PATIENCE_SECONDS = 1
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package source to the executors, unless it was already submitted as an archive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    with ZipFile(buffer := BytesIO(), "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch_folder(spark, 'code')}/flowsentry-{uuid4().hex}.zip"
    fs = Files(spark, path)
    fs.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.uri(path))
    _contexts_with_package.add(spark.sparkContext)


def _prepare_workers(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Set up the workers and return a function that converts columns to a record batch.

    Spark's default batch size is 64 MB, and a worker needs many times that for working arrays.
    A smaller size is set for the session unless the user has configured one.
    """
    _distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "1m")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(
                column.to_arrow() if isinstance(column, Lists) else column, field.type
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return to_batch


def prefetch_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield the batches, reading ahead on a background thread whenever the consumer stalls.

    A worker's input and output share one socket. If unread input overflows its buffer, some Linux
    kernels also block output until the next read, which would deadlock a worker that is writing.
    """
    queue = Queue(_MAX_AHEAD)
    batch_requested = Event()
    sentinel = object()

    def read_batches() -> None:
        try:
            for batch in batches:
                batch_requested.clear()
                queue.put(batch)
                batch_requested.wait(_PATIENCE_SECONDS)
            queue.put(sentinel)
        except Exception as error:
            queue.put(error)

    Thread(target=read_batches, daemon=True).start()
    while (batch := queue.get()) is not sentinel:
        if isinstance(batch, Exception):
            raise batch
        if queue.empty():
            batch_requested.set()
        yield batch


def _with_memory_cleanup(results: Iterable[Batch]) -> Iterator[Batch]:
    """Yield task results with Arrow and NumPy sharing one allocator, then release unused memory."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield from results
    finally:
        pa.set_memory_pool(previous_pool)
        pa.system_memory_pool().release_unused()


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream the batches of each partition through ``function``."""
    to_batch = _prepare_workers(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: _with_memory_cleanup(
            map(to_batch, function(prefetch_batches(batches)))
        ),
        schema,
    )


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to each batch independently."""
    return map_partitions(rows, lambda batches: map(function, batches), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each whole group. Keys must be non-null and group sizes bounded."""

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [np.asarray(batch[key]) for key in keys]
            for start, end in pairwise(find_run_offsets(*key_columns).tolist()):
                yield [column[start] for column in key_columns], batch[start:end]

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield function(pa.Table.from_batches(chunk for _, chunk in group))

    return map_partitions(
        rows.repartition(*keys).sortWithinPartitions(*keys), apply, schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[object, pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``function``. Groups must be bounded; one side may be empty."""

    def apply(group: pa.Table) -> Columns:
        sides = (group[side].drop_null().combine_chunks() for side in ("left", "right"))
        return function(group[key][0].as_py(), *map(pa.Table.from_struct_array, sides))

    combined = left.select(key, struct("*").alias("left")).unionByName(
        right.select(key, struct("*").alias("right")), allowMissingColumns=True
    )
    return map_groups(combined, [key], apply, schema)


def map_column(
    column: Column, function: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply ``function`` to batches of column values, returning a struct column with ``schema``."""
    to_batch = _prepare_workers(SparkSession.active(), schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = map(to_batch, map(function, prefetch_batches(batches)))
        return _with_memory_cleanup(batch.to_struct_array() for batch in results)

    # Mark the UDF nondeterministic, or Spark may re-evaluate it for a filter or another function.
    return arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()(column)


def shard_count(spark: SparkSession, total: int | None, max_per_shard: int) -> int:
    """Return a shard count for ``total`` that respects ``max_per_shard`` and uses all cores."""
    return max(
        -(-(total or 0) // max_per_shard), 2 * spark.sparkContext.defaultParallelism
    )
