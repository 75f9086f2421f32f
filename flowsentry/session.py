"""SparkSession setup for the CLI, and session-level utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CONCURRENT_JOBS = 4

# Target input sizes for sort tasks. Rows that compress well in Parquet grow several times larger
# in a shuffle and about 20x in memory, so Spark's default sizes cause these tasks to spill.
TASK_FILE_BYTES = 8 * 2**20
_TASK_SHUFFLE_BYTES = 32 * 2**20

_SCAN_TASK_SIZE = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_COALESCE_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_DEFAULT_SETTINGS = {
    "spark.app.name": "flowsentry",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression slows down per-batch plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let a stream reuse its generated code across batches and restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resources and the checkpoint folder come from the cluster config."""
    builder = SparkSession.builder.config(map=_DEFAULT_SETTINGS | dict(settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark SQL config, unless it is already explicitly set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def _cap_size_setting(spark: SparkSession, key: str, max_bytes: int) -> Iterator[None]:
    """Temporarily cap a Spark SQL size config at ``max_bytes``, keeping any lower value."""
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with session_setting(spark, key, str(max_bytes)), ExitStack() as cleanup:
        if to_bytes(original_value := spark.conf.get(key)) > max_bytes:
            cleanup.callback(spark.conf.set, key, original_value)
            spark.conf.set(key, str(max_bytes))
        yield


@contextmanager
def small_tasks(spark: SparkSession, shuffle_partitions: int = 0) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes so that tasks can sort in memory.

    Shuffles start with at least ``shuffle_partitions`` partitions, unless the user has configured
    an initial partition count. Adaptive query execution (AQE) then coalesces small partitions.
    """
    num_partitions = max(
        shuffle_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with (
        _cap_size_setting(spark, _SCAN_TASK_SIZE, TASK_FILE_BYTES),
        _cap_size_setting(spark, _SHUFFLE_TASK_SIZE, _TASK_SHUFFLE_BYTES),
        session_setting(spark, _INITIAL_PARTITIONS, str(num_partitions)),
    ):
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame, keeping its lineage for recomputation after executor loss.

    Spark is allowed to coalesce small shuffle partitions first, to avoid writing many small files.
    """
    with session_setting(df.sparkSession, _COALESCE_CACHES, "true"):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
