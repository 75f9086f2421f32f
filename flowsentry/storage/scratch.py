"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from contextlib import AbstractContextManager, ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flowsentry.session import session_setting
from flowsentry.storage.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    shared_dir = _shared_folder(spark)
    return Files(spark, shared_dir).folder_until_exit(shared_dir, f"flowsentry-{label}")


def temporary_scratch_folder(
    spark: SparkSession, label: str
) -> AbstractContextManager[str]:
    """Like :func:`scratch_folder`, but deleted on context exit so streams do not leak storage."""
    shared_dir = _shared_folder(spark)
    return Files(spark, shared_dir).folder_for_block(shared_dir, f"flowsentry-{label}")


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in ``scratch_dir``, or a new scratch directory, and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics for choosing broadcast joins. If ``df`` is aggregated on the join key,
    materializing it is also what enables Spark's skew join optimization.
    """
    spark = df.sparkSession
    path = f"{scratch_dir or scratch_folder(spark, 'step')}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Steps(AbstractContextManager):
    """Manages a computation's intermediate tables and deletes any that remain on context exit.

    Spark normally keeps shuffle files until garbage collection. A materialized step no longer needs
    them, so they are deleted immediately and only one step's shuffle files are on disk at a time.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._folders: dict[DataFrame, ExitStack] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an intermediate table that is kept until it is freed."""
        with ExitStack() as cleanup:
            scratch_dir = cleanup.enter_context(
                temporary_scratch_folder(self._spark, self._label)
            )
            materialized_df = self._write(df, scratch_dir)
            self._folders[materialized_df] = cleanup.pop_all()
        return materialized_df

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a result that remains available after the context exits."""
        return self._write(df, scratch_folder(self._spark, self._label))

    def free(self, *tables: DataFrame) -> None:
        """Delete intermediate tables returned by :meth:`save`."""
        for table in tables:
            self._folders.pop(table).close()

    def __exit__(self, *exc_info: object) -> None:
        self.free(*self._folders)

    def _write(self, df: DataFrame, scratch_dir: str) -> DataFrame:
        with session_setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            return materialize(df, scratch_dir)
