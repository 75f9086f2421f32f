"""Streaming jobs that maintain rates, accuracy and the predictions table from scored flows.

Jobs that must not drop late data merge each batch's aggregates into a stored table. This keeps the
stream stateless, avoiding the unbounded state of a windowed aggregation without a watermark.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    size,
    timestamp_seconds,
    window,
)

from flowsentry.functions.times import WINDOW_SECONDS, to_utc_ntz
from flowsentry.functions.verdicts import is_attack
from flowsentry.operators import accuracy, predictions, rates, sketches
from flowsentry.operators.events import filter_valid_time, filter_to_servers
from flowsentry.operators.merging import sum_per_key
from flowsentry.operators.predictions import (
    has_non_null_key,
    get_latest_writes,
    written_hour,
)
from flowsentry.schemas import (
    LONG,
    PREDICTION_LOG_SCHEMA,
    STRING,
    TIME,
    Classes,
    Servers,
    schema_of,
)
from flowsentry.storage.files import append_once, read_appended
from flowsentry.storage.results import ResultTables
from flowsentry.storage.scratch import Steps
from flowsentry.storage.tables import BatchId, KeyedTable
from flowsentry.streaming.job import StreamJob

_CLOSED_WINDOWS_SCHEMA = schema_of(
    window_start=TIME, server_ip=STRING, flows=LONG, attacks=LONG
)

# Every state partition is checkpointed in every batch, regardless of the number of keys.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


def record_accuracy(tables: ResultTables, totals: DataFrame, batch: BatchId) -> None:
    """Upsert the leaderboard for ``totals``, if any, into the accuracy table with the current time."""
    leaderboard = accuracy.build_leaderboard(totals).where(size("board") > 0)
    now = to_utc_ntz(current_timestamp())
    snapshot_df = leaderboard.select(
        now.alias("batch_end"), *accuracy.accuracy_columns()
    )
    tables.pred_accuracy.upsert(snapshot_df, batch)


@dataclass(frozen=True)
class ServerRates(StreamJob):
    """Maintains rates per server and window, updating past windows when late flows arrive."""

    servers: Servers

    @property
    def _counts(self) -> KeyedTable:
        return ResultTables(self.spark, self.output).window_counts

    def transform(self, source: DataFrame) -> DataFrame:
        return filter_to_servers(source, self.servers).select(
            "flow_time", "dst_ip", "prediction"
        )

    def store(self, df: DataFrame, batch: BatchId) -> None:
        self._counts.upsert(rates.window_counts(df), batch)

    def rates(self) -> DataFrame:
        counts = self._counts.read().drop("correct")
        return rates.counts_to_rates(counts).withColumnRenamed("dst_ip", "server_ip")


@dataclass(frozen=True)
class ClosedWindows(StreamJob):
    """Appends each window once, when event time is ``wait_seconds`` past its end.

    The watermark then evicts the window's state, and any late flows for that window are dropped.
    """

    servers: Servers
    wait_seconds: int = 10

    state_mode = "append"
    state_settings = _SMALL_STATE_SETTINGS

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            filter_valid_time(filter_to_servers(source, self.servers))
            .withColumn("instant", timestamp_seconds("second"))
            .withWatermark("instant", f"{self.wait_seconds} seconds")
            .groupBy(window("instant", f"{WINDOW_SECONDS} seconds"), "dst_ip")
            .agg(count("*").alias("flows"), count_if(is_attack()).alias("attacks"))
            .select(to_utc_ntz(col("window.start")), "dst_ip", "flows", "attacks")
            .toDF(*_CLOSED_WINDOWS_SCHEMA.names)
        )

    def store(self, df: DataFrame, batch: BatchId) -> None:
        append_once(df, f"{self.output}/closed_windows", batch.name)

    def windows(self) -> DataFrame:
        return read_appended(
            self.spark, f"{self.output}/closed_windows", _CLOSED_WINDOWS_SCHEMA
        )


@dataclass(frozen=True)
class RunningAccuracy(StreamJob):
    """Keeps two counts per label in state and records the top six labels after each batch."""

    classes: Classes

    state_mode = "complete"
    state_settings = _SMALL_STATE_SETTINGS

    @property
    def tables(self) -> ResultTables:
        return ResultTables(self.spark, self.output)

    def transform(self, source: DataFrame) -> DataFrame:
        return accuracy.class_totals(
            accuracy.with_predicted_label(source, self.classes)
        )

    def store(self, df: DataFrame, batch: BatchId) -> None:
        self.tables.class_totals.replace(df)
        record_accuracy(self.tables, self.tables.class_totals.read(), batch)

    def totals(self) -> DataFrame:
        return accuracy.with_accuracy_and_rank(self.tables.class_totals.read())


@dataclass(frozen=True)
class PredictionUpserts(StreamJob):
    """Upserts predictions with last-write-wins semantics, regardless of arrival order."""

    @property
    def table(self) -> KeyedTable:
        return ResultTables(self.spark, self.output).all_predictions

    @property
    def _refused_folder(self) -> str:
        return f"{self.output}/refused/stream"

    def store(self, df: DataFrame, batch: BatchId) -> None:
        append_once(df.where(~has_non_null_key()), self._refused_folder, batch.name)
        self._upsert(df, batch)

    def refused(self) -> DataFrame:
        return read_appended(self.spark, self._refused_folder, PREDICTION_LOG_SCHEMA)

    def _upsert(self, df: DataFrame, batch: BatchId) -> None:
        self.table.upsert(get_latest_writes(df), batch)


@dataclass(frozen=True)
class StoredAccuracy(PredictionUpserts):
    """Upserts predictions and records the hourly accuracy of the stored table.

    Each batch computes deltas for the rows it inserts and overwrites, avoiding a full recount. The
    job must be the table's only writer, and batches must arrive in ``written_at`` order.
    """

    classes: Classes

    @property
    def tables(self) -> ResultTables:
        return ResultTables(self.spark, self.output)

    def load(self, writes: DataFrame) -> None:
        """Backfill existing predictions before the stream starts. This is idempotent."""
        self.store(writes, BatchId("load", 0))

    def store(self, df: DataFrame, batch: BatchId) -> None:
        """Store a batch unless it is already committed.

        Each write reads only data that later writes modify, so a partial batch is safe to replay.
        """
        if not self.table.has_batch(batch):
            super().store(df, batch)

    def hourly_panels(self) -> DataFrame:
        return accuracy.explode_leaderboards(self.tables.hourly_panels.read())

    def _upsert(self, df: DataFrame, batch: BatchId) -> None:
        """Use the latest write per key and hour for both the hourly panels and the table merge."""
        hourly_writes = get_latest_writes(df.withColumn("hour", written_hour()), "hour")
        self.table.upsert(
            hourly_writes, batch, before_commit=partial(self._record, batch)
        )

    def _record(self, batch: BatchId, staged_df: DataFrame, days: list[str]) -> None:
        """Record accuracy deltas between the table and a staged, uncommitted batch."""
        stored_df = self.table.read(days)
        totals = self.tables.stored_totals
        writes = staged_df.select(*PREDICTION_LOG_SCHEMA.names)
        rejected_df = read_appended(
            self.spark, f"{self._refused_folder}/{batch.name}", PREDICTION_LOG_SCHEMA
        )
        with Steps(self.spark, "accuracy") as intermediates:
            hourly_deltas = intermediates.save(
                predictions.compute_hourly_deltas(
                    stored_df, writes, self.classes, rejected_df
                )
            )
            self.tables.hourly_panels.upsert(
                accuracy.build_hourly_leaderboards(totals.read(), hourly_deltas), batch
            )
            deltas = hourly_deltas.drop("hour")
            totals.update(
                lambda existing_df: sum_per_key(
                    existing_df.unionByName(deltas), ["flow_label"]
                ),
                batch,
            )


@dataclass(frozen=True)
class AttackerEstimates(StreamJob):
    """Maintains per-minute sketches of each server's attackers, mergeable into any window."""

    servers: Servers

    @property
    def _minutes(self) -> KeyedTable:
        return ResultTables(self.spark, self.output).attacker_sketches

    def transform(self, source: DataFrame) -> DataFrame:
        return source.where(is_attack()).select(
            "flow_time", "src_ip", "dst_ip", "prediction"
        )

    def store(self, df: DataFrame, batch: BatchId) -> None:
        self._minutes.upsert(
            sketches.build_minute_attacker_sketches(df, self.servers), batch
        )

    def estimates(self, window_minutes: int = 10) -> DataFrame:
        return sketches.estimate_sliding_window_attackers(
            self._minutes.read(), window_minutes
        )
