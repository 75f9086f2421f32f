"""Streaming jobs that keep the dashboard tables up to date.

Dashboard rates use the topic's ingestion time, which producers cannot control. They show the latest
complete window: a later window has started, and the rate limit is not deferring any of its messages.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from flowsentry.functions.times import event_second
from flowsentry.functions.verdicts import is_correct
from flowsentry.jobs.publishing import upsert_wide_rates
from flowsentry.ml.store import ModelStore
from flowsentry.operators import arrivals, rates
from flowsentry.operators.accuracy import class_totals
from flowsentry.operators.events import filter_to_servers
from flowsentry.operators.merging import sum_per_key
from flowsentry.operators.predictions import has_non_null_key
from flowsentry.schemas import FLOW_MESSAGES_SCHEMA, STRING, Servers, schema_of
from flowsentry.session import cached, run_concurrently
from flowsentry.storage.files import append_once, read_appended
from flowsentry.storage.results import ResultTables
from flowsentry.storage.tables import BatchId
from flowsentry.streaming.job import StreamJob
from flowsentry.streaming.metrics import record_accuracy
from flowsentry.streaming.pacing import oldest_backlog_time
from flowsentry.streaming.scoring import score_messages

Writer = Callable[[DataFrame, BatchId], None]

_QUARANTINE_SCHEMA = StructType([*FLOW_MESSAGES_SCHEMA, *schema_of(fault=STRING)])


@dataclass(frozen=True)
class _DashboardScoringJob(StreamJob):
    """Scores each message once, quarantines invalid messages and runs writers concurrently."""

    models: ModelStore
    servers: Servers

    @property
    def tables(self) -> ResultTables:
        return ResultTables(self.spark, self.output)

    def quarantined(self) -> DataFrame:
        return read_appended(
            self.spark, f"{self.output}/quarantine", _QUARANTINE_SCHEMA
        )

    def _scored(self, source: DataFrame, quarantine_reason: Column) -> DataFrame:
        messages = source.withColumn("backlog_since", oldest_backlog_time(source))
        return (
            score_messages(messages, self.models.load())
            .withColumn("fault", quarantine_reason)
            .withColumn("payload", when(col("fault").isNotNull(), col("payload")))
        )

    def _write(self, df: DataFrame, batch: BatchId, *writers: Writer) -> None:
        with cached(df):
            invalid_df = df.where(col("fault").isNotNull()).select(
                *_QUARANTINE_SCHEMA.names
            )
            append_once(invalid_df, f"{self.output}/quarantine", batch.name)
            run_concurrently(
                self.spark, (partial(writer, df, batch) for writer in writers)
            )

    def _store_recent_counts(self, df: DataFrame, batch: BatchId) -> None:
        counts = arrivals.arrival_counts(df, self.servers)
        self.tables.recent_counts.update(
            partial(arrivals.advance, counts=counts), batch
        )


@dataclass(frozen=True)
class LiveRates(_DashboardScoringJob):
    """Maintains the rate panel and its window history without storing predictions."""

    def transform(self, source: DataFrame) -> DataFrame:
        return self._scored(source, when(~col("readable"), "unreadable"))

    def store(self, df: DataFrame, batch: BatchId) -> None:
        self._write(df, batch, self._store_history, self._store_recent_counts)

    def _store_history(self, df: DataFrame, batch: BatchId) -> None:
        counts = arrivals.arrival_counts(df, self.servers)
        self.tables.arrival_counts.upsert(
            counts.where(col("dst_ip").isNotNull()), batch
        )

    def rates(self) -> DataFrame:
        """Return per-server rates for the current window and all earlier non-empty windows."""
        history = self.tables.arrival_counts.read()
        recent_counts = self.tables.recent_counts.read()
        return arrivals.compute_rate_history(history, recent_counts, self.servers)


@dataclass(frozen=True)
class ServerMonitor(_DashboardScoringJob):
    """Maintains predictions, the rate panel, event-time rates and running accuracy.

    Invalid messages are quarantined but excluded only from the affected outputs. A message with an
    invalid timestamp has no event-time window, but its prediction is stored and counts for accuracy.
    """

    def transform(self, source: DataFrame) -> DataFrame:
        quarantine_reason = (
            when(~col("readable"), "unreadable")
            .when(event_second(col("flow_time")).isNull(), "invalid_time")
            .when(~has_non_null_key(), "missing_address")
        )
        return self._scored(source, quarantine_reason)

    def store(self, df: DataFrame, batch: BatchId) -> None:
        writers = self._store_predictions, self._store_counts, self._store_accuracy
        self._write(df, batch, self._store_current_rates, *writers)

    def _store_predictions(self, df: DataFrame, batch: BatchId) -> None:
        writes = df.withColumnsRenamed(
            {"sent_at": "written_at", "log_offset": "write_id"}
        )
        self.tables.all_predictions.upsert(
            writes.where("readable").where(has_non_null_key()), batch
        )

    def _store_counts(self, df: DataFrame, batch: BatchId) -> None:
        server_flows = filter_to_servers(df.where("readable"), self.servers)
        counts = rates.window_counts(server_flows, also_count={"correct": is_correct()})
        self.tables.window_counts.upsert(counts, batch)

    def _store_current_rates(self, df: DataFrame, batch: BatchId) -> None:
        """Update recent counts and upsert the panel's current rates into both snapshot tables."""
        self._store_recent_counts(df, batch)
        current_counts = arrivals.get_current_counts(self.tables.recent_counts.read())
        upsert_wide_rates(
            self.tables, rates.pivot_rates(current_counts, self.servers), batch
        )

    def _store_accuracy(self, df: DataFrame, batch: BatchId) -> None:
        totals = self.tables.class_totals
        deltas = class_totals(df.where("readable"))
        totals.update(
            lambda existing_df: sum_per_key(
                existing_df.unionByName(deltas), ["flow_label"]
            ),
            batch,
        )
        record_accuracy(self.tables, totals.read(), batch)

    def rates(self) -> DataFrame:
        """Return counts, rates and correct-prediction counts per server and event-time window."""
        counts = self.tables.window_counts.read()
        return rates.counts_to_rates(counts).withColumnRenamed("dst_ip", "server_ip")
