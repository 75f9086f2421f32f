"""Streaming jobs for backlog catch-up and message deduplication."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    sha2,
    unhex,
)
from pyspark.sql.types import StructType

from flowsentry.operators.messages import parse_messages
from flowsentry.schemas import FLOW_MESSAGES_SCHEMA, LONG, TIME, schema_of
from flowsentry.session import create_summary_df
from flowsentry.sources.topics import Topic
from flowsentry.storage.files import Files, append_once, read_appended
from flowsentry.storage.tables import BatchId
from flowsentry.streaming.job import StreamJob

_OFFSET_RANGES_SCHEMA = schema_of(
    batch_id=LONG,
    topic_partition=LONG,
    messages=LONG,
    readable=LONG,
    first_offset=LONG,
    last_offset=LONG,
)
_DUPLICATE_STATS_SCHEMA = schema_of(
    least_message_id=LONG, copies=LONG, first_sent_at=TIME, last_sent_at=TIME
)
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class BacklogCatchUp(StreamJob):
    """Records each micro-batch's offset ranges and publishes its messages to ``forward_to``, if set."""

    forward_to: Topic | None = None

    def store(self, df: DataFrame, batch: BatchId) -> None:
        if self.forward_to is not None:
            self.forward_to.publish(df, batch.name)
        ranges = (
            parse_messages(df, titles=())
            .groupBy(
                lit(batch.number).cast("long").alias("batch_id"), "topic_partition"
            )
            .agg(
                count("*").alias("messages"),
                count_if("readable").alias("readable"),
                F.min("log_offset").alias("first_offset"),
                F.max("log_offset").alias("last_offset"),
            )
        )
        append_once(ranges, f"{self.output}/offset_ranges", batch.name)

    def offset_ranges(self) -> DataFrame:
        """Return the offset range and message counts for each batch and topic partition."""
        return read_appended(
            self.spark, f"{self.output}/offset_ranges", _OFFSET_RANGES_SCHEMA
        )


@dataclass(frozen=True)
class MessageDeduplicator(StreamJob):
    """Forwards each distinct payload once and counts its occurrences.

    Duplicates can arrive at any time, so state never expires. It holds a SHA-256 digest and a few
    aggregates per payload, in RocksDB unless the session configures another state store. Unlike
    ``dropDuplicates``, the aggregation combines duplicates map-side and does not shuffle payloads.
    """

    forward_to: Topic

    state_mode = "update"
    state_settings = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}

    def transform(self, source: DataFrame) -> DataFrame:
        """Union the incoming messages with payload-free marker rows holding the IDs to forward.

        ``current_timestamp`` is constant within a micro-batch, so it identifies the payloads that
        no earlier batch contained.
        """
        messages = source.where(col("payload").isNotNull())
        payload_stats = (
            messages.withColumn("batch", current_timestamp())
            .groupBy(unhex(sha2("payload", 256)).alias("digest"))
            .agg(
                F.min("message_id").alias("message_id"),
                count("*").alias("copies"),
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                (F.min("batch") == F.max("batch")).alias("is_new"),
            )
        )
        return payload_stats.where("is_new").unionByName(
            messages, allowMissingColumns=True
        )

    def store(self, df: DataFrame, batch: BatchId) -> None:
        messages = df.where(col("payload").isNotNull()).select(
            *FLOW_MESSAGES_SCHEMA.names
        )
        new_messages = messages.join(df.where("is_new"), "message_id", "left_semi")
        self.forward_to.publish(new_messages, batch.name)

    def copies(self) -> DataFrame:
        """Read the duplicate statistics for each distinct payload from the state store."""
        if not Files(self.spark, self.output).names(f"{self.checkpoint}/commits"):
            return create_summary_df(self.spark, [], _DUPLICATE_STATS_SCHEMA)
        state_schema = StructType(
            [
                *_DUPLICATE_STATS_SCHEMA,
                *StructType.fromDDL("first timestamp, last timestamp"),
            ]
        )
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        stats_df = state_df.select(col("value").cast(state_schema).alias("figures"))
        return stats_df.select("figures.*").select(*_DUPLICATE_STATS_SCHEMA.names)
