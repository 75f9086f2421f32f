"""Message topics between ingestion and scoring, backed by a directory or by Kafka."""

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from flowsentry.functions.times import WINDOW_SECONDS, to_utc_ntz
from flowsentry.schemas import FLOW_MESSAGES_SCHEMA
from flowsentry.storage.files import (
    append_once,
    literal_path,
    read_appended,
    watch_appended,
)

# Maximum consumer rate, in messages per second per topic partition.
RATE_CAP = 5_000

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class BatchLimit:
    """Size limits for a micro-batch that covers ``seconds`` of a topic.

    Kafka topics require the number of ``partitions``. For directory-backed topics, ``file_bytes``
    limits the size of the new files read per trigger.
    """

    rate_cap: int = RATE_CAP
    partitions: int | None = None
    seconds: int = WINDOW_SECONDS
    file_bytes: int | None = None

    @property
    def per_partition(self) -> int:
        return self.rate_cap * max(self.seconds, 1)

    @property
    def messages(self) -> int:
        """Message limit across all partitions, since Spark limits a Kafka batch as a whole."""
        if self.partitions is None:
            raise ValueError(
                "the rate cap of a Kafka topic needs its number of partitions"
            )
        return self.per_partition * self.partitions


def _with_file(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumn("file", col("_metadata.file_path"))


def read_message_files(spark: SparkSession, file_uris: Collection[str]) -> DataFrame:
    """Read messages from files listed by :meth:`FolderTopic.positions`, with a ``file`` column."""
    paths = (literal_path(unquote(uri)) for uri in sorted(file_uris))
    return _with_file(spark.read.schema(FLOW_MESSAGES_SCHEMA).parquet(*paths))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of JSON payloads with partition, offset and timestamp."""

    spark: SparkSession
    folder: str
    limit: BatchLimit = BatchLimit()

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        """Publish messages exactly once. Repeating a ``batch_name`` is a no-op."""
        append_once(
            messages_df.select(*FLOW_MESSAGES_SCHEMA.names), self.folder, batch_name
        )

    def read(self) -> DataFrame:
        return read_appended(self.spark, self.folder, FLOW_MESSAGES_SCHEMA)

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest, in micro-batches of whole files."""
        return watch_appended(
            self.spark, self.folder, FLOW_MESSAGES_SCHEMA, self.limit.file_bytes
        )

    def positions(self) -> DataFrame:
        """Stream message metadata and source ``file``, which jobs use to plan their batches."""
        return _with_file(self.stream()).select(
            "file", "topic_partition", "log_offset", "sent_at"
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the flow message schema."""
    partition = col("partition").cast("long")
    return records_df.select(
        xxhash64(partition, "offset").alias("message_id"),
        partition.alias("topic_partition"),
        col("offset").alias("log_offset"),
        to_utc_ntz(col("timestamp")).alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath."""

    spark: SparkSession
    brokers: str
    name: str
    limit: BatchLimit = BatchLimit()

    @property
    def read_options(self) -> dict[str, str]:
        """Kafka source options. ``minPartitions`` splits a skewed topic partition across tasks."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    @property
    def stream_options(self) -> dict[str, str]:
        return self.read_options | {"maxOffsetsPerTrigger": str(self.limit.messages)}

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        """Publish messages at least once, keyed by batch name, source file and line."""
        key = concat_ws("/", lit(batch_name), "topic_partition", "log_offset")
        (
            messages_df.select(key.alias("key"), col("payload").alias("value"))
            .write.format("kafka")
            .options(**{"kafka.bootstrap.servers": self.brokers, "topic": self.name})
            .save()
        )

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options)
        )

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset, subject to the rate limit."""
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.stream_options)
        )


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, address: str, limit: BatchLimit = BatchLimit()
) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic, or a path as a folder topic."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address, limit)
    brokers, _, topic_name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (brokers and topic_name):
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, not {address}")
    return KafkaTopic(spark, brokers, topic_name, limit)
