"""Streaming jobs that score messages with the saved model."""

import time
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from flowsentry.functions.verdicts import is_attack, over_limit
from flowsentry.ml.forest import AttackModel
from flowsentry.ml.store import ModelStore
from flowsentry.operators.messages import (
    parse_messages,
    decode_valid_flows,
    filter_malformed_messages,
)
from flowsentry.schemas import (
    DOUBLE,
    FEATURES,
    FLOW_MESSAGES_SCHEMA,
    INT,
    LONG,
    STRING,
    TEXT_COLUMNS,
    TIME,
    Servers,
    schema_of,
)
from flowsentry.session import cached, create_summary_df
from flowsentry.storage.files import append_once, read_appended
from flowsentry.storage.tables import BatchId
from flowsentry.streaming.job import StreamJob

SCORED_MESSAGES_SCHEMA = schema_of(
    message_id=LONG,
    flow_time=STRING,
    src_ip=STRING,
    dst_ip=STRING,
    flow_label=STRING,
    prediction=INT,
    predicted_label=STRING,
    model_version=INT,
)
_BATCH_COUNTS_SCHEMA = schema_of(
    batch_id=LONG,
    reported_at=TIME,
    elapsed_seconds=DOUBLE,
    batch_flows=LONG,
    server_ip=STRING,
    flows=LONG,
    attacks=LONG,
)


def score_messages(messages: DataFrame, model: AttackModel) -> DataFrame:
    """Add parsed text fields and predictions. Predictions are only valid for ``readable`` rows."""
    return model.score(parse_messages(messages).fillna(0, FEATURES)).select(
        *messages.columns,
        "readable",
        *TEXT_COLUMNS.values(),
        "prediction",
        "predicted_label",
        lit(model.version).alias("model_version"),
    )


@dataclass(frozen=True)
class MessageScoring(StreamJob):
    """Appends a prediction for each parseable message and quarantines malformed ones.

    A newly saved model is loaded on restart, or on the next batch when reading a folder topic.
    """

    models: ModelStore

    def transform(self, source: DataFrame) -> DataFrame:
        malformed_payload = when(~col("readable"), col("payload"))
        return score_messages(source, self.models.load()).withColumn(
            "payload", malformed_payload
        )

    def store(self, df: DataFrame, batch: BatchId) -> None:
        with cached(df):
            predictions = df.where("readable").select(*SCORED_MESSAGES_SCHEMA.names)
            append_once(predictions, f"{self.output}/verdicts", batch.name)
            append_once(
                filter_malformed_messages(df), f"{self.output}/unreadable", batch.name
            )

    def verdicts(self) -> DataFrame:
        return read_appended(
            self.spark, f"{self.output}/verdicts", SCORED_MESSAGES_SCHEMA
        )

    def unreadable(self) -> DataFrame:
        return read_appended(
            self.spark, f"{self.output}/unreadable", FLOW_MESSAGES_SCHEMA
        )


@dataclass(frozen=True)
class BatchRates(StreamJob):
    """Reports each batch's wall-clock scoring throughput, overall and per server.

    These rates measure cluster throughput. Server load is measured in event time instead.
    """

    models: ModelStore
    servers: Servers

    def transform(self, source: DataFrame) -> DataFrame:
        server_ip = when(col("dst_ip").isin(*self.servers), col("dst_ip"))
        scored_df = self.models.load().score(decode_valid_flows(source))
        return scored_df.select(server_ip.alias("server_ip"), "prediction")

    def store(self, df: DataFrame, batch: BatchId) -> None:
        """Time the batch and append its per-server counts.

        The timed aggregation triggers scoring and collects at most one row per server, plus one
        for all other destinations.
        """
        start_time = time.perf_counter()
        counts = (
            df.groupBy("server_ip").agg(count("*"), count_if(is_attack())).collect()
        )
        elapsed = time.perf_counter() - start_time
        counts_by_server = {
            server_ip: (flows, attacks) for server_ip, flows, attacks in counts
        }
        now = datetime.now(UTC).replace(tzinfo=None)
        batch_stats = (
            batch.number,
            now,
            elapsed,
            sum(flows for flows, _ in counts_by_server.values()),
        )
        report_rows = [
            (*batch_stats, server, *counts_by_server.get(server, (0, 0)))
            for server in self.servers
        ]
        report_df = create_summary_df(
            self.spark, report_rows, _BATCH_COUNTS_SCHEMA
        ).coalesce(1)
        append_once(report_df, f"{self.output}/batch_rates", batch.name)

    def reports(self) -> DataFrame:
        elapsed = col("elapsed_seconds")
        return read_appended(
            self.spark, f"{self.output}/batch_rates", _BATCH_COUNTS_SCHEMA
        ).withColumns(
            {
                "traffic_per_sec": col("flows") / elapsed,
                "attacks_per_sec": col("attacks") / elapsed,
                "over_limit": over_limit(col("flows") / elapsed),
                "scored_per_sec": col("batch_flows") / elapsed,
            }
        )
