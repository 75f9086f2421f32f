"""Result tables written by batch and streaming jobs and read by the dashboard."""

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from flowsentry.functions.times import seconds_to_date, event_date
from flowsentry.operators.accuracy import PERCENT_COLUMNS, TOTAL_COLUMNS
from flowsentry.operators.merging import latest_per_key, sum_per_key
from flowsentry.operators.predictions import PREDICTION_KEY
from flowsentry.operators.sessions import HOST_PAIR, SESSION_GAP_SECONDS, merge_sessions
from flowsentry.operators.sketches import merge_sketches
from flowsentry.schemas import (
    BINARY,
    DOUBLE,
    FLOAT,
    LONG,
    RATE_COLUMNS,
    STRING,
    TIME,
    schema_of,
)
from flowsentry.storage.tables import KeyedTable, StoredTable

# Live stream predictions store their message's timestamp, partition and offset as ``written_at``,
# ``topic_partition`` and ``write_id``, along with the label assigned by the model that scored them.
LIVE_COLUMNS = {"topic_partition": LONG, "predicted_label": STRING}
PREDICTIONS_SCHEMA = schema_of(
    flow_time=STRING,
    src_ip=STRING,
    dst_ip=STRING,
    flow_label=STRING,
    prediction=FLOAT,
    write_id=LONG,
    written_at=TIME,
    **LIVE_COLUMNS,
)
WIDE_RATES_SCHEMA = schema_of(
    snapshot_id=LONG, taken_at=TIME, **dict.fromkeys(RATE_COLUMNS.values(), DOUBLE)
)
ACCURACY_SCHEMA = schema_of(
    batch_end=TIME,
    **dict.fromkeys(PERCENT_COLUMNS, STRING),
    **dict.fromkeys(TOTAL_COLUMNS, LONG),
)
WINDOW_COUNTS_SCHEMA = schema_of(
    window=LONG, dst_ip=STRING, flows=LONG, attacks=LONG, correct=LONG
)
CLASS_TOTALS_SCHEMA = schema_of(flow_label=STRING, flows=LONG, correct=LONG)
ARRIVAL_COUNT_COLUMNS = {
    "window": LONG,
    "dst_ip": STRING,
    "flows": LONG,
    "attacks": LONG,
}
HOURLY_PANELS_SCHEMA = schema_of(
    hour=LONG,
    board=ArrayType(schema_of(place=LONG, flow_label=STRING, flows=LONG, correct=LONG)),
)
SESSIONS_SCHEMA = schema_of(
    src_ip=STRING,
    dst_ip=STRING,
    started=LONG,
    ended=LONG,
    attacks=LONG,
    kinds=ArrayType(FLOAT),
)
MINUTE_SKETCHES_SCHEMA = schema_of(
    window=LONG, server_ip=STRING, attacks=LONG, attackers=BINARY
)

TABLE_NAMES = (
    "all_predictions",
    "count_attack",
    "count_traffic",
    "pred_accuracy",
    "window_counts",
    "arrival_counts",
    "recent_counts",
    "class_totals",
    "stored_totals",
    "hourly_panels",
    "sessions",
    "attacker_sketches",
)


class ResultTables:
    """Catalog of the result tables at one location, with their schemas, keys and merge logic."""

    def __init__(
        self, spark: SparkSession, location: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        self.spark = spark
        self.location = location
        self._gap_seconds = gap_seconds

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "ResultTables":
        """Open the tables, raising if none exist so a mistyped path won't look like no traffic."""
        tables = cls(spark, location)
        if not any(table.exists() for table in tables):
            raise FileNotFoundError(f"no result tables are stored at {location}")
        return tables

    def __getitem__(self, name: str) -> KeyedTable | StoredTable:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        return getattr(self, name)

    def __iter__(self) -> Iterator[KeyedTable | StoredTable]:
        return (self[name] for name in TABLE_NAMES)

    def create(self) -> None:
        """Create the dashboard's four main tables if they do not exist."""
        for name in TABLE_NAMES[:4]:
            self[name].create()

    def compact(self, before: date | None = None) -> list[str]:
        """Compact the pending batches of all tables and return the obsolete directories.

        With ``before``, prediction batches written on or after that date stay pending.
        Safe to run while streams are writing.
        """
        is_before_cutoff = None if before is None else col("written_at") < before
        for name in TABLE_NAMES:
            if isinstance(table := self[name], KeyedTable):
                table.compact(is_before_cutoff if name == "all_predictions" else None)
        return [directory for table in self for directory in table.obsolete_folders()]

    @property
    def all_predictions(self) -> KeyedTable:
        """One prediction per flow time, source and destination. The last write wins."""
        return self._table(
            "all_predictions",
            schema=PREDICTIONS_SCHEMA,
            key=PREDICTION_KEY,
            merge=partial(
                latest_per_key, order=["written_at", "topic_partition", "write_id"]
            ),
            partition=event_date(col("flow_time")),
            partition_from_key=True,
        )

    @property
    def count_attack(self) -> KeyedTable:
        """Snapshots of the predicted attacks per second, one column per server."""
        return self._wide_rates("count_attack")

    @property
    def count_traffic(self) -> KeyedTable:
        """Snapshots of the total flows per second, one column per server."""
        return self._wide_rates("count_traffic")

    @property
    def pred_accuracy(self) -> KeyedTable:
        """Per-class and combined accuracy and totals for the top six classes after each batch."""
        return self._table(
            "pred_accuracy",
            schema=ACCURACY_SCHEMA,
            key=["batch_end"],
            partition=col("batch_end").cast("date"),
        )

    @property
    def window_counts(self) -> KeyedTable:
        """Counts per server and event-time window. Upserts are additive to handle late flows."""
        return self._table(
            "window_counts",
            schema=WINDOW_COUNTS_SCHEMA,
            key=["window", "dst_ip"],
            merge=sum_per_key,
            partition=seconds_to_date(col("window")),
        )

    @property
    def arrival_counts(self) -> KeyedTable:
        """Counts per server and ingestion-time window (when the topic received the messages)."""
        return self._table(
            "arrival_counts",
            schema=schema_of(**ARRIVAL_COUNT_COLUMNS),
            key=["window", "dst_ip"],
            merge=sum_per_key,
            partition=seconds_to_date(col("window")),
        )

    @property
    def recent_counts(self) -> StoredTable:
        """Arrival counts from the ``current`` window on; a small table for the live rate panel."""
        schema = schema_of(**ARRIVAL_COUNT_COLUMNS, current=LONG)
        return StoredTable(self.spark, f"{self.location}/recent_counts", schema)

    @property
    def class_totals(self) -> StoredTable:
        """Flow and correct prediction counts per true class, over all rows a stream processed."""
        return StoredTable(
            self.spark, f"{self.location}/class_totals", CLASS_TOTALS_SCHEMA
        )

    @property
    def stored_totals(self) -> StoredTable:
        """Class totals over the stored predictions, excluding those that were overwritten."""
        return StoredTable(
            self.spark, f"{self.location}/stored_totals", CLASS_TOTALS_SCHEMA
        )

    @property
    def hourly_panels(self) -> KeyedTable:
        """The top classes among the stored predictions at the end of each hour."""
        return self._table("hourly_panels", schema=HOURLY_PANELS_SCHEMA, key=["hour"])

    @property
    def sessions(self) -> KeyedTable:
        """Attack sessions per source and destination, merged when within the session gap."""
        merge = partial(merge_sessions, gap_seconds=self._gap_seconds)
        return self._table(
            "sessions", schema=SESSIONS_SCHEMA, key=HOST_PAIR, merge=merge
        )

    @property
    def attacker_sketches(self) -> KeyedTable:
        """Sketches of the distinct attackers per server and minute."""
        return self._table(
            "attacker_sketches",
            schema=MINUTE_SKETCHES_SCHEMA,
            key=["window", "server_ip"],
            merge=merge_sketches,
            partition=seconds_to_date(col("window")),
        )

    def _wide_rates(self, name: str) -> KeyedTable:
        """Return a rate table. A rewritten snapshot keeps its timestamp and thus its partition."""
        return self._table(
            name,
            schema=WIDE_RATES_SCHEMA,
            key=["snapshot_id"],
            partition=col("taken_at").cast("date"),
        )

    def _table(self, name: str, **table_options) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.location}/{name}", **table_options)
