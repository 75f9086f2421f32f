"""Streaming jobs that reduce traffic data to overload alerts and attack sessions for admins."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowsentry.functions.verdicts import RATE_LIMIT
from flowsentry.operators import sessions
from flowsentry.operators.events import filter_attacks_with_endpoints
from flowsentry.operators.merging import latest_per_key
from flowsentry.operators.overloads import build_overload_alerts
from flowsentry.schemas import DOUBLE, FLOAT, LONG, STRING, TIME, Servers, schema_of
from flowsentry.session import cached
from flowsentry.storage.files import append_once, read_appended
from flowsentry.storage.results import ResultTables
from flowsentry.storage.tables import BatchId, KeyedTable, StoredTable
from flowsentry.streaming.job import StreamJob

_ALERTS_SCHEMA = schema_of(
    server_ip=STRING,
    snapshot_id=LONG,
    taken_at=TIME,
    rate=FLOAT,
    alert=STRING,
    overloaded_seconds=DOUBLE,
)


@dataclass(frozen=True)
class OverloadAlerts(StreamJob):
    """Appends an alert whenever a server's traffic rate crosses the limit in either direction.

    Snapshots must arrive in time order. The only state is each server's latest alert. It is stored
    in a table so that a micro-batch is processed in parallel rather than as one group per server.
    """

    servers: Servers
    limit: float = RATE_LIMIT

    @property
    def _last_alerts(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/last_alerts", _ALERTS_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        changes_df = build_overload_alerts(
            batch_df, self.servers, self.open_alerts(), self.limit
        )
        with cached(changes_df.to(_ALERTS_SCHEMA)) as alerts_df:
            append_once(alerts_df, f"{self.output}/alerts", batch_id.name)
            order_by = ["taken_at", "snapshot_id"]
            self._last_alerts.update(
                lambda df: latest_per_key(df.union(alerts_df), ["server_ip"], order_by),
                batch_id,
            )

    def open_alerts(self) -> DataFrame:
        return self._last_alerts.read().where(col("alert") == "raised")

    def alerts(self) -> DataFrame:
        return read_appended(self.spark, f"{self.output}/alerts", _ALERTS_SCHEMA)


@dataclass(frozen=True)
class AttackSessions(StreamJob):
    """Maintains a table of attack sessions per source and destination.

    Each micro-batch appends its own sessions without reading existing ones. The table merges
    sessions within the session gap, so arbitrarily late flows still extend or bridge sessions.
    """

    gap_seconds: int = sessions.SESSION_GAP_SECONDS

    @property
    def _table(self) -> KeyedTable:
        return ResultTables(self.spark, self.output, self.gap_seconds).sessions

    def transform(self, source_df: DataFrame) -> DataFrame:
        return filter_attacks_with_endpoints(source_df).select(
            *sessions.HOST_PAIR, "flow_time", "prediction"
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        spans_df = sessions.build_attack_spans(batch_df, self.gap_seconds)
        self._table.upsert(
            sessions.merge_sessions(spans_df, gap_seconds=self.gap_seconds), batch_id
        )

    def sessions(self) -> DataFrame:
        return sessions.format_sessions(self._table.read())
