"""Server overload detection and adaptive rate limits derived from historical traffic."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnan,
    lag,
    lit,
    posexplode,
    spark_partition_id,
    stddev_pop,
    struct,
    when,
)

from flowsentry.functions.numbers import finite
from flowsentry.functions.times import seconds_between
from flowsentry.functions.verdicts import RATE_LIMIT
from flowsentry.operators.ordering import before
from flowsentry.operators.snapshots import explode_server_rates
from flowsentry.schemas import (
    DOUBLE,
    INT,
    LONG,
    RATE_COLUMNS,
    STRING,
    Servers,
    schema_of,
)
from flowsentry.session import create_summary_df

_READING_COLUMNS = ("taken_at", "snapshot_id", "rate")
_ADAPTIVE_LIMITS_SCHEMA = schema_of(
    server_ip=STRING,
    rounds=INT,
    kept=LONG,
    dropped=LONG,
    usual_rate=DOUBLE,
    rate_limit=DOUBLE,
)


def _partition_readings(traffic: DataFrame, servers: Servers) -> DataFrame:
    """Return each server's non-missing rates, with a time-ordered partition ID in ``lane``.

    Range partitioning keeps the partitions balanced, even when many snapshots share a timestamp.
    """
    return (
        traffic.repartitionByRange("taken_at", "snapshot_id")
        .withColumn("lane", spark_partition_id())
        .select(
            "lane", "taken_at", "snapshot_id", explode_server_rates(servers, rate="")
        )
        .where(col("rate").isNotNull() & ~isnan("rate"))
        .select("server_ip", "lane", *_READING_COLUMNS)
    )


def _merge_episode_segments(segments: DataFrame) -> DataFrame:
    """Within each ``lane``, merge an episode's consecutive segments up to the one that clears it."""
    preceding_rows = before(Window.partitionBy("server_ip", "lane").orderBy("position"))
    return (
        segments.withColumn("stretch", F.count("cleared").over(preceding_rows))
        .groupBy("server_ip", "lane", "stretch")
        .agg(
            F.min("position").alias("position"),
            F.min("raised").alias("raised"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.min("cleared").alias("cleared"),
            F.sum("snapshots").alias("snapshots"),
            F.max("peak_rate").alias("peak_rate"),
        )
    )


def _build_episodes(readings: DataFrame, limit: float) -> DataFrame:
    """Return one row per episode, with the readings that ``raised`` and ``cleared`` it.

    Partitions are processed in parallel. Only the first and last segment of each can belong to an
    episode that spans partitions, so only those are merged in one shared partition per server.
    """
    is_overloaded = col("rate") > limit
    reading = struct(*_READING_COLUMNS)
    partition_window = Window.partitionBy("server_ip", "lane").orderBy(
        "taken_at", "snapshot_id"
    )
    segments = (
        readings.withColumn(
            "may_clear", lag(is_overloaded, 1, True).over(partition_window)
        )
        .where(is_overloaded | col("may_clear"))
        .select(
            "server_ip",
            "lane",
            struct("taken_at", "snapshot_id").alias("position"),
            when(is_overloaded, reading).alias("raised"),
            when(is_overloaded, col("taken_at")).alias("last_seen_at"),
            when(~is_overloaded, reading).alias("cleared"),
            is_overloaded.cast("long").alias("snapshots"),
            when(is_overloaded, col("rate")).alias("peak_rate"),
        )
    )
    is_interior = (col("stretch") > 0) & col("cleared").isNotNull()
    merged = _merge_episode_segments(segments).withColumn(
        "lane", when(is_interior, col("lane"))
    )
    return _merge_episode_segments(merged).where(col("snapshots") > 0)


def overload_episodes(
    traffic: DataFrame, servers: Servers, limit: float = RATE_LIMIT
) -> DataFrame:
    """Find runs of consecutive rates above the limit. Missing rates neither count nor end a run."""
    return _build_episodes(_partition_readings(traffic, servers), limit).select(
        "server_ip",
        col("raised.snapshot_id").alias("first_snapshot_id"),
        col("raised.taken_at").alias("started_at"),
        "last_seen_at",
        col("cleared.taken_at").alias("cleared_at"),
        "snapshots",
        "peak_rate",
    )


def build_overload_alerts(
    traffic: DataFrame,
    servers: Servers,
    open_alerts: DataFrame,
    limit: float = RATE_LIMIT,
) -> DataFrame:
    """Return the alerts raised or cleared by new snapshots, given the alerts that are still open."""
    prior_readings = open_alerts.select(
        "server_ip", lit(-1).alias("lane"), *_READING_COLUMNS
    )
    episodes = _build_episodes(
        _partition_readings(traffic, servers).unionByName(prior_readings), limit
    )
    duration_seconds = seconds_between(col("raised.taken_at"), col("cleared.taken_at"))
    return (
        episodes.withColumn("lasted", duration_seconds)
        .unpivot(["server_ip", "lasted"], ["raised", "cleared"], "alert", "reading")
        .where(col("reading").isNotNull())
        .select(
            "server_ip",
            "reading.*",
            "alert",
            when(col("alert") == "cleared", col("lasted")).alias("overloaded_seconds"),
        )
        .join(open_alerts, ["server_ip", "snapshot_id"], "left_anti")
    )


@dataclass
class _SigmaClipState:
    """Iterative sigma-clipping state for one server's rates."""

    rounds: int = 0
    values: int = 0
    kept: int = 0
    mean: float | None = None
    bound: float | None = None
    ceiling: float = math.inf


def compute_adaptive_limits(
    traffic: DataFrame, servers: Servers, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each server's alert limit as mean + ``num_stddevs`` * stddev, using sigma clipping.

    Rates above the bound are dropped and the bound is recomputed until nothing is dropped. Each
    iteration is one aggregation that returns a row per server and skips converged servers.
    """
    states = {server_ip: _SigmaClipState() for server_ip in servers}
    pending = list(servers)
    while pending:
        rates = array(*(RATE_COLUMNS[servers[server_ip]] for server_ip in pending))
        upper_bounds = lit([states[server_ip].ceiling for server_ip in pending])
        rate = col("rate").cast("double")
        stats = (
            traffic.select(posexplode(rates).alias("server", "rate"))
            .where(finite(rate, "double") <= upper_bounds[col("server")])
            .groupBy("server")
            .agg(F.count("*"), avg(rate), stddev_pop(rate), F.min(rate), F.max(rate))
            .collect()
        )
        unconverged = []
        for server_index, count, mean, stddev, min_rate, max_rate in stats:
            state = states[pending[server_index]]
            state.rounds += 1
            state.values, state.kept, state.mean = max(state.values, count), count, mean
            state.bound = state.ceiling = max(mean + num_stddevs * stddev, min_rate)
            if max_rate > state.bound:
                unconverged.append(pending[server_index])
        pending = sorted(unconverged)
    rows = [
        (
            server_ip,
            final.rounds,
            final.kept,
            final.values - final.kept,
            final.mean,
            final.bound,
        )
        for server_ip, final in states.items()
    ]
    return create_summary_df(traffic.sparkSession, rows, _ADAPTIVE_LIMITS_SCHEMA)
