"""Queries on server load, based on scored flows and rate snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsentry.jobs import publishing
from flowsentry.operators import forecasts, overloads, rates, snapshots
from flowsentry.schemas import RATE_COLUMNS
from flowsentry.sources.tables import read_classes, read_servers, read_table
from flowsentry.storage.results import ResultTables
from flowsentry.storage.scratch import scratch_folder


def _read_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "attack_snapshots"),
        read_table(spark, data_dir, "traffic_snapshots"),
    )


def server_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows and predicted attacks per destination."""
    flows = read_table(spark, data_dir, "prediction_log")
    return rates.compute_destination_totals(flows, read_servers(spark, data_dir))


def server_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attacks and traffic per second for each destination and 5-second window."""
    flows = read_table(spark, data_dir, "prediction_log")
    return publishing.compute_destination_rates(
        flows, scratch_folder(spark, "invalid-times")
    )


def window_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which windows had traffic and attacks on every server, and which servers were idle."""
    flows = read_table(spark, data_dir, "prediction_log")
    return rates.window_completeness(flows, read_servers(spark, data_dir))


def attack_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly distribution of attack types per server."""
    flows = read_table(spark, data_dir, "prediction_log")
    return rates.compute_attack_mix(
        flows, read_servers(spark, data_dir), read_classes(spark, data_dir)
    )


def server_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least 30 minutes when a server was idle while others received traffic."""
    flows = read_table(spark, data_dir, "prediction_log")
    return rates.detect_idle_periods(flows, read_servers(spark, data_dir))


def publish_rate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's two wide rate tables from scored flows, and return their union."""
    tables = ResultTables(spark, scratch_folder(spark, "results"))
    flows = read_table(spark, data_dir, "prediction_log")
    publishing.publish_rates(tables, flows, read_servers(spark, data_dir))
    return snapshots.union_metrics(
        tables.count_attack.read(), tables.count_traffic.read()
    ).select("metric", col("taken_at").alias("window_end"), *RATE_COLUMNS.values())


def rate_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rates and peaks by minute, hour and day, per server and overall."""
    flows = read_table(spark, data_dir, "prediction_log")
    return rates.rate_rollups(flows, read_servers(spark, data_dir))


def server_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily load percentiles and time above the overload threshold per server."""
    flows = read_table(spark, data_dir, "prediction_log")
    return rates.compute_daily_load_percentiles(flows, read_servers(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each server's per-minute traffic with its trailing one-hour baseline."""
    flows = read_table(spark, data_dir, "prediction_log")
    return rates.traffic_spikes(flows, read_servers(spark, data_dir))


def dashboard_server_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's latest attack and traffic rates, flagging those above the threshold."""
    return snapshots.get_latest_rates(
        *_read_snapshots(spark, data_dir), read_servers(spark, data_dir)
    )


def snapshots_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide rate history to one row per snapshot and server."""
    return snapshots.unpivot_snapshots(
        *_read_snapshots(spark, data_dir), read_servers(spark, data_dir)
    )


def snapshot_attack_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attack share of each server's load by aligning the snapshot tables on time."""
    return snapshots.attack_share(
        *_read_snapshots(spark, data_dir), read_servers(spark, data_dir)
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between snapshots during which the dashboard showed stale rates."""
    return snapshots.detect_outages(*_read_snapshots(spark, data_dir))


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a server exceeded the overload threshold."""
    traffic = read_table(spark, data_dir, "traffic_snapshots")
    return overloads.overload_episodes(traffic, read_servers(spark, data_dir))


def adaptive_rate_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an alert threshold for each server from its traffic history."""
    traffic = read_table(spark, data_dir, "traffic_snapshots")
    return overloads.compute_adaptive_limits(traffic, read_servers(spark, data_dir))


def server_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each server's hourly load on the last day with a forecast based on prior days."""
    traffic = read_table(spark, data_dir, "traffic_snapshots")
    return forecasts.forecast_server_load(traffic, read_servers(spark, data_dir))
