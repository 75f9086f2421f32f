"""Queries on predicted attacks and their sources."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.jobs import publishing
from flowsentry.operators import attackers, behaviour, graphs, predictions, sketches
from flowsentry.sources.tables import read_classes, read_servers, read_table
from flowsentry.storage.scratch import scratch_folder


def _read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def attack_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flow predicted as an attack, with its class name and parsed timestamp."""
    return predictions.get_named_attacks(
        _read_flows(spark, data_dir), read_classes(spark, data_dir)
    )


def flood_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-source and distributed attack bursts against each server."""
    return attackers.flood_windows(
        _read_flows(spark, data_dir), read_servers(spark, data_dir)
    )


def top_attackers_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by attack count per server and day."""
    return attackers.find_top_attackers(
        _read_flows(spark, data_dir), read_servers(spark, data_dir)
    )


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source by volume, fan-out, peak rate and most frequent attack type."""
    return attackers.source_profiles(
        _read_flows(spark, data_dir), read_classes(spark, data_dir)
    )


def server_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that contact ten or more servers within one minute."""
    return attackers.server_sweeps(
        _read_flows(spark, data_dir), read_servers(spark, data_dir)
    )


def attacking_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per source subnet, and the benign flows that blocking it would drop."""
    return attackers.attacking_subnets(_read_flows(spark, data_dir))


def attacker_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing and returning attackers per day."""
    return behaviour.compute_attacker_turnover(_read_flows(spark, data_dir))


def attack_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between attack types, to help predict a source's next attack."""
    return behaviour.compute_attack_transitions(
        _read_flows(spark, data_dir), read_classes(spark, data_dir)
    )


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that contact a host at regular intervals, a sign of bot beaconing."""
    return behaviour.find_beaconing_pairs(_read_flows(spark, data_dir))


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malicious and benign flows that an automatic blocklist would have blocked."""
    return behaviour.backtest_blocklist(
        _read_flows(spark, data_dir), read_classes(spark, data_dir)
    )


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sources that account for a significant share of all attacks."""
    return attackers.find_heavy_hitters(_read_flows(spark, data_dir))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily distinct sources and attackers per server from stored sketches."""
    hourly_sketches = publishing.publish_source_sketches(
        _read_flows(spark, data_dir),
        read_servers(spark, data_dir),
        scratch_folder(spark, "sketches"),
    )
    return sketches.estimate_distinct_sources(hourly_sketches)


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources linked directly or transitively by joint attacks into campaigns."""
    return graphs.attack_campaigns(_read_flows(spark, data_dir))


def attack_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts an intruder could have reached from the servers, and how soon."""
    return graphs.trace_attack_spread(
        _read_flows(spark, data_dir), read_servers(spark, data_dir)
    )
