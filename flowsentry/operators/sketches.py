"""Approximate distinct source counts from HyperLogLog sketches that can be stored and merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from flowsentry.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    seconds_to_timestamp,
)
from flowsentry.functions.verdicts import is_attack
from flowsentry.operators.events import (
    filter_attacks_with_source,
    filter_valid_time,
    filter_to_servers,
    event_window_start,
)
from flowsentry.schemas import BINARY, Servers

# Log2 of the maximum sketch size in bytes. The standard errors are 0.8% and 1.6% respectively.
HOURLY_PRECISION = 14
MINUTE_PRECISION = 12


def _source_sketch(condition: Column, precision: int) -> Column:
    """Build a sketch of matching source IPs, hashed first because sketches ignore empty strings."""
    return hll_sketch_agg(when(condition, xxhash64("src_ip")), precision)


def merge_sketches(sketches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Union the sketch columns and sum the count columns for each key."""
    agg_exprs = [
        (hll_union_agg if field.dataType == BINARY else F.sum)(field.name).alias(
            field.name
        )
        for field in sketches.schema
        if field.name not in key
    ]
    return sketches.groupBy(*key).agg(*agg_exprs)


def build_hourly_source_sketches(flows: DataFrame, servers: Servers) -> DataFrame:
    """Count flows and build source and attacker sketches per server and hour."""
    has_source = col("src_ip").isNotNull()
    return (
        filter_valid_time(filter_to_servers(flows, servers))
        .groupBy(event_window_start(HOUR), col("dst_ip").alias("server_ip"))
        .agg(
            count("*").alias("flows"),
            _source_sketch(has_source, HOURLY_PRECISION).alias("sources"),
            _source_sketch(has_source & is_attack(), HOURLY_PRECISION).alias(
                "attackers"
            ),
        )
    )


def estimate_distinct_sources(hourly: DataFrame) -> DataFrame:
    """Estimate hourly and daily distinct counts from :func:`build_hourly_source_sketches` alone."""

    def estimate_counts(sketches: DataFrame, grain: str) -> DataFrame:
        return sketches.select(
            lit(grain).alias("grain"),
            seconds_to_timestamp(col("window")).alias("period_start"),
            "server_ip",
            "flows",
            hll_sketch_estimate("sources").alias("sources"),
            hll_sketch_estimate("attackers").alias("attackers"),
        )

    by_day = hourly.withColumn("window", period_start(col("window"), DAY))
    daily = merge_sketches(by_day, ["window", "server_ip"])
    return estimate_counts(hourly, "hour").unionByName(estimate_counts(daily, "day"))


def build_minute_attacker_sketches(flows: DataFrame, servers: Servers) -> DataFrame:
    """Count attacks and build an attacker sketch per server and minute."""
    return (
        filter_valid_time(filter_to_servers(filter_attacks_with_source(flows), servers))
        .groupBy(event_window_start(MINUTE), col("dst_ip").alias("server_ip"))
        .agg(
            count("*").alias("attacks"),
            _source_sketch(lit(True), MINUTE_PRECISION).alias("attackers"),
        )
    )


def estimate_sliding_window_attackers(
    sketches: DataFrame, window_minutes: int = 10
) -> DataFrame:
    """Estimate distinct attackers over sliding windows with a one-minute slide.

    Explodes each sketch from :func:`build_minute_attacker_sketches` into its windows, which avoids
    replicating every flow as a sliding window over the raw data would.
    """
    first_start = col("window") - (window_minutes - 1) * MINUTE
    starts = sequence(first_start, col("window"), lit(MINUTE))
    exploded = sketches.select(
        explode(starts).alias("start"), "server_ip", "attacks", "attackers"
    )
    return merge_sketches(exploded, ["start", "server_ip"]).select(
        seconds_to_timestamp(col("start")).alias("window_start"),
        "server_ip",
        "attacks",
        hll_sketch_estimate("attackers").alias("attackers"),
    )
