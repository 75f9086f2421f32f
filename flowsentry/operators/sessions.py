"""Sessionization: group flows between two hosts into incidents and sessions by inactivity gap.

Flows are pre-aggregated into *spans*, each within one time bucket as long as the session gap. A
span cannot contain a session boundary, so only spans need sorting, and their number for a busy host
pair is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    size,
    when,
)

from flowsentry.functions.times import period_start, seconds_to_timestamp
from flowsentry.functions.verdicts import BENIGN, is_attack
from flowsentry.operators.events import filter_attacks_with_endpoints, filter_valid_time
from flowsentry.operators.ordering import before
from flowsentry.schemas import Classes

SESSION_GAP_SECONDS = 300
HOST_PAIR = ("src_ip", "dst_ip")


def _with_session(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Add ``session``, the start of each span's session in epoch seconds."""
    key_window = Window.partitionBy(*keys).orderBy("started")
    gap = col("started") - F.max("ended").over(before(key_window))
    return spans.withColumn("opens", coalesce(gap > gap_seconds, lit(True))).withColumn(
        "session", F.max(when(col("opens"), col("started"))).over(key_window)
    )


def compute_detection_delays(
    flows: DataFrame, classes: Classes, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute the detection delay and flows missed before detection for each labelled incident.

    Unflagged flows use one span per second so that those before the first detection can be counted.
    """
    incident_key = [*HOST_PAIR, "flow_label"]
    attack_labels = [name for index, name in classes.items() if index != BENIGN]
    second = col("second")
    is_flagged = col("flagged")
    flagged_at = col("first_flag")
    spans = (
        filter_valid_time(
            flows.dropna(subset=HOST_PAIR).where(col("flow_label").isin(attack_labels))
        )
        .withColumn("flagged", coalesce(is_attack(), lit(False)))
        .groupBy(
            *incident_key,
            is_flagged,
            when(is_flagged, period_start(second, gap_seconds)).otherwise(second),
        )
        .agg(
            F.min(second).alias("started"),
            F.max(second).alias("ended"),
            count("*").alias("n"),
        )
    )
    first_flag = F.min(when(is_flagged, col("started")))
    is_missed = flagged_at.isNull() | (col("started") < flagged_at)
    return (
        _with_session(spans, incident_key, gap_seconds)
        .withColumn(
            "first_flag", first_flag.over(Window.partitionBy(*incident_key, "session"))
        )
        .groupBy(*incident_key, "session", flagged_at)
        .agg(
            F.max("ended").alias("ended"),
            F.sum("n").alias("flows"),
            F.sum(when(is_missed, col("n")).otherwise(0)).alias("missed_before"),
        )
        .select(
            *incident_key,
            seconds_to_timestamp(col("session")).alias("started_at"),
            seconds_to_timestamp(col("ended")).alias("ended_at"),
            "flows",
            seconds_to_timestamp(flagged_at).alias("flagged_at"),
            (flagged_at - col("session")).alias("delay_seconds"),
            "missed_before",
        )
    )


def build_attack_spans(
    flows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate predicted attacks into spans per host pair and attack class."""
    return (
        filter_valid_time(filter_attacks_with_endpoints(flows))
        .groupBy(*HOST_PAIR, "prediction", period_start(col("second"), gap_seconds))
        .agg(
            F.min("second").alias("started"),
            F.max("second").alias("ended"),
            count("*").alias("attacks"),
        )
        .select(
            *HOST_PAIR,
            "started",
            "ended",
            "attacks",
            array("prediction").alias("kinds"),
        )
    )


def merge_sessions(
    spans: DataFrame,
    key: Sequence[str] = HOST_PAIR,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Merge spans or sessions at most ``gap_seconds`` apart. The result has the same columns."""
    return (
        _with_session(spans, key, gap_seconds)
        .select("*", posexplode("kinds").alias("nth", "kind"))
        .groupBy(*key, col("session").alias("started"))
        .agg(
            F.max("ended").alias("ended"),
            F.sum(when(col("nth") == 0, col("attacks"))).alias("attacks"),
            array_distinct(collect_set("kind")).alias("kinds"),
        )
    )


def format_sessions(sessions: DataFrame) -> DataFrame:
    """Format sessions for reporting, with timestamps and the number of distinct attack classes."""
    return sessions.select(
        *HOST_PAIR,
        seconds_to_timestamp(col("started")).alias("started_at"),
        seconds_to_timestamp(col("ended")).alias("ended_at"),
        "attacks",
        size("kinds").alias("attack_kinds"),
    )
