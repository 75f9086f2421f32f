"""Compute rates by topic arrival time and track the current window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, when

from flowsentry.functions.times import WINDOW_SECONDS, to_epoch_seconds, period_start
from flowsentry.functions.verdicts import is_attack, over_limit
from flowsentry.operators.rates import pivot_rates
from flowsentry.operators.snapshots import explode_server_rates
from flowsentry.schemas import Servers

_COUNT_COLUMNS = ["window", "dst_ip", "flows", "attacks"]


def _window_start(timestamp: Column) -> Column:
    return period_start(to_epoch_seconds(timestamp), WINDOW_SECONDS)


def arrival_counts(scored: DataFrame, servers: Servers) -> DataFrame:
    """Count ``flows`` and ``attacks`` per ``sent_at`` window and server.

    Unreadable messages and messages for other hosts are counted under a null server, because they
    still advance time. ``waiting`` is the window of the earliest ``backlog_since`` value.
    """
    server_ip = when(col("readable") & col("dst_ip").isin(*servers), col("dst_ip"))
    return scored.groupBy(
        _window_start(col("sent_at")).alias("window"), server_ip.alias("dst_ip")
    ).agg(
        count("*").alias("flows"),
        count_if(is_attack()).alias("attacks"),
        _window_start(F.min("backlog_since")).alias("waiting"),
    )


def advance(recent_counts: DataFrame, counts: DataFrame) -> DataFrame:
    """Merge a batch's :func:`arrival_counts` into the recent counts and update ``current``.

    The current window is the one before the earliest that may still receive messages. It never
    moves backwards, so earlier windows are dropped and state stays small on long-running streams.
    """
    global_window = Window.partitionBy()
    first_open_window = least(
        F.max("window").over(global_window), F.min(F.min("waiting")).over(global_window)
    )
    current_window = greatest(
        first_open_window - WINDOW_SECONDS, F.max(F.max("current")).over(global_window)
    )
    return (
        recent_counts.unionByName(counts, allowMissingColumns=True)
        .groupBy("window", "dst_ip")
        .agg(
            *(F.sum(name).alias(name) for name in ("flows", "attacks")),
            current_window.alias("current")
        )
        .where(col("window") >= col("current"))
    )


def _current_window_placeholder(recent_counts: DataFrame) -> DataFrame:
    return recent_counts.select("current", lit(None), lit(0), lit(0))


def get_current_counts(recent_counts: DataFrame) -> DataFrame:
    """Return the current window's counts, including a row even if no messages arrived in it."""
    current_counts = recent_counts.where(col("window") == col("current")).select(
        _COUNT_COLUMNS
    )
    return current_counts.union(_current_window_placeholder(recent_counts))


def compute_rate_history(
    history: DataFrame, recent_counts: DataFrame, servers: Servers
) -> DataFrame:
    """Compute per-server rates (0 if idle) for the current and earlier windows of ``history``."""
    current_window = recent_counts.agg(F.max("current")).scalar()
    counts = history.where(col("window") <= current_window).select(_COUNT_COLUMNS)
    return (
        pivot_rates(counts.union(_current_window_placeholder(recent_counts)), servers)
        .select(
            "*",
            explode_server_rates(
                servers, traffic_per_sec="traffic.", attacks_per_sec="attack."
            ),
        )
        .select(
            col("taken_at").alias("window_end"),
            "server_ip",
            (to_epoch_seconds(col("taken_at")) > current_window).alias("is_current"),
            "traffic_per_sec",
            over_limit(col("traffic_per_sec")).alias("over_limit"),
            "attacks_per_sec",
        )
    )
