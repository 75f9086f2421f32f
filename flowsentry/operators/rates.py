"""Traffic and attack rates per server.

Every report first counts flows per window and destination. The count is partially aggregated before
the shuffle, so downstream data size scales with the time range rather than the traffic volume.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from flowsentry.functions.addresses import SLOT_BITS, server_bit
from flowsentry.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WINDOW_SECONDS,
    seconds_to_date,
    period_start,
    seconds_to_timestamp,
)
from flowsentry.functions.verdicts import (
    RATE_LIMIT,
    is_attack,
    over_limit,
    predicted_label,
)
from flowsentry.operators.events import (
    filter_valid_time,
    filter_to_servers,
    event_window_start,
)
from flowsentry.operators.merging import sum_per_key
from flowsentry.operators.ordering import running_totals, with_lookback
from flowsentry.schemas import LONG, RATE_COLUMNS, STRING, Classes, Servers, schema_of
from flowsentry.session import create_summary_df
from flowsentry.storage.scratch import materialize

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
LOAD_PERCENTILES = {
    "p50": Fraction(50, 100),
    "p95": Fraction(95, 100),
    "p99": Fraction(99, 100),
    "p999": Fraction(999, 1000),
    "peak": Fraction(1),
}


def compute_destination_totals(flows: DataFrame, servers: Servers) -> DataFrame:
    """Count flows and predicted attacks per destination, including idle and unlisted hosts."""
    flow_indicators = flows.select(
        "dst_ip",
        lit(1).cast("long").alias("flows"),
        coalesce(is_attack().cast("long"), lit(0)).alias("attacks"),
        col("prediction").isNull().cast("long").alias("unscored"),
    )
    zero_counts = create_summary_df(
        flows.sparkSession,
        [(server_ip, 0, 0, 0) for server_ip in servers],
        schema_of(dst_ip=STRING, flows=LONG, attacks=LONG, unscored=LONG),
    )
    return sum_per_key(flow_indicators.unionByName(zero_counts), ["dst_ip"]).select(
        "dst_ip",
        coalesce(col("dst_ip").isin(*servers), lit(False)).alias("listed"),
        "flows",
        "attacks",
        "unscored",
        try_divide("attacks", "flows").alias("attack_share"),
    )


def window_counts(
    flows: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    also_count: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count ``flows``, ``attacks`` and any extra conditions per ``window`` and ``dst_ip``."""
    conditions = {"attacks": is_attack(), **(also_count or {})}
    return (
        filter_valid_time(flows)
        .groupBy(event_window_start(window_seconds), "dst_ip")
        .agg(
            F.count("*").alias("flows"),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def counts_to_rates(
    counts: DataFrame, window_seconds: int = WINDOW_SECONDS, limit: float = RATE_LIMIT
) -> DataFrame:
    """Convert :func:`window_counts` to per-second rates and flag traffic above the limit."""
    traffic_rate = col("flows") / window_seconds
    return counts.select(
        seconds_to_timestamp(col("window")).alias("window_start"),
        *(name for name in counts.columns if name != "window"),
        traffic_rate.alias("traffic_per_sec"),
        (col("attacks") / window_seconds).alias("attacks_per_sec"),
        over_limit(traffic_rate, limit).alias("over_limit"),
    )


def pivot_rates(
    counts: DataFrame,
    servers: Servers,
    window_seconds: int = WINDOW_SECONDS,
    complete_only: bool = False,
) -> DataFrame:
    """Pivot :func:`window_counts` into an ``attack`` and a ``traffic`` struct of server rates.

    Idle servers get a rate of 0. With ``complete_only``, only the windows in which every server
    was attacked are kept. The window end is used as ``taken_at`` and, in microseconds, as the id.
    """

    def compute_slot_rate(slot: str, count_col: str) -> Column:
        slot_count = when(col("bit") == SLOT_BITS[slot], col(count_col)).otherwise(0)
        return (F.sum(slot_count) / window_seconds).alias(RATE_COLUMNS[slot])

    window_rates = (
        counts.withColumn("bit", server_bit(col("dst_ip"), servers))
        .groupBy((col("window") + window_seconds).alias("end"))
        .agg(
            struct(
                *(compute_slot_rate(slot, "attacks") for slot in RATE_COLUMNS)
            ).alias("attack"),
            struct(*(compute_slot_rate(slot, "flows") for slot in RATE_COLUMNS)).alias(
                "traffic"
            ),
            count_if(col("attacks") > 0).alias("attacked"),
        )
    )
    if complete_only:
        window_rates = window_rates.where(col("attacked") == len(servers))
    return window_rates.select(
        (col("end") * 1_000_000).alias("snapshot_id"),
        seconds_to_timestamp(col("end")).alias("taken_at"),
        "attack",
        "traffic",
    )


def window_completeness(
    flows: DataFrame, servers: Servers, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count the servers with traffic and with attacks per window, and list the idle slots."""
    traffic_mask = col("seen")
    attack_mask = col("attacked")
    idle_slots = (
        when(traffic_mask.bitwiseAND(SLOT_BITS[slot]) == 0, slot)
        for slot in sorted(servers.values())
    )
    return (
        filter_valid_time(flows)
        .withColumn("bit", server_bit(col("dst_ip"), servers))
        .groupBy(event_window_start(window_seconds))
        .agg(
            F.count("*").alias("flows"),
            bit_or("bit").alias("seen"),
            bit_or(when(is_attack(), col("bit")).otherwise(0)).alias("attacked"),
        )
        .select(
            seconds_to_timestamp(col("window")).alias("window_start"),
            "flows",
            bit_count(traffic_mask).alias("servers_with_traffic"),
            bit_count(attack_mask).alias("servers_with_attacks"),
            concat_ws("", *idle_slots).alias("silent_slots"),
            (bit_count(attack_mask) == len(servers)).alias("complete"),
        )
    )


def compute_attack_mix(
    flows: DataFrame, servers: Servers, classes: Classes
) -> DataFrame:
    """Count predicted attacks per server, hour and class, with each class's share and peak rate.

    Predictions that match no known class are grouped under a null label.
    """
    server_hour_window = Window.partitionBy("hour_start", "server_ip")
    return (
        filter_valid_time(filter_to_servers(flows.where(is_attack()), servers))
        .groupBy(
            event_window_start(),
            "dst_ip",
            predicted_label(classes).alias("predicted_label"),
        )
        .count()
        .groupBy(
            seconds_to_timestamp(period_start(col("window"), HOUR)).alias("hour_start"),
            col("dst_ip").alias("server_ip"),
            "predicted_label",
        )
        .agg(
            F.sum("count").alias("attacks"),
            (F.max("count") / WINDOW_SECONDS).alias("peak_per_sec"),
        )
        .withColumn("share", col("attacks") / F.sum("attacks").over(server_hour_window))
    )


def detect_idle_periods(
    flows: DataFrame, servers: Servers, min_minutes: int = 30
) -> DataFrame:
    """Find periods of at least ``min_minutes`` in which a server had no flows but others did.

    Minutes with no flows to any server indicate a capture outage, so they neither count toward a
    period nor end it. A server that never receives a flow is idle for the entire time range.
    """
    minute_activity = materialize(
        filter_valid_time(filter_to_servers(flows, servers))
        .groupBy(event_window_start(MINUTE))
        .agg(
            F.count("*").alias("n"),
            bit_or(server_bit(col("dst_ip"), servers)).alias("seen"),
        )
    )
    has_traffic = col("seen").bitwiseAND(server_bit(col("server_ip"), servers)) != 0
    server_minutes = running_totals(
        minute_activity.withColumn("server_ip", explode(lit(list(servers)))),
        keys=["server_ip"],
        block=period_start(col("window"), DAY),
        order=["window"],
        totals={"stretch": has_traffic.cast("int")},
    )
    return (
        server_minutes.where(~has_traffic)
        .groupBy("server_ip", "stretch")
        .agg(
            seconds_to_timestamp(F.min("window")).alias("silent_from"),
            seconds_to_timestamp(F.max("window") + MINUTE).alias("silent_until"),
            F.count("*").alias("silent_minutes"),
            F.sum("n").alias("flows_elsewhere"),
        )
        .where(col("silent_minutes") >= min_minutes)
        .drop("stretch")
    )


def rate_rollups(flows: DataFrame, servers: Servers) -> DataFrame:
    """Roll up average and peak rates by minute, hour and day, per server and for 'all'."""
    scoped_counts = window_counts(filter_to_servers(flows, servers)).select(
        "window",
        explode(array("dst_ip", lit("all"))).alias("scope"),
        "flows",
        "attacks",
    )
    grains = map_from_arrays(lit(list(GRAINS)), lit(list(GRAINS.values())))
    period_totals = (
        sum_per_key(scoped_counts, ["window", "scope"])
        .select("*", explode(grains).alias("grain", "seconds"))
        .withColumn("start", period_start(col("window"), col("seconds")))
        .groupBy("grain", "seconds", "start", "scope")
        .agg(
            F.sum("flows").alias("flows"),
            F.sum("attacks").alias("attacks"),
            F.max("flows").alias("peak"),
        )
    )
    return period_totals.select(
        "grain",
        seconds_to_timestamp(col("start")).alias("period_start"),
        "scope",
        "flows",
        "attacks",
        (col("flows") / col("seconds")).alias("traffic_per_sec"),
        (col("attacks") / col("seconds")).alias("attacks_per_sec"),
        (col("peak") / WINDOW_SECONDS).alias("peak_per_sec"),
    )


def compute_daily_load_percentiles(
    flows: DataFrame, servers: Servers, limit: float = RATE_LIMIT
) -> DataFrame:
    """Compute daily percentiles of each server's traffic rate, counting idle windows as 0.

    The list collected per server and day is bounded by the 17,280 windows in a day.
    """
    windows_per_day = DAY // WINDOW_SECONDS

    def compute_percentile(fraction: Fraction) -> Column:
        desc_index = windows_per_day - math.ceil(fraction * windows_per_day)
        return coalesce(get("busiest_first", desc_index), lit(0)) / WINDOW_SECONDS

    return (
        window_counts(filter_to_servers(flows, servers))
        .groupBy(
            col("dst_ip").alias("server_ip"),
            seconds_to_date(col("window")).alias("event_date"),
        )
        .agg(
            sort_array(collect_list("flows"), asc=False).alias("busiest_first"),
            count_if(over_limit(col("flows") / WINDOW_SECONDS, limit)).alias(
                "overloaded"
            ),
        )
        .select(
            "server_ip",
            "event_date",
            *(
                compute_percentile(fraction).alias(name)
                for name, fraction in LOAD_PERCENTILES.items()
            ),
            (windows_per_day - size("busiest_first")).alias("idle_windows"),
            (col("overloaded") * WINDOW_SECONDS)
            .cast("int")
            .alias("seconds_over_limit"),
        )
    )


def traffic_spikes(
    flows: DataFrame,
    servers: Servers,
    baseline_minutes: int = 60,
    z_threshold: int = 3,
    min_flows: int = 10,
) -> DataFrame:
    """Flag spikes in each server's flows per minute against a trailing mean and standard deviation.

    Minutes without flows count as 0. The spike check uses exact integer arithmetic, so rounding
    errors cannot flag a count that is exactly at the threshold.
    """
    lookback = baseline_minutes * MINUTE
    minute_counts = window_counts(filter_to_servers(flows, servers), MINUTE)
    block_window = Window.partitionBy("dst_ip", "block").orderBy("window")

    def sum_up_to(value: Column, end: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, end)
        return coalesce(F.sum(value).over(frame), lit(0))

    def sum_baseline(value: Column) -> Column:
        """Subtract two cumulative sums, O(1) per row, to avoid re-aggregating a sliding frame."""
        return sum_up_to(value, -1) - sum_up_to(value, -lookback - 1)

    count = col("flows").cast("decimal(18,0)")
    total = col("total")
    scaled_diff = count * baseline_minutes - total
    scaled_var = col("squares") * baseline_minutes - total * total
    is_spike = (
        (count >= min_flows)
        & (scaled_diff > 0)
        & (scaled_diff * scaled_diff > scaled_var * z_threshold**2)
    )
    return (
        with_lookback(minute_counts, col("window"), max(DAY, lookback), lookback)
        .withColumns(
            {"total": sum_baseline(count), "squares": sum_baseline(count * count)}
        )
        .where("own")
        .select(
            col("dst_ip").alias("server_ip"),
            seconds_to_timestamp(col("window")).alias("minute_start"),
            "flows",
            (total.cast("double") / baseline_minutes).alias("baseline_mean"),
            (sqrt(scaled_var) / baseline_minutes).alias("baseline_stddev"),
            is_spike.alias("spike"),
        )
    )
