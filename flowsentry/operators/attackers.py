"""Attacker reports by source address.

The data can be heavily skewed: one source may send a third of all flows. Every report therefore
starts with a map-side partial aggregation, and none runs a window function over raw flows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    desc,
    get,
    grouping,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from flowsentry.functions.addresses import server_bit, subnet_of
from flowsentry.functions.times import (
    HOUR,
    MINUTE,
    WINDOW_SECONDS,
    seconds_to_date,
    seconds_to_timestamp,
)
from flowsentry.functions.verdicts import BENIGN, is_attack, lookup
from flowsentry.operators.events import (
    filter_attacks_with_source,
    filter_valid_time,
    filter_to_servers,
    event_window_start,
    with_column_evaluated_once,
    with_event_second,
)
from flowsentry.operators.ordering import with_lookback
from flowsentry.schemas import Classes, Servers


def flood_windows(
    flows: DataFrame, servers: Servers, min_attacks: int = 20
) -> DataFrame:
    """Find windows with an attack burst on a server, marked 'single' if a source sent over half."""
    top_share = -col("top.place") / col("attacks")
    return (
        filter_valid_time(filter_to_servers(filter_attacks_with_source(flows), servers))
        .groupBy(event_window_start(), "dst_ip", "src_ip")
        .count()
        .groupBy("window", "dst_ip")
        .agg(
            F.sum("count").alias("attacks"),
            count("*").alias("sources"),
            F.min(struct((-col("count")).alias("place"), "src_ip")).alias("top"),
        )
        .where(col("attacks") >= min_attacks)
        .select(
            seconds_to_timestamp(col("window")).alias("window_start"),
            col("dst_ip").alias("server_ip"),
            "attacks",
            "sources",
            col("top.src_ip").alias("top_source"),
            top_share.alias("top_share"),
            when(top_share > 0.5, "single")
            .otherwise("distributed")
            .alias("flood_kind"),
        )
    )


def find_top_attackers(
    flows: DataFrame, servers: Servers, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` sources by attack count for each server and day.

    The daily total is computed in the same pass, as a null-source row that ranks first. Spark
    applies the rank limit before the shuffle, so no single task receives all of a server's sources.
    """
    group_cols = ["server_ip", "event_date"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("attacks"), asc_nulls_first("src_ip")
    )
    return (
        filter_valid_time(filter_to_servers(filter_attacks_with_source(flows), servers))
        .withColumns(
            {"server_ip": col("dst_ip"), "event_date": seconds_to_date(col("second"))}
        )
        .groupingSets([[*group_cols, "src_ip"], group_cols], *group_cols, "src_ip")
        .agg(
            count("*").alias("attacks"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n + 1)
        .withColumn("total", F.max("attacks").over(Window.partitionBy(*group_cols)))
        .where(col("place") > 1)
        .select(
            *group_cols,
            (col("place") - 1).alias("attacker_rank"),
            "src_ip",
            "attacks",
            (col("attacks") / col("total")).alias("attack_share"),
            seconds_to_timestamp(col("first")).alias("first_attack_at"),
            seconds_to_timestamp(col("last")).alias("last_attack_at"),
        )
    )


def source_profiles(flows: DataFrame, classes: Classes) -> DataFrame:
    """Compute each source's volume, destination count, peak rate and most frequent attack type.

    Grouping sets count each source's flows by destination, attack type and window in one pass.
    """
    attack_ids = sorted(class_id for class_id in classes if class_id != BENIGN)
    type_by_prediction = {
        float(class_id): index for index, class_id in enumerate(attack_ids)
    }
    attack_type = col("kind")
    flow_count = col("flows")
    most_frequent_type = max_by(attack_type, flow_count * len(attack_ids) - attack_type)
    peak_window_flows = F.max(when(col("window").isNotNull(), flow_count))
    dimensions = ("dst_ip", "kind", "window")
    return (
        with_event_second(flows.where(col("src_ip").isNotNull()))
        .select(
            "*",
            event_window_start(),
            lookup(type_by_prediction, col("prediction").cast("double")).alias("kind"),
        )
        .groupingSets(
            [["src_ip", dimension] for dimension in dimensions], "src_ip", *dimensions
        )
        .agg(
            (grouping("kind") == 0).alias("by_kind"),
            count("*").alias("flows"),
            count_if(is_attack()).alias("attacks"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
        .groupBy("src_ip")
        .agg(
            F.sum(when(col("by_kind"), flow_count)).alias("flows"),
            F.sum(when(col("by_kind"), col("attacks"))).alias("attacks"),
            count("dst_ip").alias("destinations"),
            get(
                lit([classes[class_id] for class_id in attack_ids]), most_frequent_type
            ).alias("main_attack"),
            seconds_to_timestamp(F.min("first")).alias("first_seen"),
            seconds_to_timestamp(F.max("last")).alias("last_seen"),
            (peak_window_flows / WINDOW_SECONDS).alias("peak_per_sec"),
        )
    )


def server_sweeps(
    flows: DataFrame,
    servers: Servers,
    min_servers: int = 10,
    span_seconds: int = MINUTE,
) -> DataFrame:
    """Find sources that contact at least ``min_servers`` servers within ``span_seconds``.

    Flows are aggregated to one server bitmask per source and second. The sliding window is
    partitioned by source and hour, which limits each partition to about an hour of per-second rows.
    """
    server_masks = (
        filter_valid_time(
            filter_to_servers(flows.where(col("src_ip").isNotNull()), servers)
        )
        .groupBy("src_ip", "second")
        .agg(bit_or(server_bit(col("dst_ip"), servers)).alias("touched"))
    )
    source_window = Window.partitionBy("src_ip", "block").orderBy("second")
    server_count = bit_count(
        bit_or("touched").over(source_window.rangeBetween(1 - span_seconds, 0))
    )
    return (
        with_lookback(
            server_masks, col("second"), max(HOUR, span_seconds), span_seconds
        )
        .withColumn("reach", server_count)
        .where(col("own") & (col("reach") >= min_servers))
        .groupBy("src_ip")
        .agg(
            F.max("reach").alias("max_reach"),
            seconds_to_timestamp(F.min("second")).alias("first_sweep_at"),
            seconds_to_timestamp(F.max("second")).alias("last_sweep_at"),
            count("*").alias("sweep_moments"),
        )
    )


def attacking_subnets(flows: DataFrame) -> DataFrame:
    """Count attacks per IPv4 /24 subnet, and the non-attacker flows that blocking it would drop."""
    source_counts = flows.groupBy("src_ip").agg(
        count("*").alias("sent"), count_if(is_attack()).alias("hostile")
    )
    is_attacker = col("hostile") > 0
    return (
        with_column_evaluated_once(source_counts, "subnet", subnet_of(col("src_ip")))
        .where(col("subnet").isNotNull())
        .groupBy("subnet")
        .agg(
            F.sum("sent").alias("flows"),
            F.sum("hostile").alias("attacks"),
            count("*").cast("int").alias("sources"),
            count_if(is_attacker).cast("int").alias("attackers"),
            F.sum(when(is_attacker, 0).otherwise(col("sent"))).alias("bystander_flows"),
        )
        .where(col("attacks") > 0)
        .withColumn("attack_share", col("attacks") / col("flows"))
    )


def find_heavy_hitters(flows: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the sources that account for at least ``min_share`` of all attacks.

    Partial aggregation already takes a single pass and the total reuses the same shuffle, so an
    approximate sketch would save little over these exact counts.
    """
    counts = (
        filter_attacks_with_source(flows)
        .groupBy("src_ip")
        .agg(count("*").alias("attacks"))
    )
    return counts.withColumn(
        "total_attacks", counts.agg(F.sum("attacks")).scalar()
    ).where(col("attacks") >= col("total_attacks") * min_share)
