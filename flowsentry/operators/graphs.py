"""Attack graph analysis: coordinated campaigns and hosts reachable by an intruder.

Both algorithms run to convergence with no iteration limit. Each iteration is written to shared
scratch storage and freed once the next is saved, which truncates lineage and means that losing an
executor only reruns its own tasks. Both sides of every join are materialized tables, which lets
Spark split a high-degree node's edges across several tasks.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, least, lit

from flowsentry.functions.times import seconds_to_timestamp
from flowsentry.operators.components import connected_components
from flowsentry.operators.events import (
    filter_attacks_with_endpoints,
    filter_valid_time,
    event_window_start,
)
from flowsentry.schemas import Servers
from flowsentry.storage.scratch import Steps

_WAVE_KEY = ["window", "dst_ip", "prediction"]


def attack_campaigns(writes: DataFrame, min_attacks: int = 3) -> DataFrame:
    """Group sources into campaigns: the connected components of sources that share a wave.

    A wave is a combination of window, destination and attack type. A source belongs to it if it has
    at least ``min_attacks`` distinct writes. Each member is linked only to its wave's minimum
    source IP, which avoids pairwise edges.
    """
    with Steps(writes.sparkSession, "campaigns") as intermediates:
        members = intermediates.save(
            filter_valid_time(filter_attacks_with_endpoints(writes))
            .groupBy(event_window_start(), "dst_ip", "prediction", "src_ip")
            .agg(count_distinct("write_id").alias("attacks"))
            .where(col("attacks") >= min_attacks)
            .drop("attacks")
        )
        wave_roots = intermediates.save(
            members.groupBy(*_WAVE_KEY).agg(F.min("src_ip").alias("parent"))
        )
        edges = members.join(wave_roots, _WAVE_KEY).select(
            col("src_ip").alias("node"), "parent"
        )
        components = connected_components(edges, intermediates).withColumnRenamed(
            "node", "src_ip"
        )
        sources = intermediates.result(
            members.groupBy("src_ip")
            .agg(F.count("*").alias("waves"))
            .join(components, "src_ip", "left")
            .select("src_ip", coalesce("parent", "src_ip").alias("campaign"), "waves")
        )
        campaign_sizes = intermediates.result(sources.groupBy("campaign").count())
    return sources.join(campaign_sizes, "campaign").select(
        "src_ip", "campaign", col("count").alias("campaign_sources"), "waves"
    )


def _expand_one_hop(reached: DataFrame, attacks: DataFrame, hops: int) -> DataFrame:
    frontier = reached.where("improved").select(
        col("host_ip").alias("src_ip"), "arrival"
    )
    next_hops = (
        attacks.join(frontier, "src_ip")
        .where(col("second") >= col("arrival"))
        .select("host_ip", "second", lit(hops).alias("hops"))
    )
    earliest_arrival = least(F.min("arrival"), F.min("second"))
    return (
        reached.unionByName(next_hops, allowMissingColumns=True)
        .groupBy("host_ip")
        .agg(
            earliest_arrival.alias("arrival"),
            F.min("hops").alias("hops"),
            (~earliest_arrival.eqNullSafe(F.min("arrival"))).alias("improved"),
        )
    )


def trace_attack_spread(flows: DataFrame, servers: Servers) -> DataFrame:
    """Find hosts reachable from a server along attack paths with non-decreasing event times.

    Iteration k holds each host's earliest arrival over paths of up to k attacks, so its minimum hop
    count is the iteration that first reaches it. Only hosts whose arrival time just improved are
    expanded. Attacks on the servers reach no new hosts, so most flows are filtered out at the scan.
    """
    with Steps(flows.sparkSession, "spread") as intermediates:
        attacks = intermediates.save(
            filter_valid_time(
                filter_attacks_with_endpoints(flows).where(
                    ~col("dst_ip").isin(*servers)
                )
            )
            .select("src_ip", col("dst_ip").alias("host_ip"), "second")
            .distinct()
        )
        reached = intermediates.save(
            attacks.where(col("src_ip").isin(*servers))
            .groupBy("host_ip")
            .agg(F.min("second").alias("arrival"))
            .withColumns({"hops": lit(1), "improved": lit(True)})
        )
        for hops in count(2):
            if reached.where("improved").isEmpty():
                break
            previous, reached = reached, intermediates.save(
                _expand_one_hop(reached, attacks, hops)
            )
            intermediates.free(previous)
        reached_at = seconds_to_timestamp(col("arrival")).alias("reached_at")
        return intermediates.result(reached.select("host_ip", reached_at, "hops"))
