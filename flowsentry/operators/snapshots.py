"""Reports on the wide rate snapshots, which have one column per server."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    desc,
    inline,
    last,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from flowsentry.functions.times import (
    MINUTE,
    to_epoch_seconds,
    micros_between,
    period_start,
)
from flowsentry.functions.verdicts import RATE_LIMIT, over_limit
from flowsentry.operators.ordering import (
    exact_quantiles,
    cumulative_window,
    with_lookback,
)
from flowsentry.schemas import RATE_COLUMNS, Servers
from flowsentry.storage.scratch import materialize

_GAP_BLOCK_SECONDS = 10 * MINUTE


def explode_server_rates(servers: Servers, **prefixes: str) -> Column:
    """Generate a row per server with ``server_ip``, ``slot`` and one rate per keyword argument.

    Each keyword maps an output column to the prefix of its source rate columns: '' for top-level
    columns, 'x.' for fields of the struct x.
    """

    def build_struct(server_ip: str, slot: str) -> Column:
        rate_col = RATE_COLUMNS[slot]
        rates = (
            col(prefix + rate_col).alias(name) for name, prefix in prefixes.items()
        )
        return struct(
            lit(server_ip).alias("server_ip"), lit(slot).alias("slot"), *rates
        )

    return inline(array(*(build_struct(*server) for server in servers.items())))


def union_metrics(attacks: DataFrame, traffic: DataFrame) -> DataFrame:
    """Union the attack and traffic tables, with a ``metric`` column identifying the source."""
    return attacks.withColumn("metric", lit("attack")).unionByName(
        traffic.withColumn("metric", lit("traffic"))
    )


def unpivot_snapshots(
    attacks: DataFrame, traffic: DataFrame, servers: Servers, limit: float = RATE_LIMIT
) -> DataFrame:
    """Unpivot both snapshot tables to one row per snapshot and server."""
    is_overloaded = (col("metric") == "traffic") & over_limit(col("rate"), limit)
    return (
        union_metrics(attacks, traffic)
        .select(
            "metric", "snapshot_id", "taken_at", explode_server_rates(servers, rate="")
        )
        .select("metric", "snapshot_id", "server_ip", "taken_at", "rate")
        .withColumn("over_limit", is_overloaded)
    )


def get_latest_rates(
    attacks: DataFrame, traffic: DataFrame, servers: Servers, limit: float = RATE_LIMIT
) -> DataFrame:
    """Return per-server rates from each table's latest snapshot, or null if the table is empty."""

    def get_latest(snapshots: DataFrame) -> DataFrame:
        return snapshots.orderBy(desc("taken_at"), desc("snapshot_id")).limit(1)

    def pivot_metric(metric: str) -> Column:
        snapshot = struct("taken_at", *RATE_COLUMNS.values())
        return F.max(when(col("metric") == metric, snapshot)).alias(metric)

    latest = union_metrics(get_latest(attacks), get_latest(traffic))
    return build_panel_rows(
        latest.agg(pivot_metric("attack"), pivot_metric("traffic")), servers, limit
    )


def build_panel_rows(
    snapshots: DataFrame, servers: Servers, limit: float = RATE_LIMIT
) -> DataFrame:
    """Explode a single row of ``attack`` and ``traffic`` snapshot structs into a row per server."""
    rates = explode_server_rates(
        servers, attacks_per_sec="attack.", traffic_per_sec="traffic."
    )
    return snapshots.select("*", rates).select(
        "server_ip",
        "slot",
        col("attack.taken_at").alias("attack_taken_at"),
        "attacks_per_sec",
        col("traffic.taken_at").alias("traffic_taken_at"),
        "traffic_per_sec",
        over_limit(col("traffic_per_sec"), limit).alias("over_limit"),
    )


def _asof_join_times(
    attacks: DataFrame, traffic: DataFrame, tolerance: int
) -> DataFrame:
    """As-of join each distinct traffic timestamp to the latest attack snapshot at or before it.

    Both sides share one ordered window per short time block, so no row pairs are generated.
    """
    is_attack_row = col("metric") == "attack"
    timestamps = (
        union_metrics(attacks, traffic)
        .groupBy("taken_at")
        .agg(
            F.max(when(is_attack_row, col("snapshot_id"))).alias("attack_snapshot_id"),
            bool_or(~is_attack_row).alias("has_traffic"),
        )
    )
    attack_snapshot = when(
        col("attack_snapshot_id").isNotNull(), struct("taken_at", "attack_snapshot_id")
    )
    block_window = cumulative_window(Window.partitionBy("block").orderBy("taken_at"))
    age_micros = micros_between(col("last.taken_at"), col("taken_at"))
    return (
        with_lookback(
            timestamps, to_epoch_seconds(col("taken_at")), tolerance, tolerance
        )
        .withColumn("last", last(attack_snapshot, ignorenulls=True).over(block_window))
        .where(col("own") & col("has_traffic") & (age_micros <= tolerance * 1_000_000))
        .select("taken_at", "last.attack_snapshot_id")
    )


def attack_share(
    attacks: DataFrame, traffic: DataFrame, servers: Servers, tolerance_seconds: int = 1
) -> DataFrame:
    """Compute the ratio of attacks to total traffic per server for every traffic snapshot.

    The two tables are written separately, so each traffic snapshot is as-of joined to the latest
    attack snapshot taken at the same time or up to ``tolerance_seconds`` earlier.
    """
    attack_rates = attacks.select(
        col("snapshot_id").alias("attack_snapshot_id"),
        struct(*RATE_COLUMNS.values()).alias("attack"),
    )
    matched_attacks = _asof_join_times(attacks, traffic, tolerance_seconds).join(
        attack_rates, "attack_snapshot_id"
    )
    return (
        traffic.join(matched_attacks, "taken_at", "left")
        .select(
            "*",
            explode_server_rates(
                servers, traffic_per_sec="", attacks_per_sec="attack."
            ),
        )
        .select(
            "snapshot_id",
            "server_ip",
            "taken_at",
            "attack_snapshot_id",
            "traffic_per_sec",
            "attacks_per_sec",
            try_divide("attacks_per_sec", "traffic_per_sec").alias("attack_share"),
        )
    )


def _compute_gaps(snapshots: DataFrame) -> DataFrame:
    """Compute the gaps between consecutive distinct timestamps, within and across time blocks."""
    block = period_start(to_epoch_seconds(col("taken_at")), _GAP_BLOCK_SECONDS)
    timestamps = (
        snapshots.select("metric", "taken_at").distinct().withColumn("block", block)
    )
    intra_block_gaps = timestamps.select(
        "metric",
        "taken_at",
        lead("taken_at").over(
            Window.partitionBy("metric", "block").orderBy("taken_at")
        ),
    )
    cross_block_gaps = timestamps.groupBy("metric", "block").agg(
        F.max("taken_at"),
        lead(F.min("taken_at")).over(Window.partitionBy("metric").orderBy("block")),
    )
    return (
        intra_block_gaps.union(cross_block_gaps.drop("block"))
        .toDF("metric", "gap_start", "gap_end")
        .where(col("gap_end").isNotNull())
        .withColumn("micros", micros_between(col("gap_start"), col("gap_end")))
    )


def detect_outages(
    attacks: DataFrame, traffic: DataFrame, factor: int = 5
) -> DataFrame:
    """Find gaps between snapshots that exceed ``factor`` times their table's median gap."""
    gaps = materialize(_compute_gaps(union_metrics(attacks, traffic)))
    medians = exact_quantiles(gaps, ["metric"], "micros", {"usual": Fraction(1, 2)})
    # Safe to broadcast: there is only one median for each of the two tables.
    return (
        gaps.join(broadcast(medians), "metric")
        .where(col("micros") > col("usual") * factor)
        .select(
            "metric",
            "gap_start",
            "gap_end",
            (col("micros") / 1e6).alias("gap_seconds"),
            (col("usual") / 1e6).alias("usual_seconds"),
        )
    )
