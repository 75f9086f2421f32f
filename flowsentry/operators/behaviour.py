"""Source behaviour over time: turnover, attack transitions, beaconing and blocklist backtests.

Flows are first aggregated per source and day, hour or second. Window partition size is therefore
bounded by the time range, regardless of how many flows a source sends.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from flowsentry.functions.times import HOUR, seconds_to_date, seconds_to_timestamp
from flowsentry.functions.verdicts import (
    is_attack,
    has_known_attack_label,
    predicted_label,
)
from flowsentry.operators.events import (
    filter_attacks_with_source,
    filter_valid_time,
    event_window_start,
)
from flowsentry.operators.sessions import HOST_PAIR
from flowsentry.schemas import Classes


def compute_attacker_turnover(flows: DataFrame) -> DataFrame:
    """Count daily attackers that are new, continuing from the day before, or returning after a gap.

    ``first_time_share`` is the share of attacks that no blocklist of known addresses can stop.
    Dates use ``written_at``, when an address became known, because event time may be decades off.
    """
    previous_date = lag("written_date").over(
        Window.partitionBy("src_ip").orderBy("written_date")
    )
    days_since = col("days_since")
    first_time_attacks = F.sum(when(days_since.isNull(), col("count")).otherwise(0))
    return (
        filter_attacks_with_source(flows)
        .groupBy("src_ip", col("written_at").cast("date").alias("written_date"))
        .count()
        .withColumn("days_since", datediff("written_date", previous_date))
        .groupBy("written_date")
        .agg(
            count("*").alias("attackers"),
            count_if(days_since.isNull()).alias("first_time"),
            count_if(days_since == 1).alias("continuing"),
            count_if(days_since > 1).alias("returned"),
            F.sum("count").alias("attacks"),
            (first_time_attacks / F.sum("count")).alias("first_time_share"),
        )
    )


def compute_attack_transitions(flows: DataFrame, classes: Classes) -> DataFrame:
    """Count sources' same-day transitions between attack types, with the mean time between them.

    A source's attack types are ordered by their first flow of the day, then by class. ``cases``
    counts each source once per day, and ``next_attack`` is null for its last type of the day.
    """
    source_day_window = Window.partitionBy("src_ip", "event_date").orderBy(
        "began", "prediction"
    )
    return (
        filter_valid_time(
            filter_attacks_with_source(flows).where(col("prediction").isin(*classes))
        )
        .groupBy(
            "src_ip", seconds_to_date(col("second")).alias("event_date"), "prediction"
        )
        .agg(F.min("second").alias("began"))
        .withColumn("attack", predicted_label(classes))
        .withColumn("next", lead(struct("attack", "began")).over(source_day_window))
        .groupBy("attack", col("next.attack").alias("next_attack"))
        .agg(
            count("*").alias("cases"),
            avg(col("next.began") - col("began")).alias("mean_seconds_between"),
        )
        .withColumn(
            "share", col("cases") / F.sum("cases").over(Window.partitionBy("attack"))
        )
    )


def find_beaconing_pairs(
    flows: DataFrame,
    min_contacts: int = 8,
    min_period: int = 5,
    max_jitter: float = 0.1,
) -> DataFrame:
    """Find host pairs with periodic, bot-like contacts within a day, regardless of predictions.

    A contact is a second with flows. ``jitter`` is the standard deviation of the intervals between
    contacts divided by their mean, the period. Periods under ``min_period`` seconds are treated as
    normal continuous traffic.
    """
    group_cols = [*HOST_PAIR, "event_date"]
    previous_second = lag("second").over(
        Window.partitionBy(*group_cols).orderBy("second")
    )
    return (
        filter_valid_time(flows.dropna(subset=HOST_PAIR))
        .groupBy(*HOST_PAIR, "second")
        .agg(bool_or(is_attack()).alias("flagged"))
        .withColumn("event_date", seconds_to_date(col("second")))
        .withColumn("pause", col("second") - previous_second)
        .groupBy(*group_cols)
        .agg(
            seconds_to_timestamp(F.min("second")).alias("first_contact_at"),
            count("*").alias("contacts"),
            count_if("flagged").alias("flagged_contacts"),
            avg("pause").alias("period_seconds"),
            (stddev_pop("pause") / avg("pause")).alias("jitter"),
        )
        .where(col("contacts") >= min_contacts)
        .where((col("period_seconds") >= min_period) & (col("jitter") <= max_jitter))
    )


def backtest_blocklist(
    flows: DataFrame,
    classes: Classes,
    thresholds: Sequence[int] = (1, 10, 100, 1_000),
    block_hours: int = 24,
) -> DataFrame:
    """Count the daily attack and benign flows, by true label, that automatic blocking would drop.

    For each ``min_attacks`` in ``thresholds``, a source with that many predicted attacks in a clock
    hour is blocked for the next ``block_hours``. Flows sent while blocked can renew the block.
    """
    lookback_window = (
        Window.partitionBy("src_ip")
        .orderBy("window")
        .rangeBetween(-block_hours * HOUR, -HOUR)
    )

    def sum_blocked(count_col: str) -> Column:
        return F.sum(
            when(col("worst_hour") >= col("min_attacks"), col(count_col)).otherwise(0)
        )

    return (
        filter_valid_time(flows.where(col("src_ip").isNotNull()))
        .withColumn("is_hostile", has_known_attack_label(classes))
        .groupBy("src_ip", event_window_start(HOUR))
        .agg(
            count_if(is_attack()).alias("attacks"),
            count_if(col("is_hostile")).alias("hostile"),
            count_if(~col("is_hostile")).alias("benign"),
        )
        .withColumn("worst_hour", F.max("attacks").over(lookback_window))
        .withColumn("min_attacks", explode(lit(list(thresholds))))
        .groupBy("min_attacks", seconds_to_date(col("window")).alias("event_date"))
        .agg(
            F.sum("hostile").alias("hostile_flows"),
            sum_blocked("hostile").alias("hostile_stopped"),
            F.sum("benign").alias("benign_flows"),
            sum_blocked("benign").alias("benign_lost"),
        )
        .withColumn("stopped_share", try_divide("hostile_stopped", "hostile_flows"))
        .withColumn("lost_share", try_divide("benign_lost", "benign_flows"))
    )
