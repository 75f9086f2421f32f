"""Transformations on the predictions write log and the effects of upserting it by primary key."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    inline_outer,
    lit,
    struct,
    when,
)

from flowsentry.functions.times import (
    HOUR,
    to_epoch_seconds,
    event_time,
    micros_between,
    period_start,
    seconds_to_timestamp,
)
from flowsentry.functions.verdicts import BENIGN, is_attack, is_correct, predicted_label
from flowsentry.operators.merging import latest_per_key, sum_per_key
from flowsentry.operators.ordering import exact_quantiles
from flowsentry.schemas import Classes
from flowsentry.storage.scratch import materialize

PREDICTION_KEY = ("flow_time", "src_ip", "dst_ip")
WRITE_ORDER = ("written_at", "write_id")
LAG_PERCENTILES = {"p50_lag": Fraction(50, 100), "p99_lag": Fraction(99, 100)}


def has_non_null_key() -> Column:
    """Return true if no key column is null. The predictions table rejects all other rows."""
    flow_time, src_ip, dst_ip = (col(name).isNotNull() for name in PREDICTION_KEY)
    return flow_time & src_ip & dst_ip


def written_hour() -> Column:
    """Return ``written_at`` truncated to the hour, in epoch seconds."""
    return period_start(to_epoch_seconds(col("written_at")), HOUR)


def get_latest_writes(writes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest write for each non-null key, as the predictions table would store it.

    Any ``extra_keys`` columns are added to the deduplication key.
    """
    return latest_per_key(
        writes.where(has_non_null_key()), [*PREDICTION_KEY, *extra_keys], WRITE_ORDER
    )


def compute_hourly_deltas(
    stored: DataFrame,
    writes: DataFrame,
    classes: Classes,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Compute the deltas to the ``flows`` and ``correct`` counts per label and write ``hour``.

    Each write adds its own prediction and retracts the one it overwrites. Every hour with a write
    gets at least one row, possibly with a null label. Writes with a null key can be passed
    separately as ``rejected``.

    All writes for a key are shuffled to one task and only the latest in each hour matters, so
    deduplicate the log per hour with :func:`get_latest_writes` first.
    """
    key_cols = list(PREDICTION_KEY)
    hour = written_hour()
    if rejected is None:
        rejected = writes.where(~has_non_null_key())
    existing = stored.join(writes, key_cols, "left_semi").select(
        *writes.columns, lit(None).alias("hour")
    )
    versions = (
        writes.where(has_non_null_key())
        .withColumn("hour", hour)
        .unionByName(existing)
        .withColumn("predicted_label", predicted_label(classes))
    )
    # A write is a no-op unless it is newer than the stored row (marked by a null hour).
    key_window = Window.partitionBy(*key_cols).orderBy(
        *WRITE_ORDER, asc_nulls_last("hour")
    )
    forward_frame = key_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    is_applied = ~bool_or(col("hour").isNull()).over(forward_frame)

    def build_delta(sign: int) -> Column:
        correct = when(is_correct(), sign).otherwise(0).alias("correct")
        return struct("flow_label", lit(sign).alias("flows"), correct)

    delta_array = when(
        is_applied, array(build_delta(1), F.lag(build_delta(-1)).over(key_window))
    )
    deltas = (
        versions.withColumn("moves", delta_array)
        .where(col("hour").isNotNull())
        .select("hour", inline_outer("moves"))
        .fillna(0, ["flows", "correct"])
    )
    rejected_hours = rejected.select(hour, lit(None), lit(0), lit(0))
    return sum_per_key(deltas.union(rejected_hours), ["hour", "flow_label"])


def get_named_attacks(writes: DataFrame, classes: Classes) -> DataFrame:
    """Return the writes predicted as attacks, with their class name and parsed event time."""
    return (
        writes.where(is_attack())
        .select(
            "write_id",
            event_time(col("flow_time")).alias("event_time"),
            "src_ip",
            "dst_ip",
            "flow_label",
            "prediction",
            predicted_label(classes).alias("predicted_label"),
        )
        .withColumn("correct", is_correct())
    )


def compute_key_collision_loss(writes: DataFrame) -> DataFrame:
    """Count the writes rejected, stored and overwritten under the primary key, per label.

    ``hidden_attacks`` counts attack predictions whose key ends up with a benign write. Only the
    affected keys are joined back, and only to the writes predicted as attacks.
    """
    latest_write = F.max(struct(*WRITE_ORDER, "flow_label", "prediction"))
    has_hidden_attack = (col("last.prediction") == BENIGN) & col("attacked")
    key_counts = materialize(
        writes.where(has_non_null_key())
        .groupBy(*PREDICTION_KEY)
        .agg(latest_write.alias("last"), bool_or(is_attack()).alias("attacked"))
        .groupBy(
            "last.flow_label",
            when(has_hidden_attack, struct(*PREDICTION_KEY)).alias("hiding"),
        )
        .agg(count("*").alias("stored"))
    )
    hidden_attack_counts = (
        writes.where(is_attack())
        .join(key_counts.select("hiding.*"), list(PREDICTION_KEY), "left_semi")
        .groupBy("flow_label")
        .agg(count_distinct("write_id").alias("hidden_attacks"))
    )
    distinct_writes = (
        writes.select(
            "write_id",
            "flow_label",
            (~has_non_null_key()).cast("long").alias("refused"),
        )
        .distinct()
        .select("flow_label", lit(1).alias("writes"), "refused")
    )
    counts = distinct_writes.unionByName(
        key_counts.drop("hiding"), allowMissingColumns=True
    ).unionByName(hidden_attack_counts, allowMissingColumns=True)
    return sum_per_key(counts.fillna(0), ["flow_label"]).select(
        "flow_label",
        "writes",
        "refused",
        "stored",
        (col("writes") - col("refused") - col("stored")).alias("overwritten"),
        "hidden_attacks",
    )


def compute_scoring_lag(writes: DataFrame, late_seconds: int = 10) -> DataFrame:
    """Summarize the lag from event time to write time, in seconds, per write hour.

    Writes in a batch share a timestamp, so the lag is computed once per batch and event second.
    """
    lag = col("lag")
    lag_counts = materialize(
        writes.groupBy("written_at", "flow_time")
        .count()
        .select(
            period_start(to_epoch_seconds(col("written_at")), HOUR).alias("hour"),
            micros_between(event_time(col("flow_time")), col("written_at")).alias(
                "lag"
            ),
            "count",
        )
    )

    def count_writes_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    hourly_stats = lag_counts.groupBy("hour").agg(
        F.sum("count").alias("writes"),
        count_writes_if(lag.isNull()).alias("invalid_times"),
        count_writes_if(lag < 0).alias("early"),
        count_writes_if(lag > late_seconds * 1_000_000).alias("late"),
        F.max(lag).alias("max_lag"),
    )
    percentiles = exact_quantiles(
        lag_counts, ["hour"], "lag", LAG_PERCENTILES, col("count")
    )
    return hourly_stats.join(percentiles, "hour", "left").select(
        seconds_to_timestamp(col("hour")).alias("hour_start"),
        "writes",
        "invalid_times",
        "early",
        "late",
        *((col(name) / 1e6).alias(name) for name in (*LAG_PERCENTILES, "max_lag")),
    )
