"""Running totals, lookbacks and exact quantiles that avoid sorting a whole group in one task.

Each splits the sort range into blocks, processes the blocks in parallel and passes only one summary
row per block through the group-wide step.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    log2,
    signum,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from flowsentry.functions.numbers import integer_divide
from flowsentry.functions.times import (
    to_epoch_micros,
    period_start,
    micros_to_timestamp,
)
from flowsentry.storage.scratch import materialize

_BUCKETS_PER_DOUBLING = 64
_MIN_EXPONENT = -1_100


def cumulative_window(order: WindowSpec) -> WindowSpec:
    """Return a window frame covering the current row and all preceding rows."""
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(order: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows, excluding the current row."""
    return order.rowsBetween(Window.unboundedPreceding, -1)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive cumulative sum for each entry of ``totals``, partitioned by ``keys``.

    Rows are ordered by ``block`` and then by ``order``. Keys and blocks must not be null.
    """
    df = df.withColumn("_block", block)
    preceding_blocks = before(Window.partitionBy(*keys).orderBy("_block"))
    block_offsets = [
        coalesce(F.sum(F.sum(value)).over(preceding_blocks), lit(0)).alias(name)
        for name, value in totals.items()
    ]
    with_offsets = df.join(
        df.groupBy(*keys, "_block").agg(*block_offsets), [*keys, "_block"]
    )
    block_window = cumulative_window(
        Window.partitionBy(*keys, "_block").orderBy(*order)
    )
    sums = {
        name: col(name) + F.sum(value).over(block_window)
        for name, value in totals.items()
    }
    return with_offsets.withColumns(sums).drop("_block")


def with_lookback(
    df: DataFrame, epoch_seconds: Column, block_seconds: int, lookback: int
) -> DataFrame:
    """Assign rows to time blocks, replicating the preceding ``lookback`` seconds into each block.

    A window partitioned by the new ``block`` column can then look back that far from every row
    where ``own`` is true. The caller must drop the replicas, where ``own`` is false, afterwards.
    """
    if lookback > block_seconds:
        raise ValueError("a block must be at least as long as the look-back")
    row_block = period_start(epoch_seconds, block_seconds)
    overlap_block = period_start(epoch_seconds + lookback, block_seconds)
    blocks = when(overlap_block == row_block, array(row_block)).otherwise(
        array(row_block, overlap_block)
    )
    return df.withColumn("block", explode(blocks)).withColumn(
        "own", col("block") == row_block
    )


def time_bucket(df: DataFrame, time_col: str, num_buckets: int) -> Column:
    """Return a zero-based index into equal-width, right-inclusive buckets over the time range."""
    time_range = df.agg(
        to_epoch_micros(F.min(time_col)), to_epoch_micros(F.max(time_col))
    ).first()
    start, end = (micros or 0 for micros in time_range)
    edges = (start + (end - start) * i // num_buckets for i in range(1, num_buckets))
    return sum(
        (
            (col(time_col) > micros_to_timestamp(lit(edge))).cast("int")
            for edge in edges
        ),
        lit(0),
    )


def log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``value``. Each bucket spans about 1%."""
    magnitude = (
        log2(F.abs(value.cast("double"))) - _MIN_EXPONENT
    ) * _BUCKETS_PER_DOUBLING
    return coalesce((signum(value) * magnitude).cast("int"), lit(0))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, Fraction],
    weight: Column | None = None,
) -> DataFrame:
    """Compute nearest-rank quantiles (rank ``ceil(fraction * n)``) per group, one column each.

    The first pass builds a histogram of narrow buckets to find the one containing each target rank,
    and the second ranks the distinct values in those buckets only. Null values are ignored, and
    each row counts ``weight`` times.
    """
    values = df.where(col(value_col).isNotNull()).select(
        *keys,
        value_col,
        log_bucket(col(value_col)).alias("band"),
        (lit(1) if weight is None else weight).alias("weight"),
    )
    group_window = Window.partitionBy(*keys)
    histogram = values.groupBy(*keys, "band").agg(
        F.sum("weight").alias("size"),
        F.sum(F.sum("weight"))
        .over(cumulative_window(group_window.orderBy("band")))
        .alias("end"),
        F.sum(F.sum("weight")).over(group_window).alias("total"),
    )

    def target_rank(name: str, fraction: Fraction) -> Column:
        scaled = col("total") * fraction.numerator + (fraction.denominator - 1)
        rank_in_bucket = integer_divide(scaled, fraction.denominator) - (
            col("end") - col("size")
        )
        return struct(lit(name).alias("quantile"), rank_in_bucket.alias("place"))

    def quantile_value(name: str) -> Column:
        return F.min(when(col("quantile") == name, col(value_col))).alias(name)

    targets = array(
        *(target_rank(name, fraction) for name, fraction in fractions.items())
    )
    target_buckets = histogram.select(*keys, "band", "size", inline(targets)).where(
        col("place").between(1, col("size"))
    )
    bucket_window = cumulative_window(
        Window.partitionBy(*keys, "quantile").orderBy(value_col)
    )
    return (
        values.join(materialize(target_buckets), [*keys, "band"])
        .groupBy(*keys, "quantile", "place", value_col)
        .agg(F.sum(F.sum("weight")).over(bucket_window).alias("end"))
        .where(col("end") >= col("place"))
        .groupBy(*keys)
        .agg(*map(quantile_value, fractions))
    )
