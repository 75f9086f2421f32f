"""Pearson and exact Spearman correlations between features."""

import math
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    when,
)

from flowsentry.operators.ordering import running_totals, log_bucket
from flowsentry.schemas import DOUBLE, FEATURES, LONG, STRING, schema_of
from flowsentry.session import small_tasks, create_summary_df
from flowsentry.storage.scratch import Steps

_CORRELATION_SCHEMA = schema_of(
    feature_a=STRING, feature_b=STRING, flows=LONG, pearson=DOUBLE, spearman=DOUBLE
)

# Spark treats a variance below 1e-12 as zero. Scaling by a power of two avoids this losslessly.
_SCALE = 2.0**200

# Sorting this many cells takes about 100 MB.
_CELLS_PER_TASK = 2_000_000


def _compute_mean_ranks(cells: DataFrame, intermediates: Steps) -> DataFrame:
    """Compute the mean ``rank`` of each feature's distinct values, in parallel by log bucket."""
    value_counts = intermediates.save(cells.groupBy("nth", "value").count())
    bucket = log_bucket(col("value"))
    count = col("count")
    cumulative = running_totals(
        value_counts, ["nth"], bucket, ["value"], {"end": count}
    )
    return cumulative.select(
        "nth", "value", count, (col("end") - (count - 1) / 2).alias("rank")
    )


def _collect_modes(ranks: DataFrame) -> list[Row]:
    """Collect each feature's mode as ``value``, ``rank`` and ``flows``, sorted by feature index."""
    mode = max_by(struct("value", "rank", col("count").alias("flows")), "count")
    return sorted(
        ranks.groupBy("nth").agg(mode.alias("mode")).select("nth", "mode.*").collect()
    )


def _with_feature_ranks(
    df: DataFrame, cells: DataFrame, ranks: DataFrame, modes: list[Row]
) -> DataFrame:
    """Return each row's ``ranks``. Only cells that differ from their feature's mode are joined."""
    non_mode_ranks = (
        cells.where(col("value") != get(lit([mode.value for mode in modes]), "nth"))
        .join(ranks, ["value", "nth"])
        .select("row", "nth", "rank")
    )

    def feature_rank(mode: Row) -> Column:
        return coalesce(
            F.max(when(col("nth") == mode.nth, col("rank"))), lit(mode.rank)
        )

    # The union preserves rows that contain only modes. Repartition first: the join scatters a row's
    # cells, so map-side aggregation would make each task hold partial state for most rows.
    return (
        non_mode_ranks.unionByName(df.select("row"), allowMissingColumns=True)
        .repartition("row")
        .groupBy("row")
        .agg(array(*map(feature_rank, modes)).alias("ranks"))
    )


def _compute_correlation_matrix(df: DataFrame, array_col: Column) -> list[list[float]]:
    vectors = df.select(array_to_vector(array_col).alias("vector"))
    return Correlation.corr(vectors, "vector").first()[0].toArray().tolist()


def compute_feature_correlations(flows: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of cleaned features.

    Both are null if either feature is constant. Duplicate values are aggregated before ranking to
    avoid sorting the many zeros, and the ranks are materialized so Spark can split the skewed join.
    The Pearson correlation needs no shuffle.
    """
    spark = flows.sparkSession
    with Steps(spark, "correlations") as intermediates:
        values = array(*FEATURES).cast("array<double>").alias("values")
        with small_tasks(spark):
            feature_rows = intermediates.save(
                flows.select(monotonically_increasing_id().alias("row"), values)
            )
        row_count = feature_rows.count()
        with small_tasks(spark, math.ceil(row_count * len(FEATURES) / _CELLS_PER_TASK)):
            cells = feature_rows.select(
                "row", posexplode("values").alias("nth", "value")
            )
            ranks = intermediates.save(_compute_mean_ranks(cells, intermediates))
            modes = _collect_modes(ranks)
            non_constant_indices = {
                mode.nth for mode in modes if mode.flows < row_count
            }
            if non_constant_indices:
                # Add 1 to remove zeros, since Spark uses a less accurate formula for sparse data.
                scaled = transform("values", lambda value: value * _SCALE + 1)
                pearson = _compute_correlation_matrix(feature_rows, scaled)
                ranked = _with_feature_ranks(feature_rows, cells, ranks, modes)
                spearman = _compute_correlation_matrix(ranked, col("ranks"))

    def get_coefficients(i: int, j: int) -> list[float | None]:
        if not {i, j} <= non_constant_indices:
            return [None, None]
        return [pearson[i][j], spearman[i][j]]

    pairs = combinations(sorted(FEATURES), 2)
    report = [
        (*pair, row_count, *get_coefficients(*map(FEATURES.index, pair)))
        for pair in pairs
    ]
    return create_summary_df(spark, report, _CORRELATION_SCHEMA)
