"""Per-key deduplication and sums. Both use map-side aggregation, so hot keys are cheap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the ``order`` columns, preserving its null values."""
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    latest = rows.groupBy(*key).agg(F.max(struct(*order, *value_cols)).alias("latest"))
    return latest.select(*key, "latest.*").select(*rows.columns)


def sum_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum all non-key columns for each key."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(*sums)
