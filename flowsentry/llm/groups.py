"""Shared deduplication helpers for computing text keys and keeping one row per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    xxhash64,
)

_MAX_BROADCAST_BYTES = 32 << 20
_MEMBER_BYTES = 192


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_sha256() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is at most 32 MB.

    A broadcast join avoids shuffling the texts. Joining a larger table shuffles them once.
    """
    (total_bytes,) = df.agg(F.sum(lit(row_bytes))).first()
    return broadcast(df) if (total_bytes or 0) <= _MAX_BROADCAST_BYTES else df


def deduplicate_by_group(
    documents: DataFrame, join_key: Column, members: DataFrame
) -> DataFrame:
    """Keep all ungrouped documents and exactly one document per group, with all columns.

    ``join_key`` identifies a document's text. ``members`` has one row per grouped ``key``, with
    the ``keep_id`` and ``keep_key`` of the row to keep. If several rows match both, a hash of the
    full row breaks the tie deterministically.
    """
    rows = documents.select(struct("*").alias("row"), join_key.alias("key"))
    rows = rows.join(broadcast_if_small(members, _MEMBER_BYTES), "key", "left")
    is_canonical = (col("key") == col("keep_key")) & col("row.doc_id").eqNullSafe(
        col("keep_id")
    )
    canonical_rows = (
        rows.where(is_canonical)
        .groupBy("keep_key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return (
        rows.where(col("keep_key").isNull())
        .select("row.*")
        .union(canonical_rows.select("row.*"))
    )
