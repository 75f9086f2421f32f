"""Size-bounded sampling. Rows are selected by hash, so reruns and retries are deterministic."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from flowsentry.llm.arrays import Lists
from flowsentry.llm.words import decode_texts
from flowsentry.llm.workers import Columns, map_batches
from flowsentry.operators.ordering import cumulative_window

_PROBE_SHARE = 1 / 256
_PROBE_SIGHTINGS = 12
_MAX_FREQUENT = 1 << 20


def _row_hash_fraction(rows: DataFrame) -> Column:
    """Hash all columns of each row to a value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit("sample"), *rows.columns), 11) / float(
        1 << 53
    )


def bounded_sample(
    rows: DataFrame, stratum: Column, size: Column, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows with a total ``size`` of at most ``max_bytes``.

    Each stratum gets an equal share of both limits so that common classes do not dominate rare
    ones. Rows are returned in random order, with their stratum's sampling ``rate``.
    """
    rows = rows.withColumns(
        {"stratum": stratum, "size": size, "draw": _row_hash_fraction(rows)}
    )
    strata = (
        rows.groupBy("stratum")
        .agg(greatest(count("*") / max_rows, F.sum("size") / max_bytes).alias("load"))
        .orderBy(desc("load"), "stratum")
        .limit(max_rows)
        .withColumn("load", col("load") * count("*").over(Window.partitionBy()))
    )
    rank = col("draw") * col("load")
    return (
        rows.join(broadcast(strata), "stratum")
        .where((rank < 1) & (col("size") <= max_bytes))
        .distinct()
        .orderBy(rank)
        .limit(max_rows)
        .withColumn(
            "filled", F.sum("size").over(cumulative_window(Window.orderBy(rank)))
        )
        .where(col("filled") <= max_bytes)
        .withColumn("rate", 1 / greatest("load", lit(1.0)))
        .drop("stratum", "size", "draw", "load", "filled")
    )


def find_frequent_hashes(
    documents: DataFrame, hash_texts: Callable[[Sequence[str]], Lists]
) -> np.ndarray:
    """Return a sorted array (at most 8 MB) of hashes that occur a few thousand times or more.

    Frequencies are estimated from a sample of the documents. This is sufficient for mitigating skew
    from hot keys, which is the only intended use: no result may depend on whether a hash is listed.
    """

    def count_hashes(batch: pa.RecordBatch) -> Columns:
        hashes = hash_texts(decode_texts(batch["text"])).values
        return np.unique(hashes.view(np.int64), return_counts=True)

    rows = documents.select("doc_id", "text")
    frequent_hashes = (
        map_batches(
            rows.where(_row_hash_fraction(rows) < _PROBE_SHARE),
            count_hashes,
            "hash long, sightings long",
        )
        .groupBy("hash")
        .agg(F.sum("sightings").alias("sightings"))
        .where(col("sightings") >= _PROBE_SIGHTINGS)
        .orderBy(desc("sightings"), "hash")
        .limit(_MAX_FREQUENT)
    )
    return np.sort(frequent_hashes.toArrow()["hash"].to_numpy().view(np.uint64))
