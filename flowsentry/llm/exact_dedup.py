"""Exact deduplication using a cuckoo filter index.

The 64-bit text digests are hash-partitioned into buckets, each with its own filter. A text whose
digest never hits a filter is guaranteed to be unique. Hits can be false positives, so candidate
texts are grouped by content, and only identical texts count as duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from flowsentry.llm.cuckoo import CuckooFilter, CountingDigestFilter
from flowsentry.llm.groups import (
    broadcast_if_small,
    deduplicate_by_group,
    text_or_empty,
    text_sha256,
)
from flowsentry.llm.workers import Columns, map_batches, map_cogroups, shard_count
from flowsentry.session import create_summary_df
from flowsentry.storage.scratch import Steps, materialize
from flowsentry.storage.tables import read_stored_table, store

_BUCKET_DIGESTS = 250_000
_HIT_BYTES = 32
_STATE = "bucket int, filter binary, digests array<long>, copies array<long>, hits array<long>"


def _digest() -> Column:
    return xxhash64(text_or_empty()).alias("digest")


@dataclass(frozen=True)
class DigestIndex:
    """Digest index of the texts currently in a corpus, with one ``state`` row per bucket.

    Updates return a new index and leave the old one readable. Only the documents' ``text`` column
    is read, and null texts are treated as empty.
    """

    buckets: int
    state: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> "DigestIndex":
        """Create an empty index sized for ``expected_documents``. Its filters grow as needed."""
        num_buckets = shard_count(spark, expected_documents, _BUCKET_DIGESTS)
        return cls(
            num_buckets, create_summary_df(spark, [], StructType.fromDDL(_STATE))
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "DigestIndex":
        stored = read_stored_table(spark, location)
        metadata = stored.select("buckets").first()
        return (
            cls(metadata.buckets, stored.drop("buckets"))
            if metadata
            else cls.empty(spark, 0)
        )

    def save(self, location: str) -> None:
        """Atomically overwrite the index at ``location``."""
        store(self.state.withColumn("buckets", lit(self.buckets)), location)

    @property
    def hits(self) -> DataFrame:
        """The distinct digests that hit a filter during the last update."""
        return self.state.select(explode("hits").alias("digest"))

    def insert(self, documents: DataFrame) -> "DigestIndex":
        return self._changed(documents, CountingDigestFilter.insert)

    def delete(self, documents: DataFrame) -> "DigestIndex":
        """Decrement each text's count, removing it at zero. Unknown texts are ignored."""
        return self._changed(documents, CountingDigestFilter.delete)

    def probe(self, documents: DataFrame) -> DataFrame:
        """Return the documents' digests that hit a filter, without reading the stored keys."""

        def probe_bucket(bucket: int, state: pa.Table, incoming: pa.Table) -> Columns:
            bucket_filters = [
                CuckooFilter.from_bytes(data) for data in state["filter"].to_pylist()
            ]
            digests = incoming["digest"].unique().to_pylist()
            return [
                [
                    digest
                    for cuckoo in bucket_filters
                    for digest in digests
                    if digest in cuckoo
                ]
            ]

        filters = self.state.select("bucket", "filter")
        return map_cogroups(
            filters, self._arrivals(documents), "bucket", probe_bucket, "digest long"
        )

    def _arrivals(self, documents: DataFrame) -> DataFrame:
        """Pre-aggregate digest counts per batch, so a heavily duplicated text yields few rows."""

        def count_digests(batch: pa.RecordBatch) -> Columns:
            return np.unique(batch["digest"].to_numpy(), return_counts=True)

        digest_counts = map_batches(
            documents.select(_digest()), count_digests, "digest long, copies long"
        )
        return digest_counts.withColumn(
            "bucket", pmod("digest", lit(self.buckets)).cast("int")
        )

    def _changed(
        self,
        documents: DataFrame,
        update_fn: Callable[[CountingDigestFilter, int, int], bool],
    ) -> "DigestIndex":
        def update_bucket(bucket: int, state: pa.Table, incoming: pa.Table) -> Columns:
            digest_filter = CountingDigestFilter()
            for row in state.to_pylist():
                digest_counts = dict(zip(row["digests"], row["copies"]))
                digest_filter = CountingDigestFilter(
                    CuckooFilter.from_bytes(row["filter"]), digest_counts
                )
            updates = zip(
                incoming["digest"].to_pylist(), incoming["copies"].to_pylist()
            )
            hits = {
                digest
                for digest, count in updates
                if update_fn(digest_filter, digest, count)
            }
            serialized = (
                digest_filter.filter.to_bytes(),
                [*digest_filter.copies],
                [*digest_filter.copies.values()],
            )
            return [[value] for value in (bucket, *serialized, sorted(hits))]

        state = map_cogroups(
            self.state, self._arrivals(documents), "bucket", update_bucket, _STATE
        )
        return replace(self, state=materialize(state))


def _get_candidate_texts(hits: DataFrame, documents: DataFrame) -> DataFrame:
    texts = documents.select("doc_id", text_or_empty().alias("text"), _digest())
    return texts.join(broadcast_if_small(hits, _HIT_BYTES), "digest", "left_semi").drop(
        "digest"
    )


def _find_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return ``text_sha256``, ``keep_id`` and ``group_size`` for each duplicated text."""
    spark = documents.sparkSession
    index = DigestIndex.empty(spark, documents.count()).insert(documents)
    with Steps(spark, "copies") as intermediates:
        return intermediates.result(
            _get_candidate_texts(index.hits, documents)
            .groupBy("text")
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .where(col("group_size") > 1)
            .select(text_sha256(), "keep_id", "group_size")
        )


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return each row's ``keep_id`` (the largest ``doc_id`` with the same text) and group size.

    Texts are compared in full without normalization, and null is treated as empty. Null ids sort
    first. Rows with the same id and text are all counted and get the same result. Other columns
    are ignored, and empty input produces empty output.
    """
    keep_id = coalesce("keep_id", "doc_id")
    return (
        documents.select("doc_id", text_sha256())
        .join(_find_duplicate_groups(documents), "text_sha256", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep exactly one row per text, chosen by :func:`find_exact_duplicates`, with all columns."""
    groups = _find_duplicate_groups(documents).select(
        col("text_sha256").alias("key"), "keep_id", col("text_sha256").alias("keep_key")
    )
    return deduplicate_by_group(documents, text_sha256(), groups)


def find_existing_documents(
    documents: DataFrame, index: DigestIndex, corpus: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``keep_id`` for new documents whose text is in the indexed ``corpus``.

    ``keep_id`` is the largest id with that text in the corpus.
    """
    with Steps(documents.sparkSession, "present") as intermediates:
        hits = intermediates.save(index.probe(documents))
        existing = (
            _get_candidate_texts(hits, corpus)
            .groupBy("text")
            .agg(F.max("doc_id").alias("keep_id"))
        )
        matches = _get_candidate_texts(hits, documents).join(
            intermediates.save(existing), "text"
        )
        return intermediates.result(matches.select("doc_id", "keep_id"))
