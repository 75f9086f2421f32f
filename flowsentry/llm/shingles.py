"""Compute exact document frequencies for all word shingles in a corpus.

Most shingles occur in only one text, and for those only the count per text matters. Texts are
therefore never shuffled: shingle hashes are sent to shards in packed arrays, and only the shared
ones are returned, packed by batches of texts. Each text is identified by its 64-bit hash, its
``node``, so exact duplicates are counted once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    greatest,
    inline,
    lit,
    nvl,
    pmod,
    xxhash64,
)

from flowsentry.llm.arrays import (
    Lists,
    batch_by_size,
    mix64,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    find_run_offsets,
)
from flowsentry.llm.groups import text_or_empty
from flowsentry.llm.sampling import find_frequent_hashes
from flowsentry.llm.words import (
    has_words,
    hash_ngrams,
    decode_texts,
    word_count,
    hash_words,
)
from flowsentry.llm.workers import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    shard_count,
)
from flowsentry.storage.scratch import Steps

_SHARD_SHINGLES = 600_000
_PACKED_TEXT_BYTES = 4 << 20
_MAX_CACHED_NODES = 200_000
_POSTINGS_SCHEMA = (
    "shard int, shingles array<long>, nodes array<long>, counts array<int>"
)
_SHARED_POSTINGS_SCHEMA = f"{_POSTINGS_SCHEMA}, frequencies array<long>"
_TALLIES = -1
_UNCOUNTED = 0


class SharedShingles(NamedTuple):
    """A batch of texts with their potentially shared shingles and their unshared shingle counts.

    ``counts`` holds each shingle's term frequency, and ``frequencies`` its document frequency.
    """

    nodes: np.ndarray
    shingles: Lists
    counts: np.ndarray
    frequencies: np.ndarray
    unshared: np.ndarray


def text_node_id() -> Column:
    return xxhash64(text_or_empty()).alias("node")


def _shingles(texts: Sequence[str], words: int) -> Lists:
    """Hash lowercase shingles of size ``words``. A shorter, non-blank text yields one shingle."""
    word_hashes = hash_words(texts, lower=True)
    offsets = lengths_to_offsets(
        np.where(word_hashes.lengths > 0, np.maximum(word_hashes.lengths, words), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_hashes.lengths)] = word_hashes.values
    return hash_ngrams(Lists(padded, offsets), words)


def _pack_shards(shard_ids: np.ndarray, *columns: np.ndarray) -> Columns:
    """Return one row per shard, collecting each column's values into an array."""
    order = np.argsort(shard_ids, kind="stable")
    offsets = find_run_offsets(shard_ids[order])
    packed_columns = (Lists(column[order], offsets) for column in columns)
    return shard_ids[order[offsets[:-1]]].astype(np.int32), *packed_columns


def _unpack_shard(shard: pa.Table) -> list[np.ndarray]:
    return [
        Lists.from_arrow(column).values
        for column in shard.drop_columns("shard").columns
    ]


def _partition_postings(
    batches: Iterable[pa.RecordBatch],
    words: int,
    pass_index: int,
    num_passes: int,
    num_shards: int,
    frequent_hashes: np.ndarray,
) -> Iterator[Columns]:
    """Shard one pass's (shingle, node, count) postings. Frequent shingles are salted by node."""
    seen = np.empty(0, np.int64)
    for group in batch_by_size(batches, lambda batch: batch.nbytes, _PACKED_TEXT_BYTES):
        batch = pa.Table.from_batches(group)
        nodes, row_indices = np.unique(batch["node"].to_numpy(), return_index=True)
        is_new = ~np.isin(nodes, seen, assume_unique=True)
        seen = np.append(seen, nodes[is_new])[:_MAX_CACHED_NODES]
        hashes = _shingles(decode_texts(batch["text"].take(row_indices[is_new])), words)
        in_pass = (hashes.values >> 48) % num_passes == pass_index
        shingles = hashes.values[in_pass]
        posting_nodes = nodes[is_new][hashes.owners[in_pass]]
        pair_hashes = mix64(shingles + posting_nodes.view(np.uint64))
        order = np.argsort(pair_hashes)
        run_offsets = find_run_offsets(pair_hashes[order])
        counts = np.zeros(len(pair_hashes), np.int32)
        counts[order[run_offsets[:-1]]] = np.diff(run_offsets)
        shard_ids = (
            np.where(
                find_sorted_indices(frequent_hashes, shingles) < 0,
                shingles,
                pair_hashes,
            )
            % num_shards
        )
        columns = (
            shard_ids.astype(np.min_scalar_type(num_shards)),
            shingles,
            posting_nodes,
            counts,
        )
        yield _pack_shards(*(column[counts > 0] for column in columns))


def _count_shared_shingles(
    shard: pa.Table, frequent_hashes: np.ndarray, num_node_shards: int
) -> Columns:
    """Return postings and document frequencies of shared or frequent shingles, sharded by node.

    Frequent shingles are salted across shards, so their totals cannot be computed here. This
    shard's partial counts are sent to the ``_TALLIES`` shard for aggregation.
    """
    shingles, nodes, counts = _unpack_shard(shard)
    order = np.argsort(shingles)
    run_lengths = np.diff(find_run_offsets(shingles[order]))
    is_salted = find_sorted_indices(frequent_hashes, shingles.view(np.uint64)) >= 0
    order = order[np.repeat(run_lengths > 1, run_lengths) | is_salted[order]]
    order = order[np.lexsort((nodes[order], shingles[order]))]
    order = order[find_run_offsets(shingles[order], nodes[order])[:-1]]
    run_offsets = find_run_offsets(shingles[order])
    frequencies = np.zeros(len(shingles), np.int64)
    frequencies[order] = np.repeat(np.diff(run_offsets), np.diff(run_offsets))

    shared_rows = np.sort(order[(frequencies[order] > 1) | is_salted[order]])
    partial_count_rows = order[run_offsets[:-1]][is_salted[order[run_offsets[:-1]]]]
    rows = np.append(shared_rows, partial_count_rows)
    shard_ids = np.append(
        nodes[shared_rows] % num_node_shards, np.full(len(partial_count_rows), _TALLIES)
    )
    output_frequencies = np.append(
        np.where(is_salted[shared_rows], _UNCOUNTED, frequencies[shared_rows]),
        frequencies[partial_count_rows],
    )
    return _pack_shards(
        shard_ids, shingles[rows], nodes[rows], counts[rows], output_frequencies
    )


def _by_text(
    shard: pa.Table,
    texts: pa.Table,
    salted_totals: Sequence[np.ndarray],
    min_shared_fraction: float,
) -> SharedShingles:
    shingles, posting_nodes, counts, frequencies = _unpack_shard(shard)
    texts = texts.sort_by("node")
    nodes = texts["node"].to_numpy()
    lengths = texts["length"].to_numpy()
    text_indices = find_sorted_indices(nodes, posting_nodes)
    shared_counts = np.bincount(text_indices, counts, len(nodes))
    candidates = np.flatnonzero(shared_counts >= min_shared_fraction * lengths)
    rows, offsets = Lists.from_owners(
        np.argsort(text_indices), text_indices, len(nodes)
    ).take(candidates)
    shingles = shingles[rows]
    frequencies = frequencies[rows]
    is_uncounted = frequencies == _UNCOUNTED
    frequencies[is_uncounted] = salted_totals[1][
        find_sorted_indices(salted_totals[0], shingles[is_uncounted])
    ]
    unshared_counts = (lengths - shared_counts)[candidates]
    return SharedShingles(
        nodes[candidates],
        Lists(shingles, offsets),
        counts[rows],
        frequencies,
        unshared_counts,
    )


class ShingledCorpus:
    """The distinct non-blank texts of a corpus, represented as shingles of size ``words``.

    ``texts`` holds each text's ``node``, ``length`` in shingles, minimum ``doc_id`` and ``copies``.
    """

    def __init__(self, documents: DataFrame, words: int, steps: Steps):
        self._documents = documents
        self._words = words
        self._steps = steps
        length = greatest(word_count(col("text")) - (words - 1), lit(1)).alias("length")
        self.texts = steps.save(
            documents.where(has_words(col("text")))
            .groupBy(text_node_id(), length)
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        totals = self.texts.agg(count("*"), nvl(F.sum("length"), lit(0)))
        self.size, self._shingles = totals.first()

    def map_shared(
        self,
        func: Callable[[SharedShingles], Columns],
        schema: str,
        min_shared_fraction: float,
        num_passes: int,
    ) -> DataFrame:
        """Apply ``func`` to texts that share at least ``min_shared_fraction`` of their shingles.

        The result is saved. Each pass counts a disjoint subset of the shingles, so increasing
        ``num_passes`` reduces peak disk usage.
        """
        spark = self._documents.sparkSession
        words = self._words
        frequent_hashes = spark.sparkContext.broadcast(
            find_frequent_hashes(self._documents, partial(_shingles, words=words))
        )
        num_shards = shard_count(spark, self._shingles // num_passes, _SHARD_SHINGLES)
        num_node_shards = shard_count(spark, self._shingles, _SHARD_SHINGLES)

        def count_shingles(pass_index: int) -> DataFrame:
            postings = map_partitions(
                self._documents.select(text_node_id(), "text"),
                lambda batches: _partition_postings(
                    batches,
                    words,
                    pass_index,
                    num_passes,
                    num_shards,
                    frequent_hashes.value,
                ),
                _POSTINGS_SCHEMA,
            )
            return map_groups(
                postings,
                ["shard"],
                lambda shard: _count_shared_shingles(
                    shard, frequent_hashes.value, num_node_shards
                ),
                _SHARED_POSTINGS_SCHEMA,
            )

        tables = [
            self._steps.save(count_shingles(pass_index))
            for pass_index in range(num_passes)
        ]
        shared_postings = reduce(DataFrame.union, tables)
        salted_totals_df = (
            shared_postings.where(col("shard") == _TALLIES)
            .select(inline(arrays_zip("shingles", "frequencies")))
            .groupBy("shingles")
            .agg(F.sum("frequencies"))
        )
        salted_totals = spark.sparkContext.broadcast(
            [
                column.to_numpy()
                for column in salted_totals_df.toArrow().sort_by("shingles").columns
            ]
        )
        mapped = map_cogroups(
            shared_postings.where(col("shard") != _TALLIES),
            self.texts.withColumn(
                "shard", pmod("node", lit(num_node_shards)).cast("int")
            ),
            "shard",
            lambda _, shard, texts: func(
                _by_text(shard, texts, salted_totals.value, min_shared_fraction)
            ),
            schema,
        )
        result = self._steps.save(mapped)
        self._steps.free(*tables)
        return result
