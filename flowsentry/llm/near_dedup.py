"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

A shingle's weight is its term frequency times ``1 + ln(corpus size / document frequency)``, which
downweights boilerplate. Texts that share an LSH band are candidates and are verified by exact
weighted Jaccard similarity. Duplicate groups are the connected components of the verified edges.

The more variants a text has, the lower the IDF of their shared shingles, while their edits keep a
high IDF. The per-shingle weight of a pair's differences is therefore capped at that of its overlap.
At the cap, the similarity equals that of the raw counts, regardless of group size. Signatures are
also computed from raw counts, so these pairs are as likely to become candidates as any other.

Candidate pairs are never materialized as rows, and are skipped only if already connected. The most
representative text in each LSH bucket is its *pivot*. Each text is first compared with the pivot it
collides with most often, which resolves large duplicate groups in linear time. Texts still not
connected to others that share a pivot are then compared with all of them, tile by tile.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from flowsentry.llm.arrays import Lists, find_sorted_indices
from flowsentry.llm.groups import deduplicate_by_group
from flowsentry.llm.shingles import SharedShingles, ShingledCorpus, text_node_id
from flowsentry.llm.tiles import assign_tiles
from flowsentry.llm.weighted_minhash import (
    compute_band_keys,
    compute_minhash_signatures,
)
from flowsentry.llm.workers import Columns, map_groups
from flowsentry.operators.components import connected_components
from flowsentry.storage.scratch import Steps

_VECTORS_SCHEMA = (
    "id long, shingles array<long>, weights array<double>, private double,"
    " counts array<int>, unshared double, rarity double, bands array<long>"
)
_ROUNDING_TOLERANCE = 1e-9
# Fixed overhead added to each text's shingle count, which limits the number of texts per block.
_TEXT_SIZE = 128
# Shingles found in more than this fraction of a tile's texts are compared as a dense matrix.
_DENSE_SHARE = 0.25


@dataclass(frozen=True)
class NearDedupSettings:
    """MinHash LSH settings. 24 bands of 5 samples miss 1 in 14,000 pairs at a similarity of 0.8.

    Each text gets ``bands`` bands from its TF-IDF weights and as many from its raw counts.

    A tile compares two blocks of about ``block_shingles`` shingles. Shingles are counted in
    ``passes`` scans; more passes take more time and less disk. Neither setting affects the results.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    block_shingles: int = 400_000
    passes: int = 2


def _build_shingle_vectors(
    corpus: ShingledCorpus, settings: NearDedupSettings
) -> DataFrame:
    """Compute weights, counts and bands for texts that share enough shingles to be near duplicates.

    ``private`` is the total weight of a text's ``unshared`` shingles. They are hashed as a single
    feature unique to that text, which preserves all similarities. They also have the highest IDF,
    so a text that shares too few shingles by count also shares too few by weight.
    """
    corpus_size = max(corpus.size, 1)
    min_shared_fraction = settings.min_similarity - _ROUNDING_TOLERANCE

    def vectorize(batch: SharedShingles) -> Columns:
        nodes, shingles, counts, doc_freqs, unshared_counts = batch
        tf_idf = counts * (1 + np.log(corpus_size / doc_freqs))
        unshared_weights = unshared_counts * (1 + np.log(corpus_size))
        starts = shingles.starts
        offsets = shingles.offsets
        unit_offsets = np.arange(len(nodes) + 1)
        features = Lists(
            np.insert(shingles.values, starts, nodes), offsets + unit_offsets
        )
        clamped_unshared = np.maximum(
            [unshared_weights, unshared_counts], _ROUNDING_TOLERANCE
        )
        feature_weights = np.insert(
            np.stack([tf_idf, counts]), starts, clamped_unshared, axis=1
        )
        signatures = compute_minhash_signatures(
            features, feature_weights, settings.bands * settings.band_samples
        )
        band_keys = compute_band_keys(
            np.hstack([signatures[:, 0], signatures[:, 1]]), 2 * settings.bands
        )
        weights = Lists(tf_idf, offsets)
        bands = Lists(band_keys.ravel(), unit_offsets * band_keys.shape[1])
        mean_idf = shingles.sums(tf_idf) / np.maximum(shingles.sums(counts), 1)
        return (
            nodes,
            shingles,
            weights,
            unshared_weights,
            Lists(counts, offsets),
            unshared_counts,
            mean_idf,
            bands,
        )

    return corpus.map_shared(
        vectorize, _VECTORS_SCHEMA, min_shared_fraction, settings.passes
    )


class _TileWeights:
    """Weights for a tile's texts: one per shared shingle, plus a total for unshared shingles.

    Frequent shingles are stored in a dense matrix at their minimum weight in the tile. Residual
    weights go in an inverted index, so a probe only visits the texts that share its edits.
    """

    def __init__(
        self,
        columns: Lists,
        weights: np.ndarray,
        unshared_weights: np.ndarray,
        min_similarity: float,
    ):
        self._least = min_similarity - _ROUNDING_TOLERANCE
        self._shared = columns.sums(weights)
        self._totals = self._shared + unshared_weights
        shingle_ids = columns.values
        text_indices = columns.owners
        doc_freqs = np.bincount(columns.values)
        frequent_shingles = np.flatnonzero(
            doc_freqs > _DENSE_SHARE * len(unshared_weights)
        )
        dense_indices = find_sorted_indices(frequent_shingles, shingle_ids)
        is_dense = dense_indices >= 0
        self._has = np.zeros((len(unshared_weights), len(frequent_shingles)))
        self._has[text_indices[is_dense], dense_indices[is_dense]] = 1
        self._floors = np.full(len(frequent_shingles), np.inf)
        residuals = weights.astype(float)
        np.minimum.at(self._floors, dense_indices[is_dense], residuals[is_dense])
        residuals[is_dense] -= self._floors[dense_indices[is_dense]]
        has_residual = residuals > 0
        shingle_ids = shingle_ids[has_residual]
        self._owners = text_indices[has_residual]
        self._excess = residuals[has_residual]
        self._by_text = Lists.from_owners(
            shingle_ids, self._owners, len(unshared_weights)
        )
        self._by_shingle = Lists.from_owners(
            np.argsort(shingle_ids), shingle_ids, len(doc_freqs)
        )

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose weighted Jaccard similarity to the probe meets the threshold."""
        candidates = self._enough(
            np.minimum(self._shared[probe], self._shared[candidates]), probe, candidates
        )
        if not len(candidates):
            return candidates
        probe_slice = slice(*self._by_text.offsets[probe : probe + 2])
        postings = self._by_shingle.take(self._by_text.values[probe_slice])
        min_residuals = np.minimum(
            np.repeat(self._excess[probe_slice], postings.lengths),
            self._excess[postings.values],
        )
        intersections = self._has @ (self._has[probe] * self._floors)
        intersections += np.bincount(
            self._owners[postings.values], min_residuals, len(intersections)
        )
        return self._enough(intersections[candidates], probe, candidates)

    def _enough(
        self, intersections: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        unions = self._totals[probe] + self._totals[candidates] - intersections
        return candidates[intersections >= self._least * unions]


def _verify_tile(tile: pa.Table, min_similarity: float) -> Columns:
    """Return enough ``resident``-to-``probe`` edges to connect all similar pairs sharing a band.

    Texts with the same ``anchor`` are already known to be connected.
    """
    ids = tile["id"].to_numpy()
    components = tile["anchor"].to_numpy().copy()
    shingles = Lists.from_arrow(tile["shingles"])
    columns = Lists(
        np.unique(shingles.values, return_inverse=True)[1], shingles.offsets
    )
    weightings = [
        _TileWeights(
            columns,
            Lists.from_arrow(shared).values,
            unshared.to_numpy(),
            min_similarity,
        )
        for shared, unshared in (
            (tile["counts"], tile["unshared"]),
            (tile["weights"], tile["private"]),
        )
    ]
    bands = Lists.from_arrow(tile["bands"]).values.reshape(len(ids), -1)
    candidates = np.flatnonzero(tile["resident"].to_numpy())
    nodes, parents = [], []

    for probe, weighting in product(
        np.flatnonzero(tile["probe"].to_numpy()), weightings
    ):
        matches = weighting.similar(
            probe, candidates[components[candidates] != components[probe]]
        )
        matches = matches[(bands[matches] == bands[probe]).any(axis=1)]
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            nodes.extend(ids[matches[first_indices]])
            parents.extend([ids[probe]] * len(matched_components))
    return nodes, parents


def _build_verified_edges(
    members: DataFrame,
    vectors: DataFrame,
    settings: NearDedupSettings,
    intermediates: Steps,
) -> DataFrame:
    """Build edges by comparing the ``probe`` and ``resident`` rows of each ``pivot``."""
    tiles = assign_tiles(
        intermediates.save(members), ["pivot"], settings.block_shingles, intermediates
    )
    edges = map_groups(
        tiles.join(vectors, "id"),
        ["pivot", "tile"],
        lambda tile: _verify_tile(tile, settings.min_similarity),
        "node long, parent long",
    )
    return intermediates.save(edges)


def _find_pivot_neighbours(vectors: DataFrame, intermediates: Steps) -> DataFrame:
    """Count band collisions (``meetings``) for each text (``id``, ``size``) and ``pivot``."""
    size = (F.size("shingles") + _TEXT_SIZE).alias("size")
    buckets = vectors.select(
        "id", "private", "rarity", size, explode("bands").alias("band")
    )
    pivot_id = F.min(struct("private", "rarity", "id"))["id"]
    pivots = (
        buckets.groupBy("band")
        .agg(when(count("*") > 1, pivot_id).alias("pivot"))
        .dropna()
    )
    return intermediates.save(
        buckets.join(intermediates.save(pivots), "band")
        .groupBy("id", "size", "pivot")
        .agg(count("*").alias("meetings"))
    )


def _build_similarity_edges(
    vectors: DataFrame, settings: NearDedupSettings, intermediates: Steps
) -> DataFrame:
    """Build verified edges with the same connected components as all similar candidate pairs."""
    neighbours = _find_pivot_neighbours(vectors, intermediates)
    pivot_assignments = (
        neighbours.where(col("id") != col("pivot"))
        .groupBy("id", "size")
        .agg(F.max(struct("meetings", "pivot"))["pivot"].alias("pivot"))
    )
    is_pivot = col("id") == col("pivot")
    pivot_groups = pivot_assignments.unionByName(
        neighbours.where(is_pivot).drop("meetings")
    ).withColumns({"anchor": col("id"), "probe": is_pivot, "resident": ~is_pivot})
    pivot_edges = _build_verified_edges(pivot_groups, vectors, settings, intermediates)

    with_anchors = neighbours.join(
        pivot_edges.withColumnRenamed("node", "id"), "id", "left"
    ).select("id", "size", "pivot", coalesce("parent", "id").alias("anchor"))
    most_common_anchor = F.max(struct("count", "anchor"))["anchor"]
    unresolved_pivots = (
        with_anchors.groupBy("pivot", "anchor")
        .count()
        .groupBy("pivot")
        .agg(when(count("*") > 1, most_common_anchor).alias("majority"))
        .dropna()
    )
    unresolved_members = with_anchors.join(
        intermediates.save(unresolved_pivots), "pivot"
    ).withColumns({"probe": col("anchor") != col("majority"), "resident": lit(True)})
    return pivot_edges.union(
        _build_verified_edges(
            unresolved_members.drop("majority"), vectors, settings, intermediates
        )
    )


def _find_group_members(documents: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return ``key``, ``keep_id``, ``keep_key`` and ``group_size`` for each duplicated text."""
    with Steps(documents.sparkSession, "near") as intermediates:
        corpus = ShingledCorpus(documents, settings.shingle_words, intermediates)
        edges = _build_similarity_edges(
            _build_shingle_vectors(corpus, settings), settings, intermediates
        )
        members = corpus.texts.join(
            connected_components(edges, intermediates), "node", "left"
        ).withColumn("group", coalesce("parent", "node"))
        canonical = F.min(struct(col("doc_id").isNull(), "doc_id", "node"))
        groups = members.groupBy("group").agg(
            canonical["doc_id"].alias("keep_id"),
            canonical["node"].alias("keep_key"),
            F.sum("copies").alias("group_size"),
        )
        duplicates = members.join(
            intermediates.save(groups.where(col("group_size") > 1)), "group"
        )
        return intermediates.result(
            duplicates.select(
                col("node").alias("key"), "keep_id", "keep_key", "group_size"
            )
        )


def find_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each row's ``class_id`` (its group's smallest ``doc_id``), group size and ``kept``.

    Texts are lowercased and split on ASCII whitespace, and are never truncated. A text shorter than
    a shingle forms a single shingle, and null or blank texts match no other text. Null ids sort
    last. Rows are grouped by text only, so duplicate rows are all counted and get the same result.
    Other columns are ignored, and empty input produces empty output.
    """
    class_id = coalesce("keep_id", "doc_id")
    return (
        documents.select("doc_id", text_node_id().alias("key"))
        .join(_find_group_members(documents, settings), "key", "left")
        .select(
            "doc_id",
            class_id.alias("class_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            class_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` group, with all columns."""
    return deduplicate_by_group(
        documents, text_node_id(), _find_group_members(documents, settings)
    )
