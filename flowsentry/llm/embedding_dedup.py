"""Near-duplicate embedding detection using blocked cosine similarity in spherical k-means cells.

Follows Abbas et al., "SemDeDup" (2023), with two additions. First, a vector near a cell boundary
also probes the neighbouring cell, so pairs that span the boundary are found. Second, vectors within
half the threshold angle of a centroid (the cell's *core*) are linked without pairwise comparison,
so large duplicate clusters take linear time. Pairs are never materialized as rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    struct,
)

from flowsentry.llm.arrays import (
    Lists,
    label_components,
    lengths_to_offsets,
    find_sorted_indices,
)
from flowsentry.llm.cells import (
    BLOCK_PRODUCTS,
    fit_centroids,
    assign_cells,
    unit_vectors,
)
from flowsentry.llm.sampling import bounded_sample
from flowsentry.llm.tiles import assign_tiles
from flowsentry.llm.workers import Columns, map_column, map_groups
from flowsentry.operators.components import connected_components
from flowsentry.storage.scratch import Steps

_SAMPLE_PER_CELL = 256
_MIN_SAMPLE_PER_CELL = 8


@dataclass(frozen=True)
class CellSettings:
    """Settings for centroid training, tiling and boundary probing.

    Centroids are fitted on at most ``sample_rows`` vectors and ``sample_bytes`` of float64 data.
    One cell is created per ``cell_vectors`` vectors in the largest label, limited by sample size.
    Oversized cells are still compared exhaustively, in square tiles of side ``block_vectors``.

    If two matching vectors lie on opposite sides of a boundary, one is within half their distance
    of it. In d dimensions, however, typically only 1 / sqrt(d) of that distance is perpendicular to
    the boundary. The probe margin is ``border_sigmas`` times that amount: 3 gives over 99% recall
    for pairs at the similarity threshold, and sqrt(d) or more guarantees full recall.
    """

    cell_vectors: int = 1024
    block_vectors: int = 8192
    border_sigmas: float = 3.0
    sample_rows: int = 200_000
    sample_bytes: int = 64 << 20


def _prepare_vectors(embeddings_df: DataFrame, within: str | None) -> DataFrame:
    """Drop invalid embeddings and deduplicate to one ``label`` and ``vector`` per ``id``."""
    vector = col("embedding")
    label = col(within).cast("string") if within else lit("")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    return (
        embeddings_df.where(is_valid & label.isNotNull() & col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(
            F.max(struct(label.alias("label"), vector.alias("vector"))).alias("chosen")
        )
        .select("id", "chosen.*")
    )


def _train_centroids(
    vectors_df: DataFrame, min_cosine: float, settings: CellSettings
) -> np.ndarray:
    """Fit centroids on sampled vectors with the dimension of the largest (label, length) group."""
    length = size("vector")
    counts_df = vectors_df.groupBy("label", length.alias("length")).count()
    max_count, dimensions = counts_df.agg(F.max(struct("count", "length"))).first()[
        0
    ] or (1, 1)
    max_rows = min(settings.sample_rows, settings.sample_bytes // (8 * dimensions))
    max_cells = max(
        min(-(-max_count // settings.cell_vectors), max_rows // _MIN_SAMPLE_PER_CELL), 1
    )
    num_rows = max(min(max_rows, max_cells * _SAMPLE_PER_CELL), 1)
    sample_df = bounded_sample(
        vectors_df.where(length == dimensions), length, lit(1), num_rows, num_rows
    )
    sample_vectors = sample_df.select("vector").toArrow()["vector"]
    if not len(sample_vectors):
        return np.eye(1, dimensions)
    return fit_centroids(
        unit_vectors(Lists.from_arrow(sample_vectors)), max_cells, min_cosine
    )


def _with_cell_assignments(
    vectors_df: DataFrame, min_cosine: float, settings: CellSettings
) -> DataFrame:
    """Add ``home`` (nearest cell), ``core`` (core membership) and ``visits`` (cells to probe).

    Vectors whose dimension differs from the centroids' are assigned one cell per dimension.
    """
    centroids = _train_centroids(vectors_df, min_cosine, settings)
    centroids_bc = vectors_df.sparkSession.sparkContext.broadcast(centroids)
    dimensions = centroids.shape[1]
    half_distance = math.sqrt((1 - min_cosine) / 2) + 1e-7
    margin = half_distance * min(1, settings.border_sigmas / math.sqrt(dimensions))
    core_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def assign_batch(column: pa.Array) -> Columns:
        vectors = Lists.from_arrow(column)
        home_cells = -vectors.lengths
        cosines = np.zeros(len(column))
        probe_counts = np.zeros(len(column), int)
        probe_cells = np.empty(0, int)
        if len(same_dim := np.flatnonzero(vectors.lengths == dimensions)):
            normalized = unit_vectors(vectors.take(same_dim))
            home_cells[same_dim], cosines[same_dim], probe_lists = assign_cells(
                normalized, centroids_bc.value, margin
            )
            probe_cells, probe_counts[same_dim] = (
                probe_lists.values,
                probe_lists.lengths,
            )
        return (
            home_cells,
            cosines >= core_cosine,
            Lists(probe_cells, lengths_to_offsets(probe_counts)),
        )

    assignment = map_column(
        col("vector"), assign_batch, "home long, core boolean, visits array<long>"
    )
    return vectors_df.withColumn("location", assignment).select(
        *vectors_df.columns, "location.*"
    )


def _owned_pairs_mask(probes: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Return a mask of the pairs this tile should count, so each is counted exactly once overall.

    If two vectors probe each other's home cell, the pair is counted in the cell with the lower id.
    """
    cell = candidates["cell"][0].as_py()
    home_cells, home_indices = np.unique(probes["home"].to_numpy(), return_inverse=True)
    probe_lists = Lists.from_arrow(candidates["visits"])
    probed_indices = find_sorted_indices(home_cells, probe_lists.values)
    in_lower_cell = (probed_indices >= 0) & (probe_lists.values < cell)
    is_owned = np.ones((len(home_cells), candidates.num_rows), bool)
    is_owned[probed_indices[in_lower_cell], probe_lists.owners[in_lower_cell]] = False
    ids_ascending = probes["id"].to_numpy()[:, None] < candidates["id"].to_numpy()
    compared_once = (home_cells[home_indices] != cell)[:, None] | candidates[
        "core"
    ].to_numpy()
    return is_owned[home_indices] & (compared_once | ids_ascending)


def _compare_tile(tile: pa.Table, min_cosine: float) -> Columns:
    """Return the id, minimum connected id and degree of each vector with a match in the tile."""
    probes, candidates = (tile.filter(tile[role]) for role in ("probe", "resident"))
    if not (probes.num_rows and candidates.num_rows):
        return [], [], []
    ids = np.unique(tile["id"].to_numpy())
    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    candidate_vectors = unit_vectors(Lists.from_arrow(candidates["vector"]))
    block_size = max(BLOCK_PRODUCTS // candidates.num_rows, 1)
    for block in (
        probes.slice(start, block_size)
        for start in range(0, probes.num_rows, block_size)
    ):
        cosines = unit_vectors(Lists.from_arrow(block["vector"])) @ candidate_vectors.T
        rows, columns = np.nonzero(
            (cosines >= min_cosine) & _owned_pairs_mask(block, candidates)
        )
        src = np.searchsorted(ids, block["id"])[rows]
        dst = np.searchsorted(ids, candidates["id"])[columns]
        degrees += np.bincount(src, minlength=len(ids)) + np.bincount(
            dst, minlength=len(ids)
        )
        roots = label_components(len(ids), roots[src], roots[dst])[roots]
    return ids[degrees > 0], ids[roots[degrees > 0]], degrees[degrees > 0]


def _build_similarity_edges(
    assigned_df: DataFrame, min_cosine: float, block_vectors: int, scratch: Steps
) -> DataFrame:
    """Return edges from ``node`` to a connected ``parent``, with a partial degree in ``links``."""
    core_df = assigned_df.where("core").select("label", "home", col("id").alias("node"))
    core_stats_df = core_df.groupBy("label", "home").agg(
        F.min("node").alias("parent"), (count("*") - 1).alias("links")
    )
    members_df = assigned_df.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    tile_cols = {"resident": members_df.cell == members_df.home, "size": lit(1)}
    members_df = members_df.withColumns(
        tile_cols | {"probe": ~(tile_cols["resident"] & members_df.core)}
    )
    tile_edges_df = map_groups(
        assign_tiles(members_df, ["label", "cell"], block_vectors, scratch),
        ["label", "cell", "tile"],
        lambda tile: _compare_tile(tile, min_cosine),
        "node long, parent long, links long",
    )
    core_edges_df = core_df.join(scratch.save(core_stats_df), ["label", "home"])
    return tile_edges_df.unionByName(core_edges_df.select(*tile_edges_df.columns))


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    min_cosine: float,
    within: str | None = None,
    settings: CellSettings = CellSettings(),
) -> DataFrame:
    """Link ``embedding`` vectors whose float64 cosine similarity is at least ``min_cosine``.

    For each input row, return ``vec_id``, its number of direct matches (``n_links``), the minimum
    id in its connected component (``component_id``), and whether it has that id (``kept``). If
    ``within`` is set, only rows with the same value in that column are compared.

    A vector has no matches if it is null, empty or all zeros, contains a null or non-finite value,
    or has a null id or null ``within`` value. Vectors of different dimensions never match. Rows
    that share an id are treated as one item, represented by the maximum valid (label, vector).
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    with Steps(embeddings_df.sparkSession, "cells") as scratch:
        vectors_df = scratch.save(_prepare_vectors(embeddings_df, within))
        assigned_df = scratch.save(
            _with_cell_assignments(vectors_df, min_cosine, settings)
        )
        scratch.free(vectors_df)
        edges_df = scratch.save(
            _build_similarity_edges(
                assigned_df, min_cosine, settings.block_vectors, scratch
            )
        )
        scratch.free(assigned_df)
        components_df = scratch.result(
            edges_df.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(connected_components(edges_df, scratch), "node", "left")
        )
    component_id = coalesce("parent", "vec_id")
    return (
        embeddings_df.select("vec_id")
        .join(components_df, col("vec_id") == col("node"), "left")
        .select(
            "vec_id",
            coalesce("links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )
