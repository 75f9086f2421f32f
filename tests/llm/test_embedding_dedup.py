"""Tests for embedding deduplication against a brute-force pairwise reference."""

import math

import numpy as np
import pytest

from flowsentry.llm.cells import fit_centroids
from flowsentry.llm.embedding_dedup import CellSettings, find_embedding_duplicates
from tests.llm.corpus import connected_components, with_conflicting_columns
from tests.support.build import make_df
from tests.support.compare import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, vectors, labels):
    return make_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )


def brute_force(vectors, labels):
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(unit_vectors))
    ]


def test_unbounded_borders_count_each_link_once_across_cells_and_tiles(spark):
    rng = np.random.default_rng(1)
    dense_cluster = np.ones(6) + rng.normal(0, 0.15, (300, 6))
    vectors = np.concatenate(
        [rng.normal(size=(600, 6)), dense_cluster, np.full((50, 6), 3.0)]
    )
    labels = rng.integers(2, size=len(vectors))
    settings = CellSettings(cell_vectors=40, block_vectors=50, border_sigmas=math.inf)
    result_df = find_embedding_duplicates(
        table(spark, vectors, labels), 0.93, "label", settings
    )
    assert collect_sorted_rows(result_df) == brute_force(vectors, labels)


def test_default_borders_have_high_recall_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.normal(size=(1000, 64)))
    noise = rng.normal(size=(1000, 64))
    orthogonal = l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.repeat([[0.9301], [0.9299]], [800, 200], axis=0)
    vectors = np.concatenate(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    embeddings_df = table(spark, vectors, np.zeros(2000, int))
    result_df = find_embedding_duplicates(
        embeddings_df, 0.93, settings=CellSettings(cell_vectors=40)
    )
    link_counts = np.array(
        [count for _, count in collect_sorted_rows(result_df, "vec_id", "n_links")]
    )
    assert link_counts[:800].mean() >= 0.99
    assert not link_counts[800:1000].any()


def test_large_near_duplicate_cluster_gets_single_centroid():
    rng = np.random.default_rng(3)
    dense_cluster = np.ones(32) + rng.normal(0, 0.05, (300, 32))
    sample = l2_normalize(
        rng.permutation(np.concatenate([dense_cluster, rng.normal(size=(600, 32))]))
    )
    assert (
        fit_centroids(sample, 30, 0.93) @ l2_normalize(dense_cluster)[0] > 0.9
    ).sum() == 1


def test_invalid_vectors_and_null_keys_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((n, vector, 0) for n, vector in enumerate(invalid_vectors * 2, start=10)),
        *[(1, [3e38, 3e38], 0)] * 2,
        (2, [1e-40, 1e-40], 0),
        (3, [1.0, 1.0], 1),
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0, 0.0], 0),
        (7, [2.0, 2.0, 0.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    embeddings_df = with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    actual = collect_sorted_rows(
        find_embedding_duplicates(embeddings_df, 0.93, "label")
    )
    expected_linked = [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    assert [row for row in actual if row[1]] == expected_linked
    assert [row for row in actual if not row[1]] == [
        (n, 0, n, True) for n in (None, 3, 4, 5, *range(10, 22))
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_embedding_duplicates(
        make_df(spark, [], EMBEDDINGS_SCHEMA), 0.93
    ).isEmpty()
    with pytest.raises(ValueError):
        find_embedding_duplicates(make_df(spark, [], EMBEDDINGS_SCHEMA), 1.5)
