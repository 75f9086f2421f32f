"""Tests for weighted MinHash deduplication against a brute-force pairwise reference."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from flowsentry.llm import sampling
from flowsentry.llm.arrays import Lists, mix64
from flowsentry.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from flowsentry.llm.weighted_minhash import compute_minhash_signatures
from tests.llm.corpus import (
    collect_multiset,
    documents,
    replace_random_words,
    connected_components,
    make_numbered_documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def brute_force(texts: list[str]) -> list[tuple[int, int]]:
    def count_shingles(text):
        words = split(text.lower())
        return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))

    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    weights = [
        {
            shingle: n * (1 + math.log(len(counts) / doc_freq[shingle]))
            for shingle, n in counts[text].items()
        }
        for text in texts
    ]
    total_weights = [sum(doc_weights.values()) for doc_weights in weights]
    total_counts = [counts[text].total() for text in texts]

    def is_similar(i, j):
        shared = weights[i].keys() & weights[j].keys()
        if not shared:
            return False
        shared_weight = sum(
            min(weights[i][shingle], weights[j][shingle]) for shingle in shared
        )
        shared_count = sum(
            min(counts[texts[i]][shingle], counts[texts[j]][shingle])
            for shingle in shared
        )
        is_weighted_match = shared_weight >= 0.8 * (
            total_weights[i] + total_weights[j] - shared_weight
        )
        return is_weighted_match or 5 * shared_count >= 4 * (
            total_counts[i] + total_counts[j] - shared_count
        )

    pairs = combinations(range(len(texts)), 2)
    return sorted(
        connected_components(
            range(len(texts)), (pair for pair in pairs if is_similar(*pair))
        ).items()
    )


def make_near_duplicate_corpus() -> list[str]:
    """Build copies above and below the threshold, edit chains, a large cluster and shared boilerplate."""
    rng, texts = Random(1), []
    for _ in range(25):
        original = generate_text(rng, rng.randint(40, 200))
        texts += [
            replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(4)
        ]
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 2))
    frequent_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 100)
    texts += [
        replace_random_words(rng, frequent_text, rng.randint(0, 3)) for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 15))}" for _ in range(40)
    ]
    texts += ["la di da " * repeats for repeats in (20, 23, 40)]
    return rng.sample(texts, len(texts))


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    weights_a, weights_b = rng.exponential(3, (2, 700))
    features = Lists(
        np.tile(mix64(np.arange(700, dtype=np.uint64)), 2), np.array([0, 700, 1400])
    )
    signatures = compute_minhash_signatures(
        features, np.concatenate([weights_a, weights_b]), 4000
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.025
    )


@pytest.mark.parametrize("spread_out", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, spread_out):
    settings = NearDedupSettings()
    texts = make_near_duplicate_corpus()
    if spread_out:
        monkeypatch.setattr(sampling, "_PROBE_SHARE", 0.5)
        settings = NearDedupSettings(block_shingles=5000, passes=3)
    result_df = find_near_duplicates(
        make_numbered_documents(spark, texts).repartition(3), settings
    )
    assert collect_sorted_rows(result_df, "doc_id", "class_id") == brute_force(texts)


@pytest.mark.parametrize("variants", [1, 600])
def test_finds_near_duplicates_regardless_of_group_size(spark, variants):
    rng = Random(3)
    original = generate_text(rng, 200)
    similar_texts = [
        original,
        *(replace_random_words(rng, original, 4) for _ in range(variants)),
    ]
    dissimilar_texts = [f"{original} {generate_text(rng, 55)}" for _ in range(20)]
    result_df = find_near_duplicates(
        make_numbered_documents(spark, similar_texts + dissimilar_texts)
    )
    expected = [0] * len(similar_texts) + list(
        range(len(similar_texts), len(similar_texts) + len(dissimilar_texts))
    )
    assert collect_sorted_rows(result_df, "doc_id", "class_id") == list(
        enumerate(expected)
    )


def test_finds_duplicate_that_differs_only_by_boilerplate(spark):
    rng = Random(4)
    footer = generate_text(rng, 40)
    bodies = [generate_text(rng, 100) for _ in range(100)]
    result_df = find_near_duplicates(
        make_numbered_documents(
            spark, [*(f"{body} {footer}" for body in bodies), bodies[0]]
        )
    )
    assert collect_sorted_rows(result_df.where("NOT kept"), "doc_id", "class_id") == [
        (100, 0)
    ]


def test_handles_edge_case_rows_and_long_shared_prefixes(spark):
    rng = Random(2)
    long_text = generate_text(rng, 30_000)
    duplicate_text = generate_text(rng, 100)
    rows = [
        *[(1, None), (2, ""), (3, " "), (4, " ")],
        *[(5, "Two words"), (6, "two\nWORDS"), (None, "two words"), (7, "two")],
        *[(8, duplicate_text), (8, duplicate_text), (8, f"{duplicate_text} more")],
        *[
            (9, long_text),
            (10, replace_random_words(rng, long_text, 50)),
            (11, f"{long_text} {generate_text(rng, 15_000)}"),
        ],
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    duplicates_df = find_near_duplicates(corpus_df).where("NOT kept")
    assert collect_sorted_rows(duplicates_df) == [
        (None, 5, 3, False),
        (6, 5, 3, False),
        (10, 9, 2, False),
    ]
    deduped_df = drop_near_duplicates(corpus_df)
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        zip([1, 2, 3, 4, 5, 7, 8, 9, 11])
    )
    assert deduped_df.columns == corpus_df.columns


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
