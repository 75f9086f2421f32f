"""Tests for substring deduplication against a brute-force index of all sliding windows."""

from collections import Counter
from random import Random

import pytest

from flowsentry.llm import sampling
from flowsentry.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    generate_text,
    split,
    with_conflicting_columns,
    words,
)
from tests.support.compare import collect_sorted_rows


def brute_force(rows: list[tuple], window_size: int) -> Counter:
    def extract_ngrams(text):
        tokens = split(text)
        return [
            tuple(tokens[n : n + window_size])
            for n in range(len(tokens) - window_size + 1)
        ]

    min_doc_ids, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: row[0], reverse=True):
        min_doc_ids.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in rows:
        duplicate_starts = [
            n
            for n, ngram in enumerate(extract_ngrams(text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + n for start in duplicate_starts for n in range(window_size)
        }
        remaining_words = [
            word for n, word in enumerate(split(text)) if n not in removed_positions
        ]
        results[
            doc_id,
            " ".join(remaining_words),
            len(remaining_words) + len(removed_positions),
            len(removed_positions),
        ] += 1
    return results


def run_substring_dedup(spark, rows: list[tuple], window_size: int) -> Counter:
    deduped_rows = remove_repeated_passages(
        documents(spark, rows).repartition(3), window_size
    ).collect()
    return Counter(
        (r.doc_id, " ".join(split(r.text)), r.n_words, r.n_removed)
        for r in deduped_rows
    )


@pytest.mark.parametrize("with_frequent_runs", [False, True])
def test_shared_passage_removal_matches_brute_force(
    spark, monkeypatch, with_frequent_runs
):
    monkeypatch.setattr(sampling, "_PROBE_SHARE", 0.7 if with_frequent_runs else 0)
    rng = Random(1)
    sources = [words(rng, 150) for _ in range(3)] + [["la", "di"] * 100, ["ha"] * 200]

    def make_text_with_shared_passages():
        tokens = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(60)
            length = rng.choice([20, 49, 50, 51, 90, 200])
            tokens += words(rng, rng.choice([0, 1, 30]))
            tokens += rng.choice(sources)[start : start + length]
        return "".join(word + rng.choice([" ", "\n", " \t"]) for word in tokens)

    rows = [
        (rng.randrange(-50, 200), make_text_with_shared_passages()) for _ in range(120)
    ]
    rows += [(rng.randrange(200), text) for _, text in rows[:20]] + rows[:5]
    assert run_substring_dedup(spark, rows, 50) == brute_force(rows, 50)


@pytest.mark.parametrize("window", [1, 7])
def test_matches_whole_words_only(spark, window):
    rng = Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "aa", "A\u00a0😀"], k=n % 40)))
        for n in range(100)
    ]
    assert run_substring_dedup(spark, rows, window) == brute_force(rows, window)


def test_removes_repeated_passage_at_end_of_long_text(spark):
    rng = Random(3)
    long_text = generate_text(rng, 40_000)
    rows = [
        (1, long_text),
        (2, f"{generate_text(rng, 30_000)} {long_text[-2000:]}"),
        (3, long_text),
    ]
    assert run_substring_dedup(spark, rows, 50) == brute_force(rows, 50)


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "\tx\n\na  b\nc y\r\n"),
        (None, "a b c d e"),
        (3, "c d e"),
    ]
    corpus_df = with_conflicting_columns(documents(spark, [*rows, (4, None), (5, " ")]))
    assert collect_sorted_rows(remove_repeated_passages(corpus_df, 3)) == [
        (None, "a b c d e", 5, 0, []),
        (1, "a b c a b c", 6, 0, []),
        (2, "\tx\n\ny\r\n", 5, 3, [[1, 4]]),
        (3, "c d e", 3, 0, []),
        (4, "", 0, 0, []),
        (5, " ", 0, 0, []),
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
