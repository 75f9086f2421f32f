"""Tests for exact deduplication and its cuckoo filters against dictionary-based references."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import lit

from flowsentry.llm import exact_dedup
from flowsentry.llm.cuckoo import CuckooFilter, CountingDigestFilter
from flowsentry.llm.exact_dedup import (
    DigestIndex,
    find_existing_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

LONG_TEXT = "x" * 2_000_000
ROWS = [
    *enumerate(
        [
            None,
            "",
            " ",
            "a",
            "A",
            "a ",
            "a",
            f"{LONG_TEXT}1",
            f"{LONG_TEXT}2",
            f"{LONG_TEXT}1",
        ]
    ),
    *[
        (None, "a"),
        (None, "nameless"),
        (None, "nameless"),
        (20, "twin"),
        (20, "twin"),
        (20, "own"),
    ],
    *((n, "flood") for n in range(100, 400)),
]


def test_filter_grows_without_false_negatives():
    rng = Random(1)
    counting_filter = CountingDigestFilter()
    expected = Counter()
    digests = [rng.getrandbits(54) * 1024 - 2**63 for _ in range(20_000)]
    for digest in rng.choices(digests, k=60_000):
        if rng.random() < 0.7:
            assert counting_filter.insert(digest) or not expected[digest]
            expected[digest] += 1
        else:
            assert counting_filter.delete(digest) == (expected[digest] > 0)
            expected[digest] = max(expected[digest] - 1, 0)
    restored_filter = CuckooFilter.from_bytes(counting_filter.filter.to_bytes())
    assert counting_filter.copies == +expected
    assert all(digest in restored_filter for digest in +expected)
    assert (
        sum(digest in restored_filter for digest in digests if not expected[digest])
        < 10
    )
    assert len(restored_filter.to_bytes()) < 5 * len(counting_filter.copies)


@pytest.mark.parametrize("colliding", [False, True])
def test_only_identical_texts_are_duplicates(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(
            exact_dedup, "_digest", lambda: lit(7).cast("long").alias("digest")
        )
    expected = Counter()
    for doc_id, text in ROWS:
        matching_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        canonical_id = max(
            (match_id for match_id in matching_ids if match_id is not None),
            default=None,
        )
        digest = sha256((text or "").encode()).hexdigest()
        expected[
            doc_id, canonical_id, len(matching_ids), doc_id == canonical_id, digest
        ] += 1
    assert (
        collect_multiset(
            find_exact_duplicates(with_conflicting_columns(documents(spark, ROWS)))
        )
        == expected
    )


def test_keeps_exactly_one_row_per_text(spark):
    corpus_df = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(corpus_df)
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        zip([1, 2, 4, 5, 6, 8, 9, None, 20, 20, 399])
    )
    assert deduped_df.columns == corpus_df.columns
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_reloaded_index_reflects_inserts_and_deletes(spark, folder):
    corpus_df = make_numbered_documents(spark, "aabc")
    incoming_df = make_numbered_documents(spark, "zcba")
    DigestIndex.empty(spark, 4).insert(corpus_df).save(folder)
    index = DigestIndex.load(spark, folder)
    assert collect_sorted_rows(
        find_existing_documents(incoming_df, index, corpus_df)
    ) == [(1, 3), (2, 2), (3, 1)]

    index = index.delete(make_numbered_documents(spark, ["a", "b", "unknown"]))
    assert index.probe(incoming_df).count() == 2
    remaining_df = corpus_df.where("doc_id IN (0, 3)")
    assert collect_sorted_rows(
        find_existing_documents(incoming_df, index, remaining_df)
    ) == [(1, 3), (3, 0)]
    assert index.insert(make_numbered_documents(spark, "bc")).hits.count() == 1
