"""Tests for source mixing against hand-computed targets."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from flowsentry.llm.mixing import plan_mix, weights_by_name, round_robin_weights
from tests.llm.corpus import (
    collect_multiset,
    documents,
    split,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

# These sources share a 7,650-word budget with weights 5, 2, 1, 5. The epoch limit caps "B" at 200,
# then the null source at 2,000. The other two split the remaining 5,450 in a 2:1 ratio.
SOURCE_WORDS = {"B": 100, "a": 2000, "é": 2000, None: 1000}
TARGETS = {"B": 200.0, "a": 5450 * 2 / 3, "é": 5450 / 3, None: 2000.0}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    rows = [(-1, None, None, "a"), (-2, " \n", None, "a")]
    for source, remaining_words in SOURCE_WORDS.items():
        while remaining_words:
            num_words = min(rng.randint(1, 60), remaining_words)
            rows.append((len(rows), " w\u00a0x\t\n" * num_words, None, source))
            remaining_words -= num_words
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(corpus, round_robin_weights([5, 2, 1]), share=1.5, max_epochs=2)


def test_quotas_sum_to_each_source_target(corpus, mix):
    quotas_df = mix.quotas().join(corpus.select("doc_id", "source"), "doc_id")
    totals_df = quotas_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    expected = [
        (source, SOURCE_WORDS[source], target, round(target))
        for source, target in TARGETS.items()
    ]
    assert_same_rows(collect_sorted_rows(totals_df), expected)
    assert quotas_df.count() == corpus.count()
    assert quotas_df.where(
        "taken > 2 * size OR source = 'a' AND taken < size"
    ).isEmpty()
    assert quotas_df.where("size > 0 AND taken % size > 0").count() <= 2


def test_mixed_document_word_counts_match_quotas(corpus, mix):
    mixed_df = mix.documents()
    original_texts = dict(collect_sorted_rows(corpus, "doc_id", "text"))
    word_counts = Counter()
    for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text"):
        assert original_texts[doc_id].startswith(text)
        word_counts[doc_id] += len(split(text))
    assert word_counts == dict(
        collect_sorted_rows(mix.quotas().where("taken > 0"), "doc_id", "taken")
    )
    assert mixed_df.columns == corpus.columns


def test_quotas_depend_on_seed_not_partitioning(corpus, mix):
    def collect_quotas(seed):
        repartitioned_mix = plan_mix(
            corpus.repartition(5), round_robin_weights([5, 2, 1]), 1.5, 2, seed
        )
        return collect_multiset(repartitioned_mix.quotas())

    assert collect_quotas(0) == collect_multiset(mix.quotas()) != collect_quotas(1)


def test_truncates_long_text_and_splits_quota_across_duplicate_rows(spark):
    rows = [*[(None, "a b c d", None, "twins")] * 2, (1, "w " * 99_992, None, "long")]
    rows += [(2, "", None, "blank"), (3, "x " * 100_000, None, "unwanted")]
    weights = weights_by_name({"twins": 5, "long": 49_995, "blank": 1, None: 7})
    mixed_df = plan_mix(documents(spark, rows), weights, share=0.25).documents()
    assert collect_multiset(mixed_df, "doc_id", "text") == {
        (None, "a b"): 2,
        (1, ("w " * 49_995)[:-1]): 1,
    }


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, []), round_robin_weights([1]))
    assert mix.quotas().isEmpty() and mix.documents().isEmpty()
