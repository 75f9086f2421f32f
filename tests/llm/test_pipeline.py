"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from flowsentry.storage.scratch import materialize
from tests.llm.corpus import (
    collect_multiset,
    documents,
    replace_random_words,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def make_dirty_corpus() -> list[tuple]:
    rng = Random(1)
    clean_rows = [
        (
            n,
            generate_text(rng, 20_000 if n == 9 else 200, language),
            language,
            f"s{n % 3}",
        )
        for n, language in enumerate(["north", "south"] * 30)
    ]
    return [
        *clean_rows,
        clean_rows[5],
        (None, generate_text(rng, 200), None, None),
        (100, None, "north", "s0"),
        (101, "12 34 !!", "north", "s0"),
        (102, *clean_rows[1][1:]),
        (103, replace_random_words(rng, clean_rows[2][1], 1), "north", "s1"),
    ]


def test_each_stage_produces_expected_output_on_dirty_corpus(spark):
    docs_df = with_conflicting_columns(documents(spark, make_dirty_corpus()))
    stage_outputs = {}
    input_columns = docs_df.columns
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage_outputs[stage_name] = materialize(stage(spark, docs_df, ""))

    def count_ids(stage_name):
        return Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(stage_outputs[stage_name], "doc_id")
        )

    def count_words(stage_name):
        return sum(
            len(split(text))
            for (text,) in collect_sorted_rows(stage_outputs[stage_name], "text")
        )

    assert count_ids("language_id") == Counter([*range(60), 5, None, 102, 103])
    assert count_ids("exact_dedup") == count_ids("language_id") - Counter([1, 5])
    assert count_ids("near_dedup") == count_ids("exact_dedup") - Counter([103])
    assert count_words("mix_sources") == pytest.approx(
        1.5 * count_words("near_dedup"), abs=2
    )
    assert stage_outputs["mix_sources"].where("n_chars != length(text)").isEmpty()
    assert count_ids("tokenize") == count_ids("mix_sources")
    assert collect_multiset(
        docs_df.selectExpr("round_trip AND n_tokens = size(token_ids)")
    ).keys() == {(True,)}


@pytest.mark.parametrize("rows", [[], make_dirty_corpus()], ids=["empty", "planted"])
def test_pipeline_runs_end_to_end(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, folder)
    assert tokens_df.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert tokens_df.isEmpty() == (not rows)
    assert tokens_df.where("doc_id IN (1, 100, 101, 103)").isEmpty()
