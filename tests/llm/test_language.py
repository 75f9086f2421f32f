"""Tests for language identification using held-out accuracy on synthetic languages."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from flowsentry.llm.language import (
    LanguageSettings,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from flowsentry.llm.sampling import bounded_sample
from tests.llm.corpus import (
    SYLLABLES,
    collect_multiset,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def make_labelled_rows(rng: Random, count: int) -> list[tuple]:
    languages = enumerate(rng.choices(list(SYLLABLES), [20, 5, 2], k=count))
    return [
        (n, generate_text(rng, rng.randint(4, 60), lang), lang) for n, lang in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, "north"), (1, "123", "digits"), (1, "sk ald", None)]
    train_df = with_conflicting_columns(
        documents(spark, make_labelled_rows(Random(1), 300) + edge_case_rows * 2)
    )
    return fit_language_model(train_df)


def test_identifies_and_accepts_held_out_texts(spark, model):
    held_out_rows = make_labelled_rows(Random(2), 200)
    predictions_df = identify_languages(
        documents(spark, (row[:2] for row in held_out_rows)), model
    )
    assert model.languages == ("east", "north", "south")
    assert collect_sorted_rows(predictions_df, "doc_id", "lang", "rejected") == [
        (n, lang, False) for n, _, lang in held_out_rows
    ]


def test_rejects_texts_without_a_known_language(spark, model):
    texts = [
        None,
        "",
        " 12 + 3 = 15 \u0301",
        "αβγ δεζ ηθι κλμ " * 20,
        generate_text(Random(3), 30),
    ]
    corpus_df = with_conflicting_columns(make_numbered_documents(spark, texts))
    predictions = collect_sorted_rows(identify_languages(corpus_df, model))
    assert predictions[:3] == [(n, "und", 0.0, True) for n in range(3)]
    assert predictions[3][1] in model.languages and predictions[3][2] < model.threshold
    identified_df = drop_unidentified(corpus_df.union(corpus_df), model)
    assert identified_df.columns == corpus_df.columns
    assert collect_sorted_rows(identified_df, "doc_id") == [(4,), (4,)]


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text(Random(4), 30_000, 'south')} {generate_text(Random(5), 100_000, 'east')}"
    assert collect_sorted_rows(
        identify_languages(make_numbered_documents(spark, [text]), model), "lang"
    ) == [("east",)]


def test_scores_are_calibrated_where_languages_overlap(spark):
    rng = Random(6)

    def generate_mixed_text(language):
        language_pool = [language] * 3 + ["north", "south"] * 2
        return " ".join(
            generate_text(rng, 1, rng.choice(language_pool))
            for _ in range(rng.randint(1, 12))
        )

    rows = [
        (n, generate_mixed_text(lang), lang)
        for n, lang in enumerate(["north", "south"] * 3000)
    ]
    model = fit_language_model(documents(spark, rows[:4000]))
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, rows[4000:]), model)
    )
    correct = np.array([lang == rows[n][2] for n, lang, _, _ in predictions])
    scores, rejected = (np.array([row[i] for row in predictions]) for i in (2, 3))
    assert abs(scores.mean() - correct.mean()) < 0.04
    assert correct[~rejected].mean() > 0.9 > correct[rejected].mean()


def test_model_is_independent_of_partitioning(spark):
    train_df = documents(spark, make_labelled_rows(Random(7), 90))
    settings = LanguageSettings(40, steps=20)
    model_a, model_b = (
        fit_language_model(train_df.repartition(n), settings) for n in (1, 5)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)


@pytest.mark.parametrize("max_rows, max_bytes", [(100, 10**9), (10**6, 1000)])
def test_bounded_sample_respects_limits_and_keeps_rare_classes(
    spark, max_rows, max_bytes
):
    df = spark.range(5000).withColumn("rare", col("id") < 10)
    class_counts = collect_multiset(
        bounded_sample(df, col("rare"), lit(10), max_rows, max_bytes), "rare"
    )
    assert class_counts[True,] == 10 and 30 <= class_counts[False,] <= 90


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_numbered_documents(spark, ["word"]), model)
    ) == [(0, "und", 0.0, True)]
    assert identify_languages(documents(spark, []), model).isEmpty()
