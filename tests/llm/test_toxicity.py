"""Tests for toxicity scoring using held-out accuracy. All insults and target groups are fictional."""

from random import Random

import numpy as np
import pytest

from flowsentry.llm.arrays import Lists
from flowsentry.llm.factorization import OptimizerSettings, FactorizationMachine
from flowsentry.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.build import make_df
from tests.support.compare import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"

# Each insult is toxic for only one group, so the cases are not linearly separable on unigrams.
CASES = {
    ("blorp", "zigs"): 1,
    ("quux", "wibbles"): 1,
    ("blorp", "wibbles"): 0,
    ("quux", "zigs"): 0,
    (): 0,
}


def make_examples(rng: Random, count: int) -> tuple[list[str], list[int]]:
    cases = rng.choices(list(CASES), [1, 1, 1, 1, 6], k=count)
    texts = [
        " ".join(rng.sample([*words(rng, 12), *case], 12 + len(case))) for case in cases
    ]
    return texts, [CASES[case] for case in cases]


def fit(spark, texts, labels, **settings):
    train_df = with_conflicting_columns(make_numbered_documents(spark, texts))
    return fit_toxicity_model(
        train_df,
        make_df(spark, enumerate(labels), LABELS_SCHEMA),
        ToxicitySettings(**settings),
    )


def score_texts(spark, model, texts) -> np.ndarray:
    return np.array(
        [
            score
            for _, score in collect_sorted_rows(
                score_toxicity(make_numbered_documents(spark, texts), model)
            )
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, *make_examples(Random(1), 1500))


def test_learns_term_interactions_that_linear_model_misses(spark, model):
    linear_model = fit(
        spark, *make_examples(Random(1), 1500), descent=OptimizerSettings(factors=0)
    )
    texts, labels = make_examples(Random(2), 500)
    assert ((score_texts(spark, model, texts) >= 0.5) == labels).mean() >= 0.99
    assert ((score_texts(spark, linear_model, texts) >= 0.5) == labels).mean() < 0.93


def test_scores_null_empty_and_long_texts(spark, model):
    filler = generate_text(Random(3), 60_000, "south")
    null_score, empty_score, non_toxic_score, distant_pair_score = score_texts(
        spark, model, [None, "", f"Blorp! {filler}", f"Blorp! {filler} ZIGS."]
    )
    assert (
        0 < null_score == empty_score < 0.5
        and non_toxic_score < 0.5 < distant_pair_score
    )


def test_stems_generalize_to_unseen_forms_and_sampling_preserves_prior(spark):
    rng = Random(4)
    labels = [int(n % 20 < 2) for n in range(4000)]
    texts = [
        f"so grumb{generate_text(rng, 1)}" if n % 20 == 0 else "so" for n in range(4000)
    ]
    unseen_form_score, baseline_score = score_texts(
        spark, fit(spark, texts, labels, sample_rows=800), ["grumbly", "so"]
    )
    assert unseen_form_score > 0.8 and baseline_score == pytest.approx(1 / 19, abs=0.02)


def test_logit_includes_all_pairwise_interactions():
    rng = np.random.default_rng(5)
    weights = rng.normal(size=4)
    vectors = rng.normal(size=(4, 3))
    interactions = (
        vectors[0] @ vectors[2] + vectors[0] @ vectors[3] + vectors[2] @ vectors[3]
    )
    logits = 0.5 + np.array([0, weights[[0, 2, 3]].sum() + interactions])
    feature_sets = Lists(np.array([0, 2, 3]), np.array([0, 0, 3]))
    probabilities = FactorizationMachine(0.5, weights, vectors).chances(feature_sets)
    assert probabilities == pytest.approx(1 / (1 + np.exp(-logits)))


def test_handles_edge_case_labels_and_empty_tables(spark):
    corpus_df = documents(spark, [(1, "a"), (1, "a"), (2, None), (None, "b"), (3, "c")])
    labels_df = make_df(
        spark, [(1, 0), (1, 1), (2, 1), (3, None), (None, 0), (9, 0)], LABELS_SCHEMA
    )
    toxic_only_scores = collect_sorted_rows(
        score_toxicity(corpus_df, fit_toxicity_model(corpus_df, labels_df)), "score"
    )
    assert len(toxic_only_scores) == 5 and min(toxic_only_scores)[0] > 0.5
    untrained_model = fit_toxicity_model(documents(spark, []), labels_df)
    assert score_texts(spark, untrained_model, ["a", None]).tolist() == [0, 0]
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()
