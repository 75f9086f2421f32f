"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its lowercased words and their stems (prefixes). Features are binary, so a single
slur is not diluted in a long text, and frequently repeated terms add a second feature. Spark counts
the terms in a bounded sample of labelled texts and selects those significantly associated with the
label. The factorization machine learns their weights and pairwise interactions, such as an insult
occurring with the name of a group.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, desc, lit, log

from flowsentry.llm.arrays import (
    Lists,
    lengths_to_offsets,
    find_sorted_indices,
    find_run_offsets,
)
from flowsentry.llm.factorization import (
    OptimizerSettings,
    FactorizationMachine,
    fit_factorization_machine,
)
from flowsentry.llm.sampling import bounded_sample
from flowsentry.llm.words import TextBlock, iter_text_blocks, folding, decode_texts
from flowsentry.llm.workers import Columns, map_batches, map_column
from flowsentry.storage.scratch import Steps

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_STEM_LENGTHS = range(3, 9)
_REPEATED_TERM_MIN_SHARE = 0.005


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``sample_rows`` labelled documents are used, half per class.

    Feature selection keeps the top ``max_terms`` terms with a G statistic >= ``min_evidence``.
    """

    sample_rows: int = 20_000
    max_terms: int = 4096
    min_evidence: float = 10.8
    descent: OptimizerSettings = OptimizerSettings()


def _hash_term_occurrences(
    block: TextBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word and stem hashes (low bit cleared) and the text indices of terms and of words."""
    words, word_text_ids = block.words()
    cumsum = lengths_to_offsets(words.values.view(np.int64))
    occurrences = [(~np.diff(cumsum[words.offsets]), word_text_ids)]
    for length in _STEM_LENGTHS:
        starts = words.starts[has_stem := words.lengths > length]
        occurrences.append(
            (cumsum[starts + length] - cumsum[starts], word_text_ids[has_stem])
        )
    hashes, term_text_ids = map(np.concatenate, zip(*occurrences))
    return hashes & ~1, term_text_ids, word_text_ids


def _extract_terms(texts: Sequence[str], vocabulary: np.ndarray | None = None) -> Lists:
    """Return each text's distinct term hashes, or their indices in ``vocabulary`` if given.

    A repeated term with a high enough relative frequency also emits its hash with the low bit set.
    """
    terms = [np.empty(0, np.int64)]
    text_ids = [np.empty(0, np.int64)]
    word_counts = np.zeros(len(texts))
    for block in iter_text_blocks(texts, folding(_WORD_CHARACTER, lower=True)):
        hashes, term_text_ids, word_text_ids = _hash_term_occurrences(block)
        selected = (
            slice(None)
            if vocabulary is None
            else find_sorted_indices(vocabulary & ~1, hashes) >= 0
        )
        terms.append(hashes[selected])
        text_ids.append(term_text_ids[selected])
        np.add.at(word_counts, word_text_ids, 1.0)
    terms = np.concatenate(terms)
    text_ids = np.concatenate(text_ids)
    order = np.argsort(terms + text_ids)
    runs = find_run_offsets(terms[order], text_ids[order])
    terms = terms[order[runs[:-1]]]
    text_ids = text_ids[order[runs[:-1]]]
    counts = np.diff(runs)
    is_repeated = counts >= np.maximum(
        _REPEATED_TERM_MIN_SHARE * word_counts[text_ids], 2
    )
    terms = np.append(terms, terms[is_repeated] | 1)
    text_ids = np.append(text_ids, text_ids[is_repeated])
    if vocabulary is not None:
        indices = find_sorted_indices(vocabulary, terms)
        terms = indices[indices >= 0]
        text_ids = text_ids[indices >= 0]
    return Lists.from_owners(
        terms[np.argsort(text_ids, kind="stable")], text_ids, len(texts)
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A vocabulary of sorted term hashes and a factorization machine over their indices."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null is treated as empty text."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            return [
                broadcast_model.value.machine.chances(
                    _extract_terms(decode_texts(texts), broadcast_model.value.terms)
                )
            ]

        return map_column(text, score_batch, "score double")["score"]


def _g_statistic(
    toxic_freq: Column, doc_freq: Column, total_toxic: int, total: int
) -> Column:
    """Compute the G statistic for the 2x2 contingency table of term presence and label."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(coalesce(count * log(count), lit(0)) for count in counts)

    clean_freq = doc_freq - toxic_freq
    total_clean = total - total_toxic
    cells = sum_xlogx(
        toxic_freq,
        clean_freq,
        total_toxic - toxic_freq,
        total_clean - clean_freq,
        lit(total),
    )
    return 2 * (
        cells
        - sum_xlogx(doc_freq, total - doc_freq, lit(total_toxic), lit(total_clean))
    )


def _select_informative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    def count_terms(batch: pa.RecordBatch) -> Columns:
        terms = _extract_terms(decode_texts(batch["text"]))
        unique_terms, inverse, doc_freq = np.unique(
            terms.values, return_inverse=True, return_counts=True
        )
        toxic_freq = np.bincount(
            inverse, batch["toxic"].to_numpy()[terms.owners]
        ).astype(np.int64)
        return unique_terms, doc_freq, toxic_freq

    total, total_toxic = examples.agg(F.count("*"), count_if(col("toxic") == 1)).first()
    top_terms = (
        map_batches(examples, count_terms, "term long, holders long, toxic long")
        .groupBy("term")
        .agg(
            _g_statistic(F.sum("toxic"), F.sum("holders"), total_toxic, total).alias(
                "evidence"
            )
        )
        .where(col("evidence") >= settings.min_evidence)
        .orderBy(desc("evidence"), "term")
        .limit(settings.max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _sample_examples(
    documents: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample labelled texts. Ids are sampled first to avoid shuffling unselected texts."""
    toxic = F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    labelled = (
        labels.groupBy("doc_id")
        .agg(toxic)
        .dropna()
        .join(documents, "doc_id", "left_semi")
    )
    sample = bounded_sample(labelled, col("toxic"), lit(1), sample_rows, sample_rows)
    texts = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return texts.groupBy("doc_id", "toxic", "rate").agg(F.max("text").alias("text"))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null labels and ids are dropped. An id with several labels is toxic if any label is 1, and an id
    with several texts uses the lexicographic maximum. With no examples, every text scores 0.
    """
    with Steps(documents.sparkSession, "toxicity") as tables:
        examples = tables.save(
            _sample_examples(documents, labels, settings.sample_rows)
        )
        terms = _select_informative_terms(examples, settings)
        term_indices = map_column(
            col("text"),
            lambda t: [_extract_terms(decode_texts(t), terms)],
            "at array<int>",
        )
        sample = examples.select(
            "doc_id", "toxic", "rate", term_indices["at"].alias("places")
        ).toArrow()
    if not sample.num_rows:
        return ToxicityModel(
            terms, FactorizationMachine(-np.inf, np.zeros(0), np.zeros((0, 0)))
        )
    sample = sample.sort_by("doc_id")
    toxic = sample["toxic"].to_numpy()
    rates = sample["rate"].to_numpy()
    machine = fit_factorization_machine(
        Lists.from_arrow(sample["places"]), toxic, len(terms), settings.descent
    )
    # Correct for the classes' different sampling rates, which shift every logit by the same amount.
    logit_offset = np.log(rates[toxic.argmax()] / rates[toxic.argmin()])
    return ToxicityModel(terms, replace(machine, bias=machine.bias - logit_offset))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and toxicity ``score`` for every row. Only the text affects the score."""
    return documents.select("doc_id", model.score(col("text")).alias("score"))
