"""Language identification by averaged subword embeddings under a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
fitted on a bounded sample by stochastic gradient descent, and calibrated on a part of the sample
that it has not seen. Prediction reads every character of every text and needs no shuffle.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from flowsentry.llm.arrays import Lists
from flowsentry.llm.sampling import bounded_sample
from flowsentry.llm.words import iter_text_blocks, folding, decode_texts
from flowsentry.llm.workers import Columns, map_column, map_partitions

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_WORD_CHARACTER = r"[\p{L}\p{M}]"
_MAX_SUBWORD_LENGTH = 5
_BUCKET_BITS = 18
_HASH_MULTIPLIER = 0x9E3779B1
_EXCERPT_CHARS = 4, 256
_MAX_WORD_LENGTH = 32
_CALIBRATION_EXCERPTS = 2000
_LOGIT_SCALE_GRID = np.geomspace(0.5, 16, 16)
_SHRINKAGE_GRID = 0, 8, 16, 32, 64, 128, 256


@dataclass(frozen=True)
class LanguageSettings:
    """The sample holds at most ``sample_rows`` texts and ``sample_bytes``, shared among languages.

    The threshold for rejection is the least score at which the accepted calibration texts are
    right with the given ``precision``, but at least ``min_score``.
    """

    sample_rows: int = 20_000
    sample_bytes: int = 24 << 20
    dimensions: int = 16
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 2.0
    precision: float = 0.98
    min_score: float = 0.55
    seed: int = 0


def _hash_subwords(symbols: np.ndarray) -> np.ndarray:
    """Row n has the bucket of the n + 1 symbols from each position on, or 0 if they span words.

    A subword may begin or end with the gap next to its word.
    """
    buckets = np.zeros((_MAX_SUBWORD_LENGTH, len(symbols)), np.uint32)
    inside = symbols != 0
    hashes = np.ones_like(symbols)
    valid = inside
    for last in range(min(_MAX_SUBWORD_LENGTH, len(symbols))):
        count = len(symbols) - last
        hashes = (hashes[:count] + symbols[last:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if last == 1:
            valid = inside[:-1] | inside[1:]
        elif last > 1:
            valid = valid[:-1] & inside[last - 1 : -1]
        buckets[last, :count] = (hashes * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS) * valid
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``embeddings`` has a column per bucket of subwords, and ``output`` one per language.

    Calibration multiplies the logits of a text of n subwords by ``sharpness * n / (n + doubt)``, as
    an average over few subwords deserves less trust.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0
    threshold: float = 0.0

    def predict(self, text: Column) -> Column:
        """A struct of the likeliest ``lang``, its probability ``score``, and ``rejected``.

        A text that is null or has no letter is ``und`` with score 0 and is rejected, and so is
        every text if there was nothing to learn from. A tie goes to the language first by name.
        """
        shared = SparkSession.active().sparkContext.broadcast(self)
        schema = "lang string, score double, rejected boolean"
        return map_column(text, lambda texts: shared.value._verdicts(texts), schema)

    def _verdicts(self, column: pa.Array) -> Columns:
        texts = decode_texts(column)
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            lettered = np.array([bool(_LETTER.search(text)) for text in texts], bool)
            chances = self._chances(*self._logits(texts))[lettered]
            names[lettered] = np.array(self.languages, object)[chances.argmax(axis=1)]
            scores[lettered] = chances.max(axis=1)
        return names, scores, (scores < self.threshold) | (scores == 0)

    def _logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's uncalibrated logits, and its number of subwords."""
        sums = np.zeros((len(self.embeddings) + 1, len(texts)))
        for block in iter_text_blocks(texts, folding(_WORD_CHARACTER, lower=True)):
            buckets = _hash_subwords(block.symbols).astype(np.intp)
            terms = [row.take(buckets).sum(axis=0) for row in self.embeddings]
            for total, term in zip(
                sums, [*terms, (buckets != 0).sum(axis=0, dtype=np.uint8)]
            ):
                np.add.at(
                    total,
                    block.owners,
                    np.add.reduceat(term, block.starts, dtype=float),
                )
        counts = np.maximum(sums[-1], 1)
        return (sums[:-1] / counts).T @ self.output, counts

    def _chances(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * counts / (counts + self.doubt))[:, None]
        )

    def calibrated(
        self, texts: Sequence[str], labels: np.ndarray, settings: LanguageSettings
    ) -> "LanguageModel":
        """The model with the scaling that fits unseen texts best, and a threshold set on them."""
        logits = self._logits(texts)

        def loss(model: LanguageModel) -> float:
            return -np.log(
                model._chances(*logits)[np.arange(len(texts)), labels] + 1e-12
            ).mean()

        scalings = product(_LOGIT_SCALE_GRID, _SHRINKAGE_GRID)
        best = min((replace(self, sharpness=s, doubt=d) for s, d in scalings), key=loss)
        chances = best._chances(*logits)
        surest = np.argsort(-chances.max(axis=1), kind="stable")
        right = np.cumsum((chances.argmax(axis=1) == labels)[surest])
        precise = surest[right >= settings.precision * np.arange(1, len(texts) + 1)]
        return replace(
            best,
            threshold=max(
                chances[precise].max(axis=1).min(initial=1), settings.min_score
            ),
        )


def _sample_excerpts(
    texts: Sequence[str], chosen: np.ndarray, random: np.random.Generator
) -> list[str]:
    """From each chosen text a random stretch of whole words, short ones as often as long ones."""
    lengths = np.exp(random.uniform(*np.log(_EXCERPT_CHARS), len(chosen))).astype(int)
    excerpts = []
    for index, length, place in zip(chosen, lengths, random.random(len(chosen))):
        text = texts[index]
        start = int(place * max(len(text) - length, 0))
        earliest = max(start - _MAX_WORD_LENGTH, 0)
        latest = start + length + _MAX_WORD_LENGTH
        end = text.find(" ", start + length, latest)
        start = max(text.rfind(" ", earliest, start), earliest)
        excerpts.append(text[start : latest if end < 0 else end])
    return excerpts


def _extract_subword_features(texts: Sequence[str]) -> Lists:
    values, owners = [], []
    for block in iter_text_blocks(texts, folding(_WORD_CHARACTER, lower=True)):
        buckets = _hash_subwords(block.symbols).T
        positions, _ = np.nonzero(buckets)
        values.append(buckets[buckets != 0])
        owners.append(
            block.owners[np.searchsorted(block.starts, positions, "right") - 1]
        )
    return Lists.from_owners(np.concatenate(values), np.concatenate(owners), len(texts))


def _train_sgd(
    texts: Sequence[str],
    labels: np.ndarray,
    classes: int,
    settings: LanguageSettings,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings and output weights, by descent on random excerpts at a linearly falling rate."""
    embeddings = np.zeros((1 << _BUCKET_BITS, settings.dimensions), np.float32)
    output = random.normal(size=(settings.dimensions, classes)) / np.sqrt(
        settings.dimensions
    )
    for rate in np.linspace(settings.learning_rate, 0, settings.steps, endpoint=False):
        chosen = random.integers(len(texts), size=settings.batch_size)
        subwords = _extract_subword_features(_sample_excerpts(texts, chosen, random))
        counts = np.maximum(subwords.lengths, 1)[:, None]
        averages = subwords.sums(embeddings[subwords.values]) / counts
        errors = _softmax(averages @ output)
        errors[np.arange(len(chosen)), labels[chosen]] -= 1
        changes = (-rate * errors @ output.T / counts).astype(np.float32)[
            subwords.owners
        ]
        cells = subwords.values[:, None] * settings.dimensions + np.arange(
            settings.dimensions
        )
        np.add.at(embeddings.ravel(), cells.ravel(), changes.ravel())
        output -= rate * averages.T @ errors / len(chosen)
    # Only the directions that the output reads matter, and few languages need few of them.
    directions, output = np.linalg.qr(output)
    return np.ascontiguousarray((embeddings @ directions.astype(np.float32)).T), output


def _fit(sample: pa.Table, settings: LanguageSettings) -> LanguageModel:
    texts = np.array(decode_texts(sample["text"]), object)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    held = np.zeros(len(texts), bool)
    for label in range(len(languages)):
        held[np.flatnonzero(labels == label)[4::5]] = True

    random = np.random.default_rng(settings.seed)
    weights = _train_sgd(texts[~held], labels[~held], len(languages), settings, random)
    model = LanguageModel(tuple(languages), *weights, threshold=settings.min_score)
    if not held.any():
        return model
    chosen = random.choice(np.flatnonzero(held), _CALIBRATION_EXCERPTS)
    unseen = [*texts[held], *_sample_excerpts(texts, chosen, random)]
    return model.calibrated(
        unseen, np.concatenate([labels[held], labels[chosen]]), settings
    )


def fit_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` alone, in the task that holds the sample.

    Rows without a language or a letter are left out, and repeated rows count once. A fifth of each
    language's sample is held back for calibration, if it has five texts.
    """

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        if batches := list(batches):
            yield [[pickle.dumps(_fit(pa.Table.from_batches(batches), settings))]]

    usable = (
        labelled.select("text", "lang")
        .dropna()
        .where(col("text").rlike(_LETTER.pattern))
    )
    sample = bounded_sample(
        usable,
        col("lang"),
        octet_length("text"),
        settings.sample_rows,
        settings.sample_bytes,
    )
    if fitted := map_partitions(sample.coalesce(1), fit, "model binary").collect():
        return pickle.loads(fitted[0].model)
    return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row, whatever its id and other columns: ``doc_id`` and :meth:`LanguageModel.predict`."""
    verdict = model.predict(col("text")).alias("verdict")
    return documents.select("doc_id", verdict).select("doc_id", "verdict.*")


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows that the model does not reject, unchanged."""
    return documents.where(~model.predict(col("text"))["rejected"])
