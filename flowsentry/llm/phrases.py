"""Find repeated passages within one shard of text segments using an Aho-Corasick automaton."""

from collections.abc import Sequence

import ahocorasick
import numpy as np

from flowsentry.llm.arrays import Lists, find_run_offsets
from flowsentry.llm.words import hash_ngrams, hash_words

_NOT_FOUND = np.iinfo(np.int64).max


def _find_repeated_passages(
    texts: Sequence[str],
    windows: Lists,
    min_doc_ids: np.ndarray,
    max_doc_ids: np.ndarray,
    window: int,
) -> set[str]:
    """Return the maximal passages that a later document repeats from a single earlier location.

    Together they cover every repeated window. Each passage is padded with a space on both sides so
    that it only matches whole words.
    """
    text_indices = windows.owners
    order = np.lexsort((min_doc_ids[text_indices], windows.values))
    run_offsets = find_run_offsets(windows.values[order])
    sources = np.empty_like(order)
    sources[order] = np.repeat(order[run_offsets[:-1]], np.diff(run_offsets))
    bounds = find_run_offsets(
        text_indices, text_indices[sources], sources - np.arange(len(sources))
    )
    starts = bounds[:-1]
    lengths = np.diff(bounds) + window - 1
    is_repeated = (
        min_doc_ids[text_indices[sources[starts]]] < max_doc_ids[text_indices[starts]]
    )
    passages = set()
    for start, length in zip(
        starts[is_repeated].tolist(), lengths[is_repeated].tolist()
    ):
        first_word = start - windows.offsets[text_indices[start]]
        words = texts[text_indices[start]].split(" ")[first_word : first_word + length]
        passages.add(f" {' '.join(words)} ")
    return passages


def find_first_occurrences(
    texts: Sequence[str], min_doc_ids: np.ndarray, max_doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find spans of repeated windows and the smallest id of a document that contains them.

    Words must be separated by single spaces. ``min_doc_ids`` and ``max_doc_ids`` give the first and
    last document in which each text occurs. Hashes only generate candidate passages; the automaton
    locates them by exact string matching. Returns four arrays: text index, start word (inclusive),
    end word (exclusive) and document id.
    """
    windows = hash_ngrams(hash_words(texts), window)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    passages = list(
        _find_repeated_passages(texts, windows, min_doc_ids, max_doc_ids, window)
    )
    for passage_id, passage in enumerate(passages):
        automaton.add_word(passage, passage_id)
    automaton.make_automaton()

    first_doc_ids = np.full(len(windows.values), _NOT_FOUND)
    first_doc_by_passage: dict[int, int] = {}
    for index in np.argsort(min_doc_ids).tolist() if passages else ():
        text = f" {texts[index]} "
        for end, passage_id in automaton.iter(text):
            stop = windows.offsets[index] + text.count(" ", 0, end) - window + 1
            covered = first_doc_ids[
                stop - (passages[passage_id].count(" ") - window) : stop
            ]
            np.minimum(
                covered,
                first_doc_by_passage.setdefault(passage_id, min_doc_ids[index]),
                out=covered,
            )

    text_indices = windows.owners
    bounds = find_run_offsets(text_indices, first_doc_ids)
    is_repeated = first_doc_ids[bounds[:-1]] < max_doc_ids[text_indices[bounds[:-1]]]
    starts = bounds[:-1][is_repeated]
    ends = bounds[1:][is_repeated]
    offsets = windows.offsets[text_indices[starts]]
    return (
        text_indices[starts],
        starts - offsets,
        ends - offsets + window - 1,
        first_doc_ids[starts],
    )
