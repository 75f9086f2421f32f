"""Word tokenization: Spark column expressions and batched word hashing.

A *folding* is a lookup table that maps each code point to its normalized symbol, or to 0 for word
separators. Texts are processed in blocks of characters, so the working arrays for a very long text
are no larger than those for a few short ones.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    split,
    trim,
)

from flowsentry.llm.arrays import (
    Lists,
    batch_by_size,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_BLOCK_CHARS = 1 << 16
_NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def has_words(text: Column) -> Column:
    """Check whether the text contains anything other than ASCII whitespace."""
    return coalesce(text.rlike(_NOT_SPACE), lit(False))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(f"{_NOT_SPACE}+")).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after its first ``count`` words, preserving whitespace."""
    spaced_words = split(text, f"(?<={_NOT_SPACE})(?={_SPACE})")
    return array_join(F.slice(spaced_words, 1, count.cast("int")), "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to a single space and trim the text."""
    return trim(regexp_replace(text, rf"{_SPACE}{{2,}}|[\x09-\x0D]", " "))


def decode_texts(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a column as UTF-8, mapping nulls to empty strings and invalid bytes to U+FFFD."""
    encoded = column.cast(pa.large_binary()).fill_null(b"")
    return [text.decode(errors="replace") for text in encoded.to_pylist()]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def folding(word_character: str = _NOT_SPACE, lower: bool = False) -> np.ndarray:
    """Build the folding table for the given word character class, optionally lowercasing."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", errors="replace")
    if lower:
        code_points = _code_points(pc.utf8_lower(characters).as_py())
    table = np.zeros_like(code_points)
    for match in regex.finditer(f"{word_character}+", characters):
        table[match.start() : match.end()] = (
            code_points[match.start() : match.end()] + 1
        )
    return table


class TextBlock(NamedTuple):
    """Normalized text chunks, each preceded by a 0 separator, with a final 0 ending the block."""

    symbols: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    def words(self) -> tuple[Lists, np.ndarray]:
        """Return each word's (symbol, position) hashes and the index of its source text.

        Summing a word's first n hashes gives the hash of its n-character prefix.
        """
        in_word = self.symbols != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        lengths = boundaries[1::2] - boundaries[::2]
        hashes = mix64(
            (concat_ranges(0, lengths) << 32 | self.symbols[in_word]).view(np.uint64)
        )
        words_per_chunk = np.diff(
            np.searchsorted(boundaries[::2], self.starts), append=len(lengths)
        )
        return Lists(hashes, lengths_to_offsets(lengths)), np.repeat(
            self.owners, words_per_chunk
        )


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while space := re.compile(_SPACE).search(text, start + _BLOCK_CHARS):
        yield text[start : space.start()]
        start = space.end()
    yield text[start:]


def iter_text_blocks(texts: Sequence[str], table: np.ndarray) -> Iterator[TextBlock]:
    """Yield the texts in blocks, normalized with ``table``. Long texts are split at whitespace."""
    chunks = (
        (text_id, chunk)
        for text_id, text in enumerate(texts)
        for chunk in _pieces(text)
    )
    for batch in batch_by_size(chunks, lambda item: len(item[1]) + 1, _BLOCK_CHARS):
        text_ids, parts = zip(*batch)
        starts = lengths_to_offsets([len(part) + 1 for part in parts[:-1]])
        yield TextBlock(
            table.take(_code_points(f" {' '.join(parts)} ")), starts, np.array(text_ids)
        )


def hash_words(texts: Sequence[str], lower: bool = False) -> Lists:
    """Split each text on ASCII whitespace and return a 64-bit hash of each word."""
    hashes = [np.empty(0, np.uint64)]
    text_ids = [np.empty(0, np.int64)]
    for block in iter_text_blocks(texts, folding(lower=lower)):
        words, word_text_ids = block.words()
        hashes.append(mix64(np.add.reduceat(words.values, words.starts)))
        text_ids.append(word_text_ids)
    return Lists.from_owners(
        np.concatenate(hashes), np.concatenate(text_ids), len(texts)
    )


def hash_ngrams(words: Lists, length: int) -> Lists:
    """Return a 64-bit hash of every n-gram of ``length`` words in each text."""
    hashes = np.zeros(max(len(words.values) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes *= _NGRAM_HASH_MULTIPLIER
        hashes += words.values[offset : offset + len(hashes)]
    counts = np.maximum(words.lengths - length + 1, 0)
    return Lists(
        mix64(hashes[concat_ranges(words.starts, counts)]), lengths_to_offsets(counts)
    )
