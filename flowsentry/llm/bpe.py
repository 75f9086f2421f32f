"""Byte-level BPE encoding and decoding of whole corpora, without a shuffle.

A regex splits each text into pre-tokens, which are encoded in two tiers. A minimal perfect hash
resolves exact vocabulary matches. The rest are BPE-merged from their bytes, using a linked list of
segments and a heap of candidate merges. Token ids match those that tiktoken produces without
special tokens.
"""

import struct
from base64 import b64decode
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from flowsentry.llm.arrays import Lists, batch_by_size, lengths_to_offsets
from flowsentry.llm.perfect_hash import PerfectHash
from flowsentry.llm.words import decode_texts
from flowsentry.llm.workers import Columns, map_column

# Pre-tokenization pattern of the public 50k byte-level vocabularies. Matches contractions, then
# runs of letters, digits or other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_PRE_TOKENS = 1 << 16
_REMEMBERED_MERGES = 250_000
_REMEMBERED_BYTES = 32


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode ``pre_token`` by repeatedly merging its lowest-ranked adjacent pair, leftmost first.

    Segments are identified by start offset. The heap holds (rank, start, end) for each pair, and an
    entry is stale once either segment has changed. Runs in O(n log n), even for very long inputs.
    """
    size = len(pre_token)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    pairs = (
        (ranks.get(pre_token[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heapify(heap := [pair for pair in pairs if pair[0] is not None])
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle >= size or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        left, right = prev_start[start], next_start[end]
        if left >= 0 and (rank := ranks.get(pre_token[left:end])) is not None:
            heappush(heap, (rank, left, end))
        if end < size and (rank := ranks.get(pre_token[start:right])) is not None:
            heappush(heap, (rank, start, right))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_start[start]]])
        start = next_start[start]
    return ids


class Vocabulary:
    """BPE token ranks and their pre-tokenization pattern. A token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern cannot have capturing groups")
        self._hash = PerfectHash(list(ranks))
        self._id_by_number = np.empty(len(ranks), np.int32)
        self._id_by_number[self._hash.numbers(list(ranks))] = list(ranks.values())
        token_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary()
        )
        self._merged: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)

    def encode(self, texts: Sequence[str]) -> Lists:
        """Return each text's token ids. Pre-tokens are deduplicated per block before lookup."""
        ids = [np.empty(0, np.int32)]
        lengths = np.zeros(len(texts), np.int64)
        indexed_chunks = (
            (i, chunk) for i, text in enumerate(texts) for chunk in self._split(text)
        )
        for block in batch_by_size(
            indexed_chunks, lambda pair: len(pair[1]), _BLOCK_PRE_TOKENS
        ):
            text_indices, chunks = zip(*block)
            pre_tokens = pa.array(
                list(chain.from_iterable(chunks)), pa.string()
            ).dictionary_encode()
            encodings, positions = self._look_up(
                pre_tokens.dictionary.cast(pa.binary())
            )
            encoded = encodings.take(positions[pre_tokens.indices.to_numpy()])
            ids.append(encoded.values)
            chunk_offsets = encoded.offsets[
                lengths_to_offsets([len(chunk) for chunk in chunks])
            ]
            np.add.at(lengths, list(text_indices), np.diff(chunk_offsets))
        return Lists(np.concatenate(ids), lengths_to_offsets(lengths))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or null if it is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = pa.array(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _split(self, text: str) -> Iterator[list[str]]:
        """Yield the text's pre-tokens in chunks of bounded size."""
        if len(text) <= _BLOCK_PRE_TOKENS:
            yield self._pattern.findall(text, concurrent=False)
            return
        pre_tokens = (
            match[0] for match in self._pattern.finditer(text, concurrent=False)
        )
        while chunk := list(islice(pre_tokens, _BLOCK_PRE_TOKENS)):
            yield chunk

    def _look_up(self, pre_tokens: pa.BinaryArray) -> tuple[Lists, np.ndarray]:
        """Return id lists (vocabulary hits, then misses) and each pre-token's index into them."""
        candidate_ids = self._id_by_number[
            self._hash.numbers(keys := np.asarray(pre_tokens))
        ]
        in_vocab = np.asarray(pc.equal(self._tokens.take(candidate_ids), pre_tokens))
        merged = [self._merged.get(key) or self._merge(key) for key in keys[~in_vocab]]
        values = np.concatenate(
            [candidate_ids[in_vocab], np.frombuffer(b"".join(merged), "<i4")]
        )
        lengths = [
            np.ones(in_vocab.sum(), np.int64),
            np.fromiter(map(len, merged), np.int64) // 4,
        ]
        positions = (
            np.where(
                in_vocab, np.cumsum(in_vocab), in_vocab.sum() + np.cumsum(~in_vocab)
            )
            - 1
        )
        return Lists(values, lengths_to_offsets(np.concatenate(lengths))), positions

    def _merge(self, pre_token: bytes) -> bytes:
        """Encode a vocabulary miss as packed int32 ids. Short pre-tokens go in a bounded cache."""
        ids = merge_bytes(pre_token, self._ranks)
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self._merged) >= _REMEMBERED_MERGES:
            # Frequent pre-tokens tend to appear early, so evict the newer half of the cache.
            self._merged = dict(islice(self._merged.items(), _REMEMBERED_MERGES // 2))
        if len(pre_token) <= _REMEMBERED_BYTES:
            self._merged[pre_token] = packed
        return packed


class Tokenizer:
    """Column functions backed by a vocabulary that is broadcast once to each executor.

    Rows are processed independently, so ties, duplicates, extra columns and empty inputs need no
    special handling.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column) -> Column:
        """Encode the full text as an array of token ids. Null or empty text gives an empty array.

        Special token strings are encoded as ordinary text. Invalid UTF-8 is replaced with U+FFFD.
        """
        vocab_bc = self._vocabulary
        encoded = map_column(
            text, lambda t: [vocab_bc.value.encode(decode_texts(t))], "ids array<int>"
        )
        return encoded["ids"]

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes, or null if any id is null or unknown."""
        vocab_bc = self._vocabulary
        return map_column(
            ids, lambda batch: [vocab_bc.value.decode(batch)], "bytes binary"
        )["bytes"]

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the text's token ``ids`` and their decoded ``bytes``.

        Unlike chaining ``encode`` and ``decode``, this needs only one Python worker per task.
        """
        vocab_bc = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> Columns:
            ids = vocab_bc.value.encode(decode_texts(texts)).to_arrow()
            return ids, vocab_bc.value.decode(ids)

        return map_column(text, encode_and_decode, "ids array<int>, bytes binary")
