"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import os
from base64 import b64decode
from pathlib import Path
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from flowsentry.llm import bpe
from flowsentry.llm.bpe import SPLIT_PATTERN, Tokenizer, Vocabulary
from flowsentry.llm.perfect_hash import PerfectHash
from tests.llm.corpus import make_numbered_documents, generate_text
from tests.support.build import make_df
from tests.support.compare import collect_sorted_rows


def load_tiktoken_encoding(path: Path) -> tiktoken.Encoding:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encodings(request) -> tuple[Vocabulary, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return Vocabulary.from_file(path), load_tiktoken_encoding(path)


@given(st.sets(st.binary(max_size=6), max_size=300))
def test_hash_is_minimal_and_perfect(keys):
    keys = list(keys)
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(len(keys)))


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.text() | st.text(" \n\t\x1c\x85\u00a0'stre1a!é"), max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(encodings, texts):
    vocabulary, reference = encodings
    ids = vocabulary.encode(texts).to_arrow()
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merge_cache_eviction_does_not_change_encoding(encodings, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_MERGES", 10)
    (vocabulary, reference), text = encodings, generate_text(Random(1), 500)
    assert vocabulary.encode([text]).values.tolist() == reference.encode_ordinary(text)


def test_spark_tokenizer_handles_edge_cases_and_long_texts(spark, encodings):
    vocabulary, reference = encodings
    texts = [
        None,
        "",
        "",
        "a <|endoftext|>\x00",
        "ab" * 10_000,
        generate_text(Random(2), 150_000),
    ]
    tokenizer = Tokenizer(spark, vocabulary)
    encoded_df = make_numbered_documents(spark, texts).select(
        "doc_id", tokenizer.encode(col("text")).alias("ids")
    )
    assert collect_sorted_rows(
        encoded_df.withColumn("back", tokenizer.decode(col("ids")))
    ) == [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert (
        make_numbered_documents(spark, [])
        .select(tokenizer.encode(col("text")))
        .collect()
        == []
    )


def test_handles_invalid_utf8_and_unknown_token_ids(spark, encodings):
    tokenizer = Tokenizer(spark, encodings[0])
    ids_df = make_df(
        spark, [(None,), ([None],), ([-1],), ([1, 10**6],)], "ids array<int>"
    )
    assert (
        collect_sorted_rows(ids_df.select(tokenizer.decode(col("ids"))))
        == [(None,)] * 4
    )
    invalid_utf8_ids = tokenizer.encode(lit(b"a\xff").cast("string"))
    assert (
        spark.range(1).select(tokenizer.decode(invalid_utf8_ids)).first()[0]
        == "a\ufffd".encode()
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
