"""Tests for the built-in corpus reports on the sample tables."""

import os
import struct
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import expr

from flowsentry.llm import queries, sql
from flowsentry.llm.recipes import STANDARD_VOCABULARY, read_corpus_table
from tests.llm.corpus import split
from tests.llm.test_bpe import load_tiktoken_encoding
from tests.llm.test_near_dedup import brute_force
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "chat_round_trip",
        "embedding_groups",
        "repeated_passages",
        "exact_duplicate_groups",
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, name):
    report_df = getattr(queries, name)(spark, sample_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "conversations"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(sql, name.upper()))
        assert report_df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(report_df), expected.fetchall())


def test_held_out_language_accuracy(spark, sample_dir):
    ground_truth_df = read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.language_predictions(spark, sample_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    rows = held_out_df.select("doc_id", expr("lang = lang_pred"), "rejected").collect()
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, _, _ in rows)
    assert (
        sum(correct and not rejected for _, correct, rejected in rows)
        > 0.97 * len(rows)
        > 0
    )


def test_held_out_toxicity_f1_score(spark, sample_dir):
    ground_truth_df = read_corpus_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        held_out_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        > 0.8
    )


def test_mix_quotas(spark, sample_dir, texts):
    quotas_df = queries.mix_quotas(spark, sample_dir)
    assert collect_sorted_rows(quotas_df, "doc_id", "size") == [
        (doc_id, len(split(text))) for doc_id, text in texts.items()
    ]
    assert quotas_df.selectExpr("sum(taken) / sum(size)").first()[0] == pytest.approx(
        1.5, abs=1e-4
    )


def test_shard_layout(spark, sample_dir, texts):
    layout_df = queries.shard_layout(spark, sample_dir)
    assert_balanced_and_contiguous(layout_df, 40, len(texts))
    assert collect_sorted_rows(layout_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]


def test_token_round_trip(spark, sample_dir, texts):
    reference_encoding = load_tiktoken_encoding(
        Path(os.environ["TOKENIZER_DIR"], STANDARD_VOCABULARY)
    )

    def compute_expected(text):
        token_ids = reference_encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    report_df = queries.token_round_trip(spark, sample_dir)
    assert collect_sorted_rows(report_df) == [
        (doc_id, *compute_expected(text)) for doc_id, text in texts.items()
    ]


def test_near_duplicate_groups(spark, sample_dir, texts):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    doc_ids = list(texts)
    expected = [
        (doc_ids[i], doc_ids[root]) for i, root in brute_force(list(texts.values()))
    ]
    assert collect_sorted_rows(groups_df, "doc_id", "class_id") == expected
