"""Built-in reports that apply each operator to a directory of corpus tables.

Every public function takes ``(spark, data_dir)`` and returns one row per document, vector or
conversation. Texts are reported as digests so that runs can be compared cheaply.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from flowsentry.llm import embedding_dedup, exact_dedup, near_dedup, recipes
from flowsentry.llm.arrays import Lists
from flowsentry.llm.chat import format_conversations, audit_conversations
from flowsentry.llm.groups import text_or_empty
from flowsentry.llm.language import fit_language_model, identify_languages
from flowsentry.llm.recipes import read_corpus_table
from flowsentry.llm.sharding import write_shards
from flowsentry.llm.substring_dedup import remove_repeated_passages
from flowsentry.llm.toxicity import fit_toxicity_model, score_toxicity
from flowsentry.llm.words import normalize_whitespace
from flowsentry.llm.workers import Columns, map_column
from flowsentry.storage.scratch import scratch_folder

_MIN_COSINE = 0.93
_SHARDS = 40
_RECORD_HEADER_BYTES = 16


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the fold held out from training. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _ids_sha256(ids: pa.Array) -> Columns:
    token_ids = Lists.from_arrow(ids)
    packed = np.split(token_ids.values.astype("<u4"), token_ids.offsets[1:])[:-1]
    return [[hashlib.sha256(row).hexdigest() for row in packed]]


def chat_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format and re-parse each conversation, reporting its turns and loss mask coverage."""
    return audit_conversations(
        format_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that are connected by cosine similarity >= 0.93."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_embedding_duplicates(
        embeddings, _MIN_COSINE, within="label"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = fit_language_model(documents.where(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out, col("lang").alias("lang_pred"), "score", "rejected"
    )


def mix_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return recipes.plan_standard_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).quotas()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(documents, fit_toxicity_model(documents, labels))
    return scores.select("doc_id", held_out, "score", predicted)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shuffled shards and read back each document's shard and slot.

    ``law`` names the sharding strategy, which balances by row count. ``grown_shard``, a row's shard
    after adding one more shard, is null because it is only defined for key-based sharding.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    return write_shards(
        documents, f"{scratch_folder(spark, 'shards')}/corpus", _SHARDS
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + _RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = recipes.load_standard_tokenizer(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    ids = col("trip.ids")
    return documents.select(
        "doc_id", tokenizer.round_trip(col("text")).alias("trip")
    ).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        map_column(ids, _ids_sha256, "digest string")["digest"].alias("ids_sha256"),
        sha2("trip.bytes", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by weighted five-word shingle similarity >= 0.8."""
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 50-word windows and report word counts and a digest of the remaining text."""
    trimmed = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    kept_sha256 = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return trimmed.select("doc_id", "n_words", "n_removed", kept_sha256)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
