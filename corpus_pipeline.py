"""Build a mixed, tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the document columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from flowsentry.llm.exact_dedup import drop_exact_duplicates
from flowsentry.llm.groups import text_sha256
from flowsentry.llm.language import drop_unidentified, fit_language_model
from flowsentry.llm.near_dedup import drop_near_duplicates
from flowsentry.llm.recipes import (
    read_corpus_table,
    plan_standard_mix,
    load_standard_tokenizer,
)
from flowsentry.session import build_session
from flowsentry.storage.scratch import Steps


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents it cannot identify.

    Null texts and texts without letters are dropped. A missing label does not cause a document to
    be dropped, unless all documents are unlabelled.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. All blank texts are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size, dropping blank texts.

    Repeated documents keep their id. ``n_chars`` is recomputed because the last document of a
    source may be truncated.
    """
    return (
        plan_standard_mix(docs)
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and check that they decode back to the original.

    Null text yields no tokens. Of the other input columns, only id, language and source are kept.
    """
    round_trip = load_standard_tokenizer(spark).round_trip(col("text")).alias("trip")
    metadata_cols = "doc_id", "lang", "source"
    return docs.select(*metadata_cols, text_sha256(), round_trip).select(
        *metadata_cols,
        col("trip.ids").alias("token_ids"),
        size("trip.ids").cast("long").alias("n_tokens"),
        (sha2("trip.bytes", 256) == col("text_sha256")).alias("round_trip"),
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages.

    Intermediate tables use the shared scratch space. Each is deleted once the next is written.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Steps(spark, "corpus") as intermediates:
        for _, stage in cleaning_stages:
            docs = intermediates.save(stage(spark, docs, sf_dir))
            intermediates.free(*previous_outputs)
            previous_outputs = [docs]
        return intermediates.result(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
