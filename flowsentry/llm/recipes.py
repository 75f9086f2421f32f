"""Table loading and standard settings shared by the built-in reports and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flowsentry.llm.bpe import Tokenizer, Vocabulary
from flowsentry.llm.mixing import MixPlan, plan_mix, round_robin_weights

STANDARD_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus with round-robin source weights 5, 2, 1 and a two-epoch cap."""
    return plan_mix(documents, round_robin_weights([5, 2, 1]), share=1.5, max_epochs=2)


def load_standard_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> Tokenizer:
    """Load the 50,256-token byte-level tokenizer from ``folder``, defaulting to TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {STANDARD_VOCABULARY}"
        )
    return Tokenizer(spark, Vocabulary.from_file(Path(folder, STANDARD_VOCABULARY)))
