"""Helpers for building small test corpora. All texts and languages are synthetic."""

import re
from collections import Counter
from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.build import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "sk ald rin gur th hol vik st orm ul fj ød".split(),
    "south": "ma ri lo ne ca ta pe llo za mi co ñe".split(),
    "east": "ка ми ро ст на ве ли до жу ша".split(),
}

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row key group size count copies copy shard slot bucket record node id keep_id keep_key kept"
    " digest text_sha256 weight target epochs score verdict stratum draw anchor spans vector tile"
    " block token_ids toxic rate length parent"
).split()


def words(rng: Random, count: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: Random, count: int, language: str = "north") -> str:
    return " ".join(words(rng, count, language))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(tokens)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, a column with a dotted name and a map column."""
    extra_columns = [
        lit("extra").alias(name) for name in (*_CONFLICTING_COLUMNS, "dotted.name")
    ]
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("tags"))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
