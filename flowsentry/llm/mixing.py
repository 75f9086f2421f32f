"""Mix sources to target weights using only DataFrame functions.

Each document gets a pseudorandom hash key. A source's documents are sampled in key order, over as
many epochs as needed, until its word budget is met exactly. The prefix sums that locate this cutoff
are partitioned by key range, so a large source is spread over many tasks. They produce one cutoff
per source, and the texts themselves are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sign,
    struct,
    try_divide,
    when,
    xxhash64,
)

from flowsentry.llm.words import first_words, has_words, word_count
from flowsentry.operators.ordering import before, running_totals
from flowsentry.storage.scratch import Steps


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Build a weight expression for :func:`plan_mix` that looks up each source by name."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default_weight))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array(*map(lit, weights))[source_index % len(weights)]


def _safe_integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers with the divisor clamped to at least 1, so that 0 / 0 returns 0."""
    return call_function("div", dividend, greatest(divisor, lit(1)))


def _group_and_key(seed: int) -> list[Column]:
    """Return the source wrapped in a struct for null-safe joins, and the pseudorandom sort key."""
    key = xxhash64(lit(seed), "doc_id", "text")
    return [struct("source").alias("group"), key.alias("key")]


def _allocate_targets(
    sources: DataFrame, total_words: Column, max_epochs: float
) -> DataFrame:
    """Allocate ``total_words`` by weight, redistributing any excess over a source's cap.

    Uses water-filling: sources saturate in order of cap per unit weight. Capping any prefix gives a
    lower bound on the words per unit weight of the rest, and the largest bound is the exact value.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    saturation_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "group"
    )
    remaining_window = saturation_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    capped_words = coalesce(F.sum(cap).over(before(saturation_window)), lit(0))
    lower_bound = try_divide(
        total_words - capped_words, F.sum(weight).over(remaining_window)
    )
    words_per_weight = coalesce(F.max("bound").over(Window.partitionBy()), lit(0))
    return sources.withColumn("bound", lower_bound).select(
        "group", "source_size", least(cap, words_per_weight * weight).alias("target")
    )


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and the key and word where its partial epoch ends."""
    budget = F.round("target").cast("long")
    budgets = targets.withColumn(
        "epochs", _safe_integer_divide(budget, col("source_size"))
    ).withColumn("rest", budget - col("epochs") * col("source_size"))
    key_totals = sizes.groupBy("group", "key").agg(
        F.sum("size").alias("words"), count("*").alias("copies")
    )
    # Use about sqrt(n) key ranges, so neither a single range nor the range totals overload a task.
    key_range = shiftright("key", 64 - max(sizes.count().bit_length() // 2, 1))
    prefix_sums = running_totals(
        key_totals, ["group"], key_range, ["key"], {"end": col("words")}
    )
    remaining_words = col("rest") - (col("end") - col("words"))
    cut_words = _safe_integer_divide(remaining_words, col("copies")).alias("cut_words")
    cutoffs = prefix_sums.join(budgets, "group").where(
        remaining_words.between(0, col("words") - 1)
    )
    return budgets.join(
        cutoffs.select("group", col("key").alias("cut_key"), cut_words), "group", "left"
    )


def _whole_copies() -> Column:
    return col("epochs") + when(col("key") < col("cut_key"), 1).otherwise(0)


def _extra_words() -> Column:
    return when(col("key") == col("cut_key"), col("cut_words")).otherwise(0)


@dataclass(frozen=True)
class MixPlan:
    """A corpus sampling plan produced by :func:`plan_mix`."""

    _documents: DataFrame
    _seed: int
    _sizes: DataFrame
    _cuts: DataFrame

    def quotas(self) -> DataFrame:
        """Return each document's size, source size, source target and ``taken`` count, in words."""
        sampled_words = col("size") * _whole_copies() + _extra_words()
        return self._sizes.join(self._cuts, "group").select(
            "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all columns, repeating a row for each epoch that samples it.

        The copy at a source's cutoff has its ``text`` truncated to the remaining word budget.
        Documents without words contribute nothing to a budget and are dropped.
        """
        rows = self._documents.where(has_words(col("text"))).select(
            struct("*").alias("row"), *_group_and_key(self._seed)
        )
        num_copies = _whole_copies() + sign(_extra_words()).cast("long")
        truncated_row = col("row").withField(
            "text", first_words(col("row.text"), _extra_words())
        )
        is_full_copy = col("copy") <= _whole_copies()
        return (
            rows.join(self._cuts, "group")
            .where(num_copies > 0)
            .withColumn("copy", explode(sequence(lit(1), num_copies)))
            .withColumn("row", when(is_full_copy, col("row")).otherwise(truncated_row))
            .select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: Column,
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated to sources by ``weights``.

    ``weights`` is an expression over a table with one row per ``source``. Each source is capped at
    ``max_epochs`` times its word count, and any shortfall is redistributed to the others by weight.
    The number of words sampled from a source equals its rounded target.

    A null text has zero words, and a null source is treated like any other. Null or negative
    weights count as 0. Rows with the same ``doc_id`` and ``text`` are sampled identically; at a
    cutoff, they split the remaining budget evenly and may fall short by less than a word each.
    Texts are counted in full, other columns are ignored, and empty input produces an empty mix.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs cannot be negative")
    with Steps(documents.sparkSession, "mix") as intermediates:
        size = word_count(col("text")).alias("size")
        sizes = intermediates.result(
            documents.select("doc_id", *_group_and_key(seed), size)
        )
        sources = (
            sizes.groupBy("group")
            .agg(F.sum("size").alias("source_size"))
            .withColumn("source", col("group.source"))
            .withColumn("weight", greatest(weights.cast("double"), lit(0.0)))
        )
        total_words = F.sum("source_size").over(Window.partitionBy()) * float(share)
        targets = intermediates.save(
            _allocate_targets(sources, total_words, max_epochs)
        )
        return MixPlan(
            documents, seed, sizes, intermediates.result(_cuts(sizes, targets))
        )
