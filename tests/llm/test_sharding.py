"""Tests for sharding: an exact Fisher-Yates shuffle, balanced shards, and no lost or duplicated rows."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sequence, transform, when

from flowsentry.llm import sharding
from flowsentry.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def assert_balanced_and_contiguous(sharded_df, num_shards, num_rows):
    positions = collect_sorted_rows(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert len(positions) == num_rows
    assert {counts[shard] for shard in range(num_shards)} <= {
        num_rows // num_shards,
        num_rows // num_shards + 1,
    }


def test_bucket_shuffle_matches_sequential_fisher_yates_and_is_uniform(spark):
    size_expr = when(col("id") < 2400, 4).otherwise((col("id") - 2400) * 37 + 1)
    buckets_df = spark.range(2410).select(
        col("id").alias("bucket"), size_expr.alias("count")
    )
    steps_expr = sequence(lit(0), col("count") - 1)
    swap_targets_expr = transform(
        steps_expr, lambda move: sharding._move_destination(move, 3)
    )
    positions_expr = transform(
        "last_move", lambda move: sharding._move_destination(move, 3)
    )
    permutation_counts = Counter()
    for swap_targets, positions in (
        sharding._with_last_moves(buckets_df, 3)
        .select(swap_targets_expr, positions_expr)
        .collect()
    ):
        records = list(range(len(swap_targets)))
        for step, target in enumerate(swap_targets):
            records[step], records[target] = records[target], records[step]
        assert [records[position] for position in positions] == sorted(records)
        permutation_counts[tuple(records)] += len(records) == 4
    assert len(+permutation_counts) == 24 and all(
        65 < count < 135 for count in (+permutation_counts).values()
    )


def test_layout_depends_on_seed_not_partitioning(spark):
    corpus_df = make_numbered_documents(spark, ["same"] * 1003)

    def build_layout(num_partitions, seed):
        return shuffle_into_shards(
            corpus_df.repartition(num_partitions), 7, seed, bucket_bytes=20_000
        )

    assert_balanced_and_contiguous(build_layout(2, 0), 7, 1003)
    assert (
        collect_multiset(build_layout(2, 0))
        == collect_multiset(build_layout(5, 0))
        != collect_multiset(build_layout(2, 1))
    )
    assert abs(build_layout(2, 0).corr("doc_id", "shard")) < 0.1


def test_identical_rows_are_distributed_evenly_across_shards(spark):
    corpus_df = documents(
        spark, [(None, None)] * 5000 + [(n, "text") for n in range(5000)]
    )
    sharded_df = shuffle_into_shards(corpus_df, 10, bucket_bytes=100_000)
    assert_balanced_and_contiguous(sharded_df, 10, 10_000)
    duplicates_per_shard = collect_multiset(sharded_df.where("doc_id IS NULL"), "shard")
    assert all(400 < count < 600 for count in duplicates_per_shard.values())


def test_writes_all_edge_case_rows_in_slot_order(spark, folder):
    edge_case_rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "é" * 2_000_000),
        *((n, "x") for n in range(3, 40)),
    ]
    corpus_df = with_conflicting_columns(documents(spark, edge_case_rows))
    written_df = write_shards(corpus_df, f"{folder}/shards", 4)
    assert_balanced_and_contiguous(written_df, 4, len(edge_case_rows))
    assert collect_multiset(written_df, "doc_id", "text", "key") == collect_multiset(
        corpus_df, "doc_id", "text", "key"
    )
    for path in Path(folder).glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == sorted(slots)


@pytest.mark.parametrize("total", [0, 3])
def test_fewer_rows_than_shards(spark, folder, total):
    written_df = write_shards(
        make_numbered_documents(spark, "abc"[:total]), f"{folder}/shards", 5
    )
    assert_balanced_and_contiguous(written_df, 5, total)
