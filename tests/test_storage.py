"""Test stored table consistency across replays, crashes and compaction."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from flowsentry.jobs.loading import build_storage_report
from flowsentry.operators.merging import sum_per_key
from flowsentry.schemas import LONG, RATE_SNAPSHOTS_SCHEMA, schema_of
from flowsentry.session import TASK_FILE_BYTES, session_setting, small_tasks
from flowsentry.storage.commits import CommitLog
from flowsentry.storage.results import ResultTables
from flowsentry.storage.scratch import (
    Steps,
    temporary_scratch_folder,
    materialize,
    scratch_folder,
)
from flowsentry.storage.tables import (
    BatchId,
    KeyedTable,
    StoredTable,
    read_stored_table,
)
from tests.support.build import (
    at,
    make_attack,
    make_df,
    make_log_df,
    make_snapshot,
    write,
)
from tests.support.compare import collect_sorted_rows
from tests.support.faults import crash_before_commit, crash_before_every_commit

KEY_VALUE_SCHEMA = schema_of(key=LONG, value=LONG)


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, KEY_VALUE_SCHEMA)


def test_keyed_table_upserts_match_dict_updates(spark, folder):
    table = KeyedTable(
        spark, folder, KEY_VALUE_SCHEMA, ["key"], partition=col("key") % 2
    )
    rng, expected = Random(5), {}
    for step in range(6):
        updates = {key: rng.choice([None, 1, 2, 3]) for key in rng.sample(range(8), 4)}
        table.upsert(make_key_value_df(spark, *updates.items()))
        if step % 3 == 2:
            table.compact()
        expected |= updates
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(table.read([1])) == sorted(
        pair for pair in expected.items() if pair[0] % 2
    )
    obsolete = table.obsolete_folders()
    assert len(obsolete) == 6 + 1
    assert not any(
        name in file for name in obsolete for file in table.read().inputFiles()
    )


def test_upsert_writes_only_incoming_rows(spark, folder):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], merge=sum_per_key)
    table.upsert(make_key_value_df(spark, (1, 1), (2, 1)))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")
    }
    table.upsert(make_key_value_df(spark, (2, 5)))
    new_files = set(Path(folder).rglob("*.parquet")) - original_mtimes.keys()
    assert collect_sorted_rows(spark.read.parquet(*map(str, new_files))) == [(2, 5)]
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )


def test_compaction_tolerates_concurrent_writes_and_crashes(spark, folder, monkeypatch):
    writer, compactor = (
        KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], sum_per_key)
        for _ in range(2)
    )
    for i, value in enumerate([1, 2, 100]):
        writer.upsert(make_key_value_df(spark, (1, value)), BatchId("a", i))

    def write_base_with_concurrent_upsert(df):
        writer.upsert(make_key_value_df(spark, (1, 4)), BatchId("a", 3))
        return KeyedTable._write_base(compactor, df)

    monkeypatch.setattr(compactor, "_write_base", write_base_with_concurrent_upsert)
    crash_before_commit(1, compactor.compact)
    assert collect_sorted_rows(writer.read()) == [(1, 103)]
    compactor.compact(settled=col("value") < 50)
    stored = {
        name: collect_sorted_rows(df, "value")
        for name, df in writer.stored_rows().items()
    }
    assert stored == {"folded": [(1,), (2,)], "base": [(3,)], "pending": [(4,), (100,)]}

    compactor.compact()
    writer.upsert(make_key_value_df(spark, (1, 4)), BatchId("a", 3))
    assert collect_sorted_rows(writer.read()) == [(1, 107)]
    obsolete = {Path(name).name for name in compactor.obsolete_folders()}
    assert [BatchId("a", i).name in obsolete for i in range(4)] == [True] * 3 + [False]


def test_compaction_rejects_base_with_missing_keys(spark, folder, monkeypatch):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_key_value_df(spark, (1, 1), (2, 1)))
    monkeypatch.setattr(
        table, "_write_base", lambda df: KeyedTable._write_base(table, df.limit(1))
    )
    with pytest.raises(OSError, match="differs"):
        table.compact()
    assert table.read().count() == 2


def test_compaction_keeps_latest_rows_with_duplicates_and_invalid_timestamps(
    spark, folder
):
    tables = ResultTables(spark, folder)
    time_overrides = [{}, {"flow_time": ""}, {"flow_time": "31/02/2025 00:00:00"}]
    writes = [
        row
        for fields in time_overrides
        for row in (write(**fields), make_attack(flow_label=None, **fields))
    ]
    tables.all_predictions.upsert(make_log_df(spark, writes * 2))
    for second in (0, 90_000):
        tables.count_attack.upsert(
            make_df(spark, [make_snapshot(1, second)], RATE_SNAPSHOTS_SCHEMA)
        )
    rows_before = collect_sorted_rows(tables.all_predictions.read())
    tables.compact()
    assert collect_sorted_rows(tables.all_predictions.read()) == rows_before
    assert collect_sorted_rows(tables.count_attack.read(), "taken_at") == [
        (at(90_000),)
    ]
    assert collect_sorted_rows(build_storage_report(tables.all_predictions)) == [
        (None, 8, 2, 0, 2, 2),
        (at(0).date(), 4, 1, 0, 1, 1),
    ]


@pytest.mark.parametrize("chosen, used", [("1g", str(TASK_FILE_BYTES)), ("1m", "1m")])
def test_small_tasks_caps_partition_size_and_restores_config(spark, chosen, used):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with session_setting(spark, conf_key, chosen):
        original_conf = spark.conf.getAll
        with small_tasks(spark, 50):
            assert spark.conf.get(conf_key) == used
        assert spark.conf.getAll == original_conf


def test_batches_are_applied_exactly_once_per_stream_despite_crashes(spark, folder):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], merge=sum_per_key)

    def upsert_batches():
        for batch_id in (
            BatchId("a", 0),
            BatchId("a", 1),
            BatchId("a", 1),
            BatchId("b", 0),
        ):
            table.upsert(make_key_value_df(spark, (1, 10), (1, 1)), batch_id)

    crash_before_every_commit(upsert_batches)
    assert collect_sorted_rows(table.read()) == [(1, 33)]


def test_replace_partitions_preserves_other_partitions(spark, folder):
    table = StoredTable(spark, folder, KEY_VALUE_SCHEMA, partition=col("key"))
    table.replace(make_key_value_df(spark, (1, 1), (2, 1), (2, 2), (3, 1), (None, 1)))
    table.replace_partitions(make_key_value_df(spark, (2, 9)), emptied=[3])
    assert collect_sorted_rows(read_stored_table(spark, folder)) == [
        (None, 1),
        (1, 1),
        (2, 9),
    ]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(spark, folder, KEY_VALUE_SCHEMA)
    table.replace(make_key_value_df(spark, (1, 1)))
    failing_df = spark.range(100).selectExpr("id AS key", "1 div (id - 99) AS value")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_keyed_table_rejects_mismatched_key(spark, folder):
    KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"]).create()
    assert (
        KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"]).read().columns
        == KEY_VALUE_SCHEMA.names
    )
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["value"]).read()


def test_commit_log_finds_latest_version_and_rejects_duplicates(spark, folder):
    commit_log = CommitLog(spark, folder)
    for version in range(1, 11):
        assert commit_log.latest() == version - 1
        commit_log.add(version, {})
    with pytest.raises(FileExistsError):
        commit_log.add(10, {})


def test_scratch_space_uses_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(make_key_value_df(spark, (1, 1))).inputFiles()
    )
    with temporary_scratch_folder(spark, "test") as temp_dir:
        assert Path(temp_dir).parent == Path(checkpoint_dir)
    assert not Path(temp_dir).exists() and Path(checkpoint_dir).exists()


def test_intermediate_tables_are_deleted_and_result_is_retained(spark):
    with Steps(spark, "test") as tables:
        intermediate_df = tables.save(make_key_value_df(spark, (1, 1)))
        result_df = tables.result(intermediate_df)
        intermediate_files = intermediate_df.inputFiles()
    assert not any(Path(urlparse(file).path).exists() for file in intermediate_files)
    assert collect_sorted_rows(result_df) == [(1, 1)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
