"""End-to-end CLI tests, from input files to printed output and stored tables."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from flowsentry import cli
from flowsentry.plans.catalog import QUERIES
from flowsentry.schemas import PREDICTION_LOG_SCHEMA, RATE_SNAPSHOTS_SCHEMA
from flowsentry.sources.topics import FolderTopic
from flowsentry.storage.results import ResultTables
from flowsentry.streaming import alerts, metrics
from tests.support.awkward import make_lookup_tables, write_tables
from tests.support.build import (
    CLASSES,
    SERVER_A,
    SERVERS,
    make_arrow_table,
    make_attack,
    make_capture,
    messages,
    make_snapshot,
    write,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def run(spark, folder, capsys):
    """Provide a CLI runner that expands ``~`` to the test folder and returns stdout without spaces."""

    def run_command(command: str) -> str:
        args = cli.build_parser().parse_args(command.replace("~", folder).split())
        args.run(spark, args)
        return capsys.readouterr().out.replace(" ", "")

    write_tables(
        Path(folder),
        make_lookup_tables() | {"prediction_log": [write(), make_attack(1)]},
    )
    return run_command


def write_csv(output_dir: Path, records: list[dict]) -> None:
    output_dir.mkdir()
    (output_dir / "flows.csv").write_text("\n".join(make_capture(records)))


def test_load_rebuild_compact_and_export_tables(spark, run, tmp_path):
    run("setup-tables --data ~ --tables ~/tables")
    assert "|Total|1|1|NULL|" in run("dashboard --data ~ --tables ~/tables")
    for command in ("merge", "rebuild"):
        run(f"{command} --data ~ --tables ~/tables")
    assert "all_predictions" in run("compact --tables ~/tables")
    assert ResultTables(spark, f"{tmp_path}/tables").all_predictions.read().count() == 2
    run(
        export_command := "export count_traffic --tables ~/tables --format json --option path=~/exported"
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run(export_command)
    exported_json = "".join(
        path.read_text() for path in tmp_path.glob("exported/*.json")
    )
    assert json.loads(exported_json)["rate_a"] == 0.4


@pytest.mark.parametrize(
    "command, stored",
    [
        (
            "track-predictions --tables",
            lambda *args: metrics.PredictionUpserts(*args).table.read(),
        ),
        (
            "track-rates --data ~ --output",
            lambda *args: metrics.ServerRates(*args, SERVERS).rates(),
        ),
        (
            "close-windows --data ~ --output",
            lambda *args: metrics.ClosedWindows(*args, {}).windows(),
        ),
        (
            "track-sessions --output",
            lambda *args: alerts.AttackSessions(*args).sessions(),
        ),
        (
            "track-accuracy --data ~ --output",
            lambda *args: metrics.RunningAccuracy(*args, CLASSES).totals(),
        ),
        (
            "track-stored-accuracy --data ~ --tables",
            lambda *args: metrics.StoredAccuracy(*args, CLASSES).hourly_panels(),
        ),
        (
            "track-attackers --data ~ --output",
            lambda *args: metrics.AttackerEstimates(*args, SERVERS).estimates(),
        ),
    ],
)
def test_streaming_commands_write_output_from_scored_flows(
    spark, run, tmp_path, command, stored
):
    (tmp_path / "in").mkdir()
    pq.write_table(
        make_arrow_table([make_attack(), write(60)], PREDICTION_LOG_SCHEMA),
        tmp_path / "in/a.parquet",
    )
    run(f"{command} ~/out --source ~/in --once")
    assert not stored(spark, f"{tmp_path}/out").isEmpty()


def test_track_overloads(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    traffic = make_arrow_table(
        [make_snapshot(1, 0, rate_a=301.0)], RATE_SNAPSHOTS_SCHEMA
    )
    pq.write_table(traffic, tmp_path / "in/a.parquet")
    run("track-overloads --data ~ --source ~/in --output ~/out --once")
    alerts_df = alerts.OverloadAlerts(spark, f"{tmp_path}/out", SERVERS).alerts()
    assert collect_sorted_rows(alerts_df, "server_ip", "alert") == [
        (SERVER_A, "raised")
    ]


def test_topics_can_be_chained(spark, run, folder):
    FolderTopic(spark, f"{folder}/raw").publish(
        messages(spark, ["a", "a", "b"]), "first"
    )
    run("catch-up --topic ~/raw --forward-to ~/paced --output ~/pacing")
    run("drop-resent --topic ~/paced --forward-to ~/distinct --output ~/resends --once")
    assert collect_sorted_rows(
        FolderTopic(spark, f"{folder}/distinct").read(), "payload"
    ) == [("a",), ("b",)]
    with pytest.raises(ValueError, match="batch-bytes"):
        run(
            "drop-resent --topic ~/paced --forward-to ~/distinct --output ~/resends --rate-cap 1"
        )


def test_dashboard_raises_on_missing_tables_path(run):
    with pytest.raises(FileNotFoundError, match="no result tables"):
        run("dashboard --data ~ --tables ~/mistyped")


def test_help_lists_every_query_with_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    query_lines = capsys.readouterr().out.splitlines()[-len(QUERIES) :]
    assert [line.partition(": ")[0] for line in query_lines] == list(QUERIES)
    assert all(line.endswith(".") for line in query_lines)


def test_query_command_prints_and_writes_results(run, folder):
    assert f"|{SERVER_A}|true|2|1|0|0.5|" in run("query server_totals --data ~")
    run("query server_totals --data ~ --write ~/totals")
    assert pq.read_table(f"{folder}/totals").num_rows == len(SERVERS)


@pytest.mark.parametrize(
    "command", ["", "train", "query unknown --data ~", "--conf x queries"]
)
def test_invalid_arguments_are_rejected(run, command):
    with pytest.raises(SystemExit):
        run(command)
