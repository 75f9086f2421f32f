"""Jobs that load existing predictions and snapshots into tables. All are safe to rerun."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from flowsentry.functions.times import event_date
from flowsentry.functions.verdicts import is_attack
from flowsentry.jobs.ingest import REJECTED_LINES_SCHEMA
from flowsentry.ml.store import ModelStore
from flowsentry.operators import captures
from flowsentry.operators.merging import latest_per_key
from flowsentry.operators.predictions import (
    PREDICTION_KEY,
    WRITE_ORDER,
    has_non_null_key,
)
from flowsentry.schemas import DATE, INT, LONG, STRING, TEXT_COLUMNS, schema_of
from flowsentry.session import run_concurrently, small_tasks, create_summary_df
from flowsentry.storage.results import ResultTables
from flowsentry.storage.scratch import temporary_scratch_folder, materialize
from flowsentry.storage.tables import KeyedTable, StoredTable, store

_LOAD_REPORT_SCHEMA = schema_of(
    table_name=STRING, offered=LONG, refused=LONG, overwritten=LONG, stored=LONG
)
_CAPTURE_PREDICTIONS_SCHEMA = schema_of(
    file_id=LONG,
    line_no=LONG,
    event_date=DATE,
    **dict.fromkeys(TEXT_COLUMNS.values(), STRING),
    predicted_label=STRING,
    model_version=INT,
)


def set_up_tables(
    tables: ResultTables, writes: DataFrame, attacks: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Create and load the result tables, and return each table's row counts by load outcome.

    Rows with a null key column are quarantined under ``refused/<table>``. The counts assume that
    the tables contain no other data.
    """

    def load_table(name: str, df: DataFrame | None) -> tuple:
        table = tables[name]
        n_input = n_rejected = 0
        if df is not None:
            has_null_key = " OR ".join(f"{column} IS NULL" for column in table.key)
            n_input = df.count()
            n_rejected = store(
                df.where(has_null_key), f"{tables.location}/refused/{name}"
            ).count()
            table.load(df.dropna(subset=list(table.key)))
        n_stored = table.read().count()
        return name, n_input, n_rejected, n_input - n_rejected - n_stored, n_stored

    tables.create()
    inputs = {
        "all_predictions": writes,
        "count_attack": attacks,
        "count_traffic": traffic,
        "pred_accuracy": None,
    }
    report = run_concurrently(
        tables.spark, (partial(load_table, *item) for item in inputs.items())
    )
    return create_summary_df(tables.spark, report, _LOAD_REPORT_SCHEMA)


def merge_by_day(tables: ResultTables, writes: DataFrame) -> None:
    """Upsert ``writes`` into the predictions table, with one batch per ``written_at`` date.

    A single pass keeps the latest write per key and day and partitions the result by day. Rows with
    a null key column are quarantined under ``refused/daily``, also partitioned by day.
    """
    day = col("written_at").cast("date")
    quarantine = StoredTable(
        tables.spark, f"{tables.location}/refused/daily", writes.schema, day
    )
    quarantine.replace_partitions(writes.where(~has_non_null_key()))
    valid_df = writes.where(has_non_null_key()).withColumn("day", day)
    latest_df = latest_per_key(valid_df, ["day", *PREDICTION_KEY], WRITE_ORDER)
    tables.all_predictions.upsert_each(latest_df, day)


def build_storage_report(predictions: KeyedTable) -> DataFrame:
    """Count the table's batch rows, base rows and reader-visible rows per event date."""
    dfs_by_kind = predictions.stored_rows() | {"visible": predictions.read()}
    kind = col("kind")
    dfs = (df.withColumn("kind", lit(k)) for k, df in dfs_by_kind.items())
    report = (
        reduce(DataFrame.unionByName, dfs)
        .groupBy(event_date(col("flow_time")).alias("event_date"))
        .agg(
            *(count_if(kind == name).alias(f"{name}_rows") for name in dfs_by_kind),
            count_if((kind == "visible") & is_attack()).alias("visible_attacks"),
        )
    )
    with small_tasks(predictions.spark, predictions.merge_tasks()):
        return materialize(report)


def get_capture_predictions_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the output table of :func:`backfill_scores`, partitioned by event date."""
    return StoredTable(
        spark, f"{location}/verdicts", _CAPTURE_PREDICTIONS_SCHEMA, col("event_date")
    )


def get_backfill_rejects_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of lines rejected by :func:`backfill_scores`, deduplicated across runs."""
    return KeyedTable(
        spark, f"{location}/rejected", REJECTED_LINES_SCHEMA, key=["file_id", "line_no"]
    )


def backfill_scores(
    lines: DataFrame, model_store: ModelStore, location: str, day: date | None = None
) -> None:
    """Score archived capture lines with the serving model and store the predictions by event date.

    By default this is an upsert: rescored lines get the new prediction and all other rows are kept.
    If ``day`` is given, only that day's lines are scored and its entire partition is overwritten.
    """
    spark = lines.sparkSession
    model = model_store.load()
    validated_df = captures.validate_lines(lines)
    get_backfill_rejects_table(spark, location).upsert(
        captures.select_rejected_lines(validated_df)
    )
    flows = captures.parse_accepted_flows(validated_df, "float").withColumn(
        "event_date", event_date(col("flow_time"))
    )
    predictions = model.score(flows).withColumn("model_version", lit(model.version))
    target = get_capture_predictions_table(spark, location)
    if day is not None:
        target.replace_partitions(
            predictions.where(col("event_date") == day), emptied=[day]
        )
    elif not target.exists():
        target.replace(predictions)
    else:
        with temporary_scratch_folder(spark, "backfill") as scratch_dir:
            staging = get_capture_predictions_table(spark, scratch_dir)
            staging.replace(predictions)
            unmatched_df = target.read(staging.partitions()).join(
                staging.read(), ["file_id", "line_no"], "anti"
            )
            target.replace_partitions(unmatched_df.unionByName(staging.read()))
