"""Jobs that build the rate, accuracy and sketch tables from scored flows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowsentry.functions.times import seconds_to_date
from flowsentry.operators import accuracy, rates, sketches
from flowsentry.operators.events import filter_to_servers, filter_invalid_time
from flowsentry.schemas import Classes, Servers
from flowsentry.session import cached, run_concurrently
from flowsentry.storage.results import ResultTables
from flowsentry.storage.tables import BatchId, StoredTable, store


def compute_destination_rates(flows: DataFrame, quarantine_path: str) -> DataFrame:
    """Compute rates per destination and window, quarantining flows with an invalid timestamp."""
    store(filter_invalid_time(flows), quarantine_path)
    return rates.counts_to_rates(rates.window_counts(flows))


def upsert_wide_rates(
    tables: ResultTables, wide_df: DataFrame, batch_id: BatchId | None = None
) -> None:
    """Upsert :func:`~flowsentry.operators.rates.pivot_rates` output into both rate tables."""

    def upsert_metric(metric: str) -> None:
        metric_df = wide_df.select("snapshot_id", "taken_at", f"{metric}.*")
        tables[f"count_{metric}"].upsert(metric_df, batch_id)

    with cached(wide_df):
        run_concurrently(
            tables.spark,
            [partial(upsert_metric, "attack"), partial(upsert_metric, "traffic")],
        )


def publish_rates(
    tables: ResultTables,
    flows: DataFrame,
    servers: Servers,
    complete_only: bool = False,
) -> None:
    """Upsert attack and traffic rates for the windows in ``flows``; other windows are unchanged."""
    counts_df = rates.window_counts(filter_to_servers(flows, servers))
    upsert_wide_rates(
        tables, rates.pivot_rates(counts_df, servers, complete_only=complete_only)
    )


def publish_accuracy(tables: ResultTables, writes: DataFrame, classes: Classes) -> None:
    """Recompute the accuracy history and upsert one row per write batch."""
    tables.pred_accuracy.upsert(
        accuracy.compute_accuracy_history(
            accuracy.with_predicted_label(writes, classes)
        )
    )


def publish_source_sketches(
    flows: DataFrame, servers: Servers, location: str
) -> DataFrame:
    """Overwrite hourly sketches in the date partitions of ``flows`` and return the full table."""
    hourly_df = sketches.build_hourly_source_sketches(flows, servers)
    table = StoredTable(
        flows.sparkSession, location, hourly_df.schema, seconds_to_date(col("window"))
    )
    table.replace_partitions(hourly_df)
    return table.read()
