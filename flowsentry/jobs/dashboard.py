"""Build the dashboard panels from the result tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from flowsentry.functions.verdicts import is_attack, is_correct, predicted_label
from flowsentry.operators import accuracy, arrivals, rates, snapshots
from flowsentry.operators.events import filter_to_servers
from flowsentry.operators.merging import sum_per_key
from flowsentry.operators.messages import parse_messages
from flowsentry.schemas import STRING, Classes, Servers, schema_of
from flowsentry.session import create_summary_df
from flowsentry.storage.results import ResultTables


def build_rate_panel(tables: ResultTables, servers: Servers) -> DataFrame:
    """Return each server's attack and traffic rates for the live stream's latest complete window.

    If no stream has run, fall back to the latest snapshots, reading only each table's most recent
    daily partition.
    """
    if tables.recent_counts.exists():
        wide = rates.pivot_rates(
            arrivals.get_current_counts(tables.recent_counts.read()), servers
        )
        rate_cols = {
            c: wide[c].withField("taken_at", wide.taken_at)
            for c in ("attack", "traffic")
        }
        return snapshots.build_panel_rows(wide.withColumns(rate_cols), servers)
    attacks, traffic = (
        table.read(table.partitions()[-1:])
        for table in (tables.count_attack, tables.count_traffic)
    )
    return snapshots.get_latest_rates(attacks, traffic, servers)


def build_accuracy_panel(tables: ResultTables, classes: Classes) -> DataFrame:
    """Return the accuracy of the top classes over all stored predictions, loaded or streamed.

    ``classes`` supplies the label for predictions stored without a ``predicted_label``.
    """
    predictions = tables.all_predictions.read().withColumn(
        "predicted_label", coalesce("predicted_label", predicted_label(classes))
    )
    return accuracy.format_accuracy_panel(accuracy.class_totals(predictions))


def build_running_totals_panel(tables: ResultTables) -> DataFrame:
    """Build the accuracy panel from running totals, without scanning individual flows.

    The totals cover every flow scored by a stream, including flows that were later overwritten.
    """
    return accuracy.format_accuracy_panel(tables.class_totals.read())


def build_server_summary(
    tables: ResultTables, messages: DataFrame, servers: Servers
) -> DataFrame:
    """Count published messages and stored predictions per server, with zeros for idle servers."""
    servers_df = create_summary_df(tables.spark, zip(servers), schema_of(dst_ip=STRING))
    published_df = parse_messages(messages, titles=()).select(
        "dst_ip", lit(1).alias("messages")
    )
    stored_df = tables.all_predictions.read().select(
        "dst_ip",
        lit(1).alias("stored_flows"),
        is_attack().cast("int").alias("stored_attacks"),
        is_correct().cast("int").alias("stored_correct"),
    )
    counts_df = servers_df.unionByName(
        published_df, allowMissingColumns=True
    ).unionByName(stored_df, allowMissingColumns=True)
    totals_df = sum_per_key(filter_to_servers(counts_df, servers).fillna(0), ["dst_ip"])
    return totals_df.withColumnRenamed("dst_ip", "server_ip")
