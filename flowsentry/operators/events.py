"""Event-time parsing and row filters shared by most reports on scored flows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from flowsentry.functions.times import WINDOW_SECONDS, event_second, period_start
from flowsentry.functions.verdicts import is_attack
from flowsentry.schemas import Servers


def with_column_evaluated_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter, which would parse every row
    twice. Spark cannot push down a filter on a generator's output.
    """
    return df.withColumn(name, explode(array(column)))


def with_event_second(flows: DataFrame) -> DataFrame:
    """Add ``second``, the event time in epoch seconds; null if ``flow_time`` is invalid."""
    return with_column_evaluated_once(flows, "second", event_second(col("flow_time")))


def filter_valid_time(flows: DataFrame) -> DataFrame:
    """Return flows with a valid event time, adding the ``second`` column."""
    return with_event_second(flows).where(col("second").isNotNull())


def filter_invalid_time(flows: DataFrame) -> DataFrame:
    """Return the flows that :func:`filter_valid_time` drops."""
    return flows.where(event_second(col("flow_time")).isNull())


def filter_to_servers(flows: DataFrame, servers: Servers) -> DataFrame:
    """Return flows whose destination is a monitored server."""
    return flows.where(col("dst_ip").isin(*servers))


def filter_attacks_with_source(flows: DataFrame) -> DataFrame:
    """Return predicted attacks with a non-null source IP."""
    return flows.where(is_attack() & col("src_ip").isNotNull())


def filter_attacks_with_endpoints(flows: DataFrame) -> DataFrame:
    """Return predicted attacks with non-null source and destination IPs."""
    return filter_attacks_with_source(flows).where(col("dst_ip").isNotNull())


def event_window_start(window_seconds: int = WINDOW_SECONDS) -> Column:
    """Return the start of the tumbling window containing ``second``, aliased as ``window``."""
    return period_start(col("second"), window_seconds).alias("window")
