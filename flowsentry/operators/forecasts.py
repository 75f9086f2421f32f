"""Day-ahead load forecasts for each server."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
    pmod,
    when,
)

from flowsentry.functions.numbers import finite
from flowsentry.functions.times import (
    DAY,
    HOUR,
    to_epoch_seconds,
    period_start,
    seconds_to_timestamp,
)
from flowsentry.operators.snapshots import explode_server_rates
from flowsentry.schemas import Servers


def forecast_server_load(traffic: DataFrame, servers: Servers) -> DataFrame:
    """Return each server's actual and forecast mean rate for every hour of the last day.

    The forecast is the median of the same hour's mean on earlier days, which is robust to
    occasional floods. An hour without history falls back to the median of the server's other hours.
    Snapshots are first averaged by hour, so each day contributes one value to an hour's median.
    """
    epoch_seconds = to_epoch_seconds(col("taken_at"))
    (last_day,) = traffic.agg(period_start(F.max(epoch_seconds), DAY)).first()
    last_day = lit(last_day).cast("long")
    hour = col("hour")
    hourly_rates = (
        traffic.select(
            period_start(epoch_seconds, HOUR).alias("hour"),
            explode_server_rates(servers, rate=""),
        )
        .withColumn("rate", finite(col("rate"), "double"))
        .groupBy("server_ip", "hour")
        .agg(avg("rate").alias("mean"), count("rate").alias("rates"))
    )
    hour_spine = (
        traffic.sparkSession.range(0, DAY, HOUR, numPartitions=1)
        .select(explode(lit(list(servers))), last_day + col("id"), lit(None), lit(0))
        .where(last_day.isNotNull())
    )
    is_history = hour < last_day
    server_window = Window.partitionBy("server_ip")
    return (
        hourly_rates.union(hour_spine)
        .groupBy(
            "server_ip",
            seconds_to_timestamp(last_day + pmod(hour, lit(DAY))).alias("hour_start"),
        )
        .agg(
            F.sum(when(is_history, col("rates")).otherwise(0)).alias("rates"),
            F.max(when(~is_history, col("mean"))).alias("actual_rate"),
            median(when(is_history, col("mean"))).alias("usual"),
        )
        .withColumn("usual", coalesce("usual", median("usual").over(server_window)))
        .select(
            "server_ip",
            "hour_start",
            F.sum("rates").over(server_window).alias("history_rates"),
            "actual_rate",
            when(col("usual") < 0, 0.0).otherwise(col("usual")).alias("forecast_rate"),
        )
    )
