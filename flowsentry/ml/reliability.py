"""Threshold and calibration reports for predicted probabilities on labelled flows.

Both reports first aggregate the flows into a fixed number of bins, which avoids a sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from flowsentry.functions.verdicts import is_correct
from flowsentry.operators.labels import filter_labelled


def compute_threshold_curve(scores: DataFrame, steps: int = 20) -> DataFrame:
    """Compute detection metrics for ``attack_probability > threshold`` against ``hostile`` labels.

    Returns one row for each of ``steps`` evenly spaced thresholds, starting at 0.
    """
    is_positive = col("hostile")
    is_flagged = col("bin") > col("step")
    true_positives = col("caught")
    false_positives = col("false_alarms")

    def count_flows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        scores.where(is_positive.isNotNull())
        .groupBy(is_positive, ceil(col("attack_probability") * steps).alias("bin"))
        .count()
        .withColumn("step", explode(lit(list(range(steps)))))
        .groupBy((col("step") / steps).alias("threshold"))
        .agg(
            count_flows_where(is_positive & is_flagged).alias("caught"),
            count_flows_where(is_positive & ~is_flagged).alias("missed"),
            count_flows_where(~is_positive & is_flagged).alias("false_alarms"),
            count_flows_where(~is_positive & ~is_flagged).alias("passed"),
        )
        .withColumns(
            {
                "alert_precision": try_divide(
                    true_positives, true_positives + false_positives
                ),
                "detection_rate": try_divide(
                    true_positives, true_positives + col("missed")
                ),
                "false_alarm_rate": try_divide(
                    false_positives, false_positives + col("passed")
                ),
            }
        )
    )


def compute_calibration(predictions: DataFrame, bands: int = 10) -> DataFrame:
    """Compute prediction accuracy for each ``confidence`` bin.

    ``overconfidence`` is negative where accuracy exceeds mean confidence.
    """
    bin_index = least(floor(col("confidence") * bands), lit(bands - 1))
    return (
        filter_labelled(predictions)
        .groupBy((bin_index / bands).alias("confidence_from"))
        .agg(
            count("*").alias("flows"),
            avg("confidence").alias("mean_confidence"),
            avg(is_correct().cast("int")).alias("accuracy"),
        )
        .withColumn("overconfidence", col("mean_confidence") - col("accuracy"))
    )
