"""Label filtering, label indexing and the train/test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from flowsentry.functions.verdicts import lookup
from flowsentry.operators.ordering import running_totals
from flowsentry.schemas import Classes

SEED = 123
TEST_FRACTION = 0.25

_HASH_BUCKETS = 2**53


def filter_labelled(flows: DataFrame) -> DataFrame:
    """Return flows whose label is neither null nor empty."""
    return flows.where(col("flow_label") != "")


def deterministic_uniform(seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``flow_id`` and the seed.

    Unlike ``rand`` and ``randomSplit``, it is stable across changes in row order and across task
    retries.
    """
    return pmod(xxhash64(lit(seed), "flow_id"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def is_held_out(seed: int = SEED, test_fraction: float = TEST_FRACTION) -> Column:
    """Return a predicate that is true for rows in the test set."""
    return deterministic_uniform(seed) < test_fraction


def count_labels(flows: DataFrame) -> DataFrame:
    """Count the ``flows`` per label."""
    return filter_labelled(flows).groupBy("flow_label").agg(count("*").alias("flows"))


def label_index(flows: DataFrame, classes: Classes) -> DataFrame:
    """Index labels by descending frequency, as training does, and compare with the class mapping.

    Where the two disagree, the mapping would mislabel the predictions of a newly trained model.
    """
    counts = count_labels(flows)
    ranked = running_totals(
        counts,
        keys=[],
        block=-col("flows"),
        order=["flow_label"],
        totals={"place": lit(1)},
    )
    index_by_name = {name: index for index, name in classes.items()}
    return ranked.select(
        "flow_label",
        "flows",
        (col("flows") / counts.agg(F.sum("flows")).scalar()).alias("share"),
        (col("place") - 1).cast("int").alias("label_index"),
        lookup(index_by_name, col("flow_label")).alias("class_index"),
    ).withColumn("agrees", col("label_index").eqNullSafe(col("class_index")))
