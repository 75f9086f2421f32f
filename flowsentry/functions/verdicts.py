"""Column expressions for interpreting predictions, labels and rates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit, map_from_arrays, nullif

from flowsentry.schemas import Classes

BENIGN = 0
RATE_LIMIT = 300.0


def lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def is_attack() -> Column:
    """True if ``prediction`` is a non-benign class; null for an unscored flow."""
    return col("prediction") != BENIGN


def predicted_label(classes: Classes) -> Column:
    """Map ``prediction`` to its class label, or null for an unknown class index such as 1.5."""
    label_by_index = {float(index): name for index, name in classes.items()}
    return lookup(label_by_index, col("prediction").cast("double"))


def is_correct() -> Column:
    """True if ``predicted_label`` equals ``flow_label``, otherwise false. Never null."""
    return coalesce(col("predicted_label") == col("flow_label"), lit(False))


def has_attack_label(benign_label: str) -> Column:
    """True if ``flow_label`` is not the benign label; null if it is missing or empty."""
    return nullif(col("flow_label"), lit("")) != benign_label


def has_known_attack_label(classes: Classes) -> Column:
    """Like :func:`has_attack_label`, but null for any label that is not in ``classes``."""
    return lookup(
        {name: index != BENIGN for index, name in classes.items()}, col("flow_label")
    )


def over_limit(rate: Column, limit: float = RATE_LIMIT) -> Column:
    """True if a per-second rate is strictly above the limit; false for null and NaN."""
    return coalesce(~isnan(rate) & (rate > limit), lit(False))
