"""Labelled flows, prepared once and reused across model fits."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from flowsentry.functions.verdicts import lookup
from flowsentry.operators.labels import SEED, is_held_out, count_labels, filter_labelled
from flowsentry.schemas import FEATURES, MAX_CLASSES
from flowsentry.storage.scratch import materialize


@dataclass(frozen=True)
class Examples:
    """Labelled data. ``rows`` has ``flow_id``, the features, ``flow_label`` and ``label_index``.

    ``class_sizes`` holds the full dataset's row count per class, in label index order. Subsets
    inherit it, so all models fitted on them use the same label encoding.
    """

    rows: DataFrame
    class_sizes: dict[str, int]

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def class_names(self) -> tuple[str, ...]:
        return tuple(self.class_sizes)

    @property
    def total(self) -> int:
        return sum(self.class_sizes.values())

    def where(self, condition: Column) -> "Examples":
        return replace(self, rows=self.rows.where(condition))

    def split(self, seed: int = SEED) -> tuple["Examples", "Examples"]:
        """Return a random 75/25 train/test split."""
        return self.where(~is_held_out(seed)), self.where(is_held_out(seed))


def prepare_examples(flows: DataFrame, max_classes: int = MAX_CLASSES) -> Examples:
    """Keep labelled flows and index their classes from 0 by descending frequency, then by name.

    Features must be clean numeric values. They are materialized in scratch space so training does
    not reparse the source on every pass. Training memory grows with the class count, so more than
    ``max_classes`` labels is treated as bad input and raises rather than dropping rows or labels.
    """
    rows = materialize(
        filter_labelled(flows).select("flow_id", *FEATURES, "flow_label")
    )
    class_sizes = dict(
        count_labels(rows).orderBy(desc("flows"), "flow_label").take(max_classes + 1)
    )
    if not 0 < len(class_sizes) <= max_classes:
        raise ValueError(
            f"expected 1 to {max_classes} distinct labels; see max_classes"
        )
    label_to_index = {name: index for index, name in enumerate(class_sizes)}
    return Examples(
        rows.withColumn("label_index", lookup(label_to_index, col("flow_label"))),
        class_sizes,
    )
