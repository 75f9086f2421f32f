"""The attack classifier: a Spark ML pipeline from feature columns to a predicted label."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, count, count_if, lit

from flowsentry.functions.verdicts import is_correct
from flowsentry.ml.examples import Examples
from flowsentry.operators.labels import SEED
from flowsentry.schemas import FEATURES, MAX_CLASSES
from flowsentry.session import cached

_MAX_ROWS_PER_TASK = 500_000
_SMALL_DATASET_TASKS = 64

# Memory budget for the node statistics that each training task holds and then shuffles. A larger
# budget saves passes over the data, which only pays off when tasks have many rows.
_STATISTICS_MB = 64
_LARGE_DATASET_STATISTICS_MB = 256
_LARGE_DATASET_ROWS = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """Training data with more than ``max_classes`` distinct labels is refused."""

    trees: int = 100
    max_depth: int = 5
    features: tuple[str, ...] = FEATURES
    seed: int = SEED
    max_classes: int = MAX_CLASSES

    @property
    def leaves(self) -> int:
        """The maximum number of leaves in the forest."""
        return self.trees * 2**self.max_depth


class Accuracy(NamedTuple):
    tested: int
    correct: int

    @property
    def share(self) -> float | None:
        return self.correct / self.tested if self.tested else None


@dataclass(frozen=True)
class AttackModel:
    """A fitted classifier. Class 0 is the most frequent training label; all others are attacks.

    The pipeline assembles the features, runs the forest and maps the class index to its label.
    ``version`` is the version in the model store, or 0 if the model has not been saved.
    """

    pipeline: PipelineModel
    version: int = 0

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.pipeline.stages[0].getInputCols())

    @property
    def forest(self) -> RandomForestClassificationModel:
        return self.pipeline.stages[1]

    @property
    def class_names(self) -> tuple[str, ...]:
        return tuple(self.pipeline.stages[2].getLabels())

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``prediction``, ``predicted_label``, ``confidence`` and all ``probabilities``."""
        probabilities = vector_to_array("probability")
        return self.pipeline.transform(flows).select(
            *flows.columns,
            col("prediction").cast("int").alias("prediction"),
            "predicted_label",
            array_max(probabilities).alias("confidence"),
            probabilities.alias("probabilities"),
        )

    def accuracy(self, flows: DataFrame) -> Accuracy:
        """Return the number of flows scored and the number classified correctly."""
        return Accuracy(
            *self.score(flows).agg(count("*"), count_if(is_correct())).first()
        )


def forest_task_count(
    num_rows: int, settings: ForestSettings = ForestSettings()
) -> int:
    """Return the task count for a forest job, which costs far more than its input size suggests.

    Each training task shuffles statistics for every node, so it should have more rows than nodes.
    The task count determines the bootstrap samples, so it must not depend on the cluster.
    """
    preferred_tasks = min(num_rows // settings.leaves + 1, _SMALL_DATASET_TASKS)
    return max(preferred_tasks, math.ceil(num_rows / _MAX_ROWS_PER_TASK))


def _build_assembler(settings: ForestSettings) -> VectorAssembler:
    return VectorAssembler(inputCols=list(settings.features), outputCol="features")


@contextmanager
def forest_fitter(
    examples: Examples, max_settings: ForestSettings, weight: Column | None = None
) -> Iterator[Callable[[ForestSettings], AttackModel]]:
    """Repartition and cache the examples once, and yield a function that fits forests on them.

    The function supports forests up to the size of ``max_settings``, on any subset of its features.
    Rows are partitioned and sorted by id, so a retried task draws the same bootstrap samples.
    """
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(2, len(examples.class_names))}
    }
    num_partitions = forest_task_count(examples.total, max_settings)
    rows = (
        examples.rows.repartition(num_partitions, "flow_id")
        .sortWithinPartitions("flow_id")
        .withColumn("target", col("label_index").cast("double"))
        .withColumn("weight", lit(1.0) if weight is None else weight)
    )
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_label",
        labels=list(examples.class_names),
    )
    has_large_partitions = examples.total / num_partitions >= _LARGE_DATASET_ROWS

    def fit(settings: ForestSettings) -> AttackModel:
        classifier = RandomForestClassifier(
            labelCol="target",
            weightCol="weight",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            seed=settings.seed,
            maxMemoryInMB=(
                _LARGE_DATASET_STATISTICS_MB if has_large_partitions else _STATISTICS_MB
            ),
        )
        training_data = vectors
        if settings.features != max_settings.features:
            indices = [
                max_settings.features.index(feature) for feature in settings.features
            ]
            slicer = VectorSlicer(
                inputCol="all_features", outputCol="features", indices=indices
            )
            training_data = slicer.transform(
                vectors.withColumnRenamed("features", "all_features")
            )
        forest = classifier.fit(training_data.withMetadata("target", label_metadata))
        return AttackModel(
            PipelineModel([_build_assembler(settings), forest, label_converter])
        )

    with cached(
        _build_assembler(max_settings)
        .transform(rows)
        .select("features", "target", "weight")
    ) as vectors:
        yield fit


def fit_forest(
    examples: Examples,
    settings: ForestSettings = ForestSettings(),
    weight: Column | None = None,
) -> AttackModel:
    """Fit a random forest, optionally with a ``weight`` per row. Training is deterministic."""
    with forest_fitter(examples, settings, weight) as fit:
        return fit(settings)
