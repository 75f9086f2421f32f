"""Unsupervised traffic clustering, with distance to the nearest centroid as an anomaly score."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    lit,
    log1p,
    posexplode,
    signum,
    stddev_pop,
    transform,
    when,
    zip_with,
)

from flowsentry.operators.labels import SEED
from flowsentry.schemas import FEATURES
from flowsentry.storage.scratch import materialize

DEFAULT_NUM_CLUSTERS = 13


def _signed_log(value: Column) -> Column:
    """Apply signed log1p before computing distances, as features span ten orders of magnitude."""
    return signum(value) * log1p(F.abs(value))


@dataclass(frozen=True)
class _Scale:
    """Standardizes log features to zero mean and unit variance. Constant features map to 0."""

    means: list[float]
    factors: list[float]

    @classmethod
    def of(cls, flows: DataFrame) -> "_Scale":
        log_value = _signed_log(col("value"))
        factor = when(
            F.min("value") < F.max("value"), 1 / stddev_pop(log_value)
        ).otherwise(0.0)
        feature_stats = (
            flows.select(posexplode(array(*FEATURES)).alias("nth", "value"))
            .groupBy("nth")
            .agg(avg(log_value), factor)
            .collect()
        )
        if not feature_stats:
            raise ValueError("there are no flows to cluster")
        _, means, factors = zip(*sorted(feature_stats))
        return cls(list(means), list(factors))

    def point(self) -> Column:
        """Return the flow's standardized features as an array column."""
        means = lit(self.means)
        factors = lit(self.factors)
        return transform(
            array(*FEATURES),
            lambda value, i: (_signed_log(value) - means[i]) * factors[i],
        )


@dataclass(frozen=True)
class FlowClusters:
    scale: _Scale
    model: KMeansModel

    def assign(self, flows: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``cluster_id`` and the ``squared_distance`` to it."""
        points = flows.withColumn("point", self.scale.point())
        centroid = array(*map(lit, self.model.clusterCenters()))[col("cluster_id")]
        deltas = zip_with("point", centroid, lambda x, y: x - y)
        squared_distance = aggregate(
            deltas, lit(0.0), lambda acc, delta: acc + delta * delta
        )
        return self.model.transform(
            points.withColumn("features", array_to_vector("point"))
        ).select(
            *flows.columns, "cluster_id", squared_distance.alias("squared_distance")
        )


def fit_clusters(
    flows: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS, seed: int = SEED
) -> FlowClusters:
    """Fit a k-means model to flows with clean features.

    When fitted on benign flows only, the distance to the nearest centroid is an anomaly score.
    """
    flows = materialize(flows.select(*FEATURES))
    scaler = _Scale.of(flows)
    points = flows.select(array_to_vector(scaler.point()).alias("features"))
    kmeans = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id")
    return FlowClusters(scaler, kmeans.fit(points))
