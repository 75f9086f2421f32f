"""Feature contributions that explain the random forest's attack predictions.

Along a tree's decision path, every split changes the probability of each class, and that change is
attributed to the split's feature (Palczewska et al., "Interpreting random forest models using a
feature contribution method", 2013). Averaged over the trees, the contributions sum exactly to the
prediction's confidence minus the base rate of its class.

Each task traverses the trees for its own alerts and accumulates contributions without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, posexplode, sort_array, struct
from pyspark.sql.types import ArrayType, StructField, StructType

from flowsentry.functions.verdicts import is_attack
from flowsentry.ml.forest import AttackModel
from flowsentry.operators.events import with_column_evaluated_once
from flowsentry.schemas import DOUBLE
from flowsentry.storage.scratch import temporary_scratch_folder


def _load_tree_nodes(spark: SparkSession, model: AttackModel) -> dict[str, np.ndarray]:
    """Load the nodes of all trees into flat arrays, with children stored as array indices.

    The arrays hold only model parameters, so they are no larger than what scoring broadcasts.
    """
    with temporary_scratch_folder(spark, "forest") as folder:
        model.forest.save(f"{folder}/model")
        nodes = spark.read.parquet(f"{folder}/model/data").select(
            "treeID", "nodeData.*"
        )
        threshold = get("split.leftCategoriesOrThreshold", 0).alias("threshold")
        table = (
            nodes.select("*", "split.featureIndex", threshold).drop("split").toArrow()
        )
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    ids, left, right = (
        table[name].to_numpy() for name in ("id", "leftChild", "rightChild")
    )
    weights = np.stack(table["impurityStats"].to_numpy())
    root_offsets = np.arange(len(ids)) - ids
    return {
        "roots": np.flatnonzero(ids == 0),
        "is_split": left >= 0,
        "children": np.stack([left, right], axis=1) + root_offsets[:, None],
        "feature": table["featureIndex"].to_numpy(),
        "threshold": table["threshold"].to_numpy(),
        "shares": weights
        / np.maximum(weights.sum(axis=1, keepdims=True), np.finfo(float).tiny),
    }


def _with_feature_contributions(alerts: DataFrame, model: AttackModel) -> DataFrame:
    """Add ``credits``: each feature's contribution to the probability of the predicted class."""
    spark = alerts.sparkSession
    features = model.features
    broadcast_nodes = spark.sparkContext.broadcast(_load_tree_nodes(spark, model))

    def add_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nodes = broadcast_nodes.value
        for batch in batches:
            values = np.stack(
                [batch[name].to_numpy() for name in features], axis=1, dtype=float
            )
            predictions = batch["prediction"].to_numpy()
            contributions = np.zeros(values.shape)
            for root in nodes["roots"]:
                rows = np.arange(len(batch))
                current = np.full(len(batch), root)
                while (is_split := nodes["is_split"][current]).any():
                    rows, parent = rows[is_split], current[is_split]
                    feature = nodes["feature"][parent]
                    prediction = predictions[rows]
                    goes_right = values[rows, feature] > nodes["threshold"][parent]
                    current = nodes["children"][parent, goes_right.astype(int)]
                    delta = (
                        nodes["shares"][current, prediction]
                        - nodes["shares"][parent, prediction]
                    )
                    contributions[rows, feature] += delta / len(nodes["roots"])
            list_array = pa.FixedSizeListArray.from_arrays(
                contributions.ravel(), len(features)
            )
            yield batch.append_column(
                "credits", list_array.cast(pa.list_(pa.float64()))
            )

    schema = StructType([*alerts.schema, StructField("credits", ArrayType(DOUBLE))])
    return alerts.mapInArrow(add_contributions, schema)


def explain_alerts(flows: DataFrame, model: AttackModel, reasons: int = 3) -> DataFrame:
    """Return the top ``reasons`` features by contribution for each flow predicted as an attack."""
    alert_cols = [
        "message_id",
        "flow_time",
        "src_ip",
        "dst_ip",
        "predicted_label",
        "confidence",
    ]
    scored_row = struct(*alert_cols, "prediction", *model.features)
    alerts = (
        with_column_evaluated_once(model.score(flows), "row", scored_row)
        .select("row.*")
        .where(is_attack())
    )
    contributions = (
        expr(
            f"struct(credits[{i}] AS contribution, '{name}' AS feature, {name} AS value)"
        )
        for i, name in enumerate(model.features)
    )
    top_contributions = F.slice(
        sort_array(array(*contributions), asc=False), 1, reasons
    )
    return (
        _with_feature_contributions(alerts, model)
        .select(*alert_cols, posexplode(top_contributions).alias("nth", "reason"))
        .select(
            *alert_cols,
            (col("nth") + 1).alias("reason_rank"),
            "reason.feature",
            col("reason.value").alias("feature_value"),
            "reason.contribution",
        )
    )
