"""Type casting, profiling and drift detection for the 21 features."""

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_n_float,
    kll_sketch_get_quantile_float,
    lit,
    ln,
    posexplode,
    spark_partition_id,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from flowsentry.functions.numbers import finite_number
from flowsentry.operators.ordering import exact_quantiles
from flowsentry.schemas import FEATURES, INT, STRING, schema_of
from flowsentry.session import create_summary_df
from flowsentry.storage.scratch import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
DECILES = {f"decile_{k}": Fraction(k, 10) for k in range(1, 10)}

# A KLL sketch of this size has a rank error of about 0.1%.
_SKETCH_SIZE = 2_048
_SKETCH_LANES = 64


def type_features(df: DataFrame, number_type: str = "float") -> DataFrame:
    """Cast the feature columns from strings to numbers; invalid values become null.

    All features share one expression. Repeating it per feature would generate a method too large
    for the JVM to compile.
    """
    numbers = transform(
        array(*FEATURES), lambda value: finite_number(value, number_type)
    )
    typed_cols = {name: expr(f"_numbers[{i}]") for i, name in enumerate(FEATURES)}
    return df.withColumn("_numbers", numbers).withColumns(typed_cols).drop("_numbers")


def clean_features(df: DataFrame, number_type: str = "float") -> DataFrame:
    """Apply :func:`type_features` and fill invalid values with 0, as the models expect."""
    return type_features(df, number_type).fillna(0, FEATURES)


def with_null_feature_count(typed_flows: DataFrame) -> DataFrame:
    """Add ``bad_cells``, the number of null features in the row."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in FEATURES)
    return typed_flows.withColumn("bad_cells", expr(null_count_sql))


def _unpivot_features(flows: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot to one row per flow and feature, identifying each feature by its index ``nth``."""
    return flows.select(*id_cols, posexplode(array(*FEATURES)).alias("nth", "value"))


def _include_all_features(stats: DataFrame) -> DataFrame:
    """Map feature indices to names, adding a row of nulls for each feature without statistics."""
    feature_names = create_summary_df(
        stats.sparkSession, enumerate(FEATURES), schema_of(nth=INT, feature=STRING)
    )
    return feature_names.join(stats, "nth", "left").drop("nth")


def profile_by_class(typed_flows: DataFrame) -> DataFrame:
    """Compute counts, range, mean and standard deviation of valid values per label and feature."""
    value = col("value").cast("double")
    return (
        _unpivot_features(typed_flows, "flow_label")
        .groupBy("flow_label", col("nth").alias("feature"))
        .agg(
            count(value).alias("usable"),
            count_if(value.isNull()).alias("unusable"),
            count_if(value == 0).alias("zeros"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("stddev_value"),
        )
        .withColumn("feature", get(lit(list(FEATURES)), "feature"))
    )


def estimate_quantiles(typed_flows: DataFrame) -> DataFrame:
    """Estimate quantiles of each feature's non-null values in one pass using KLL sketches.

    Partial sketches are merged in two stages, so no task receives all of a feature's sketches.
    """
    sketches = (
        _unpivot_features(
            typed_flows, (spark_partition_id() % _SKETCH_LANES).alias("lane")
        )
        .where(col("value").isNotNull())
        .groupBy("nth", "lane")
        .agg(kll_sketch_agg_float("value", _SKETCH_SIZE).alias("sketch"))
        .groupBy("nth")
        .agg(kll_merge_agg_float("sketch", _SKETCH_SIZE).alias("sketch"))
    )
    stats = sketches.select(
        "nth",
        kll_sketch_get_n_float("sketch").alias("value_count"),
        *(
            kll_sketch_get_quantile_float("sketch", lit(fraction)).alias(name)
            for name, fraction in QUANTILES.items()
        ),
    )
    return _include_all_features(stats).fillna(0, ["value_count"])


def _decile_boundaries(training: DataFrame) -> list[list[float]]:
    """Collect each feature's distinct deciles in ascending order (at most 21 x 9 values)."""
    deciles = exact_quantiles(
        _unpivot_features(training), ["nth"], "value", DECILES
    ).collect()
    by_feature = {i: sorted(set(values)) for i, *values in deciles}
    return [by_feature.get(i, []) for i in range(len(FEATURES))]


def compute_feature_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI), binned by the training deciles.

    Training and live bin counts are smoothed by adding 0.5, so an empty bin cannot make the index
    infinite.
    """
    training = materialize(training.select(*FEATURES))
    bin_edges = _decile_boundaries(training)
    feature_edges = get(lit(bin_edges).cast("array<array<double>>"), "nth")
    is_live, value = col("is_live"), col("value")
    bin_index = reduce(
        add, (when(get("cuts", k) < value, 1).otherwise(0) for k in range(len(DECILES)))
    )
    dataset_filters = {"training": ~is_live, "live": is_live}
    bin_stats = (
        _unpivot_features(training, lit(False).alias("is_live"))
        .unionByName(_unpivot_features(live, lit(True).alias("is_live")))
        .withColumn("cuts", feature_edges)
        .groupBy("nth", bin_index.alias("bin"))
        .agg(
            *(count_if(cond).alias(name) for name, cond in dataset_filters.items()),
            *(
                F.sum(when(cond, value)).alias(f"{name}_sum")
                for name, cond in dataset_filters.items()
            ),
        )
    )
    all_bins = create_summary_df(
        training.sparkSession,
        [(i, k) for i, edges in enumerate(bin_edges) for k in range(len(edges) + 1)],
        schema_of(nth=INT, bin=INT),
    )

    def bin_share(dataset: str) -> Column:
        return (col(dataset) + 0.5) / F.sum(col(dataset) + 0.5).over(
            Window.partitionBy("nth")
        )

    def mean(dataset: str) -> Column:
        return try_divide(F.sum(f"{dataset}_sum"), F.sum(dataset)).alias(
            f"{dataset}_mean"
        )

    psi_term = (bin_share("live") - bin_share("training")) * ln(
        bin_share("live") / bin_share("training")
    )
    return (
        all_bins.join(bin_stats, ["nth", "bin"], "left")
        .fillna(0, list(dataset_filters))
        .withColumn("shift", psi_term)
        .groupBy(col("nth").alias("feature"))
        .agg(
            count("*").cast("int").alias("bins"),
            *map(mean, dataset_filters),
            F.sum("shift").alias("stability_index"),
        )
        .withColumn("feature", get(lit(list(FEATURES)), "feature"))
    )
