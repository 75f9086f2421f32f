"""Read and write the labelled training data as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, nullif

from flowsentry.schemas import FEATURE_COLUMNS, LONG, STRING, schema_of

_COLUMNS = FEATURE_COLUMNS | {"Label": "flow_label"}
_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_raw_training_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read ``flow_id``, the features as strings and ``flow_label``, selecting by header name.

    Schema inference is off, so the files are scanned once and a malformed value cannot fail the
    job. Each file's header is validated against the first. If there is no ``flow_id`` column, IDs
    are generated from row position. ``multiline`` allows line breaks in quoted fields, but makes
    the files non-splittable.
    """
    reader = spark.read.options(**_OPTIONS, multiLine=multiline, enforceSchema=False)
    header = reader.csv(path).columns
    if missing := [csv_name for csv_name in _COLUMNS if csv_name not in header]:
        raise ValueError(f"{path} lacks the columns: {', '.join(missing)}")
    schema = schema_of(
        **{name: LONG if name == "flow_id" else STRING for name in header}
    )
    flow_id = col("flow_id") if "flow_id" in header else monotonically_increasing_id()
    return (
        reader.csv(path, schema=schema)
        .select(flow_id.alias("flow_id"), *_COLUMNS)
        .withColumnsRenamed(_COLUMNS)
        .withColumn("flow_label", nullif(col("flow_label"), lit("")))
    )


def write_raw_training_csv(raw_df: DataFrame, path: str) -> None:
    """Write training rows to a new directory in the format :func:`read_raw_training_csv` reads."""
    csv_columns = (col(name).alias(csv_name) for csv_name, name in _COLUMNS.items())
    raw_df.select("flow_id", *csv_columns).write.options(**_OPTIONS).csv(path)
