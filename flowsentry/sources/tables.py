"""Readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.schemas import INPUT_TABLES, MAX_CLASSES, RATE_COLUMNS, Classes, Servers


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def _read_mapping(
    spark: SparkSession, data_dir: str, table_name: str, max_rows: int
) -> dict:
    """Collect a two-column lookup table into a dict, validating that it has 1 to ``max_rows`` rows.

    Operators inline these few values as literals. This avoids joining the largest table on its
    most skewed column, and lets Spark push the server filter down to the Parquet scan.
    """
    rows = read_table(spark, data_dir, table_name).take(max_rows + 1)
    if not 0 < len(rows) <= max_rows:
        raise ValueError(f"{table_name} must have between 1 and {max_rows} rows")
    return dict(sorted(rows))


def read_servers(spark: SparkSession, data_dir: str) -> Servers:
    """Read the mapping of monitored server IP to slot. Each rate column has at most one server."""
    servers = _read_mapping(spark, data_dir, "servers", len(RATE_COLUMNS))
    if len(RATE_COLUMNS.keys() & servers.values()) != len(servers):
        raise ValueError(
            f"each server needs its own slot out of {''.join(RATE_COLUMNS)}"
        )
    return servers


def read_classes(spark: SparkSession, data_dir: str) -> Classes:
    """Read the mapping of class index to class name used by the prediction log."""
    return _read_mapping(spark, data_dir, "traffic_classes", MAX_CLASSES)
