"""Spark session tuned for running many short test jobs."""

from pathlib import Path

from pyspark.sql import SparkSession

from flowsentry.session import build_session

# Most generated code runs only once in tests, so full JIT optimization would be wasted.
_JVM_FLAGS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -XX:+UseParallelGC -XX:ParallelGCThreads=2 -Xms2g"
)


def build_test_session(checkpoint_dir: Path) -> SparkSession:
    """Build a local session in a time zone far from UTC and with DST, to expose time zone bugs."""
    spark = build_session(
        "local[3]",
        {
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.extraJavaOptions": _JVM_FLAGS,
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark
