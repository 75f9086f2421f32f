"""Builders for small test inputs. All addresses, labels and measurements are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsentry.schemas import (
    CAPTURE_LINES_SCHEMA,
    FEATURE_HEADERS,
    FEATURES,
    FLOW_MESSAGES_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    RATE_COLUMNS,
    RECORD_COLUMNS,
)

START = datetime(2025, 4, 30, 23, 0)
SERVERS = {f"192.0.2.{10 + i}": slot for i, slot in enumerate(RATE_COLUMNS)}
SERVER_A, SERVER_B, *_ = SERVERS
CLASSES = dict(
    enumerate(["Benign", "Flood", "Sweep", "Guess", "Slow", "Beacon", "Spread", "Form"])
)
HEADERS = list(RECORD_COLUMNS)

# Center of all feature values for each separable class.
CLASS_CENTRES = {"Benign": 10.0, "Flood": 1_000.0, "Sweep": 100_000.0}

_ids = count(1)


def at(second: float) -> datetime:
    return START + timedelta(seconds=second)


def flow_time(second: int) -> str:
    return at(second).strftime("%d/%m/%Y %H:%M:%S")


def make_arrow_table(rows: Iterable[dict | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write(second: int = 0, **overrides) -> dict:
    """Build a prediction log row, defaulting to a benign flow to the first server."""
    return {
        "write_id": next(_ids),
        "written_at": at(second + 2),
        "flow_time": flow_time(second),
        "src_ip": "10.0.0.1",
        "dst_ip": SERVER_A,
        "flow_label": "Benign",
        "prediction": 0.0,
    } | overrides


def make_attack(second: int = 0, **overrides) -> dict:
    return write(second, **{"flow_label": "Flood", "prediction": 1.0} | overrides)


def make_log_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, PREDICTION_LOG_SCHEMA)


def make_snapshot(snapshot_id: int, second: float, **rates: float | None) -> dict:
    return {"snapshot_id": snapshot_id, "taken_at": at(second)} | rates


def make_record(
    feature_class: str = "Benign", second: int = 0, **overrides: str | None
) -> dict:
    """Build a flow record keyed by column header, with the features of ``feature_class``."""
    features = dict.fromkeys(FEATURE_HEADERS, CLASS_CENTRES[feature_class])
    defaults = {"Label": feature_class, "Source": "10.0.0.1", "Destination": SERVER_A}
    return features | defaults | {"Timestamp": flow_time(second)} | overrides


def make_message(message_id: int, payload: dict | str | None, **overrides) -> dict:
    return {
        "message_id": message_id,
        "topic_partition": 0,
        "log_offset": message_id,
        "sent_at": at(message_id),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    } | overrides


def messages(spark: SparkSession, payloads: Iterable, first_id: int = 0) -> DataFrame:
    return make_df(
        spark,
        (make_message(*entry) for entry in enumerate(payloads, first_id)),
        FLOW_MESSAGES_SCHEMA,
    )


def make_capture(records: Iterable[dict], header: Sequence[str] = HEADERS) -> list[str]:
    """Return the CSV lines of a capture file, filling missing columns with 'x'."""
    data_rows = (
        [str(record.get(column, "x")) for column in header] for record in records
    )
    return [",".join(fields) for fields in (header, *data_rows)]


def capture_lines(spark: SparkSession, files: dict[int, list[str | None]]) -> DataFrame:
    rows = (
        (file_id, *line)
        for file_id, lines in files.items()
        for line in enumerate(lines, start=1)
    )
    return make_df(spark, rows, CAPTURE_LINES_SCHEMA)


def make_separable_training_rows() -> list[dict]:
    """Generate 300 raw training rows in three imbalanced, non-overlapping classes."""
    rng = random.Random(1)
    labels = ["Benign"] * 180 + ["Flood"] * 80 + ["Sweep"] * 40
    return [
        {"flow_id": flow_id, "flow_label": label}
        | {name: str(CLASS_CENTRES[label] * rng.uniform(0.5, 1.5)) for name in FEATURES}
        for flow_id, label in enumerate(labels)
    ]
