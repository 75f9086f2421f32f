"""Flow record fields and input table schemas."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()

# The 21 numeric flow features, as named in CSV headers and JSON keys.
FEATURE_HEADERS = (
    "Bwd Pkt Len Min",
    "Subflow Fwd Byts",
    "TotLen Fwd Pkts",
    "Fwd Pkt Len Mean",
    "Bwd Pkt Len Std",
    "Flow IAT Mean",
    "Fwd IAT Min",
    "Flow Duration",
    "Flow IAT Std",
    "Active Min",
    "Active Mean",
    "Bwd IAT Mean",
    "Fwd IAT Mean",
    "Init Fwd Win Byts",
    "Fwd PSH Flags",
    "SYN Flag Cnt",
    "Fwd Pkts/s",
    "Init Bwd Win Byts",
    "Bwd Pkts/s",
    "PSH Flag Cnt",
    "Pkt Size Avg",
)

# Header-to-column mappings: the features, the four text fields, and all fields in message order.
FEATURE_COLUMNS = {
    header: header.lower().replace(" ", "_").replace("/", "_")
    for header in FEATURE_HEADERS
}
TEXT_COLUMNS = {
    "Label": "flow_label",
    "Source": "src_ip",
    "Destination": "dst_ip",
    "Timestamp": "flow_time",
}
RECORD_COLUMNS = FEATURE_COLUMNS | TEXT_COLUMNS
FEATURES = tuple(FEATURE_COLUMNS.values())

# The wide rate tables have one column per server slot.
RATE_COLUMNS = {slot: f"rate_{slot}" for slot in "abcdefghijklm"}


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CAPTURE_LINES_SCHEMA = schema_of(file_id=LONG, line_no=LONG, line_text=STRING)
TRAINING_FLOWS_SCHEMA = schema_of(
    flow_id=LONG, **dict.fromkeys(FEATURES, STRING), flow_label=STRING
)
FLOW_MESSAGES_SCHEMA = schema_of(
    message_id=LONG, topic_partition=LONG, log_offset=LONG, sent_at=TIME, payload=STRING
)
PREDICTION_LOG_SCHEMA = schema_of(
    write_id=LONG,
    written_at=TIME,
    flow_time=STRING,
    src_ip=STRING,
    dst_ip=STRING,
    flow_label=STRING,
    prediction=FLOAT,
)
RATE_SNAPSHOTS_SCHEMA = schema_of(
    snapshot_id=LONG, taken_at=TIME, **dict.fromkeys(RATE_COLUMNS.values(), FLOAT)
)

INPUT_TABLES = {
    "capture_lines": CAPTURE_LINES_SCHEMA,
    "training_flows": TRAINING_FLOWS_SCHEMA,
    "flow_messages": FLOW_MESSAGES_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "attack_snapshots": RATE_SNAPSHOTS_SCHEMA,
    "traffic_snapshots": RATE_SNAPSHOTS_SCHEMA,
    "servers": schema_of(server_ip=STRING, slot=STRING),
    "traffic_classes": schema_of(class_index=INT, class_name=STRING),
}

# Lookups passed to operators as dicts: server IP to slot, and class index to class name.
Servers = dict[str, str]
Classes = dict[int, str]

# Maximum number of classes in a class lookup, and the default maximum for a classifier.
MAX_CLASSES = 1_000
