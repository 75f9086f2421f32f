"""Flow messages: one flat JSON object per flow, keyed by the flow record's column headers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    format_string,
    from_json,
    lit,
    octet_length,
    shiftright,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flowsentry.functions.numbers import finite, finite_number
from flowsentry.functions.times import seconds_between, to_utc_ntz
from flowsentry.operators.events import with_column_evaluated_once
from flowsentry.schemas import (
    FEATURE_COLUMNS,
    FEATURE_HEADERS,
    FLOW_MESSAGES_SCHEMA,
    RECORD_COLUMNS,
    TEXT_COLUMNS,
)

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}


def message_columns(delivery: str = "") -> list[Column]:
    """Encode a delivery's capture record as a message, with file as partition and line as offset."""
    record = struct(
        *(col(name).alias(header) for header, name in RECORD_COLUMNS.items())
    )
    return [
        xxhash64(lit(delivery), "file_id", "line_no").alias("message_id"),
        col("file_id").alias("topic_partition"),
        col("line_no").alias("log_offset"),
        to_utc_ntz(current_timestamp()).alias("sent_at"),
        to_json(record).alias("payload"),
    ]


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _fields(titles: Sequence[str], feature_type: str) -> str:
    types = dict.fromkeys(titles, feature_type) | dict.fromkeys(TEXT_COLUMNS, "string")
    return ", ".join(f"`{header}` {data_type}" for header, data_type in types.items())


def _parse_numeric_object(
    payload: Column, titles: Sequence[str], number_type: str
) -> Column:
    """Parse a flat object of unquoted numbers into a typed struct; null for any other payload."""
    parsed = from_json(
        payload, f"{_fields(titles, number_type)}, _corrupt string", _JSON_OPTIONS
    )
    up_to_first_brace = substring_index(payload, "}", 1)
    ends_at_first_brace = octet_length(up_to_first_brace) == octet_length(payload) - 1
    return when(
        ends_at_first_brace,
        _bind_once(parsed, lambda row: when(row["_corrupt"].isNull(), row)),
    )


def _parse_object_as_strings(payload: Column, titles: Sequence[str]) -> Column:
    """Parse every value as a string; null unless the payload is exactly one JSON object.

    Spark's parser stops after the first JSON value. Wrapping the payload in an envelope forces it
    to continue, so trailing content is detected. The envelope ends with the payload's hash, which
    prevents a crafted payload from closing it early.
    """
    checksum = xxhash64(payload)
    envelope = from_json(
        format_string('{"records": [%s], "seal": %s}', payload, checksum),
        f"records array<struct<{_fields(titles, 'string')}>>, seal long, _corrupt string",
        _JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["_corrupt"].isNull() & (parsed["seal"] == checksum)
        return when(is_valid & (size(parsed["records"]) == 1), parsed["records"][0])

    return _bind_once(envelope, unwrap)


def parse_messages(
    messages: DataFrame,
    titles: Sequence[str] = FEATURE_HEADERS,
    number_type: str = "float",
    unusable: float | None = None,
) -> DataFrame:
    """Add ``readable``, the features named in ``titles`` and the four text fields.

    A message is readable if its payload is exactly one JSON object; otherwise its fields are null.
    A feature that is not a finite number, quoted or unquoted, defaults to ``unusable``. Nearly all
    payloads are flat objects of unquoted numbers; only the rest need a second, slower parse.
    """
    fallback = lit(unusable).cast(number_type)

    def build_record(
        parsed: Column, to_number: Callable[[Column, str], Column]
    ) -> Column:
        def convert(row: Column) -> Column:
            values = array(*(row[header] for header in titles))
            numbers = transform(
                values, lambda x: coalesce(to_number(x, number_type), fallback)
            )
            text_cols = (
                row[header].alias(name) for header, name in TEXT_COLUMNS.items()
            )
            return when(row.isNotNull(), struct(numbers.alias("numbers"), *text_cols))

        return _bind_once(parsed, convert)

    payload = col("payload")
    fast_path = build_record(
        _parse_numeric_object(payload, titles, number_type), finite
    )
    slow_path = build_record(_parse_object_as_strings(payload, titles), finite_number)
    return with_column_evaluated_once(
        messages, "_record", coalesce(fast_path, slow_path)
    ).selectExpr(
        *messages.columns,
        "_record IS NOT NULL AS readable",
        *(
            f"_record.numbers[{i}] AS {FEATURE_COLUMNS[header]}"
            for i, header in enumerate(titles)
        ),
        *(f"_record.{name}" for name in TEXT_COLUMNS.values()),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into flow records, filling invalid features with 0 as the models expect."""
    return parse_messages(messages, unusable=0.0)


def decode_valid_flows(messages: DataFrame) -> DataFrame:
    """Decode messages into flow records ready for scoring, dropping malformed messages."""
    return decode_messages(messages).where("readable").drop("readable", "payload")


def filter_malformed_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that could not be decoded."""
    return decoded.where(~col("readable")).select(*FLOW_MESSAGES_SCHEMA.names)


def compute_topic_throughput(messages: DataFrame) -> DataFrame:
    """Compute volume, missing offsets and message rate per partition, plus the topic-wide rate.

    Distinct offsets are counted with 64-bit bitmaps, so only one row per 64 messages needs to be
    shuffled.
    """
    offset_bitmaps = messages.groupBy(
        "topic_partition", shiftright("log_offset", 6)
    ).agg(
        count("*").alias("messages"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        expr("bit_or(shiftleft(1L, int(log_offset & 63)))").alias("seen"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    expected_offset_count = F.max("last_offset") - F.min("first_offset") + 1
    elapsed_seconds = seconds_between(F.min("first_sent_at"), F.max("last_sent_at"))
    topic_rate = messages.agg(
        try_divide(count("*"), seconds_between(F.min("sent_at"), F.max("sent_at")))
    )
    return (
        offset_bitmaps.groupBy("topic_partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (expected_offset_count - F.sum(bit_count("seen"))).alias("missing_offsets"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            try_divide(F.sum("messages"), elapsed_seconds).alias("messages_per_sec"),
        )
        .withColumn("topic_messages_per_sec", topic_rate.scalar())
    )
