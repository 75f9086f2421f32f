"""Test flow message encoding and decoding. The malformed payloads are synthetic."""

import json
import math

import pytest
from pyspark.sql.functions import lit

from flowsentry.jobs.ingest import decode_topic
from flowsentry.operators import captures
from flowsentry.operators.messages import decode_messages, parse_messages
from flowsentry.sources.topics import (
    BatchLimit,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from flowsentry.storage.tables import read_stored_table
from tests.support.build import (
    HEADERS,
    at,
    make_capture,
    capture_lines,
    make_df,
    messages,
    make_record,
)
from tests.support.compare import collect_sorted_rows

VALID_PAYLOADS = [
    "{}",
    ' {"Label": "}"} ',
    '{"x": {"y": [1]}}',
    '{"Active Min": NaN}',
    '{"seal": 0}',
]
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        '{"Label": "a"',
        "{'Label': 'a'}",
    ),
    *(
        "{} {}",
        "{},{}",
        "{}x",
        "{}]",
        '{"Label": "a",}',
        '{"Active Min": 01}',
        "{Label: 1}",
    ),
    '{}], "seal": 0} and more',
]


@pytest.mark.parametrize("titles", [(), ("Active Min",)])
def test_only_single_json_object_payloads_are_readable(spark, titles):
    parsed_df = parse_messages(
        messages(spark, VALID_PAYLOADS + MALFORMED_PAYLOADS), titles
    )
    expected = dict.fromkeys(VALID_PAYLOADS, True) | dict.fromkeys(
        MALFORMED_PAYLOADS, False
    )
    assert dict(collect_sorted_rows(parsed_df, "payload", "readable")) == expected


def test_invalid_feature_defaults_to_zero_without_affecting_other_fields(spark):
    valid_values = [1.5, 3, " 2.5 ", "1e2"]
    invalid_values = [
        None,
        math.nan,
        -math.inf,
        1e39,
        10**400,
        "NaN",
        "7d",
        "",
        True,
        [1],
        {"a": 1},
    ]
    payloads = [
        make_record() | {"Active Min": value} for value in valid_values + invalid_values
    ]
    decoded_df = decode_messages(messages(spark, payloads))
    actual = collect_sorted_rows(
        decoded_df, "message_id", "active_min", "active_mean", "flow_label"
    )
    expected_values = [*map(float, valid_values), *(0.0 for _ in invalid_values)]
    assert actual == [
        (i, value, 10.0, "Benign") for i, value in enumerate(expected_values)
    ]


def test_json_keys_match_exactly_in_any_order(spark):
    payload = '{"Source": "\\u00e9", "label": "no", "Extra": 1, "Pkt Size Avg": 2, "Label": null}'
    decoded_df = decode_messages(messages(spark, [payload]))
    columns = "src_ip", "flow_label", "dst_ip", "pkt_size_avg", "active_min"
    assert collect_sorted_rows(decoded_df, *columns) == [("é", None, None, 2.0, 0.0)]


def test_published_message_serializes_fields_in_canonical_header_order(spark):
    flow = make_record(Label='a "b" \\ é', Source="") | {
        "Active Min": 0.1,
        "Flow Duration": 1e300,
    }
    lines_df = capture_lines(
        spark, {4: make_capture([flow], header=["Port", *reversed(HEADERS)])}
    )
    encoded_df = captures.route_lines(captures.validate_lines(lines_df), "a").select(
        "message.*"
    )
    ((partition, offset, payload),) = collect_sorted_rows(
        encoded_df, "topic_partition", "log_offset", "payload"
    )
    assert (partition, offset) == (4, 2)
    assert list(json.loads(payload).items()) == [
        (header, flow[header]) for header in HEADERS
    ]


def test_decoding_quarantines_malformed_messages_with_payload(spark, folder):
    decoded_df = decode_topic(
        messages(spark, [make_record(second=7), "[1]", None]), folder
    )
    assert collect_sorted_rows(
        decoded_df, "message_id", "readable", "active_min", "event_time"
    ) == [
        (0, True, 10.0, at(7)),
        (1, False, None, None),
        (2, False, None, None),
    ]
    assert collect_sorted_rows(
        read_stored_table(spark, folder), "message_id", "payload"
    ) == [(1, "[1]"), (2, None)]


def test_folder_topic_publish_is_idempotent_per_delivery(spark, folder):
    topic = open_topic(spark, f"{folder}/topic")
    assert isinstance(topic, FolderTopic) and topic.read().isEmpty()
    for delivery_id, first_id in (("a", 0), ("a", 1), ("b", 2)):
        topic.publish(messages(spark, ["{}"], first_id), delivery_id)
    assert collect_sorted_rows(topic.read(), "message_id") == [(0,), (2,)]


def test_file_backlog_is_consumed_in_size_limited_batches(spark, folder):
    topic = open_topic(spark, f"{folder}/topic", BatchLimit(file_bytes=1))
    for delivery_id in "ab":
        topic.publish(messages(spark, ["{}"] * 3).coalesce(1), delivery_id)
    writer = topic.stream().writeStream.trigger(availableNow=True)
    query = writer.start(format="noop", checkpointLocation=f"{folder}/checkpoint")
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [3, 3]


def test_kafka_topic_reads_from_earliest_offset_with_rate_limit(spark):
    uri = "kafka://a.example:9092,b.example:9092/flows"
    topic = open_topic(spark, uri, BatchLimit(partitions=4))
    assert isinstance(topic, KafkaTopic)
    assert topic.stream_options.items() >= {
        ("kafka.bootstrap.servers", "a.example:9092,b.example:9092"),
        ("subscribe", "flows"),
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", str(5_000 * 5 * 4)),
    }
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a.example:9092")
    with pytest.raises(ValueError, match="number of partitions"):
        open_topic(spark, uri).stream()


def test_converts_kafka_records_to_flow_messages(spark):
    records_df = make_df(
        spark, [(3, 2**33, "é".encode())], "partition int, offset long, value binary"
    )
    sent_at = lit(f"{at(0)}Z").cast("timestamp")
    messages_df = from_kafka_records(records_df.withColumn("timestamp", sent_at))
    assert collect_sorted_rows(messages_df.drop("message_id")) == [
        (3, 2**33, at(0), "é")
    ]
