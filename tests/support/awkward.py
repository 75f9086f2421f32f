"""A full set of input tables dominated by dirty data, ties, boundary values and hot keys.

All data here, including the deliberately corrupted text, is synthetic test data.
"""

import json
import math
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from flowsentry.schemas import FEATURE_HEADERS, FEATURES, INPUT_TABLES, RATE_COLUMNS
from tests.support.build import (
    CLASSES,
    SERVER_A,
    SERVER_B,
    SERVERS,
    HEADERS,
    make_arrow_table,
    at,
    make_attack,
    make_capture,
    make_message,
    make_record,
    make_snapshot,
    write,
)

DIRTY_VALUES = [
    *(" 4 ", ".25", "9.", "3e2", "-0", "+7", "1e-400", "1e39", "1e400", "\t5"),
    *(
        "",
        " ",
        "NaN",
        "Infinity",
        "-inf",
        "err",
        "2_500",
        "7d",
        "1f",
        "0x1F",
        "１２",
        "1e",
        ".",
    ),
]
EDGE_CASE_TIMES = [
    *(
        None,
        "",
        "Timestamp",
        "31/04/2025 10:00:00",
        "29/02/2025 10:00:00",
        "30/04/2025 24:00:00",
    ),
    *(
        "1/05/2025 00:00:00",
        "01/05/2025 00:00:00 ",
        "2025-05-01 00:00:00",
        "01/05/2025 00:00:60",
    ),
    *(
        "01/01/1970 00:00:03",
        "31/12/1969 23:59:58",
        "29/02/2024 12:00:00",
        "09/03/2025 02:30:00",
    ),
]
# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_LABELS = [None, "", "benign", " Benign", "Bénin", "Label", "Ａ", "\U0001f600"]
EDGE_CASE_HOSTS = [
    None,
    "",
    " 10.0.0.1",
    "10.0.0.01",
    "10.0.0.256",
    "10.0.0.1\n",
    "fd00::1",
    "9" * 2_000,
]

_HOUR, _DAY = 3_600, 86_400


def _make_background_traffic(rng: Random) -> list[dict]:
    rows = []
    for _ in range(2_500):
        second = rng.choice([0, 0, 0, _DAY, 3 * _DAY]) + rng.randrange(2 * _HOUR)
        class_index = rng.choice([0, 0, 0, *CLASSES])
        row = write(
            second,
            written_at=at(
                second // 5 * 5 + rng.choice([5, 5, 5, 10, 10.25, -1, 9 * _HOUR])
            ),
            src_ip=f"10.0.{rng.randrange(3)}.{rng.randrange(12)}",
            dst_ip=rng.choice(
                [*SERVERS][: 12 if second < _HOUR else 13] + ["10.0.0.3"]
            ),
            flow_label=CLASSES[class_index],
            prediction=rng.choice(
                [class_index] * 12 + [0, 0, 1, -0.0, 1.5, 99, -1, None]
            ),
        )
        edge_cases = dict(
            flow_time=EDGE_CASE_TIMES,
            src_ip=EDGE_CASE_HOSTS,
            dst_ip=EDGE_CASE_HOSTS,
            flow_label=EDGE_CASE_LABELS,
        )
        overrides = {
            column: rng.choice(values)
            for column, values in edge_cases.items()
            if rng.random() < 0.06
        }
        rows.append(row | overrides)
    return rows


def _make_attack_scenarios() -> list[dict]:
    at_threshold = [make_attack(600 + i % 5, src_ip="10.9.9.9") for i in range(1_500)]
    above_threshold = [
        make_attack(2 * _DAY, src_ip="10.9.9.9", dst_ip=SERVER_B) for _ in range(1_501)
    ]
    same_key_overwrite = [write(2 * _DAY, src_ip="10.9.9.9", dst_ip=SERVER_B)]
    all_server_attacks = [make_attack(900, dst_ip=server) for server in SERVERS]
    sweeps_across_midnight = [
        write(
            _HOUR - 30 + (span if i == 9 else i), src_ip=f"10.8.0.{span}", dst_ip=server
        )
        for span in (59, 60)
        for i, server in enumerate([*SERVERS][:10])
    ]
    attacks_with_gaps = [
        make_attack(second, src_ip="10.7.0.1") for second in (0, 300, 601, 901, 1_202)
    ]
    periodic_flows = [write(60 * i, src_ip="10.7.0.2") for i in range(12)]
    chained_waves = [
        make_attack(5_000 + 5 * wave, src_ip=f"10.6.0.{(wave + offset) * 7 % 23}")
        for wave in range(15)
        for offset in (0, 1) * 10
    ]
    hosts = [SERVER_A, *(f"10.5.0.{i}" for i in range(5))]
    hops = zip((100, 100, 200, 150, 300), hosts, hosts[1:])
    lateral_movement = [
        make_attack(second, src_ip=source, dst_ip=target)
        for second, source, target in hops
    ]
    return [
        *(
            *at_threshold,
            *above_threshold,
            *same_key_overwrite,
            *all_server_attacks,
            *sweeps_across_midnight,
        ),
        *(*attacks_with_gaps, *periodic_flows, *chained_waves, *lateral_movement),
        make_attack(900, src_ip=SERVER_B, dst_ip=hosts[3]),
        write(written_at=datetime(1969, 12, 31, 23, 59, 59, 500_000)),
    ]


def _make_prediction_log(rng: Random) -> list[dict]:
    rows = _make_background_traffic(rng)
    return rows + rng.sample(rows, 100) + _make_attack_scenarios()


def _make_snapshots(rng: Random, first_id: int, delays: list[float]) -> list[dict]:
    def generate_rate() -> float | None:
        edge_value = rng.choice(
            [None, math.nan, 0.0, 300.0, 300.1, 5_000.0, 900.0, 450.0]
        )
        return edge_value if rng.random() < 0.4 else rng.lognormvariate(3, 1)

    second, rows = 0, []
    for snapshot_id in rng.sample(range(first_id, first_id + 300), 300):
        second += rng.choice([0, 5, 5, 5, 5, 5, 5, 25, 30, 1_800])
        rates = {column: generate_rate() for column in RATE_COLUMNS.values()}
        overrides = dict(
            rate_j=rng.paretovariate(1), rate_k=400.0, rate_l=7.0, rate_m=None
        )
        rows.append(
            make_snapshot(snapshot_id, second + rng.choice(delays), **rates | overrides)
        )
    return rows


def _make_dirty_record(rng: Random, dirty_values: list) -> dict:
    features = {
        column: (
            rng.choice(dirty_values)
            if rng.random() < 0.1
            else rng.randrange(-8, 400) / 8
        )
        for column in FEATURE_HEADERS
    }
    text_fields = {
        "Label": rng.choice([*CLASSES.values(), *EDGE_CASE_LABELS[1:], 'say "\\hi"'])
    }
    if rng.random() < 0.2:
        text_fields["Timestamp"] = rng.choice(EDGE_CASE_TIMES[1:])
    return make_record(second=rng.randrange(2 * _HOUR)) | features | text_fields


def _make_capture_lines(rng: Random) -> list[tuple]:
    def make_file_lines(header: list[str], num_records: int) -> list[str | None]:
        lines = make_capture(
            (_make_dirty_record(rng, DIRTY_VALUES) for _ in range(num_records)), header
        )
        return [
            *lines,
            lines[0],
            lines[1],
            lines[1][:40],
            f"{lines[2]},more",
            "",
            "\r",
            None,
        ]

    files = {
        -3: make_file_lines(HEADERS, 120),
        1: [
            line and f"{line}\r"
            for line in make_file_lines(["Port", *reversed(HEADERS), "Remark"], 20)
        ],
        2: make_file_lines([*HEADERS, "Label"], 10),
        3: make_file_lines([column.lower() for column in HEADERS], 5),
        5_000: make_capture([]),
        2**40: [None, "a,b"],
    }
    return [
        (file_id, 7 + 3 * i, line)
        for file_id in files
        for i, line in enumerate(files[file_id])
    ]


def _make_training_flows(rng: Random) -> list[dict]:
    def generate_feature_value() -> str | None:
        is_dirty = rng.random() < 0.15
        return (
            rng.choice([*DIRTY_VALUES, None, "1,5"])
            if is_dirty
            else str(rng.randrange(50))
        )

    labels = [
        *CLASSES.values(),
        *EDGE_CASE_LABELS,
        'with "quotes", a comma\nand a line break',
    ]
    return [
        {"flow_id": 3 * i, "flow_label": labels[i % len(labels)]}
        | {name: generate_feature_value() for name in FEATURES}
        | {"active_min": "1", "active_mean": None}
        for i in range(250)
    ]


def _make_flow_messages(rng: Random) -> list[dict]:
    dirty_values = [
        *DIRTY_VALUES,
        None,
        True,
        [1],
        {"a": 1},
        math.nan,
        -math.inf,
        1e39,
        10**30,
    ]
    payloads = [
        json.dumps(_make_dirty_record(rng, dirty_values if i % 2 else [0.0, math.nan]))
        for i in range(200)
    ]
    base_payload = payloads[0]
    payloads += [
        None,
        None,
        "",
        "",
        "{}",
        "null",
        "5",
        f"[{base_payload}]",
        base_payload[:-1],
        f" {base_payload}\n",
    ]
    payloads += [
        f"{base_payload} tail",
        base_payload * 2,
        '{"label": "x", "Extra": {"Label": "y"}}',
    ]
    payloads += [base_payload] * 100
    rng.shuffle(payloads)
    return [
        make_message(
            i,
            payload,
            topic_partition=rng.choice([0, 0, 0, 1]) if i else 9,
            log_offset=2**33 + 2 * i,
            sent_at=at(i // 3 * 0.75),
        )
        for i, payload in enumerate(payloads)
    ]


def make_lookup_tables() -> dict[str, list]:
    return {"servers": list(SERVERS.items()), "traffic_classes": list(CLASSES.items())}


def tables() -> dict[str, list]:
    rng = Random(7)
    rows_by_table = {
        "capture_lines": _make_capture_lines(rng),
        "training_flows": _make_training_flows(rng),
        "flow_messages": _make_flow_messages(rng),
        "prediction_log": _make_prediction_log(rng),
        "attack_snapshots": _make_snapshots(Random(3), 0, delays=[0, 0, 0, 0]),
        "traffic_snapshots": _make_snapshots(
            Random(3), 1_000, delays=[0, 0.02, 1, 1.000001]
        ),
    }
    shuffled = {
        name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()
    }
    return shuffled | make_lookup_tables()


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write all input tables as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
