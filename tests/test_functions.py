"""Tests comparing column expressions with plain Python. The malformed inputs are synthetic."""

import math
import re
from datetime import UTC, datetime
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from flowsentry.functions import addresses, numbers, times, verdicts
from tests.support.awkward import DIRTY_VALUES, EDGE_CASE_HOSTS, EDGE_CASE_TIMES
from tests.support.build import CLASSES, make_df

DECIMAL_PATTERN = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, zip(values), f"value {data_type}")
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    "number_type, width", [("float", np.float32), ("double", np.float64)]
)
def test_parses_only_finite_decimal_numbers(spark, number_type, width):
    def reference_parse(text):
        if text is None or not DECIMAL_PATTERN.fullmatch(text):
            return None
        with np.errstate(over="ignore"):
            value = float(width(text))
        return value if math.isfinite(value) else None

    short_strings = map("".join, product(["", *"1.e+- d\n\x01"], repeat=4))
    inputs = [None, *DIRTY_VALUES, *set(short_strings)]
    parsed = evaluate(
        spark, lambda column: numbers.finite_number(column, number_type), inputs
    )
    assert parsed == [reference_parse(text) for text in inputs]


def test_cell_kind_classification(spark):
    examples_by_kind = {
        "zero": ["0", "-0.0", "1e-400"],
        "number": [" 4 ", "1e39"],
        "non_finite": ["1e400", " -NaN", "+INFINITY", "inf"],
        "blank": ["", " \t"],
        "other_text": ["7d", "infinite", "\u00a0", "-"],
    }
    cases = [
        (cell, kind) for kind, examples in examples_by_kind.items() for cell in examples
    ]
    inputs, expected = zip(*cases)
    assert evaluate(spark, numbers.cell_kind, inputs) == list(expected)


def test_percentages_round_half_to_even(spark):
    ratios = [
        (numerator, denominator)
        for denominator in (3, 16, 2_000)
        for numerator in range(denominator + 1)
    ]
    ratios += [(10**14 + 1, 16 * 10**14), (10**14, 16 * 10**14)]
    df = make_df(spark, [*ratios, (0, 0)], "part long, whole long")
    formatted = (
        df.select(numbers.percent_text(col("part"), col("whole"))).toArrow().column(0)
    )
    expected = [
        f"{round(Fraction(1_000 * numerator, denominator)) / 10}%"
        for numerator, denominator in ratios
    ]
    assert formatted.to_pylist() == [*expected, None]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    def reference_parse(text):
        if not re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d", text or "", re.ASCII):
            return None
        try:
            return datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
        except ValueError:
            return None

    valid = "28/02/2025 23:59:59"
    mutations = [
        valid[:i] + replacement + valid[i + 1 :]
        for i in range(len(valid) + 1)
        for replacement in ("", *"0369 +-.:/TZ\n٣")
    ]
    edge_cases = ["01/01/0000 00:00:00", "01/01/0001 00:00:00", "10/10/1582 00:00:00"]
    inputs = [*EDGE_CASE_TIMES, *mutations, *edge_cases, "31/12/9999 23:59:59"]
    expected_timestamps = [reference_parse(text) for text in inputs]
    assert evaluate(spark, times.event_time, inputs) == expected_timestamps
    assert evaluate(spark, times.event_date, inputs) == [
        ts and ts.date() for ts in expected_timestamps
    ]
    expected_seconds = [
        ts and ts.replace(tzinfo=UTC).timestamp() for ts in expected_timestamps
    ]
    assert evaluate(spark, times.event_second, inputs) == expected_seconds


def test_window_start_rounds_down_before_and_after_epoch(spark):
    def window_start(timestamp_col):
        return times.seconds_to_timestamp(
            times.period_start(times.to_epoch_seconds(timestamp_col), 5)
        )

    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 3, 9, 2, 30, 5),
    ]
    assert evaluate(spark, window_start, timestamps, "timestamp_ntz") == [
        datetime(1969, 12, 31, 23, 59, 55),
        datetime(2025, 3, 9, 2, 30, 5),
    ]


def test_only_well_formed_ipv4_addresses_have_a_subnet(spark):
    subnets = evaluate(
        spark, addresses.subnet_of, ["10.1.2.3", "0.0.255.255", *EDGE_CASE_HOSTS]
    )
    assert subnets == ["10.1.2.0/24", "0.0.255.0/24", *(None for _ in EDGE_CASE_HOSTS)]


def test_over_limit_is_false_for_threshold_nan_and_null(spark):
    rates = [300.0, 300.1, math.inf, math.nan, None]
    assert evaluate(spark, verdicts.over_limit, rates, "float") == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_unknown_prediction_codes_are_attacks_with_null_label(spark):
    df = make_df(spark, zip([0.0, -0.0, 1.0, 1.5, 99.0, None]), "prediction float")
    labeled_rows = df.select(
        verdicts.is_attack(), verdicts.predicted_label(CLASSES)
    ).collect()
    assert labeled_rows == [
        *[(False, "Benign")] * 2,
        (True, "Flood"),
        *[(True, None)] * 2,
        (None, None),
    ]
