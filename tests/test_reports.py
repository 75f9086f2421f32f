"""Test reports against hand-calculated expected results."""

import math
from datetime import date

import pytest

from flowsentry.functions.times import DAY, HOUR
from flowsentry.operators import behaviour, rates
from flowsentry.operators.forecasts import forecast_server_load
from flowsentry.plans.traffic import server_load_forecast
from flowsentry.schemas import RATE_SNAPSHOTS_SCHEMA
from tests.support.build import (
    CLASSES,
    SERVER_A,
    SERVER_B,
    at,
    make_attack,
    make_df,
    make_log_df,
    make_snapshot,
    write,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

TWO_SERVERS = {SERVER_A: "a", SERVER_B: "b"}
APRIL_30 = date(2025, 4, 30)
MAY_1 = date(2025, 5, 1)
MAY_2 = date(2025, 5, 2)


def test_attacker_turnover_ignores_1970_timestamps(spark):
    flows = [
        make_attack(0, src_ip="a", flow_time="01/01/1970 00:00:07"),
        *(make_attack(0, src_ip=source) for source in "ab"),
        *(make_attack(DAY, src_ip=source) for source in "accc"),
        make_attack(2 * DAY, src_ip="b"),
        write(2 * DAY, src_ip="c"),
    ]
    assert collect_sorted_rows(
        behaviour.compute_attacker_turnover(make_log_df(spark, flows))
    ) == [
        (APRIL_30, 2, 2, 0, 0, 3, 1.0),
        (MAY_1, 2, 1, 1, 0, 4, 0.75),
        (MAY_2, 1, 0, 0, 1, 1, 0.0),
    ]


def test_attack_transitions_use_first_daily_flow_per_class(spark):
    sweeps = [make_attack(0, src_ip=source, prediction=2.0) for source in "abcd"]
    floods = [
        make_attack(second, src_ip=source)
        for second, source in zip((10, 50, 30, HOUR), "aabc")
    ]
    assert collect_sorted_rows(
        behaviour.compute_attack_transitions(
            make_log_df(spark, sweeps + floods), CLASSES
        )
    ) == [
        ("Flood", None, 3, None, 1.0),
        ("Sweep", None, 2, None, 0.5),
        ("Sweep", "Flood", 2, 20.0, 0.5),
    ]


def test_beaconing_requires_long_regular_intervals(spark):
    contact_times = {
        "bot": [0, 0, 57, 120],
        "human": [0, 10, 120],
        "busy": [0, 1, 2],
        "rare": [0, 60],
    }
    flows = [
        write(second, src_ip=source)
        for source, seconds in contact_times.items()
        for second in seconds
    ]
    flows.append(make_attack(57, src_ip="bot"))
    beacons_df = behaviour.find_beaconing_pairs(
        make_log_df(spark, flows), min_contacts=3
    )
    assert_same_rows(
        collect_sorted_rows(beacons_df),
        [("bot", SERVER_A, APRIL_30, at(0), 3, 1, 60.0, 0.05)],
    )


def test_blocklist_entry_starts_next_hour_and_expires(spark):
    flows = [
        make_attack(0),
        make_attack(1),
        make_attack(HOUR),
        write(HOUR),
        make_attack(4 * HOUR),
        write(7 * HOUR),
    ]
    assert collect_sorted_rows(
        behaviour.backtest_blocklist(make_log_df(spark, flows), CLASSES, (2, 3), 2)
    ) == [
        (2, APRIL_30, 2, 0, 0, 0, 0.0, None),
        (2, MAY_1, 2, 1, 2, 1, 0.5, 0.5),
        (3, APRIL_30, 2, 0, 0, 0, 0.0, None),
        (3, MAY_1, 2, 0, 2, 0, 0.0, 0.0),
    ]


def test_computes_hourly_attack_mix(spark):
    flows = [
        make_attack(0),
        make_attack(4),
        make_attack(5),
        make_attack(9, prediction=77.0),
        write(9),
        make_attack(HOUR),
    ]
    assert collect_sorted_rows(
        rates.compute_attack_mix(make_log_df(spark, flows), TWO_SERVERS, CLASSES)
    ) == [
        (at(0), SERVER_A, None, 1, 0.2, 0.25),
        (at(0), SERVER_A, "Flood", 3, 0.4, 0.75),
        (at(HOUR), SERVER_A, "Flood", 1, 0.2, 1.0),
    ]


def test_idle_periods_ignore_minutes_with_no_flows_on_any_server(spark):
    flows = [write(60 * minute) for minute in (0, 1, 1, 5, 6, 7, 8)]
    flows += [write(60 * minute, dst_ip=SERVER_B) for minute in (0, 6, 8)]
    idle_periods_df = rates.detect_idle_periods(
        make_log_df(spark, flows), TWO_SERVERS, min_minutes=2
    )
    assert collect_sorted_rows(idle_periods_df) == [(SERVER_B, at(60), at(360), 2, 3)]


def test_forecast_ignores_outliers_and_target_day_readings(spark):
    history = [
        (-2 * DAY, 10.0),
        (-2 * DAY, 14.0),
        (-DAY, 900.0),
        (0, 8.0),
        (0, math.nan),
    ]
    readings = [*history, (-HOUR, 2.0), (DAY, 50.0)]
    rows = (
        make_snapshot(i, second, rate_a=rate)
        for i, (second, rate) in enumerate(readings)
    )
    forecast = collect_sorted_rows(
        forecast_server_load(make_df(spark, rows, RATE_SNAPSHOTS_SCHEMA), TWO_SERVERS)
    )
    assert forecast[21:25] == [
        (SERVER_A, at(DAY - 2 * HOUR), 5, None, 7.0),
        (SERVER_A, at(DAY - HOUR), 5, None, 2.0),
        (SERVER_A, at(DAY), 5, 50.0, 12.0),
        (SERVER_B, at(HOUR), 0, None, None),
    ]
    assert len(forecast) == 48
    assert forecast_server_load(
        make_df(spark, [], RATE_SNAPSHOTS_SCHEMA), TWO_SERVERS
    ).isEmpty()


def test_forecast_error_on_sample_data_is_within_tolerance(spark, sample_dir):
    forecast_df = server_load_forecast(spark, sample_dir).where("actual_rate > 0")
    (median_error,) = forecast_df.selectExpr(
        "median(abs(forecast_rate / actual_rate - 1))"
    ).first()
    assert median_error == pytest.approx(0, abs=0.15)
