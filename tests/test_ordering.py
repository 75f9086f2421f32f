"""Test blockwise running totals and quantiles against single-pass reference implementations."""

import math
from fractions import Fraction
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit

from flowsentry.operators.ordering import exact_quantiles, running_totals, time_bucket
from tests.support.build import at, make_df
from tests.support.compare import collect_sorted_rows

FEW_EXAMPLES = settings(max_examples=6, deadline=None, database=None, derandomize=True)
VALUES = st.one_of(
    st.floats(allow_nan=False), st.floats(1, 1.01), st.sampled_from([0.0, 5.0])
)


@FEW_EXAMPLES
@given(
    amounts=st.lists(st.integers(-99, 99), min_size=20, max_size=60),
    block=st.integers(1, 25),
)
def test_running_totals_are_independent_of_block_size(spark, amounts, block):
    rows = [(i % 2, i, amount) for i, amount in enumerate(amounts)]
    totals_df = running_totals(
        make_df(spark, reversed(rows), "side int, place int, amount int"),
        keys=["side"],
        block=floor(col("place") / block),
        order=["place"],
        totals={"total": col("amount")},
    )
    actual = [
        total for *_, total in collect_sorted_rows(totals_df, "side", "place", "total")
    ]
    assert actual == [*accumulate(amounts[0::2]), *accumulate(amounts[1::2])]


@FEW_EXAMPLES
@given(rows=st.lists(st.tuples(VALUES, st.integers(1, 4)), min_size=15, max_size=60))
def test_exact_quantiles_match_weighted_nearest_rank(spark, rows):
    quantiles = {f"tenth_{k}": Fraction(k, 10) for k in range(1, 11)}
    df = make_df(spark, [*rows, (None, 9)], "value double, copies int").withColumn(
        "k", lit(1)
    )
    ((_, *actual),) = exact_quantiles(
        df, ["k"], "value", quantiles, col("copies")
    ).collect()
    sorted_values = sorted(value for value, weight in rows for _ in range(weight))
    assert actual == [
        sorted_values[math.ceil(q * len(sorted_values)) - 1] for q in quantiles.values()
    ]


def test_time_bucket_assigns_midpoint_to_earlier_bucket(spark):
    df = make_df(spark, zip(map(at, [0, 5, 5.000001, 10])), "time timestamp_ntz")
    bucketed_df = df.withColumn("half", time_bucket(df, "time", 2))
    assert [bucket for _, bucket in collect_sorted_rows(bucketed_df)] == [0, 0, 1, 1]
