"""Tests that check sums, rounding and scores against exact Python arithmetic."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from fleetgen.functions.energy import sum_readings
from fleetgen.functions.rounding import round_ratio
from fleetgen.functions.scores import (
    capacity_factor_heat_score,
    three_point_heat_score,
    variance_band,
)
from fleetgen.schemas import INT, MONTHLY_MWH_TYPE, READING_MWH_TYPE, record
from tests.rows import make_df, to_tuples

MAX_READING = Decimal("999999999999.999999")

readings = st.decimals(-MAX_READING, MAX_READING, places=6)
decimal_values = st.decimals(-(10**12), 10**12, places=1) | st.decimals(
    -20, 20, places=0
)
few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


@few_examples
@given(st.lists(readings, min_size=20))
@example([MAX_READING] * 1000 + [Decimal("-0.000001")])
def test_sum_readings_is_exact(values):
    df = make_df(
        record(production_mwh=READING_MWH_TYPE), [(value,) for value in values]
    )
    assert df.agg(sum_readings()).first()[0] == sum(values)


@few_examples
@given(
    st.lists(st.tuples(decimal_values, decimal_values), min_size=20), st.integers(0, 1)
)
@example([(n, d) for n in range(-9, 10) for d in (-4, 0, 2, 20)], 0)
@example([(n, d) for n in range(-9, 10) for d in (-4, 0, 2, 20)], 1)
@example([(Decimal("500000000000.1"), 10**12), (Decimal("1499999999999.9"), 10**12)], 0)
def test_ratios_round_half_to_even(pairs, decimals):
    df = make_df(record(part=MONTHLY_MWH_TYPE, whole=MONTHLY_MWH_TYPE), pairs)
    rounded = [
        value
        for (value,) in df.select(round_ratio("part", "whole", decimals)).collect()
    ]
    assert rounded == [
        round(Fraction(n) / Fraction(d), decimals) if d else None for n, d in pairs
    ]


def test_capacity_factor_score_interpolates_between_fixed_anchors():
    expected = {-5: 0, 0: 0, 20: 0.25, 40: 0.5, 58: 0.7, 85: 1, 300: 1, None: None}
    df = make_df(record(cf_pct=INT), [(cf_pct,) for cf_pct in expected])
    assert (
        dict(to_tuples(df.select("cf_pct", capacity_factor_heat_score("cf_pct"))))
        == expected
    )


def test_equal_anchors_return_higher_score():
    df = make_df(record(gwh=INT), [(2,), (4,)])
    assert to_tuples(df.select(three_point_heat_score("gwh", 0, 4, 4))) == [
        (0.25,),
        (1,),
    ]


def test_variance_band_bounds_are_exclusive():
    unflagged = dict.fromkeys([-50, -10, 10, 50], "unflagged")
    expected = unflagged | {
        -50.1: "shortfall",
        50.1: "excess",
        -9.9: "match",
        None: "unpublished",
    }
    df = make_df(record(diff=MONTHLY_MWH_TYPE), [(diff,) for diff in expected])
    assert dict(to_tuples(df.select("diff", variance_band("diff")))) == expected
