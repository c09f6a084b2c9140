"""Energy unit conversions, exact sums of readings, and capacity factors."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fleetgen.functions.rounding import percent

WH_PER_MWH = 1_000_000
MWH_PER_GWH = 1_000

# By convention, capacity factors use the same year length in leap years.
HOURS_PER_YEAR = 8_760

# Readings have 6 decimal places, so each is an integer number of Wh. Treating MWh as seconds and
# counting microseconds converts exactly and avoids a decimal multiplication per reading.
READING_WH = (
    "(make_dt_interval(0, 0, 0, production_mwh) div INTERVAL '0.000001' SECOND)"
)


def sum_wh(wh: str, condition: str = "true") -> Column:
    """Sum integer Wh over the rows matching ``condition`` and return the exact total in MWh.

    High-precision decimal addition is slow, so whole MWh and the Wh remainder are summed as
    separate integers. This also keeps both sums far from overflowing.
    """
    whole_mwh = f"sum(({wh}) div {WH_PER_MWH}) FILTER (WHERE {condition})"
    remainder_wh = f"sum(({wh}) % {WH_PER_MWH}) FILTER (WHERE {condition})"
    return expr(f"CAST({whole_mwh} + {remainder_wh} * 0.000001 AS DECIMAL(28, 6))")


def sum_readings(condition: str = "true") -> Column:
    """``sum(production_mwh)`` over single readings, by way of integers."""
    return sum_wh(READING_WH, condition)


def sum_wh_array_sql(wh_array: str) -> str:
    """Return SQL that sums an array of Wh into a decimal wide enough for any day of readings."""
    whole_mwh, remainder_wh = (
        f"aggregate({wh_array}, 0L, (total, value) -> total + value {op} {WH_PER_MWH})"
        for op in ("div", "%")
    )
    return f"CAST(CAST({whole_mwh} AS DECIMAL(19)) * {WH_PER_MWH} + {remainder_wh} AS DECIMAL(26))"


def wh_to_mwh(wh: str) -> Column:
    """Convert integer Wh to MWh without loss of precision."""
    return expr(f"CAST({wh} AS DECIMAL(28, 0)) * 0.000001")


def to_gwh(mwh: str) -> Column:
    """Convert MWh to GWh without loss of precision."""
    return expr(f"({mwh}) * 0.001")


def to_rounded_gwh(mwh: str) -> Column:
    """Convert MWh to GWh rounded to 1 decimal place, the precision of all annual figures."""
    return expr(f"CAST(bround(({mwh}) * 0.001, 1) AS DECIMAL(24, 1))")


def annual_capacity_factor(mwh: str, capacity_mw: str = "capacity_mw") -> Column:
    """Return the annual capacity factor as an integer percentage; null without a rated capacity.

    It is not capped at 100, because a higher value indicates a wrong rating or a faulty meter.
    """
    return percent(mwh, f"({capacity_mw}) * {HOURS_PER_YEAR}", decimals=0).cast(
        "bigint"
    )
