"""Hourly series packed as one row per plant and day.

A plant-hour is the exact sum of an id's readings with the same date and hour. Storing a day's 24
plant-hours in one row allows map-side aggregation, which cuts shuffled rows by a factor of 24. It
also limits each plant's partition in downstream windows to one row per calendar day.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fleetgen.functions.calendar import (
    HOURS_PER_DAY,
    HAS_VALID_DATE_AND_HOUR,
    hour_index_to_date,
    to_hour_index,
    hour_index_to_hour,
)
from fleetgen.functions.energy import READING_WH, sum_wh_array_sql

FULL_DAY_BITMASK = 2**HOURS_PER_DAY - 1

# Aggregate that sets one bit per hour of day present in the group. Expects valid hours.
HOUR_BITMASK_SQL = "bit_or(shiftleft(1, local_hour))"


def aggregate_per_hour(template: str) -> Column:
    """Build an array column by formatting a SQL aggregate template with each ``{hour}`` of day."""
    return expr(
        f"array({', '.join(template.format(hour=h) for h in range(HOURS_PER_DAY))})"
    )


def build_day_profiles(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate readings per plant and date into ``wh``: 24 hourly sums, null where unreported.

    Values are integer watt-hours, which are as exact as decimals and several times faster to sum.
    A 64-bit value holds up to nine million TWh. Readings without a date or an hour are ignored.
    ``extra_aggs`` are additional daily aggregates and may reference ``reading_wh``.
    """
    valid_readings = readings.filter(HAS_VALID_DATE_AND_HOUR).selectExpr(
        "*", f"{READING_WH} AS reading_wh"
    )
    hourly_sums = aggregate_per_hour(
        "sum(reading_wh) FILTER (WHERE local_hour = {hour})"
    )
    return valid_readings.groupBy("plant_id", "local_date").agg(
        hourly_sums.alias("wh"), *extra_aggs
    )


def reported_hours(readings: DataFrame) -> DataFrame:
    """Return the reported-hours bitmask (``hour_bits``) and ``last_hour`` per plant and day."""
    by_plant_day = readings.filter(HAS_VALID_DATE_AND_HOUR).groupBy(
        "plant_id", "local_date"
    )
    return by_plant_day.agg(
        expr(f"{HOUR_BITMASK_SQL} AS hour_bits"), expr("max(local_hour) AS last_hour")
    )


def _find_intraday_runs(
    profiles: DataFrame, level_fn: Callable[[str], str], min_hours: int
) -> DataFrame:
    """Find constant-level runs within each day.

    Includes every run that lasts ``min_hours`` or touches a day boundary, and possibly others.
    """
    last_hour = HOURS_PER_DAY - 1

    def matches_level_at(hour: str) -> str:
        return f"({level_fn(f'get(wh, {hour})')} <=> level)"

    remaining_wh_sql = f"slice(wh, begin + 1, {HOURS_PER_DAY})"
    level_matches_sql = f"array_append(transform({remaining_wh_sql}, hour -> {level_fn('hour')} <=> level), false)"
    run_length_sql = f"IF({matches_level_at('begin + 1')}, int(array_position({level_matches_sql}, false)) - 1, 1)"
    # A single lookahead filters out nearly all start hours before run lengths are computed.
    is_candidate = f"begin = 0 OR {matches_level_at(f'least(begin + {min_hours - 1}, {last_hour})')}"
    return (
        profiles.selectExpr("*", "posexplode_outer(wh) AS (begin, begin_wh)")
        .selectExpr("*", f"{level_fn('begin_wh')} AS level")
        .filter(
            f"level IS NOT NULL AND NOT {matches_level_at('begin - 1')} AND ({is_candidate})"
        )
        .withColumn("n_hours", expr(run_length_sql))
        .withColumn("first_hour", to_hour_index("local_date", "begin"))
        .selectExpr(
            "plant_id",
            "level",
            "first_hour",
            "n_hours",
            f"{sum_wh_array_sql('slice(wh, begin + 1, n_hours)')} AS wh",
        )
    )


def find_hourly_runs(
    profiles: DataFrame, level_fn: Callable[[str], str], min_hours: int
) -> DataFrame:
    """Find maximal runs of consecutive hours at the same level that last at least ``min_hours``.

    ``level_fn`` returns the SQL for a plant-hour's level; a null level excludes the hour from any
    run. A missing hour ends a run. Runs are first found within each day, and only the candidates
    are shuffled and merged across day boundaries.

    Returns ``plant_id``, ``start_date``, ``start_hour``, ``n_hours``, ``level`` and summed ``wh``.
    """
    intraday_runs = _find_intraday_runs(profiles, level_fn, min_hours)
    plant_window = "OVER (PARTITION BY plant_id ORDER BY first_hour)"
    is_adjacent = f"lag(first_hour + n_hours) {plant_window} = first_hour"
    continues_run = f"{is_adjacent} AND lag(level) {plant_window} = level"
    runs = (
        intraday_runs.selectExpr(
            "*", f"IF({continues_run}, NULL, first_hour) AS opens_at"
        )
        .selectExpr("*", f"max(opens_at) {plant_window} AS run_start")
        .groupBy("plant_id", "run_start", "level")
        .agg(expr("sum(n_hours) AS n_hours"), expr("sum(wh) AS wh"))
    )
    return runs.filter(f"n_hours >= {min_hours}").select(
        "plant_id",
        hour_index_to_date("run_start").alias("start_date"),
        hour_index_to_hour("run_start").alias("start_hour"),
        "n_hours",
        "level",
        "wh",
    )
