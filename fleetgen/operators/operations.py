"""Hourly operating metrics for registered plants, limited to the days the group owned them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, month, year, zeroifnull

from fleetgen.functions.calendar import (
    HOURS_PER_DAY,
    HAS_VALID_DATE_AND_HOUR,
    MONTH_START,
    to_period,
)
from fleetgen.functions.energy import READING_WH, sum_wh, wh_to_mwh
from fleetgen.functions.rounding import percent
from fleetgen.operators.joins import fits_broadcast
from fleetgen.operators.profiles import build_day_profiles, find_hourly_runs
from fleetgen.operators.rollup import IS_OWNED, filter_owned_days


def outage_spells(
    readings: DataFrame, plants: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Find runs of consecutive reported hours with no output, including the plant's consumption."""
    profiles = filter_owned_days(
        build_day_profiles(readings).filter("array_min(wh) <= 0"), plants
    )
    outages = find_hourly_runs(
        profiles, lambda wh: f"IF({wh} <= 0, 0, NULL)", min_hours
    )
    return outages.withColumn("production_mwh", wh_to_mwh("wh")).drop("level", "wh")


def summarize_running_hours(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Aggregate hours and MWh per plant and year, split into generating and drawing power.

    Monthly totals net the two against each other, which hides consumption while idle.
    """
    annual_totals = (
        filter_owned_days(build_day_profiles(readings), plants)
        .selectExpr("plant_id", "year(local_date) AS year", "wh")
        .selectExpr("plant_id", "year", "explode_outer(wh) AS hour_wh")
        .groupBy("plant_id", "year")
        .agg(
            expr("count(hour_wh) AS n_hours"),
            expr("count_if(hour_wh > 0) AS n_running"),
            expr("count_if(hour_wh < 0) AS n_drawing"),
            sum_wh("greatest(hour_wh, 0)").alias("generated_mwh"),
            sum_wh("greatest(-hour_wh, 0)").alias("drawn_mwh"),
        )
    )
    return annual_totals.withColumn("running_pct", percent("n_running", "n_hours"))


def _owned_wh_with_fuel(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Return hourly ``wh`` with its fuel type for owned days.

    A small registry is broadcast. Otherwise readings are aggregated by day before the join.
    """
    registry = plants.select("plant_id", "owned_to", "fuel_type")
    if fits_broadcast(registry):
        owned_readings = (
            readings.filter(HAS_VALID_DATE_AND_HOUR)
            .join(broadcast(registry), "plant_id")
            .filter(IS_OWNED)
        )
        return owned_readings.selectExpr(
            "fuel_type", "local_date", "local_hour", f"{READING_WH} AS wh"
        )
    profiles = filter_owned_days(build_day_profiles(readings), registry, "fuel_type")
    hourly = profiles.selectExpr(
        "fuel_type", "local_date", "posexplode_outer(wh) AS (local_hour, wh)"
    )
    return hourly.filter("wh IS NOT NULL")


def daily_shape_by_fuel(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute mean, minimum and maximum output per fuel type, month of year and hour of day."""
    hourly_by_fuel = (
        _owned_wh_with_fuel(readings, plants)
        .groupBy("fuel_type", "local_date", "local_hour")
        .agg(sum_wh("wh").alias("mwh"))
    )
    return hourly_by_fuel.groupBy(
        "fuel_type", month("local_date").alias("month"), "local_hour"
    ).agg(
        expr("count(*) AS n_days"),
        expr("double(sum(mwh)) / count(*) AS mean_mwh"),
        expr("min(mwh) AS min_mwh"),
        expr("max(mwh) AS max_mwh"),
    )


def compute_peak_contributions(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Return each plant's output in the fleet's monthly peak hour. Ties use the earliest hour."""
    profiles = filter_owned_days(build_day_profiles(readings), plants).selectExpr(
        "*", f"{MONTH_START} AS month"
    )
    peak_sql = "min_by(struct(local_date, hour, fleet_mwh), struct(-fleet_mwh, local_date, hour))"
    monthly_peaks = (
        profiles.selectExpr(
            "month", "local_date", "posexplode_outer(wh) AS (hour, hour_wh)"
        )
        .filter("hour_wh IS NOT NULL")
        .groupBy("month", "local_date", "hour")
        .agg(sum_wh("hour_wh").alias("fleet_mwh"))
        .groupBy("month")
        .agg(expr(f"{peak_sql} AS peak"))
    )
    contributions = (
        profiles.join(broadcast(monthly_peaks), "month")
        .groupBy("month", "plant_id", "peak")
        .agg(
            expr(
                "max(IF(local_date = peak.local_date, wh[peak.hour], NULL)) AS plant_wh"
            ),
            expr("max(array_max(wh)) AS own_peak_wh"),
        )
    )
    return contributions.filter("plant_wh IS NOT NULL").select(
        to_period("month").alias("period"),
        "plant_id",
        expr("peak.local_date AS peak_date"),
        expr("peak.hour AS peak_hour"),
        "peak.fleet_mwh",
        wh_to_mwh("plant_wh").alias("plant_mwh"),
        wh_to_mwh("own_peak_wh").alias("own_peak_mwh"),
    )


def ramp_extremes(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Summarize hour-to-hour output changes per plant and month, excluding changes across gaps.

    Intraday ramps are aggregated first, so the window that compares adjacent days only needs each
    day's first and last hour.
    """
    daily_ramps = (
        filter_owned_days(build_day_profiles(readings), plants)
        .selectExpr("*", "posexplode_outer(wh) AS (hour, hour_wh)")
        .selectExpr("*", "hour_wh - get(wh, hour - 1) AS step")
        .groupBy("plant_id", "local_date")
        .agg(
            expr("count(step) AS n_steps"),
            expr("max(step) AS max_step"),
            expr("min(step) AS min_step"),
            zeroifnull(sum_wh("abs(step)")).alias("moved_mwh"),
            expr("max(hour_wh) FILTER (WHERE hour = 0) AS opening"),
            expr(f"max(hour_wh) FILTER (WHERE hour = {HOURS_PER_DAY - 1}) AS closing"),
        )
    )
    plant_window = "OVER (PARTITION BY plant_id ORDER BY local_date)"
    is_consecutive_day = f"datediff(local_date, lag(local_date) {plant_window}) = 1"
    overnight_ramp_sql = (
        f"IF({is_consecutive_day}, opening - lag(closing) {plant_window}, NULL)"
    )
    monthly_ramps = (
        daily_ramps.selectExpr("*", f"{overnight_ramp_sql} AS overnight")
        .groupBy("plant_id", expr(f"{MONTH_START} AS month"))
        .agg(
            expr("sum(n_steps) + count(overnight) AS n_steps"),
            wh_to_mwh("max(greatest(max_step, overnight))").alias("max_step_mwh"),
            wh_to_mwh("min(least(min_step, overnight))").alias("min_step_mwh"),
            (F.sum("moved_mwh") + sum_wh("zeroifnull(abs(overnight))")).alias(
                "moved_mwh"
            ),
        )
    )
    return monthly_ramps.filter("n_steps > 0").select(
        "plant_id",
        to_period("month").alias("period"),
        "n_steps",
        "max_step_mwh",
        "min_step_mwh",
        expr("double(moved_mwh) / n_steps AS mean_abs_step_mwh"),
    )


def compute_duration_curves(
    readings: DataFrame, plants: DataFrame, step_pct: int = 10
) -> DataFrame:
    """Compute the output reached in 0, 10, ... 100 percent of reported hours per plant and year.

    Points are observed hourly values, not interpolated. Each group holds at most 8,784 hours.
    """
    curves = (
        filter_owned_days(build_day_profiles(readings), plants)
        .groupBy("plant_id", year("local_date").alias("year"))
        .agg(expr("sort_array(array_compact(flatten(collect_list(wh)))) AS ascending"))
        .selectExpr(
            "*",
            "bigint(size(ascending)) AS n_hours",
            f"explode(sequence(0, 100, {step_pct})) AS exceeded_pct",
        )
    )
    descending_rank_sql = "int(greatest((exceeded_pct * n_hours + 99) div 100, 1))"
    production_mwh = wh_to_mwh(f"element_at(ascending, -{descending_rank_sql})").alias(
        "production_mwh"
    )
    return curves.select("plant_id", "year", "exceeded_pct", "n_hours", production_mwh)
