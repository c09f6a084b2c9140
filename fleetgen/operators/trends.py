"""Monthly and annual output trends, and peer comparisons between plants."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    row_number,
    when,
)

from fleetgen.functions.calendar import HOURS_PER_DAY, MONTHS_PER_YEAR, month_number
from fleetgen.functions.energy import HOURS_PER_YEAR, annual_capacity_factor
from fleetgen.functions.rounding import percent
from fleetgen.operators.ranking import with_peer_statistics
from fleetgen.operators.rollup import IS_OWNED, aggregate_plant_years, registered
from fleetgen.operators.years import Years
from fleetgen.session import materialize

DORMANT_CAPACITY_FACTOR = Decimal("0.01")


def fuel_mix_shift(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute each fuel's monthly share and its year-over-year change in percentage points."""
    totals = (
        registered(monthly, plants, "fuel_type")
        .groupBy("period", "year", "month", "fuel_type")
        .agg(F.sum("production_mwh").alias("production_mwh"))
    )
    prior_year_window = (
        Window.partitionBy("fuel_type")
        .orderBy(month_number("year", "month"))
        .rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)
    )
    shift = col("share_pct") - F.max("share_pct").over(prior_year_window)
    return (
        totals.selectExpr(
            "*", "sum(production_mwh) OVER (PARTITION BY period) AS all_fuels_mwh"
        )
        .withColumn("share_pct", percent("production_mwh", "all_fuels_mwh"))
        .select(
            "period",
            "fuel_type",
            "production_mwh",
            "share_pct",
            shift.alias("shift_points"),
        )
    )


def compare_year_over_year(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Compare each plant's output year over year, using only months present in both years."""
    prior_year_window = (
        Window.partitionBy("plant_id")
        .orderBy(month_number("year", "month"))
        .rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)
    )
    totals = (
        registered(monthly, plants)
        .withColumn("previous_mwh", F.max("production_mwh").over(prior_year_window))
        .filter("previous_mwh IS NOT NULL")
        .groupBy("plant_id", "year")
        .agg(
            expr("int(count(*)) AS n_months"),
            expr("sum(production_mwh) AS current_mwh"),
            expr("sum(previous_mwh) AS previous_mwh"),
        )
    )
    change_pct = percent(
        "current_mwh - previous_mwh", "IF(previous_mwh > 0, previous_mwh, NULL)"
    )
    return totals.withColumn("change_pct", change_pct)


def compute_trailing_year(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute trailing 12-month output, with a capacity factor when all 12 months are present."""
    trailing_window = (
        Window.partitionBy("plant_id")
        .orderBy("month_number")
        .rangeBetween(1 - MONTHS_PER_YEAR, Window.currentRow)
    )
    totals = (
        registered(monthly, plants, "capacity_mw")
        .withColumn("month_number", month_number("year", "month"))
        .withColumns(
            {
                "n_months": count("*").over(trailing_window).cast("int"),
                "trailing_mwh": F.sum("production_mwh").over(trailing_window),
            }
        )
    )
    can_compute_cf = expr(f"n_months = {MONTHS_PER_YEAR} AND capacity_mw > 0")
    cf_pct = when(can_compute_cf, annual_capacity_factor("trailing_mwh")).alias(
        "cf_pct"
    )
    return totals.select("plant_id", "period", "n_months", "trailing_mwh", cf_pct)


def compute_monthly_capacity_factors(
    monthly: DataFrame, plants: DataFrame
) -> DataFrame:
    """Compute rated plants' monthly capacity factors over owned hours, ranked within each fuel."""
    last_owned_day = "least(last_day(make_date(year, month, 1)), owned_to)"
    factors = materialize(
        registered(
            monthly,
            plants.filter("capacity_mw > 0"),
            "fuel_type",
            "capacity_mw",
            "owned_to",
        )
        .selectExpr("*", f"day({last_owned_day}) * {HOURS_PER_DAY} AS owned_hours")
        .withColumn("cf_pct", percent("production_mwh", "capacity_mw * owned_hours"))
        .select("plant_id", "period", "fuel_type", "owned_hours", "cf_pct")
    )
    peer_stats = with_peer_statistics(factors, ["period", "fuel_type"], "cf_pct")
    return peer_stats.selectExpr(
        *factors.columns, "peer_median AS peer_median_pct", "peer_rank"
    )


def generation_cube(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Aggregate output and plant counts by year, fuel and location, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (year = 4, fuel = 2, location = 1). It distinguishes
    subtotal rows from rows for plants with a null location.
    """
    return (
        registered(
            aggregate_plant_years(monthly), plants, "fuel_type", "plant_location"
        )
        .cube("year", "fuel_type", "plant_location")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("production_mwh").alias("production_mwh"),
            count_distinct("plant_id").alias("n_plants"),
        )
        .select(
            "rolled_up",
            "year",
            "fuel_type",
            "plant_location",
            "production_mwh",
            "n_plants",
        )
    )


def top_plants_by_fuel(
    monthly: DataFrame, plants: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top producers per fuel and year with their output share, breaking ties by name.

    Spark applies the rank limit per partition first, so no task receives all of a fuel's plants.
    """
    group_cols = ["year", "fuel_type"]
    annual = materialize(
        registered(aggregate_plant_years(monthly), plants, "fuel_type", "plant_name")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("production_mwh"), "plant_name", "plant_id"
    )
    totals = annual.groupBy(*group_cols).agg(F.sum("production_mwh").alias("fuel_mwh"))
    return (
        annual.withColumn("plant_rank", row_number().over(rank_window))
        .filter(f"plant_rank <= {top_n}")
        .join(totals, group_cols)
        .withColumn("share_pct", percent("production_mwh", "fuel_mwh"))
        .select(*group_cols, "plant_rank", "plant_id", "production_mwh", "share_pct")
    )


def find_dormant_plants(
    monthly: DataFrame,
    plants: DataFrame,
    years: Years,
    cf_threshold: Decimal = DORMANT_CAPACITY_FACTOR,
) -> DataFrame:
    """Find rated plants owned throughout the latest full year that ran below ``cf_threshold``."""
    annual = aggregate_plant_years(years.latest_full_only(monthly)).select(
        "plant_id", "production_mwh"
    )
    return (
        plants.withColumn("year", lit(years.latest_full).cast("int"))
        .selectExpr("*", "make_date(year, 12, 31) AS local_date")
        .filter(f"year IS NOT NULL AND capacity_mw > 0 AND {IS_OWNED}")
        .join(annual, "plant_id", "left")
        .fillna(0, "production_mwh")
        .filter(f"production_mwh < capacity_mw * {HOURS_PER_YEAR} * {cf_threshold:f}")
    )


def dormant_plants(
    readings: DataFrame,
    monthly: DataFrame,
    plants: DataFrame,
    years: Years,
    cf_threshold: Decimal = DORMANT_CAPACITY_FACTOR,
) -> DataFrame:
    """Return the ``find_dormant_plants`` results with their last output date under any owner."""
    last_output = (
        readings.filter("production_mwh > 0")
        .groupBy("plant_id")
        .agg(F.max("local_date").alias("last_output_date"))
    )
    dormant = find_dormant_plants(monthly, plants, years, cf_threshold).join(
        last_output, "plant_id", "left"
    )
    return dormant.select(
        "plant_id", "year", "capacity_mw", "production_mwh", "last_output_date"
    )
