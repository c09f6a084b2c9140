"""Headline metrics for the latest full year, including plants without a rated capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when, zeroifnull

from fleetgen.frames import as_scalar_subquery
from fleetgen.functions.calendar import format_month_range
from fleetgen.functions.energy import annual_capacity_factor, to_gwh
from fleetgen.functions.rounding import percent
from fleetgen.operators.rollup import aggregate_plant_years, registered
from fleetgen.operators.years import Years


def sum_installed_capacity(plants: DataFrame) -> DataFrame:
    """Return one row with the sum of all known capacities, including sold plants."""
    return plants.selectExpr("zeroifnull(sum(capacity_mw)) AS installed_mw")


def capacity_by_fuel(plants: DataFrame) -> DataFrame:
    """Aggregate installed capacity per fuel, with counts of unrated and sold plants."""
    return plants.groupBy("fuel_type").agg(
        expr("count(*) AS n_plants"),
        expr("count_if((capacity_mw > 0) IS NOT TRUE) AS n_unrated"),
        expr("count(owned_to) AS n_sold"),
        expr("zeroifnull(sum(capacity_mw)) AS installed_mw"),
        expr(
            "zeroifnull(sum(capacity_mw) FILTER (WHERE owned_to IS NOT NULL)) AS sold_mw"
        ),
    )


def top_plant(monthly: DataFrame, plants: DataFrame, years: Years) -> DataFrame:
    """Return the registered plant with the year's highest output, breaking ties by name.

    Its capacity factor uses unrounded output, so it can differ from the table's by a percentage
    point. The factor is 0 if the plant has no rated capacity.
    """
    totals = aggregate_plant_years(years.latest_full_only(monthly))
    candidates = registered(totals, plants, "plant_name", "capacity_mw")
    top_producer = candidates.orderBy(
        desc("production_mwh"), "plant_name", "plant_id"
    ).limit(1)
    return top_producer.select(
        "plant_id",
        "year",
        "plant_name",
        to_gwh("production_mwh").alias("gwh"),
        "capacity_mw",
        zeroifnull(annual_capacity_factor("production_mwh")).alias("cf_pct"),
    )


def _top_producer_sql(name_col: str) -> str:
    """Build SQL for the top non-null ``name_col`` by ``mwh`` as a struct, breaking ties by name."""
    sort_key = f"struct(-mwh AS negated_mwh, {name_col} AS name)"
    return f"min({sort_key}) FILTER (WHERE mwh IS NOT NULL AND {name_col} IS NOT NULL)"


def _compute_year_metrics(
    monthly: DataFrame, plants: DataFrame, years: Years
) -> DataFrame:
    """Roll up by plant, then fuel, into one row with the year's output and top producers."""
    year = lit(years.latest_full).cast("int")
    per_plant = monthly.groupBy("plant_id").agg(
        F.sum(when(col("year") == year, col("production_mwh"))).alias("mwh")
    )
    per_fuel = (
        per_plant.join(plants, "plant_id", "left")
        .groupBy("fuel_type")
        .agg(
            expr("sum(mwh) AS mwh"),
            expr("count(plant_name) AS n_plants"),
            expr(f"{_top_producer_sql('plant_name')} AS plant"),
        )
    )
    fleet = per_fuel.selectExpr(
        "sum(mwh) AS fleet_mwh",
        "zeroifnull(sum(n_plants)) AS n_plants",
        "min(plant) AS plant",
        f"{_top_producer_sql('fuel_type')} AS fuel",
    )
    return fleet.select(
        year.alias("latest_year"),
        to_gwh("fleet_mwh").alias("latest_gwh"),
        expr("plant.name AS top_plant"),
        expr("fuel.name AS top_fuel"),
        to_gwh("-fuel.negated_mwh").alias("top_fuel_gwh"),
        percent("-fuel.negated_mwh", "fleet_mwh", decimals=0)
        .cast("bigint")
        .alias("top_fuel_pct"),
        "n_plants",
    )


def top_fuel(monthly: DataFrame, plants: DataFrame, years: Years) -> DataFrame:
    """Return the year's top fuel and its share of output across all ids, breaking ties by name."""
    metrics = _compute_year_metrics(monthly, plants, years).filter(
        "top_fuel IS NOT NULL"
    )
    fuel_metrics = metrics.select(
        "latest_year", "top_fuel", "top_fuel_gwh", "top_fuel_pct"
    )
    return fuel_metrics.toDF("year", "fuel_type", "gwh", "share_pct")


def key_metrics(
    monthly: DataFrame, coverage: DataFrame, plants: DataFrame, years: Years
) -> DataFrame:
    """Return all headline metrics in one row, from the outputs of ``compute_monthly_and_coverage``.

    Metrics for the latest full year are null if there is no full year.
    """
    metrics = _compute_year_metrics(monthly, plants, years).withColumns(
        {
            "installed_mw": sum_installed_capacity(plants).scalar(),
            "history": as_scalar_subquery(coverage),
        }
    )
    return metrics.select(
        "latest_year",
        "latest_gwh",
        "top_plant",
        "top_fuel",
        "top_fuel_pct",
        "installed_mw",
        "n_plants",
        "history.n_readings",
        format_month_range("history.first_date", "history.last_date").alias("coverage"),
    )
