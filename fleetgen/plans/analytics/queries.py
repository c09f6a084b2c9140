"""Fleet performance queries: monthly trends, peer comparisons and hourly operations."""

from pyspark.sql import DataFrame, SparkSession

from fleetgen.frames import cast_decimals_to_double
from fleetgen.operators import diversification, operations, trends
from fleetgen.operators.rollup import plant_months
from fleetgen.operators.years import Years
from fleetgen.session import materialize
from fleetgen.sources.dataset import Dataset, Source


def _get_plant_months(data: Dataset) -> DataFrame:
    return plant_months(data.readings, data.plants)


def fuel_mix_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fuel's share of monthly output and its year-over-year change."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(
        trends.fuel_mix_shift(_get_plant_months(data), data.plants)
    )


def plant_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare plant output year over year, using matching months so gaps don't bias the result."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(
        trends.compare_year_over_year(_get_plant_months(data), data.plants)
    )


def trailing_year_generation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plant's trailing 12-month output, which smooths out seasonality."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(
        trends.compute_trailing_year(_get_plant_months(data), data.plants)
    )


def monthly_capacity_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plant's monthly capacity factor, with the peer median and rank for its fuel."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(
        trends.compute_monthly_capacity_factors(_get_plant_months(data), data.plants)
    )


def generation_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return output by year, fuel and location with all subtotals, for ad hoc analysis."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(
        trends.generation_cube(_get_plant_months(data), data.plants)
    )


def top_plants_by_fuel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three producers per fuel and year, with their share of the fuel's output."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(
        trends.top_plants_by_fuel(_get_plant_months(data), data.plants)
    )


def dormant_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Return plants counted as installed capacity with near-zero output in the latest full year."""
    data = Dataset.of(spark, source)
    monthly = materialize(_get_plant_months(data))
    dormant = trends.dormant_plants(
        data.readings, monthly, data.plants, Years.of(monthly)
    )
    return cast_decimals_to_double(dormant)


def outage_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return periods of at least one day in which a plant reported readings but no output."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(operations.outage_spells(data.readings, data.plants))


def plant_running_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return running hours and standby power consumption per plant and year."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(
        operations.summarize_running_hours(data.readings, data.plants)
    )


def daily_shape_by_fuel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the typical hourly generation profile per fuel and month of the year."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(
        operations.daily_shape_by_fuel(data.readings, data.plants)
    )


def fleet_peak_contribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fleet's peak hour per month and each plant's output during that hour."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(
        operations.compute_peak_contributions(data.readings, data.plants)
    )


def ramp_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the largest hour-over-hour output changes per plant and month."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(operations.ramp_extremes(data.readings, data.plants))


def duration_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the output level reached in a given share of hours, per plant and year."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(
        operations.compute_duration_curves(data.readings, data.plants)
    )


def company_plant_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairwise correlations of daily output between plants of the same company."""
    data = Dataset.of(spark, source)
    return diversification.compute_plant_correlations(data.readings, data.plants)


def plant_company_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plant's output correlation with the rest of its company, one row per plant."""
    data = Dataset.of(spark, source)
    return diversification.correlate_with_company(data.readings, data.plants)


def company_diversification(spark: SparkSession, source: Source) -> DataFrame:
    """Return one metric per company for how much its plants' daily variations offset each other."""
    data = Dataset.of(spark, source)
    return diversification.company_diversification(data.readings, data.plants)
