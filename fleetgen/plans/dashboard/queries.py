"""Queries for the full dashboard and its individual tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, expr, lit

from fleetgen.frames import cast_decimals_to_double
from fleetgen.jobs.dashboard import publish_dashboard, publish_factor_table
from fleetgen.operators import dashboard, headline
from fleetgen.operators.ranking import with_global_row_number
from fleetgen.operators.rollup import compute_monthly_and_coverage, plant_months
from fleetgen.operators.sampling import file_row_id
from fleetgen.operators.years import Years, label_years
from fleetgen.session import materialize
from fleetgen.sources.dataset import Dataset, Source
from fleetgen.sources.workspace import Workspace

# Maps each published table to its (pivot column, value column).
_SECTIONS = {
    "annual": ("year", "gwh"),
    "capacity_factor": ("year", "cf_pct"),
    "seasonality": ("month", "mean_mwh"),
}


def _load_monthly_rollup(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame, Years]:
    """Return the monthly rollup, plant registry and year coverage, scanning the readings once."""
    data = Dataset.of(spark, source)
    monthly = materialize(plant_months(data.readings, data.plants))
    return monthly, data.plants, Years.of(monthly)


def _aggregate_listed_annual(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    return dashboard.aggregate_plant_annual(
        monthly, dashboard.filter_listed_plants(plants)
    )


def key_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of key metrics: capacity, latest full year, its top producers and coverage."""
    data = Dataset.of(spark, source)
    monthly, coverage = compute_monthly_and_coverage(data.readings, data.plants)
    return cast_decimals_to_double(
        headline.key_metrics(monthly, coverage, data.plants, Years.of(monthly))
    )


def top_plant_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top producer of the latest full year, with its capacity factor."""
    return cast_decimals_to_double(
        headline.top_plant(*_load_monthly_rollup(spark, source))
    )


def top_fuel_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top fuel of the latest full year, with its output and share of the fleet total."""
    return cast_decimals_to_double(
        headline.top_fuel(*_load_monthly_rollup(spark, source))
    )


def capacity_by_fuel(spark: SparkSession, source: Source) -> DataFrame:
    """Break down installed capacity by fuel, also reporting unrated and sold plants."""
    return cast_decimals_to_double(
        headline.capacity_by_fuel(Dataset.of(spark, source).plants)
    )


def year_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each year's completeness flag and its column header for the annual tables."""
    data = Dataset.of(spark, source)
    return label_years(plant_months(data.readings, data.plants))


def plant_annual(spark: SparkSession, source: Source) -> DataFrame:
    """Return annual GWh for every registered plant, including those with unknown capacity."""
    data = Dataset.of(spark, source)
    monthly = plant_months(data.readings, data.plants)
    return cast_decimals_to_double(
        dashboard.aggregate_plant_annual(monthly, data.plants)
    )


def annual_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the plant-by-year table in long format, with each plant's total and rank."""
    monthly, plants, years = _load_monthly_rollup(spark, source)
    ranked = dashboard.rank_plants(
        _aggregate_listed_annual(monthly, plants), years.latest_full
    )
    exploded = cast_decimals_to_double(
        dashboard.explode_annual_rows(ranked, years.covered)
    )
    return exploded.select(
        "plant_id", "year", "plant_name", "gwh", "total_gwh", "plant_rank"
    )


def annual_matrix_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot annual output for display: one row per plant in rank order, one column per year."""
    monthly, plants, years = _load_monthly_rollup(spark, source)
    ranked = dashboard.rank_plants(
        _aggregate_listed_annual(monthly, plants), years.latest_full
    )
    return cast_decimals_to_double(dashboard.pivot_annual_output(ranked, years))


def annual_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the totals of the plant-by-year table: GWh per year and overall."""
    data = Dataset.of(spark, source)
    annual = _aggregate_listed_annual(
        plant_months(data.readings, data.plants), data.plants
    )
    return cast_decimals_to_double(dashboard.annual_totals(annual))


def annual_heat(spark: SparkSession, source: Source) -> DataFrame:
    """Return heatmap scores for annual plant output, relative to the year's median and maximum."""
    monthly, plants, years = _load_monthly_rollup(spark, source)
    return cast_decimals_to_double(
        dashboard.compute_annual_heatmap(
            _aggregate_listed_annual(monthly, plants), years
        )
    )


def capacity_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plant's capacity factor and heatmap score for every full year."""
    monthly, plants, years = _load_monthly_rollup(spark, source)
    annual_rows = dashboard.build_annual_rows(_aggregate_listed_annual(monthly, plants))
    factors = dashboard.capacity_factors(annual_rows, years)
    return cast_decimals_to_double(
        factors.select("plant_id", "year", "gwh", "cf_pct", "heat")
    )


def avg_capacity_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plant's mean capacity factor over all full years, with its heatmap score."""
    return dashboard.average_capacity_factors(capacity_factors(spark, source))


def capacity_factor_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the capacity factors with one column per full year, then read them back."""
    data = Dataset.of(spark, source)
    target = Workspace.at(spark, output).report_set("factor_table", "parquet")
    publish_factor_table(target, data.readings, data.plants)
    table = target.read("capacity_factors")
    value_cols = table.columns[len(dashboard.LABEL_COLUMNS) :]
    values = array(*(col(name).cast("string") for name in value_cols))
    return with_global_row_number(
        table.withColumn("place", file_row_id()), ["place"], "rank"
    ).select(
        expr("int(rank) AS plant_rank"),
        "plant_name",
        "fuel_type",
        expr("double(capacity_mw) AS capacity_mw"),
        lit("|".join(value_cols)).alias("headings"),
        array_join(values, "|", "").alias("cf_pcts"),
    )


def seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plant's mean output per month of the year, and its annual average."""
    monthly, plants, years = _load_monthly_rollup(spark, source)
    ranked = dashboard.rank_plants(
        _aggregate_listed_annual(monthly, plants), years.latest_full
    )
    means = dashboard.pivot_seasonal_means(
        dashboard.compute_seasonal_means(
            monthly, dashboard.filter_listed_plants(plants)
        )
    )
    columns = [
        "plant_id",
        "fuel_type",
        *dashboard.MONTH_COLUMNS,
        "annual_avg_gwh",
        "plant_rank",
    ]
    return cast_decimals_to_double(ranked.join(means, "plant_id").select(*columns))


def seasonal_heat(spark: SparkSession, source: Source) -> DataFrame:
    """Return heatmap scores comparing plants within each month of the year."""
    data = Dataset.of(spark, source)
    monthly = plant_months(data.readings, data.plants)
    means = dashboard.compute_seasonal_means(
        monthly, dashboard.filter_listed_plants(data.plants)
    )
    return dashboard.compute_seasonal_heatmap(materialize(means.filter("mean_mwh > 0")))


def dashboard_rebuild(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish a new dashboard version, then read back and union its three tables in long format."""
    data = Dataset.of(spark, source)
    target = Workspace.at(spark, output).dashboard
    publish_dashboard(target, data.readings, data.plants)
    sections = [
        target.read(section).select(
            lit(section).alias("section"),
            "plant_id",
            col(pivot_col).alias("column_no"),
            col(value_col).cast("double").alias("cell_value"),
        )
        for section, (pivot_col, value_col) in _SECTIONS.items()
    ]
    return reduce(DataFrame.unionByName, sections)
