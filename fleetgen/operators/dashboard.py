"""The dashboard's annual, capacity-factor and seasonal tables.

The tables list registered plants that have output and a non-null capacity, including 0. They use
long format, with one row per cell. Totals and averages are computed from the rounded cells, so
they are consistent with the values displayed in each row and column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from fleetgen.functions.energy import (
    MWH_PER_GWH,
    annual_capacity_factor,
    to_rounded_gwh,
)
from fleetgen.functions.rounding import round_ratio
from fleetgen.functions.scores import (
    capacity_factor_heat_score,
    three_point_heat_score,
    two_point_heat_score,
)
from fleetgen.operators.ranking import with_global_row_number, with_peer_statistics
from fleetgen.operators.rollup import aggregate_plant_years, registered
from fleetgen.operators.years import Years

LABEL_COLUMNS = ("plant_name", "fuel_type", "capacity_mw")

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
MONTH_COLUMNS = tuple(f"{name}_mwh" for name in MONTH_NAMES)


def filter_listed_plants(plants: DataFrame) -> DataFrame:
    """Return the plants with a known capacity, which the dashboard lists by default."""
    return plants.filter("capacity_mw IS NOT NULL")


def aggregate_plant_annual(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Return GWh, rounded to 1 decimal, for each of ``plants`` and each year it has data for."""
    return registered(aggregate_plant_years(monthly), plants, *LABEL_COLUMNS).select(
        "plant_id",
        "year",
        *LABEL_COLUMNS,
        to_rounded_gwh("production_mwh").alias("gwh"),
        "n_months",
    )


def build_annual_rows(annual: DataFrame) -> DataFrame:
    """Return one row per plant, with a ``gwh_by_year`` map and its sum as ``total_gwh``."""
    return annual.groupBy("plant_id", *LABEL_COLUMNS).agg(
        expr("map_from_entries(collect_list(struct(year, gwh))) AS gwh_by_year"),
        expr("sum(gwh) AS total_gwh"),
    )


def _gwh_for_year(year: int | str) -> Column:
    return expr(f"zeroifnull(gwh_by_year[{year}])")


def rank_plants(annual: DataFrame, year: int | None) -> DataFrame:
    """Build annual rows with a ``plant_rank``, ordered by GWh in ``year`` descending, then name."""
    by_output = [] if year is None else [_gwh_for_year(year).desc()]
    ranked = with_global_row_number(
        build_annual_rows(annual), [*by_output, "plant_name", "plant_id"], "plant_rank"
    )
    return ranked.withColumn("plant_rank", expr("int(plant_rank)"))


def explode_annual_rows(annual_rows: DataFrame, years: Sequence[int]) -> DataFrame:
    """Explode annual rows over ``years``. Years without output get 0, even after a sale."""
    cells = annual_rows.withColumn("year", explode(lit(list(years)).cast("array<int>")))
    return cells.withColumn("gwh", _gwh_for_year("year")).drop("gwh_by_year")


def pivot_annual_output(annual_rows: DataFrame, years: Years) -> DataFrame:
    """Replace the ``gwh_by_year`` map with one ``gwh_<year>`` column per covered year."""
    year_columns = {f"gwh_{year}": _gwh_for_year(year) for year in years.covered}
    return annual_rows.withColumns(year_columns).drop("gwh_by_year")


def annual_totals(annual: DataFrame) -> DataFrame:
    """Sum GWh per year and append a ``TOTAL`` row, which is present even for empty input."""
    per_year = annual.groupBy("year").agg(F.sum("gwh").alias("gwh"))
    totals = per_year.selectExpr(
        "collect_list(struct(string(year) AS year_label, gwh)) AS years",
        "struct('TOTAL' AS year_label, zeroifnull(sum(gwh)) AS gwh) AS total",
    )
    return totals.selectExpr("inline(concat(sort_array(years), array(total)))")


def compute_annual_heatmap(annual: DataFrame, years: Years) -> DataFrame:
    """Score each full year's positive cells: 0.5 at that year's median, 1 at its maximum."""
    cells = annual.filter(col("year").isin(*years.full)).filter("gwh > 0")
    with_stats = with_peer_statistics(
        cells.select("plant_id", "year", "gwh"), ["year"], "gwh"
    )
    scored = with_stats.withColumn(
        "heat", three_point_heat_score("gwh", 0, "peer_median", "peer_max")
    )
    return scored.selectExpr(
        "plant_id", "year", "gwh", "peer_median AS median_gwh", "heat"
    )


def capacity_factors(annual_rows: DataFrame, years: Years) -> DataFrame:
    """Compute ``cf_pct`` and its ``heat`` score per plant and full year, from the rounded GWh."""
    return (
        explode_annual_rows(annual_rows, years.full)
        .withColumn("cf_pct", annual_capacity_factor(f"gwh * {MWH_PER_GWH}"))
        .withColumn("heat", capacity_factor_heat_score("cf_pct"))
    )


def average_capacity_factors(factors: DataFrame) -> DataFrame:
    """Return the unweighted mean of each plant's rounded factors. Idle years count as 0."""
    mean = round_ratio("sum(cf_pct)", "count(*)").cast("bigint")
    means = factors.groupBy("plant_id").agg(mean.alias("avg_cf_pct"))
    return means.withColumn("heat", capacity_factor_heat_score("avg_cf_pct"))


def pivot_capacity_factors(annual_rows: DataFrame, years: Years) -> DataFrame:
    """Add one capacity factor column per full year, and their mean as ``years.average_label``.

    Return an empty DataFrame if there are no full years.
    """
    if not years.full:
        return annual_rows.limit(0)
    mwh_by_year = {
        str(year): f"zeroifnull(gwh_by_year[{year}]) * {MWH_PER_GWH}"
        for year in years.full
    }
    factors = annual_rows.withColumns(
        {year: annual_capacity_factor(mwh) for year, mwh in mwh_by_year.items()}
    )
    mean = round_ratio(
        " + ".join(f"`{year}`" for year in mwh_by_year), str(len(mwh_by_year))
    ).cast("bigint")
    return factors.withColumn(years.average_label, mean)


def compute_seasonal_means(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Average MWh per plant and calendar month, including partial months but not missing ones."""
    mean = round_ratio("sum(production_mwh)", "count(*)").cast("bigint")
    return (
        registered(monthly, plants)
        .groupBy("plant_id", "month")
        .agg(mean.alias("mean_mwh"))
    )


def pivot_seasonal_means(means: DataFrame) -> DataFrame:
    """Pivot seasonal means to one column per month (0 if missing) and add their sum in GWh."""
    month_columns = [
        expr(f"sum(IF(month = {month}, mean_mwh, 0)) AS {column}")
        for month, column in enumerate(MONTH_COLUMNS, start=1)
    ]
    annual_avg_gwh = to_rounded_gwh("sum(mean_mwh)").alias("annual_avg_gwh")
    return means.groupBy("plant_id").agg(*month_columns, annual_avg_gwh)


def unpivot_seasonal_means(pivoted: DataFrame) -> DataFrame:
    """Unpivot the month columns into twelve rows per plant, with no missing months."""
    cells = pivoted.select(
        "*", posexplode(array(*MONTH_COLUMNS)).alias("month", "mean_mwh")
    )
    return cells.withColumn("month", expr("month + 1")).drop(*MONTH_COLUMNS)


def compute_seasonal_heatmap(means: DataFrame) -> DataFrame:
    """Min-max scale each month's positive means across plants to a score from 0 to 1.

    Other means are displayed as blank cells and get a null ``heat``. ``means`` is read twice.
    """
    monthly_ranges = (
        means.filter("mean_mwh > 0")
        .groupBy("month")
        .agg(F.min("mean_mwh").alias("low"), F.max("mean_mwh").alias("high"))
    )
    heat = when(expr("mean_mwh > 0"), two_point_heat_score("mean_mwh", "low", "high"))
    with_ranges = means.join(broadcast(monthly_ranges), "month", "left")
    return with_ranges.select(*means.columns, heat.alias("heat"))
