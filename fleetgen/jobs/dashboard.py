"""Publish the dashboard tables using only the stored history and the plant registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, lit

from fleetgen.operators import dashboard, headline
from fleetgen.operators.registry import validate_registry
from fleetgen.operators.rollup import compute_monthly_and_coverage, plant_months
from fleetgen.operators.years import Years, label_years
from fleetgen.session import materialize
from fleetgen.sources.reports import Report, ReportSet

_LABEL_HEADINGS = {"plant_name": "Plant", "fuel_type": "Fuel Type", "capacity_mw": "MW"}


def publish_dashboard(
    target: ReportSet,
    readings: DataFrame,
    plants: DataFrame,
    ranking_year: int | None = None,
    keep_unrated: bool = False,
) -> None:
    """Publish the key metrics and the annual, capacity-factor and seasonal tables as one snapshot.

    The three tables are in long format: one row per cell, with its heat score and plant total or
    average. All sort plants by output in ``ranking_year``, which defaults to the latest full year.
    Set ``keep_unrated`` to include plants with unknown capacity.
    """
    validate_registry(plants, unique=["plant_id"])
    listed_plants = plants if keep_unrated else dashboard.filter_listed_plants(plants)
    monthly, coverage = compute_monthly_and_coverage(readings, plants)
    years = Years.of(monthly)
    annual = dashboard.aggregate_plant_annual(monthly, listed_plants)
    ranked = dashboard.rank_plants(annual, ranking_year or years.latest_full)

    def build_annual_report() -> Report:
        cells = dashboard.explode_annual_rows(ranked, years.covered)
        heatmap = dashboard.compute_annual_heatmap(cells, years).select(
            "plant_id", "year", "heat"
        )
        scored = cells.join(heatmap, ["plant_id", "year"], "left")
        report_df = _sort_by_plant_rank(scored, "year", "gwh", "heat", "total_gwh")
        return Report(report_df, "GWh per plant and year, with each plant's total.")

    def build_capacity_factor_report() -> Report:
        factors = dashboard.capacity_factors(ranked, years)
        means = dashboard.average_capacity_factors(factors).withColumnRenamed(
            "heat", "avg_heat"
        )
        cells = factors.join(means, "plant_id")
        report_df = _sort_by_plant_rank(
            cells, "year", "cf_pct", "heat", "avg_cf_pct", "avg_heat"
        )
        return Report(
            report_df, "Output as a percentage of rated power, per plant and full year."
        )

    def build_seasonal_report() -> Report:
        means = dashboard.compute_seasonal_means(monthly, listed_plants)
        pivoted_means = materialize(
            ranked.join(dashboard.pivot_seasonal_means(means), "plant_id")
        )
        cells = dashboard.compute_seasonal_heatmap(
            dashboard.unpivot_seasonal_means(pivoted_means)
        )
        report_df = _sort_by_plant_rank(
            cells, "month", "mean_mwh", "heat", "annual_avg_gwh"
        )
        return Report(
            report_df,
            "Mean MWh per plant and month of the year, with its typical year.",
        )

    builders = {
        "key_metrics": lambda: Report(
            headline.key_metrics(monthly, coverage, plants, years),
            "The headline figures.",
        ),
        "top_plant": lambda: Report(
            headline.top_plant(monthly, plants, years),
            "The latest full year's largest producer.",
        ),
        "year_labels": lambda: Report(
            label_years(monthly).orderBy("year"),
            "Column titles, with partial years starred.",
        ),
        "annual": build_annual_report,
        "annual_totals": lambda: Report(
            dashboard.annual_totals(annual), "The annual table's totals line."
        ),
        "capacity_factor": build_capacity_factor_report,
        "seasonality": build_seasonal_report,
    }
    target.publish(builders)


def publish_factor_table(
    target: ReportSet, readings: DataFrame, plants: DataFrame
) -> None:
    """Publish capacity factors by year and the annual totals row, in wide format for display."""
    validate_registry(plants, unique=["plant_id"])
    monthly = materialize(plant_months(readings, plants))
    years = Years.of(monthly)
    annual = dashboard.aggregate_plant_annual(
        monthly, dashboard.filter_listed_plants(plants)
    )

    def build_factor_report() -> Report:
        ranked = dashboard.rank_plants(annual, years.latest_full)
        headers = [*map(str, years.full), years.average_label] if years.full else []
        return Report(
            dashboard.pivot_capacity_factors(ranked, years).orderBy("plant_rank"),
            "Output as a percentage of rated power, with a column per full year and their mean.",
            _LABEL_HEADINGS | {header: header for header in headers},
        )

    def build_totals_report() -> Report:
        filters = {str(year): f"year = {year}" for year in years.covered} | {
            "Total": "true"
        }
        sums = annual.selectExpr(
            *(
                f"zeroifnull(sum(IF({cond}, gwh, 0))) AS `{name}`"
                for name, cond in filters.items()
            )
        )
        installed_mw = bround(headline.sum_installed_capacity(plants).scalar()).cast(
            "bigint"
        )
        df = sums.select(lit("TOTAL").alias("Plant"), installed_mw.alias("MW"), "*")
        return Report(
            df, "The annual table's last line: installed MW, GWh per year and overall."
        )

    target.publish(
        {"capacity_factors": build_factor_report, "annual_total": build_totals_report}
    )


def _sort_by_plant_rank(df: DataFrame, period_col: str, *value_cols: str) -> DataFrame:
    result = df.select(
        "plant_rank", "plant_id", *dashboard.LABEL_COLUMNS, period_col, *value_cols
    )
    return result.orderBy("plant_rank", period_col)
