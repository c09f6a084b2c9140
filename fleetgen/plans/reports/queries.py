"""Monthly reports and reconciliation against the companies' published totals."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from fleetgen.frames import cast_decimals_to_double
from fleetgen.jobs import publish
from fleetgen.operators import caveats, gap_breakdown, reconciliation, reports
from fleetgen.operators.registry import validate_registry
from fleetgen.operators.rollup import plant_months, with_plant_attributes
from fleetgen.session import materialize
from fleetgen.settings import DEFAULT_CALENDAR, RunCalendar
from fleetgen.sources.dataset import Dataset, Source
from fleetgen.sources.wide_csv import read_wide
from fleetgen.sources.workspace import Workspace

_MONTHLY_REPORTS = ("summary", "by_plant", "plant_pivot", "by_fuel")


def _get_plant_months(dataset: Dataset) -> DataFrame:
    return plant_months(dataset.readings, dataset.plants)


def monthly_generation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plant's monthly output during its ownership period."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        with_plant_attributes(_get_plant_months(dataset), dataset.plants)
    )


def fleet_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return total fleet output per month."""
    return cast_decimals_to_double(
        reports.fleet_monthly(_get_plant_months(Dataset.of(spark, source)))
    )


def fuel_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return output per month and fuel."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        reports.aggregate_fuel_monthly(_get_plant_months(dataset), dataset.plants)
    )


def by_plant_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the analysts' main table as CSV, by month and plant name, and return its rows."""
    dataset = Dataset.of(spark, source)
    report_df = reports.by_plant(_get_plant_months(dataset), dataset.plants)
    target = Workspace.at(spark, output).report_set("by_plant", "csv")
    target.publish({"by_plant": lambda: publish.build_by_plant_report(report_df)})
    return cast_decimals_to_double(report_df)


def plant_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cells of the month-by-plant pivot, with 0 where a plant has no output."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        reports.build_pivot_cells(_get_plant_months(dataset), dataset.plants)
    )


def plant_pivot_wide(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the month-by-plant pivot as CSV with one column per plant and read its lines back."""
    dataset = Dataset.of(spark, source)
    pivot_dir = Workspace.at(spark, output).path("fleet_pivot")
    publish.publish_fleet_pivot(pivot_dir, dataset.readings, dataset.plants)
    return read_wide(spark, pivot_dir).selectExpr(
        "cells[0] AS line_label",
        "array_join(slice(cells, 2, size(cells)), '|') AS cells",
    )


def raw_hourly_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return an audit extract of the earliest 50,000 readings, with plant names."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(reports.raw_sample(dataset.readings, dataset.plants))


def dataset_metadata(
    spark: SparkSession,
    source: Source,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    notes: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Return the pull date, coverage, completeness and logged issues as field-value rows."""
    dataset = Dataset.of(spark, source)
    return reports.build_dataset_metadata(
        dataset.readings, dataset.plants, dataset.fetch_log, calendar, notes
    )


def dataset_caveats(spark: SparkSession, source: Source) -> DataFrame:
    """List caveats: start date, partial years, missing fuels and plants with misleading figures."""
    dataset = Dataset.of(spark, source)
    (first_day,) = dataset.readings.selectExpr("string(min(local_date))").first()
    monthly_df = materialize(_get_plant_months(dataset))
    return cast_decimals_to_double(
        caveats.caveats(first_day, monthly_df, dataset.plants, dataset.annual_reports)
    )


def plant_reference(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the registry, publish it as CSV and read it back."""
    plants_df = Dataset.of(spark, source).plants
    validate_registry(plants_df)
    target = Workspace.at(spark, output).report_set("registry", "csv")
    target.publish(
        {"plant_reference": lambda: publish.build_plant_list_report(plants_df)}
    )
    return cast_decimals_to_double(target.read("plant_reference"))


def publish_reports(
    spark: SparkSession,
    source: Source,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Publish a new snapshot of all reports and read back each one's row count and total output."""
    dataset = Dataset.of(spark, source)
    target = Workspace.at(spark, output).reports
    publish.publish_reports(
        target,
        dataset.readings,
        dataset.plants,
        dataset.annual_reports,
        dataset.fetch_log,
        calendar,
    )

    def compute_report_totals(report_name: str) -> DataFrame:
        total_mwh = (
            zeroifnull(F.sum("production_mwh"))
            if report_name in _MONTHLY_REPORTS
            else lit(None)
        )
        return target.read(report_name).agg(
            lit(report_name).alias("report"),
            count("*").alias("n_rows"),
            total_mwh.cast("double").alias("total_mwh"),
        )

    return reduce(DataFrame.unionByName, map(compute_report_totals, target.guide()))


def run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored history's control totals: plants with output, months and total GWh."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        reports.summarize_run(_get_plant_months(dataset), dataset.plants)
    )


def reported_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the published totals, one row per company, year and entry."""
    return cast_decimals_to_double(
        reconciliation.reported_totals(Dataset.of(spark, source).annual_reports)
    )


def fuel_annual(spark: SparkSession, source: Source) -> DataFrame:
    """Return metered GWh per year and fuel."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        reconciliation.aggregate_fuel_annual(_get_plant_months(dataset), dataset.plants)
    )


def reconcile_reported(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile metered and published GWh per year and fuel, assigning each difference a band."""
    dataset = Dataset.of(spark, source)
    reconciled_df = reconciliation.reconcile_fleet(
        _get_plant_months(dataset), dataset.plants, dataset.annual_reports
    )
    return cast_decimals_to_double(reconciled_df)


def reported_gap_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each reconciliation difference by spikes, retired IDs and missing hours."""
    dataset = Dataset.of(spark, source)
    reconciled_df = reconciliation.reconcile_fleet(
        _get_plant_months(dataset), dataset.plants, dataset.annual_reports
    )
    causes_df = gap_breakdown.quantify_known_causes(
        dataset.readings, dataset.plants, dataset.plant_id_changes
    )
    return cast_decimals_to_double(
        gap_breakdown.break_down_differences(reconciled_df, causes_df)
    )


def company_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile metered and published GWh per company, to trace differences to their source."""
    dataset = Dataset.of(spark, source)
    reconciled_df = reconciliation.reconcile_companies(
        _get_plant_months(dataset), dataset.plants, dataset.annual_reports
    )
    return cast_decimals_to_double(reconciled_df)


def net_monthly_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate net output per plant and month, scaled so each year sums to its published total."""
    dataset = Dataset.of(spark, source)
    monthly_df = materialize(_get_plant_months(dataset))
    return cast_decimals_to_double(
        reconciliation.allocate_net_monthly(
            monthly_df, dataset.plants, dataset.annual_reports
        )
    )
