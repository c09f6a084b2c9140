"""Completeness and plausibility checks on the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from fleetgen.frames import cast_decimals_to_double
from fleetgen.jobs.curate import publish_curated
from fleetgen.operators import completeness, curation, meter_audits, sampling, sketches
from fleetgen.sources.dataset import Dataset, Source
from fleetgen.sources.reports import Report
from fleetgen.sources.workspace import Workspace


def history_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and date range of the stored readings."""
    return completeness.coverage(Dataset.of(spark, source).readings)


def daily_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows and plant IDs per stored day, flagging days below 80% of the expected rows."""
    dataset = Dataset.of(spark, source)
    return completeness.daily_completeness(dataset.readings, dataset.plants)


def completeness_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the counts of complete and partial days in one row, for monitoring."""
    dataset = Dataset.of(spark, source)
    daily_counts_df = completeness.count_rows_per_day(dataset.readings)
    return cast_decimals_to_double(
        completeness.summarize_completeness(daily_counts_df, dataset.plants)
    )


def plant_month_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of hours reported per plant-month, exposing gaps that fleet counts hide."""
    dataset = Dataset.of(spark, source)
    return completeness.plant_month_completeness(dataset.readings, dataset.plants)


def missing_hour_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find each plant ID's ranges of consecutive missing hours, as targets for refetching."""
    return completeness.missing_hour_gaps(Dataset.of(spark, source).readings)


def refetch_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Prioritize days to refetch by the potential output of their missing hours."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        completeness.refetch_candidates(dataset.readings, dataset.plants)
    )


def repeated_readings_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much duplicate rows, which the rollup sums, could inflate each plant-month."""
    return cast_decimals_to_double(
        meter_audits.summarize_duplicate_readings(Dataset.of(spark, source).readings)
    )


def stuck_meter_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of six or more hours in which a meter reports the same positive value."""
    return cast_decimals_to_double(
        meter_audits.stuck_meter_runs(Dataset.of(spark, source).readings)
    )


def over_capacity_days(spark: SparkSession, source: Source) -> DataFrame:
    """Find days with physically impossible output, such as a spike or a grid-wide total."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        meter_audits.over_capacity_days(dataset.readings, dataset.plants)
    )


def curate_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the valid plant-hours, quarantine the rest and return monthly totals for both."""
    dataset = Dataset.of(spark, source)
    target = Workspace.at(spark, output).curated
    published_df = publish_curated(
        target, dataset.readings, dataset.plants, dataset.plant_id_changes
    )
    return cast_decimals_to_double(curation.aggregate_by_outcome(published_df))


def stratified_audit_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Draw a reproducible random sample of 24 readings per plant ID and year."""
    dataset = Dataset.of(spark, source)
    is_parquet = dataset.parquet_path("readings") is not None
    row_id = sampling.file_row_id() if is_parquet else sampling.scan_row_id()
    return cast_decimals_to_double(sampling.stratified_sample(dataset.readings, row_id))


def approx_output_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of individual readings per fuel and year."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        sketches.estimate_output_quantiles(dataset.readings, dataset.plants)
    )


def approx_reported_hours(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct IDs and plant-hours over any span."""
    readings_df = Dataset.of(spark, source).readings
    store = Workspace.at(spark, output).report_set("sketches", "parquet")
    sketch_report = Report(
        sketches.build_monthly_sketches(readings_df),
        "Mergeable sketches of each month.",
    )
    store.publish({"months": lambda: sketch_report})
    return sketches.estimate_distinct_counts(store.read("months"))
