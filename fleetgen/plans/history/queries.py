"""Jobs that modify the stored history. Each reads back what it wrote and reports on it."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fleetgen.frames import cast_decimals_to_double
from fleetgen.functions.energy import sum_readings
from fleetgen.jobs.corrections import backfill, refetch
from fleetgen.jobs.csv_import import import_exports
from fleetgen.jobs.daily_run import daily_run
from fleetgen.jobs.ingest import Ingest, graded_days, read_ingested_rows
from fleetgen.jobs.monthly_table import MonthlyTable
from fleetgen.operators import feed
from fleetgen.operators.revisions import find_restatements
from fleetgen.operators.rollup import (
    PLANT_DAY_KEYS,
    compute_control_totals,
    count_and_sum,
    aggregate_plant_days,
)
from fleetgen.schemas import READINGS_SCHEMA
from fleetgen.settings import DEFAULT_CALENDAR, RunCalendar
from fleetgen.sources import history_csv
from fleetgen.sources.dataset import Dataset, Source
from fleetgen.sources.history import Origin
from fleetgen.sources.workspace import Workspace


class SimulatedFailure(Exception):
    """Raised to deliberately interrupt an ingest and test its recovery."""


def fetch_and_report(
    spark: SparkSession,
    source: Source,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job: ingest pending days, publish all reports and return the final totals."""
    report = daily_run(Dataset.of(spark, source), Workspace.at(spark, output), calendar)
    return cast_decimals_to_double(report.totals)


def run_outcome(
    spark: SparkSession,
    source: Source,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job and return the pending days' outcomes and whether a rerun is needed."""
    report = daily_run(Dataset.of(spark, source), Workspace.at(spark, output), calendar)
    return report.outcome.as_frame(spark)


def incremental_ingest(
    spark: SparkSession,
    source: Source,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Ingest missing days into a standalone copy of the history and return plant-day totals."""
    dataset = Dataset.of(spark, source)
    workspace = Workspace.at(spark, output)
    history = workspace.open_history(dataset, copy=True)
    Ingest(history, workspace.log, dataset.plants).run(
        dataset.fetch_attempts, dataset.feed_rows, calendar
    )
    return cast_decimals_to_double(aggregate_plant_days(history.read()))


def ingest_restart(
    spark: SparkSession, source: Source, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Simulate failure recovery: interrupt an ingest before its last checkpoint, then restart it.

    Returns the final stored totals for each processed day, which match an uninterrupted run's.
    """
    dataset = Dataset.of(spark, source)
    workspace = Workspace.at(spark)
    workspace.open_history(dataset)

    def fail_on_last_batch(progress: dict) -> None:
        if not progress["remaining_days"]:
            raise SimulatedFailure

    for hook in (fail_on_last_batch, None):
        ingest_job = Ingest(
            workspace.history, workspace.log, dataset.plants, before_checkpoint=hook
        )
        with suppress(SimulatedFailure):
            ingest_job.run(dataset.fetch_attempts, dataset.feed_rows, calendar)

    history = workspace.history
    totals_df = (
        read_ingested_rows(history).groupBy("request_date").agg(*count_and_sum())
    )
    day_status_df = graded_days(history).selectExpr(
        "request_date", f"{feed.IS_ACCEPTED} AS accepted"
    )
    return cast_decimals_to_double(
        day_status_df.join(totals_df, "request_date", "left").fillna(0)
    )


def refetch_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert all accepted deliveries by hour into a history copy and return plant-day totals."""
    dataset = Dataset.of(spark, source)
    workspace = Workspace.at(spark, output)
    history = workspace.open_history(dataset, copy=True)
    refetch(
        history,
        workspace.log,
        dataset.fetch_attempts,
        dataset.feed_rows,
        dataset.plants,
    )
    daily_df = aggregate_plant_days(
        history.read(), expr(f"count_if({Origin.FEED.matches}) AS n_incoming")
    )
    return cast_decimals_to_double(
        daily_df.select(*PLANT_DAY_KEYS, "n_rows", "n_incoming", "production_mwh")
    )


def restatement_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-plant differences between each stored day and its latest accepted delivery."""
    dataset = Dataset.of(spark, source)
    restatements_df = find_restatements(
        dataset.readings, dataset.fetch_attempts, dataset.feed_rows, dataset.plants
    )
    return cast_decimals_to_double(restatements_df)


def archive_backfill(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill missing hours from archived CSV exports and return the affected plant-days."""
    dataset = Dataset.of(spark, source)
    history = Workspace.at(spark, output).open_history(dataset)
    archive_df = history_csv.filter_valid_lines(
        history_csv.parse_lines(dataset.history_lines)
    )
    daily_df = aggregate_plant_days(
        history.read_days(backfill(history, archive_df)),
        expr(f"count_if({Origin.ARCHIVE.matches}) AS n_added"),
        sum_readings(Origin.ARCHIVE.matches).alias("added_mwh"),
    )
    backfilled_df = cast_decimals_to_double(daily_df.filter("n_added > 0"))
    return backfilled_df.select(
        *PLANT_DAY_KEYS, "n_added", "added_mwh", "n_rows", "production_mwh"
    )


def monthly_incremental_refresh(
    spark: SparkSession,
    source: Source,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Build the monthly table, ingest pending days and merge in the affected plant-months."""
    dataset = Dataset.of(spark, source)
    workspace = Workspace.at(spark, output)
    history = workspace.open_history(dataset)
    table = MonthlyTable(spark, workspace.path("monthly"), history, dataset.plants)
    table.refresh()
    ingest_job = Ingest(history, workspace.log, dataset.plants)
    ingest_job.run(
        dataset.fetch_attempts, dataset.feed_rows, calendar, days_per_checkpoint=None
    )
    table.refresh()
    return cast_decimals_to_double(table.read().drop("n_rows"))


def import_history_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Stage archived exports as files, import them into a new history and return its readings."""
    workspace = Workspace.at(spark)
    exports_dir = workspace.path("exports")
    history_csv.write_lines(Dataset.of(spark, source).history_lines, exports_dir)
    import_exports(exports_dir, workspace.history, workspace.quarantine)
    return cast_decimals_to_double(
        workspace.history.read().select(*READINGS_SCHEMA.names)
    )


def csv_line_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the import and count each export's lines by outcome and reason."""
    parsed_df = history_csv.parse_lines(Dataset.of(spark, source).history_lines)
    return parsed_df.groupBy("file_name", "outcome", "reason").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def export_history_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the history as CSV, read the files back and return control totals per plant ID."""
    export_dir = Workspace.at(spark, output).path("export")
    history_csv.export_readings(
        Dataset.of(spark, source).readings, export_dir, gzip=True
    )
    return cast_decimals_to_double(
        compute_control_totals(history_csv.read_export(spark, export_dir))
    )
