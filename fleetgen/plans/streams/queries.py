"""Queries that run each stream over a replay of its full input table.

The input arrives in batches (waves), out of date order. The stream is stopped after each batch and
restarted from its checkpoint, as it would be by a scheduler, and the query returns its final table.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, find_in_set, lit, pmod

from fleetgen.frames import cast_decimals_to_double
from fleetgen.jobs.ingest import DAYS_PER_CHECKPOINT, Ingest, read_ingested_rows
from fleetgen.operators.backlog import list_days
from fleetgen.operators.rollup import count_and_sum
from fleetgen.schemas import FETCH_ATTEMPTS_SCHEMA, READINGS_SCHEMA
from fleetgen.settings import DEFAULT_CALENDAR, RunCalendar
from fleetgen.sources.dataset import Dataset, Source
from fleetgen.sources.workspace import Workspace
from fleetgen.streaming import deliveries, distinct, readings
from fleetgen.streaming.inbox import Inbox
from fleetgen.streaming.runner import LiveTable

N_WAVES = 3

# Assign readings to batches round-robin in chunks of this many rows, so each spans the full history.
_RUN_LENGTH = 10_000


def _replay_readings(
    dataset: Dataset, workspace: Workspace, table: LiveTable
) -> DataFrame:
    inbox = Inbox(dataset.spark, workspace.path("inbox"), READINGS_SCHEMA)
    batch_index = expr(
        f"pmod(monotonically_increasing_id() div {_RUN_LENGTH}, {N_WAVES})"
    )
    for readings_stream in inbox.replay(dataset.readings, batch_index):
        table.follow(readings_stream)
    return cast_decimals_to_double(table.read())


def stream_ingest(
    spark: SparkSession, source: Source, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Ingest deliveries exactly once as their attempt records arrive; return the ingested totals."""
    dataset = Dataset.of(spark, source)
    workspace = Workspace.at(spark)
    ingest_job = Ingest(workspace.open_history(dataset), workspace.log, dataset.plants)
    request_dates = list_days(dataset.fetch_attempts, "request_date")
    n_batches = max(N_WAVES, math.ceil(len(request_dates) / DAYS_PER_CHECKPOINT))
    batch_index = pmod(
        find_in_set(expr("string(request_date)"), lit(",".join(request_dates))),
        n_batches,
    )

    inbox = Inbox(spark, workspace.path("inbox"), FETCH_ATTEMPTS_SCHEMA)
    checkpoint_dir = workspace.path("checkpoint")
    for attempts_stream in inbox.replay(dataset.fetch_attempts, batch_index):
        deliveries.stream_ingest(
            ingest_job, attempts_stream, dataset.feed_rows_of, calendar, checkpoint_dir
        )
    grouped_rows = read_ingested_rows(ingest_job.history).groupBy(
        "request_date", "local_date", "plant_id"
    )
    return cast_decimals_to_double(grouped_rows.agg(*count_and_sum()))


def stream_day_status(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain the status of each requested day as retries arrive in any order."""
    dataset = Dataset.of(spark, source)
    workspace = Workspace.at(spark)
    status_table = deliveries.DayStatusBoard(
        workspace.path("status"), dataset.feed_rows_of, dataset.plants
    )
    inbox = Inbox(spark, workspace.path("inbox"), FETCH_ATTEMPTS_SCHEMA)
    batch_index = pmod(F.hash("request_date", "attempt"), N_WAVES)
    for attempts_stream in inbox.replay(dataset.fetch_attempts, batch_index):
        status_table.follow(attempts_stream)
    return status_table.read()


def stream_monthly_generation(spark: SparkSession, source: Source) -> DataFrame:
    """Update the plant-month table as readings arrive, including arbitrarily late data."""
    dataset = Dataset.of(spark, source)
    workspace = Workspace.at(spark)
    table = readings.MonthlyGeneration(workspace.path("monthly"), dataset.plants)
    return _replay_readings(dataset, workspace, table)


def stream_distinct_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily totals per plant ID, deduplicating redelivered readings."""
    dataset = Dataset.of(spark, source)
    workspace = Workspace.at(spark)
    table = distinct.DeduplicatedDailyTotals(
        workspace.path("daily"), spark, by_quarter=True
    )
    return _replay_readings(dataset, workspace, table)


def stream_rolling_week(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate output per fuel over seven-day sliding windows."""
    dataset = Dataset.of(spark, source)
    workspace = Workspace.at(spark)
    table = readings.RollingOutput(workspace.path("weeks"), dataset.plants)
    return _replay_readings(dataset, workspace, table)


def stream_silent_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Track when each plant last reported and produced, flagging it after a day of inactivity."""
    dataset = Dataset.of(spark, source)
    workspace = Workspace.at(spark)
    table = readings.PlantActivity(workspace.path("activity"), dataset.plants)
    return _replay_readings(dataset, workspace, table)
