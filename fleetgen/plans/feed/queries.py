"""Queries that validate the market feed and track the fetch backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgen.frames import cast_decimals_to_double
from fleetgen.functions.calendar import is_in_days
from fleetgen.operators import backlog, completeness, feed
from fleetgen.session import materialize
from fleetgen.settings import DEFAULT_CALENDAR, RunCalendar
from fleetgen.sources.dataset import Dataset, Source
from fleetgen.sources.landing import LandingZone
from fleetgen.sources.workspace import Workspace


def scan_landed_feed(
    spark: SparkSession, source: Source, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Land the feed as JSON, read back the calendar's days and audit every fetch attempt."""
    data = Dataset.of(spark, source)
    zone = LandingZone(spark, Workspace.at(spark).path("landing"))
    zone.land_rows(data.feed_rows)
    zone.land_attempts(data.fetch_attempts)
    return feed.build_delivery_audit(
        zone.rows(calendar.days), zone.attempts(calendar.days)
    )


def normalize_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each response row into a typed reading and flag whether its plant is registered."""
    data = Dataset.of(spark, source)
    return cast_decimals_to_double(feed.normalize(data.feed_rows, data.plants))


def classify_days(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each requested day by its latest attempt, with the accepted row count and reason."""
    data = Dataset.of(spark, source)
    return feed.classify_requested_days(
        data.fetch_attempts, data.feed_rows, data.plants
    )


def accepted_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid readings: rows for registered plants on complete or partial days."""
    data = Dataset.of(spark, source)
    day_statuses = feed.classify_requested_days(
        data.fetch_attempts, data.feed_rows, data.plants
    )
    return cast_decimals_to_double(
        feed.select_accepted_rows(data.feed_rows, day_statuses, data.plants)
    )


def retry_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the next attempt's outcome per failure type, to show which are worth retrying."""
    data = Dataset.of(spark, source)
    return feed.retry_outcomes(data.fetch_attempts, data.feed_rows, data.plants)


def feed_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile data quality per delivery, including unparseable values that are ingested as zero."""
    data = Dataset.of(spark, source)
    return feed.profile_feed_quality(data.feed_rows, data.plants)


def pending_days(
    spark: SparkSession, source: Source, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the days that the next run must fetch, including gaps to backfill."""
    data = Dataset.of(spark, source)
    return backlog.build_fetch_plan(data.readings, data.fetch_log, calendar)


def fetch_log_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize logged days by status and recommend a rerun if enough are recoverable."""
    return backlog.recommend_retry(Dataset.of(spark, source).fetch_log)


def fetch_log_audit(
    spark: SparkSession, source: Source, calendar: RunCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Audit the fetch log for stale entries (recovered days) and unlogged problems."""
    data = Dataset.of(spark, source)
    stored_days = materialize(
        completeness.daily_completeness(data.readings, data.plants)
    )
    return backlog.audit_fetch_log(stored_days, data.fetch_log, calendar)


def fetch_log_update(
    spark: SparkSession,
    source: Source,
    calendar: RunCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
) -> DataFrame:
    """Classify pending days, merge their statuses into the stored fetch log and read it back."""
    data = Dataset.of(spark, source)
    log = Workspace.at(spark, output).open_log(data)
    pending = backlog.list_days(backlog.pending_days(data.readings, calendar))
    is_pending = is_in_days("request_date", pending)
    attempts = data.fetch_attempts.filter(is_pending)
    feed_rows = data.feed_rows.filter(is_pending)
    day_statuses = materialize(
        feed.classify_requested_days(attempts, feed_rows, data.plants)
    )
    log.write(backlog.merge_fetch_log(log.read(), day_statuses))
    reclassified = day_statuses.select("request_date")
    entries = log.read().join(
        reclassified, col("local_date") == col("request_date"), "left"
    )
    return entries.select(
        "local_date",
        "status",
        col("request_date").isNotNull().alias("regraded"),
        "detail",
    )
