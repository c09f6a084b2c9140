"""Plan which days to fetch and maintain the log of failed or incomplete fetches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from fleetgen.operators.feed import DayStatus
from fleetgen.settings import RunCalendar

# Failures that are likely transient, and how many such days are tolerated before advising a retry.
RETRYABLE_STATUSES = (DayStatus.API_ERROR.value, DayStatus.EMPTY_RESPONSE.value)
RETRY_THRESHOLD_DAYS = 5


def build_date_spine(spark: SparkSession, calendar: RunCalendar) -> DataFrame:
    """Return one ``local_date`` row per calendar day, or no rows if the end precedes the start."""
    days = spark.range(calendar.n_days, numPartitions=1)
    return days.selectExpr(f"date_add(DATE '{calendar.start}', int(id)) AS local_date")


def select_distinct_days(df: DataFrame, column: str = "local_date") -> DataFrame:
    return df.select(column).dropna().distinct()


def list_days(df: DataFrame, column: str = "local_date") -> list[str]:
    """Collect a column's distinct dates as sorted yyyy-MM-dd strings, for pruning scans.

    The result size depends on the number of days, not the number of plants.
    """
    days = select_distinct_days(df, column).selectExpr(f"string({column})")
    return sorted(day for (day,) in days.collect())


def pending_days(readings: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return the calendar days with no readings. Partial days count as stored, not pending."""
    days = build_date_spine(readings.sparkSession, calendar)
    return days.join(select_distinct_days(readings), "local_date", "left_anti")


def build_fetch_plan(
    readings: DataFrame, fetch_log: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Return pending days with their logged status, flagging gaps before the latest stored day.

    The unpartitioned window processes only one row per day.
    """
    stored = select_distinct_days(readings).selectExpr(
        "local_date", "local_date AS stored_date"
    )
    pending = (
        build_date_spine(readings.sparkSession, calendar)
        .join(stored, "local_date", "full")
        .selectExpr("*", "max(stored_date) OVER () AS latest_stored")
        .filter("stored_date IS NULL")
    )
    return pending.join(fetch_log, "local_date", "left").selectExpr(
        "local_date",
        "status AS logged_status",
        "(local_date < latest_stored) IS TRUE AS is_gap",
    )


def audit_fetch_log(
    stored_days: DataFrame, fetch_log: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Return the days where the fetch log disagrees with ``completeness.daily_completeness``.

    A logged day that is complete is marked ``recovered``. A partial day or gap with no log entry is
    marked ``unlogged``. ``stored_days`` is read twice.
    """
    gaps = build_fetch_plan(stored_days, fetch_log, calendar).filter("is_gap")
    return (
        stored_days.select("local_date", "n_rows", "is_complete")
        .union(gaps.selectExpr("local_date", "0", "false"))
        .join(fetch_log, "local_date", "left")
        .filter("is_complete = (status IS NOT NULL)")
        .selectExpr(
            "local_date",
            "status AS logged_status",
            "n_rows",
            "IF(is_complete, 'recovered', 'unlogged') AS finding",
        )
    )


def merge_fetch_log(fetch_log: DataFrame, day_statuses: DataFrame) -> DataFrame:
    """Merge new statuses into the fetch log: delete days that are ok and upsert the rest."""
    updates = day_statuses.selectExpr("request_date AS local_date", "status", "detail")
    unchanged = fetch_log.join(updates, "local_date", "left_anti")
    return unchanged.unionByName(updates.filter(f"status != '{DayStatus.OK}'"))


def count_by_status(fetch_log: DataFrame) -> DataFrame:
    """Count days per status, ranked most frequent first. The window has one row per status."""
    counts = fetch_log.groupBy("status").agg(count("*").alias("n_days"))
    return counts.selectExpr(
        "*", "row_number() OVER (ORDER BY n_days DESC, status) AS row_no"
    )


def format_status_summary(fetch_log: DataFrame) -> Column:
    """Format the status counts as one line, such as ``api_error: 7, partial_day: 2``."""
    items = "sort_array(collect_list(struct(row_no, status || ': ' || n_days AS text))).text"
    summary = f"IF(count(*) > 0, array_join({items}, ', '), 'None logged')"
    return count_by_status(fetch_log).selectExpr(summary).scalar()


def recommend_retry(
    fetch_log: DataFrame, threshold_days: int = RETRY_THRESHOLD_DAYS
) -> DataFrame:
    """Return status counts, advising a retry if more than ``threshold_days`` days are retryable."""
    return (
        count_by_status(fetch_log)
        .selectExpr(
            "*",
            f"sum(IF(status IN {RETRYABLE_STATUSES}, n_days, 0)) OVER () AS n_retry_days",
        )
        .selectExpr("*", f"n_retry_days > {threshold_days} AS retry_advised")
    )
