"""Data completeness checks at daily, plant-month and hourly grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, zeroifnull

from fleetgen.frames import as_scalar_subquery
from fleetgen.functions.calendar import (
    HOURS_PER_DAY,
    HAS_VALID_DATE,
    MONTH_START,
    hour_index_to_date,
    to_hour_index,
    hour_index_to_hour,
    month_number,
    format_month_range,
    to_period,
)
from fleetgen.functions.rounding import percent
from fleetgen.operators.profiles import FULL_DAY_BITMASK, reported_hours
from fleetgen.operators.rollup import filter_owned_days, aggregate_plant_days
from fleetgen.settings import DEFAULT_COMPLETENESS_RULE, CompletenessRule


def count_registered_plants(plants: DataFrame) -> Column:
    """Count the plants in the registry, including sold ones."""
    return plants.selectExpr("count(*)").scalar()


def expected_rows(plants: DataFrame, rule: CompletenessRule) -> Column:
    """Return the expected daily row count across all registered plants."""
    return count_registered_plants(plants) * rule.rows_per_plant


def is_complete(n_rows: str, rule: CompletenessRule) -> Column:
    """Check whether a count reaches the rule's share of ``expected_rows``, in exact arithmetic."""
    return expr(f"{n_rows} >= expected_rows * {rule.threshold:f}")


def daily_completeness(
    readings: DataFrame,
    plants: DataFrame,
    rule: CompletenessRule = DEFAULT_COMPLETENESS_RULE,
) -> DataFrame:
    """Count rows and ids per stored day and flag the complete days. All rows are counted."""
    return (
        aggregate_plant_days(readings)
        .groupBy("local_date")
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_ids"))
        .withColumn("expected_rows", expected_rows(plants, rule))
        .withColumn("is_complete", is_complete("n_rows", rule))
    )


def count_rows_per_day(readings: DataFrame) -> DataFrame:
    """Return ``n_rows`` for each stored day. Only the date column is read."""
    return (
        readings.filter(HAS_VALID_DATE)
        .groupBy("local_date")
        .agg(count("*").alias("n_rows"))
    )


def collect_day_counts(readings: DataFrame) -> dict[str, int]:
    """Collect row counts keyed by yyyy-MM-dd date: one entry per day, regardless of fleet size."""
    return dict(
        count_rows_per_day(readings)
        .selectExpr("string(local_date)", "n_rows")
        .collect()
    )


def summarize_completeness(
    day_counts: DataFrame,
    plants: DataFrame,
    rule: CompletenessRule = DEFAULT_COMPLETENESS_RULE,
) -> DataFrame:
    """Return a one-row summary of complete and partial days, given ``n_rows`` per stored day.

    Days with no rows are considered pending and are not counted.
    """
    totals = day_counts.withColumn("expected_rows", expected_rows(plants, rule)).agg(
        count("*").alias("n_days"),
        count_if(is_complete("n_rows", rule)).alias("n_complete"),
    )
    return totals.withColumn("n_plants", count_registered_plants(plants)).select(
        "n_plants",
        expr(f"n_plants * {rule.rows_per_plant} AS expected_rows"),
        "n_days",
        "n_complete",
        expr("n_days - n_complete AS n_partial"),
        zeroifnull(percent("n_complete", "n_days")).alias("complete_pct"),
    )


def coverage(readings: DataFrame) -> DataFrame:
    """Return one row with the count and date range of the readings, before any filtering."""
    stats = readings.selectExpr(
        "count(*) AS n_readings",
        "min(local_date) AS first_date",
        "max(local_date) AS last_date",
    )
    return stats.withColumn("coverage", format_month_range("first_date", "last_date"))


def _compute_expected_hours(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute expected hours per plant and ``month`` over the data's date range, up to any sale."""
    first_month, last_month = (
        month_number(f"year({day})", f"month({day})") for day in ("begin", "end")
    )
    n_days = "datediff(least(last_day(month), end), greatest(month, begin)) + 1"
    return (
        plants.withColumn(
            "span",
            as_scalar_subquery(coverage(readings).select("first_date", "last_date")),
        )
        .selectExpr(
            "*", "span.first_date AS begin", "least(span.last_date, owned_to) AS end"
        )
        .withColumn("n_later_months", last_month - first_month)
        .selectExpr(
            "*",
            "explode(IF(begin <= end, sequence(0, n_later_months), NULL)) AS n_passed",
        )
        .selectExpr("*", "add_months(trunc(begin, 'month'), n_passed) AS month")
        .selectExpr(
            "plant_id", "month", f"({n_days}) * {HOURS_PER_DAY} AS expected_hours"
        )
    )


def plant_month_completeness(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Compare reported and expected hours for every registered plant and month.

    A plant is expected to report from the dataset's first day to its last, or until it was sold.
    """
    reported = (
        filter_owned_days(reported_hours(readings), plants)
        .groupBy("plant_id", expr(f"{MONTH_START} AS month"))
        .agg(expr("int(sum(bit_count(hour_bits))) AS reported_hours"))
    )
    joined = _compute_expected_hours(readings, plants).join(
        reported, ["plant_id", "month"], "left"
    )
    return joined.fillna(0, "reported_hours").select(
        "plant_id",
        to_period("month").alias("period"),
        "expected_hours",
        "reported_hours",
        expr("100 * reported_hours / expected_hours AS complete_pct"),
    )


def missing_hour_gaps(readings: DataFrame, to_midnight: bool = False) -> DataFrame:
    """Find every run of missing hours between two reported hours of the same id.

    With ``to_midnight``, trailing missing hours on the id's last day also count as a gap. Complete
    days that directly follow the previous reported hour have no gaps, so they are filtered out
    before the explode.
    """
    plant_window = "OVER (PARTITION BY plant_id ORDER BY local_date)"
    days = reported_hours(readings)
    if to_midnight:
        sentinel_bit = (
            f"IF(lead(local_date) {plant_window} IS NULL, {1 << HOURS_PER_DAY}, 0)"
        )
        days = days.withColumn("hour_bits", expr(f"hour_bits | {sentinel_bit}"))
    hours = (
        f"filter(sequence(0, {HOURS_PER_DAY}), hour -> bit_get(hour_bits, hour) = 1)"
    )
    gaps = (
        days.withColumn("midnight", to_hour_index("local_date", "0"))
        .selectExpr("*", f"lag(midnight + last_hour) {plant_window} AS carried")
        .filter(f"hour_bits != {FULL_DAY_BITMASK} OR midnight - carried > 1")
        .selectExpr("*", f"{hours} AS hours")
        .selectExpr("*", "posexplode_outer(hours) AS (place, hour)")
        .selectExpr(
            "*", "coalesce(midnight + get(hours, place - 1), carried) + 1 AS gap_start"
        )
        .selectExpr("plant_id", "gap_start", "midnight + hour - gap_start AS n_hours")
    )
    return gaps.filter("n_hours > 0").select(
        "plant_id",
        hour_index_to_date("gap_start").alias("start_date"),
        hour_index_to_hour("gap_start").alias("start_hour"),
        "n_hours",
    )


def refetch_candidates(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Return the missing hours of owned plants per day, and the equivalent MWh at rated capacity.

    Missing hours are counted from a plant's first reported hour to the end of its last stored day.
    Market data is requested in whole days, and ingest never refetches a day that has any rows.
    """
    gaps = missing_hour_gaps(readings, to_midnight=True)
    midnight = f"day_no * {HOURS_PER_DAY}"
    n_hours = f"least(end_hour, {midnight} + {HOURS_PER_DAY}) - greatest(start_hour, {midnight})"
    daily_gaps = (
        gaps.selectExpr("*", "start_hour + n_hours AS end_hour")
        .selectExpr(
            "*",
            f"explode(sequence(0, int((end_hour - 1) div {HOURS_PER_DAY}))) AS day_no",
        )
        .groupBy("plant_id", expr("date_add(start_date, day_no) AS local_date"))
        .agg(expr(f"sum({n_hours}) AS n_hours"))
    )
    return (
        filter_owned_days(daily_gaps, plants, "capacity_mw")
        .groupBy("local_date")
        .agg(
            expr("count(*) AS n_plants"),
            expr("sum(n_hours) AS n_missing_hours"),
            expr("sum(n_hours * greatest(capacity_mw, 0)) AS at_stake_mwh"),
        )
    )
