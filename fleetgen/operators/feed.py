"""Parse the market's raw daily responses into validated readings."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, broadcast, count, expr, lit

from fleetgen.frames import prevent_inlining
from fleetgen.functions.parsing import (
    mwh_or_zero,
    parse_date,
    parse_hour,
    parse_mwh,
    plant_id_in_name,
)
from fleetgen.operators.completeness import expected_rows, is_complete
from fleetgen.operators.joins import lookup_join
from fleetgen.settings import DEFAULT_COMPLETENESS_RULE, CompletenessRule

DELIVERY_KEYS = ["request_date", "attempt"]

# Required response columns, as named by the market API.
NAME_COLUMN = "powerPlantName"
VALUE_COLUMNS = ("date", "hour", "total")

ERROR_DETAIL_LENGTH = 120


class DayStatus(StrEnum):
    OK = "ok"
    PARTIAL_DAY = "partial_day"
    EMPTY_RESPONSE = "empty_response"
    SCHEMA_MISMATCH = "schema_mismatch"
    API_ERROR = "api_error"


# SQL predicate for the day statuses whose rows may be stored.
IS_ACCEPTED = f"status IN ('{DayStatus.OK}', '{DayStatus.PARTIAL_DAY}')"

# Delivery validation rules as (status, SQL failure condition, SQL detail message to log).
# The first matching rule sets the status; a delivery that matches none is ok.
_VALIDATION_RULES = (
    (
        DayStatus.API_ERROR,
        "error_text IS NOT NULL",
        f"substring(error_text, 1, {ERROR_DETAIL_LENGTH})",
    ),
    (DayStatus.EMPTY_RESPONSE, "n_rows IS NULL", "'no rows were delivered'"),
    (
        DayStatus.SCHEMA_MISMATCH,
        f"NOT array_contains(listed, '{NAME_COLUMN}')",
        "'columns received: ' || array_join(listed, ', ')",
    ),
    (
        DayStatus.API_ERROR,
        "size(missing) > 0",
        "'columns missing: ' || array_join(missing, ', ')",
    ),
    (
        DayStatus.API_ERROR,
        "n_unreadable > 0",
        "format_string('%d rows lack a valid plant id or date', n_unreadable)",
    ),
    (
        DayStatus.PARTIAL_DAY,
        "NOT is_complete",
        "format_string('got %d rows, expected ~%d', n_registered, expected_rows)",
    ),
)


def parse_feed_rows(feed_rows: DataFrame) -> DataFrame:
    """Parse response rows into readings. Malformed keys become null and malformed values 0."""
    return feed_rows.select(
        *DELIVERY_KEYS,
        parse_date("date_text").alias("local_date"),
        parse_hour("hour_text").alias("local_hour"),
        prevent_inlining(plant_id_in_name("power_plant_name")).alias("plant_id"),
        mwh_or_zero("total_text").alias("production_mwh"),
    )


def _select_registered_ids(plants: DataFrame) -> DataFrame:
    return plants.selectExpr("plant_id", "true AS registered")


def normalize(feed_rows: DataFrame, plants: DataFrame) -> DataFrame:
    """Parse every response row and flag it as ``registered`` if its plant is in the portfolio."""
    parsed = parse_feed_rows(feed_rows)
    flagged = lookup_join(parsed, _select_registered_ids(plants), ["plant_id"], "left")
    return flagged.selectExpr(*parsed.columns, "registered IS NOT NULL AS registered")


def get_latest_attempts(attempts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each day's latest attempt, which supersedes earlier ones. Supports streaming input."""
    latest = expr(
        "max_by(struct(attempt, error_text, column_names), attempt) AS latest"
    )
    per_day = attempts.groupBy("request_date").agg(latest, *extra_aggs)
    return per_day.select("*", "latest.*").drop("latest")


def _count_delivery_rows(feed_rows: DataFrame, plants: DataFrame) -> DataFrame:
    """Count rows per delivery, pre-aggregating so each plant's name and date are parsed once."""
    per_plant = (
        feed_rows.groupBy(*DELIVERY_KEYS, "power_plant_name", "date_text")
        .agg(expr("count(*) AS n_rows"))
        .withColumn("plant_id", plant_id_in_name("power_plant_name"))
        .select(
            *DELIVERY_KEYS,
            "plant_id",
            parse_date("date_text").alias("local_date"),
            "n_rows",
        )
    )
    return (
        per_plant.join(_select_registered_ids(plants), "plant_id", "left")
        .groupBy(*DELIVERY_KEYS)
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr(
                "sum(IF(plant_id IS NULL OR local_date IS NULL, n_rows, 0)) AS n_unreadable"
            ),
            expr("sum(IF(registered, n_rows, 0)) AS n_registered"),
        )
    )


def classify_attempts(
    attempts: DataFrame,
    feed_rows: DataFrame,
    plants: DataFrame,
    rule: CompletenessRule = DEFAULT_COMPLETENESS_RULE,
) -> DataFrame:
    """Add ``status``, ``n_kept`` and ``detail`` to deduplicated attempts, based on their own rows.

    A single row without a plant id or a date rejects the delivery even if it is another owner's,
    since it indicates that the response format has changed. Partial days are accepted but flagged.
    """
    status_cases = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition, _ in _VALIDATION_RULES
    )
    detail_cases = " ".join(
        f"WHEN {condition} THEN {detail}" for _, condition, detail in _VALIDATION_RULES
    )
    classified = (
        attempts.join(_count_delivery_rows(feed_rows, plants), DELIVERY_KEYS, "left")
        .withColumn("expected_rows", expected_rows(plants, rule))
        .withColumn("is_complete", is_complete("n_registered", rule))
        .selectExpr("*", "array_compact(coalesce(column_names, array())) AS listed")
        .withColumn("missing", array_except(lit(list(VALUE_COLUMNS)), "listed"))
        .selectExpr("*", f"CASE {status_cases} ELSE '{DayStatus.OK}' END AS status")
        .selectExpr(
            *attempts.columns,
            "status",
            f"IF({IS_ACCEPTED}, n_registered, 0) AS n_kept",
            f"CASE {detail_cases} ELSE '' END AS detail",
        )
    )
    return classified.drop("error_text", "column_names")


def classify_requested_days(
    attempts: DataFrame,
    feed_rows: DataFrame,
    plants: DataFrame,
    rule: CompletenessRule = DEFAULT_COMPLETENESS_RULE,
) -> DataFrame:
    """Return one row per requested day with ``attempt``, ``status``, ``n_kept`` and ``detail``."""
    return classify_attempts(get_latest_attempts(attempts), feed_rows, plants, rule)


def retry_outcomes(
    attempts: DataFrame,
    feed_rows: DataFrame,
    plants: DataFrame,
    rule: CompletenessRule = DEFAULT_COMPLETENESS_RULE,
) -> DataFrame:
    """Count attempts by their status and the status of the day's next attempt (null if none)."""
    return (
        classify_attempts(
            attempts.dropDuplicates(DELIVERY_KEYS), feed_rows, plants, rule
        )
        .selectExpr(
            "*",
            "lead(status) OVER (PARTITION BY request_date ORDER BY attempt) AS next",
        )
        .groupBy("status", expr("next AS next_status"))
        .agg(count("*").alias("n_attempts"))
    )


def select_accepted_rows(
    feed_rows: DataFrame, day_statuses: DataFrame, plants: DataFrame
) -> DataFrame:
    """Return the readings of registered plants from each accepted day's latest attempt.

    Rows keep their own date, which may differ from the request date, and are not deduplicated.
    ``day_statuses`` has at most one row per calendar day, so it is broadcast.
    """
    accepted_keys = day_statuses.filter(IS_ACCEPTED).select(*DELIVERY_KEYS)
    parsed = parse_feed_rows(
        feed_rows.join(broadcast(accepted_keys), DELIVERY_KEYS, "left_semi")
    )
    registered_rows = lookup_join(
        parsed, plants.select("plant_id"), ["plant_id"], "left_semi"
    )
    return registered_rows.select(*parsed.columns)


def build_delivery_audit(feed_rows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build an audit row for every API call that produced feed rows, an attempt record or both."""
    per_name = feed_rows.groupBy(*DELIVERY_KEYS, "power_plant_name").agg(
        expr("count(*) AS n_rows"), expr("count(total_text) AS n_totals")
    )
    delivery_stats = per_name.groupBy(*DELIVERY_KEYS).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("count(power_plant_name) AS n_names"),
        expr("sum(n_rows - n_totals) AS n_null_totals"),
    )
    attempt_stats = attempts.groupBy(*DELIVERY_KEYS).agg(
        expr("bool_or(error_text IS NOT NULL) AS raised"),
        expr("max(array_size(column_names)) AS n_columns"),
    )
    return attempt_stats.join(delivery_stats, DELIVERY_KEYS, "full").selectExpr(
        *DELIVERY_KEYS,
        "raised IS NOT NULL AS recorded",
        "coalesce(raised, false) AS raised",
        "n_columns",
        *(
            f"zeroifnull({name}) AS {name}"
            for name in ("n_rows", "n_names", "n_null_totals")
        ),
    )


def profile_feed_quality(feed_rows: DataFrame, plants: DataFrame) -> DataFrame:
    """Count data quality failures per delivery. A row may fail several checks."""
    parsed = feed_rows.select(
        *DELIVERY_KEYS,
        plant_id_in_name("power_plant_name").alias("plant_id"),
        parse_date("date_text").alias("day"),
        parse_hour("hour_text").alias("hour"),
        parse_mwh("total_text").alias("mwh"),
    )
    checks = {
        "n_bad_date": "day IS NULL",
        "n_other_date": "day != request_date",
        "n_bad_hour": "hour IS NULL",
        "n_bad_total": "mwh IS NULL",
        "n_negative": "mwh < 0",
    }
    per_plant = parsed.groupBy(*DELIVERY_KEYS, "plant_id").agg(
        expr("count(*) AS n_rows"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in checks.items()
        ),
    )
    return (
        per_plant.join(_select_registered_ids(plants), "plant_id", "left")
        .groupBy(*DELIVERY_KEYS)
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(IF(plant_id IS NULL, n_rows, 0)) AS n_bad_name"),
            expr(
                "sum(IF(plant_id IS NULL OR registered, 0, n_rows)) AS n_unregistered"
            ),
            *(F.sum(name).alias(name) for name in checks),
        )
    )
