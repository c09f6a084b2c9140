"""Tests for fetch status classification and the backlog of days to fetch."""

from datetime import date
from decimal import Decimal

import pytest

from fleetgen.operators import backlog, feed
from fleetgen.schemas import (
    FEED_ROWS_SCHEMA,
    FETCH_ATTEMPTS_SCHEMA,
    FETCH_LOG_SCHEMA,
    PLANTS_SCHEMA,
    READINGS_SCHEMA,
)
from fleetgen.settings import CompletenessRule, RunCalendar
from tests.rows import (
    attempt,
    iter_dates,
    make_df,
    to_tuples,
    registry,
    make_response_rows,
    to_sorted_tuples,
)

DAY = "2024-01-01"
COMPLETE_RESPONSE = make_response_rows(DAY, 1, 360)

# With 15 plants, 360 rows are expected and the completeness threshold is 288.
CASES = {
    "just enough rows": (
        [attempt(DAY)],
        make_response_rows(DAY, 1, 288),
        ("ok", 288, ""),
    ),
    "one row short": (
        [attempt(DAY)],
        make_response_rows(DAY, 1, 287) + make_response_rows(DAY, 99),
        ("partial_day", 287, "got 287 rows, expected ~360"),
    ),
    "only other owners' plants": (
        [attempt(DAY)],
        make_response_rows(DAY, 99),
        ("partial_day", 0, "got 0 rows, expected ~360"),
    ),
    "recovers at the third call": (
        [attempt(DAY, 3), attempt(DAY, 3), attempt(DAY, 1, "timeout"), attempt(DAY, 2)],
        COMPLETE_RESPONSE
        + make_response_rows(DAY, 1, 300, number=3)
        + make_response_rows(DAY, 1, number=4),
        ("ok", 300, ""),
    ),
    "ends without rows": (
        [attempt(DAY, 1), attempt(DAY, 2, columns=None)],
        COMPLETE_RESPONSE,
        ("empty_response", 0, "no rows were delivered"),
    ),
    "a long error": (
        [attempt(DAY, error="ş" * 121)],
        COMPLETE_RESPONSE,
        ("api_error", 0, "ş" * 120),
    ),
    "an error without text": (
        [attempt(DAY, error="")],
        COMPLETE_RESPONSE,
        ("api_error", 0, ""),
    ),
    "the name column in another case": (
        [attempt(DAY, columns=["date", "PowerPlantName"])],
        COMPLETE_RESPONSE,
        ("schema_mismatch", 0, "columns received: date, PowerPlantName"),
    ),
    "no total column": (
        [attempt(DAY, columns=["powerPlantName", "hour", "date"])],
        COMPLETE_RESPONSE,
        ("api_error", 0, "columns missing: total"),
    ),
    "a stranger's row without an id": (
        [attempt(DAY)],
        [*COMPLETE_RESPONSE, (DAY, 1, DAY, "0", "UNIT-X", "1")],
        ("api_error", 0, "1 rows lack a valid plant id or date"),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_classifies_requested_day(case):
    attempts, rows, expected = CASES[case]
    plants = make_df(PLANTS_SCHEMA, registry(*range(15)))
    statuses = feed.classify_requested_days(
        make_df(FETCH_ATTEMPTS_SCHEMA, attempts),
        make_df(FEED_ROWS_SCHEMA, rows),
        plants,
    )
    assert to_tuples(statuses, "status", "n_kept", "detail") == [expected]


def test_completeness_rule_is_configurable():
    inputs = make_df(FETCH_ATTEMPTS_SCHEMA, [attempt(DAY)]), make_df(
        FEED_ROWS_SCHEMA, make_response_rows(DAY, 1, 95)
    )
    quarter_hourly_rule = CompletenessRule(rows_per_plant=96, threshold=Decimal(1))
    statuses = feed.classify_requested_days(
        *inputs, make_df(PLANTS_SCHEMA, registry(1)), quarter_hourly_rule
    )
    assert to_tuples(statuses, "detail") == [("got 95 rows, expected ~96",)]


def test_fetch_plan_excludes_days_with_any_stored_reading():
    rows = [("2024-01-01", 0, 1, 1), ("2024-01-03", None, 9, 0), (None, 0, 1, 1)]
    readings = make_df(READINGS_SCHEMA, rows)
    fetch_log = make_df(
        FETCH_LOG_SCHEMA, [("2024-01-02", "api_error"), ("2024-01-03", "partial_day")]
    )
    plan = backlog.build_fetch_plan(
        readings, fetch_log, RunCalendar(date(2024, 1, 1), date(2024, 1, 5))
    )
    assert to_sorted_tuples(plan) == [
        ("2024-01-02", "api_error", True),
        ("2024-01-04", None, False),
    ]


@pytest.mark.parametrize(("as_of", "n_days"), [(1, 0), (10, 0), (11, 1), (31, 21)])
def test_all_days_are_pending_without_readings(as_of, n_days):
    calendar = RunCalendar(date(2024, 1, 10), date(2024, 1, as_of))
    plan = backlog.build_fetch_plan(
        make_df(READINGS_SCHEMA), make_df(FETCH_LOG_SCHEMA), calendar
    )
    assert to_sorted_tuples(plan) == [
        (day, None, False) for day in iter_dates("2024-01-10", n_days)
    ]


@pytest.mark.parametrize(("n_errors", "advised"), [(3, False), (4, True)])
def test_retry_is_recommended_above_five_retryable_days(n_errors, advised):
    statuses = (
        ["api_error"] * n_errors + ["empty_response"] * 2 + ["schema_mismatch"] * 9
    )
    fetch_log = make_df(
        FETCH_LOG_SCHEMA, zip(iter_dates(DAY, len(statuses)), statuses, strict=True)
    )
    assert to_sorted_tuples(
        backlog.recommend_retry(fetch_log), "row_no", "status", "retry_advised"
    ) == [
        (1, "schema_mismatch", advised),
        (2, "api_error", advised),
        (3, "empty_response", advised),
    ]
