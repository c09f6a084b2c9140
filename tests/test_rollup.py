"""Tests for per-plant monthly aggregation and the monthly reports."""

from datetime import date

import pytest

from fleetgen.operators import reports
from fleetgen.operators.rollup import plant_months, with_plant_attributes
from fleetgen.schemas import FETCH_LOG_SCHEMA, PLANTS_SCHEMA, READINGS_SCHEMA
from fleetgen.settings import RunCalendar
from tests.rows import (
    make_df,
    make_hourly_readings,
    to_tuples,
    registry,
    to_sorted_tuples,
)


@pytest.mark.parametrize("huge", [False, True])
def test_monthly_total_sums_owned_days_before_rounding(request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    plants = make_df(PLANTS_SCHEMA, [(1, "Sold", "Wind", 5, None, "2024-01-15")])
    readings = [
        ("2023-12-31", 23, 1, 0.04),
        ("2023-12-31", 23, 1, 0.04),
        ("2024-01-01", None, 1, -0.1),
        ("2024-01-15", 23, 1, 0.35),
        ("2024-01-16", 0, 1, 100),
        ("2024-02-01", 0, 1, 100),
        (None, 0, 1, 100),
        ("2024-02-01", 0, 2, 0.35),
    ]
    monthly = with_plant_attributes(
        plant_months(make_df(READINGS_SCHEMA, readings), plants), plants
    )
    assert to_sorted_tuples(monthly, "period", "plant_name", "production_mwh") == [
        ("2023-12", "Sold", 0.1),
        ("2024-01", "Sold", 0.2),
        ("2024-02", None, 0.4),
    ]


@pytest.fixture
def fleet():
    plants = make_df(
        PLANTS_SCHEMA, [(1, "a.b", "Wind"), (2, "A.B", "Solar"), (3, "Idle", "Wind")]
    )
    readings = [
        ("2024-01-01", 0, 1, 1),
        ("2024-02-01", 0, 1, 2),
        ("2024-02-01", 0, 2, 4),
    ]
    unregistered_readings = [("2024-02-01", 0, 0, 8), ("2024-03-01", 0, 0, 16)]
    return (
        plant_months(
            make_df(READINGS_SCHEMA, readings + unregistered_readings), plants
        ),
        plants,
    )


def test_unregistered_plants_count_in_fleet_totals_but_not_fuel_totals(fleet):
    monthly, plants = fleet
    assert to_sorted_tuples(reports.fleet_monthly(monthly)) == [
        ("2024-01", 1, 1),
        ("2024-02", 14, 2),
        ("2024-03", 16, 3),
    ]
    assert to_sorted_tuples(reports.aggregate_fuel_monthly(monthly, plants)) == [
        ("2024-01", "Wind", 1, 1),
        ("2024-02", "Solar", 4, 2),
        ("2024-02", "Wind", 2, 3),
    ]


def test_by_plant_sorts_names_by_code_point_with_unregistered_last(fleet):
    report_rows = to_tuples(reports.by_plant(*fleet), "row_no", "plant_name")
    assert report_rows == [(1, "a.b"), (2, "A.B"), (3, "a.b"), (4, None), (5, None)]


def test_wide_pivot_is_case_sensitive_and_fills_gaps_with_zero(fleet):
    pivot_df = reports.wide_pivot(*fleet, ["a.b", "A.B", "Idle", "a.b"])
    assert pivot_df.columns == ["period", "a.b", "A.B", "Idle"]
    assert to_tuples(pivot_df) == [("2024-01", 1, 0, 0), ("2024-02", 2, 4, 0)]


@pytest.mark.parametrize("n_rows", [1, 3, 4, 5, 6, 9])
def test_raw_sample_returns_earliest_rows_with_nulls_last(n_rows):
    sorted_rows = [
        ("2024-01-01", 0, 1, 1),
        ("2024-01-01", 0, 1, 1),
        ("2024-01-01", 0, 2, -1),
        ("2024-01-01", None, 1, 0),
        ("2024-03-02", 5, 1, 0),
        (None, 0, 1, 0),
        (None, None, 1, 0),
    ]
    sample = reports.raw_sample(
        make_df(READINGS_SCHEMA, sorted_rows[::-1]),
        make_df(PLANTS_SCHEMA, registry(1)),
        n_rows,
    )
    assert (
        to_tuples(sample.orderBy("row_no"), *READINGS_SCHEMA.names)
        == sorted_rows[:n_rows]
    )


def test_metadata_counts_only_stored_days_and_appends_notes():
    readings = make_hourly_readings(1, "2024-01-01", [1] * 43) + make_hourly_readings(
        9, "2024-01-04", [1] * 20
    )
    statuses = ["partial_day", "empty_response", "api_error", "partial_day"]
    metadata = reports.build_dataset_metadata(
        make_df(READINGS_SCHEMA, readings),
        make_df(PLANTS_SCHEMA, registry(1)),
        make_df(
            FETCH_LOG_SCHEMA,
            [(f"2024-01-0{n}", status) for n, status in enumerate(statuses, start=1)],
        ),
        RunCalendar(date(2024, 1, 1), date(2024, 1, 10)),
        notes=[("Note", "Gross output")],
    )
    assert to_tuples(metadata) == [
        ("Date Pulled", "2024-01-10"),
        ("Coverage End", "09 January 2024"),
        ("Total days fetched", "3"),
        ("Expected rows/day", "24 (24h x 1 plants)"),
        ("Complete days (>=80%)", "2 / 3  (66.7%)"),
        ("Partial days (<80%)", "1"),
        ("Non-OK fetch results", "partial_day: 2, api_error: 1, empty_response: 1"),
        ("Note", "Gross output"),
    ]
