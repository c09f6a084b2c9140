"""Tests for the analytics queries, using small inputs and hand-calculated expected values."""

import pytest

from tests.rows import (
    run_named_query,
    iter_dates,
    make_hourly_readings,
    monthly,
    registry,
)

MONTHS_2023 = [f"2023-{month:02}" for month in range(1, 13)]


def test_fuel_share_excludes_unregistered_plants_and_compares_year_over_year():
    readings = monthly(1, {"2023-01": 30, "2024-01": 10, "2024-02": 5, "2024-03": 0})
    readings += monthly(2, {"2023-01": 10, "2024-01": 30}) + monthly(9, {"2023-01": 60})
    plants = [(1, "A", "Wind"), (2, "B", "Solar")]
    assert run_named_query("fuel_mix_shift", readings=readings, plants=plants) == [
        ("2023-01", "Solar", 10, 25, None),
        ("2023-01", "Wind", 30, 75, None),
        ("2024-01", "Solar", 30, 75, 50),
        ("2024-01", "Wind", 10, 25, -50),
        ("2024-02", "Wind", 5, 100, None),
        ("2024-03", "Wind", 0, None, None),
    ]


def test_year_over_year_compares_only_common_months():
    readings = monthly(
        1, {"2023-01": 100, "2023-02": 50, "2024-01": 110, "2024-03": 999}
    )
    readings += monthly(2, {"2023-01": 0, "2024-01": 5}) + monthly(
        3, {"2022-01": 5, "2024-01": 5}
    )
    assert run_named_query(
        "plant_year_over_year", readings=readings, plants=registry(1, 2, 3)
    ) == [
        (1, 2024, 1, 110, 100, 10),
        (2, 2024, 1, 5, 0, None),
    ]


def test_trailing_year_uses_calendar_months_and_requires_twelve_for_capacity_factor():
    output = dict.fromkeys(MONTHS_2023, 365) | {"2024-02": 100}
    plants = [(1, "Rated", "Wind", 1), (2, "Placeholder", "Wind", 0)]
    rows = run_named_query(
        "trailing_year_generation",
        readings=monthly(1, output) + monthly(2, output),
        plants=plants,
    )
    assert [row for row in rows if row[1] >= "2023-12"] == [
        (1, "2023-12", 12, 4380, 50),
        (1, "2024-02", 11, 3750, None),
        (2, "2023-12", 12, 4380, None),
        (2, "2024-02", 11, 3750, None),
    ]


def test_monthly_capacity_factor_ends_at_sale_date_and_ties_share_rank():
    plants = [
        *registry(1, 2, 4),
        (3, "Sold", "Wind", 10, None, "2024-04-15"),
        (5, "Zero", "Wind", 0),
    ]
    readings = [
        ("2024-04-15", 0, n, mwh)
        for n, mwh in enumerate([3600, 3600, 900, 720, 9], start=1)
    ]
    readings.append(("2024-04-16", 0, 3, 5000))
    columns = "plant_id", "owned_hours", "cf_pct", "peer_median_pct", "peer_rank"
    assert run_named_query(
        "monthly_capacity_factor", *columns, readings=readings, plants=plants
    ) == [
        (1, 720, 50, 37.5, 1),
        (2, 720, 50, 37.5, 1),
        (3, 360, 25, 37.5, 3),
        (4, 720, 10, 37.5, 4),
    ]


def test_cube_distinguishes_null_location_from_subtotal():
    plants = [(1, "A", "Wind", 1, "North"), (2, "B", "Wind", 1, None)]
    readings = monthly(1, {"2023-01": 10, "2024-01": 20}) + monthly(2, {"2024-01": 5})
    cube = run_named_query(
        "generation_cube",
        readings=readings + monthly(9, {"2024-01": 99}),
        plants=plants,
    )
    assert len(cube) == 16
    assert cube[-3:] == [
        (6, None, None, "North", 30, 1),
        (6, None, None, None, 5, 1),
        (7, None, None, None, 35, 2),
    ]


def test_top_plants_break_ties_by_code_point_and_report_share_of_fuel_total():
    plants = [(n, name, "Wind") for n, name in enumerate("bBaA", start=1)]
    readings = [
        ("2024-01-01", 0, n, mwh) for n, mwh in enumerate([30, 30, 20, 20], start=1)
    ]
    columns = "plant_rank", "plant_id", "share_pct"
    top_plants = run_named_query(
        "top_plants_by_fuel", *columns, readings=readings, plants=plants
    )
    assert top_plants == [(1, 2, 30), (2, 1, 30), (3, 4, 20)]


def test_dormant_plants_are_rated_owned_all_year_and_strictly_below_one_percent():
    plants = [(n, f"Plant {n}", "Wind", 1) for n in (1, 2, 3)] + [
        (4, "Zero", "Wind", 0)
    ]
    plants += [
        (5, "Early", "Wind", 1, None, "2023-12-30"),
        (6, "Late", "Wind", 1, None, "2023-12-31"),
    ]
    readings = monthly(9, dict.fromkeys(MONTHS_2023, 1)) + monthly(6, {"2024-05": 500})
    readings += monthly(1, {"2023-03": 87.5, "2023-04": 0}) + monthly(
        2, {"2023-03": 87.6}
    )
    assert run_named_query("dormant_plants", readings=readings, plants=plants) == [
        (1, 2023, 1, 87.5, "2023-03-15"),
        (3, 2023, 1, 0, None),
        (6, 2023, 1, 0, "2024-05-15"),
    ]


def test_hours_are_classified_as_generating_or_consuming_by_net_output():
    readings = make_hourly_readings(1, "2024-01-01", [5, 0, -1, None, 2])
    readings += [
        ("2024-01-01", 4, 1, -3),
        ("2024-01-01", None, 1, 50),
        ("2024-01-02", 0, 1, 50),
    ]
    plants = [(1, "Sold", "Wind", 1, None, "2024-01-01")]
    assert run_named_query("plant_running_hours", readings=readings, plants=plants) == [
        (1, 2024, 4, 1, 2, 5, 2, 25)
    ]


def test_daily_profile_sums_plants_before_averaging_days():
    readings = [
        ("2023-01-01", 0, 1, 1),
        ("2023-01-01", 0, 2, 2),
        ("2024-01-09", 0, 1, 7),
    ]
    readings += [("2024-01-09", None, 1, 50), ("2024-01-09", 0, 9, 50)]
    profile = run_named_query(
        "daily_shape_by_fuel", readings=readings, plants=registry(1, 2)
    )
    assert profile == [("Wind", 1, 0, 2, 5, 3, 7)]


def test_fleet_peak_breaks_ties_by_earliest_hour():
    series = {1: [5, 9, 1], 2: [5, 1], 3: [None, None, 4], 9: [0, 99]}
    readings = [
        row
        for n, mwh in series.items()
        for row in make_hourly_readings(n, "2024-01-05", mwh)
    ]
    assert run_named_query(
        "fleet_peak_contribution", readings=readings, plants=registry(1, 2, 3)
    ) == [
        ("2024-01", 1, "2024-01-05", 0, 10, 5, 9),
        ("2024-01", 2, "2024-01-05", 0, 10, 5, 5),
    ]


def test_ramps_span_midnight_but_not_missing_hours():
    readings = make_hourly_readings(
        1, "2024-01-31", [1, 4, 2, None, 100, 90], first_hour=22
    )
    assert run_named_query("ramp_extremes", readings=readings, plants=registry(1)) == [
        (1, "2024-01", 1, 3, 3, 3),
        (1, "2024-02", 2, -2, -10, 6),
    ]


def test_duration_curve_uses_observed_values_without_interpolation():
    readings = make_hourly_readings(1, "2024-01-01", [2, None, 4, 1, 3])
    curve = run_named_query(
        "duration_curve",
        "exceeded_pct",
        "production_mwh",
        readings=readings,
        plants=registry(1),
    )
    assert curve == list(
        zip(range(0, 101, 10), [4, 4, 4, 3, 3, 3, 2, 2, 1, 1, 1], strict=True)
    )


def test_missing_plant_readings_count_as_zero_in_company_daily_total():
    readings = [
        ("2024-01-01", 0, 1, 0),
        ("2024-01-02", 0, 1, 4),
        ("2024-01-01", 0, 2, 2),
    ]
    readings += [
        ("2024-01-01", 0, 3, 7),
        ("2024-01-02", 0, 3, 7),
        ("2024-01-01", 0, 4, 1),
    ]
    plants = [
        *registry(1, 2),
        (3, "Steady", "Wind", 1, None, None, 2),
        (4, "Alone", "Wind"),
    ]
    assert run_named_query(
        "company_diversification", readings=readings, plants=plants
    ) == [
        (1, 2, 1, 2, 3, 3),
        (2, 2, 0, 1, 0, None),
    ]


def test_correlation_excludes_plant_from_its_company_total():
    series = {1: lambda n: n, 2: lambda n: 100 - 3 * n, 3: lambda n: 0.1}
    days = list(enumerate(iter_dates("2024-01-01", 30)))
    readings = [
        (day, 0, plant_id, mwh(n))
        for plant_id, mwh in series.items()
        for n, day in days
    ]
    readings += [("2024-06-01", 0, 1, 999), *((day, 0, 4, 0) for _, day in days[:29])]
    assert run_named_query(
        "plant_company_correlation", readings=readings, plants=registry(1, 2, 3, 4)
    ) == [
        (1, 1, 30, pytest.approx(-1)),
        (2, 1, 30, pytest.approx(-1)),
        (3, 1, 30, None),
    ]
