"""Tests for the readings, registry and feed audits, with hand-calculated expected values.

The malformed feed rows are synthetic test data.
"""

import pytest

from tests.rows import (
    run_named_query,
    attempt,
    make_hourly_readings,
    monthly,
    registry,
    make_response_rows,
)

DAY, NEXT_DAY = "2020-01-01", "2020-01-02"
MAX_READING = 999_999_999_999


def test_day_is_complete_with_at_least_80_percent_of_expected_rows():
    readings = (
        [(DAY, None, 9, 0)] * 95
        + [(DAY, 0, 1, 1), (None, 0, 1, 1)]
        + [(NEXT_DAY, 0, 1, 1)] * 95
    )
    assert run_named_query(
        "daily_completeness", readings=readings, plants=registry(1, 2, 3, 4, 5)
    ) == [
        (DAY, 96, 2, 120, True),
        (NEXT_DAY, 95, 1, 120, False),
    ]


def test_expected_hours_span_full_history_until_sale_date():
    readings = make_hourly_readings(1, "2020-01-31", [1] * 6) * 2 + [
        ("2020-02-10", None, 9, 1)
    ]
    readings += [("2020-02-02", 0, 2, 1), ("2020-02-03", 0, 2, 1)]
    plants = [*registry(1), (2, "Sold", "Wind", 1, None, "2020-02-02")]
    assert run_named_query(
        "plant_month_completeness", readings=readings, plants=plants
    ) == [
        (1, "2020-01", 24, 6, 25),
        (1, "2020-02", 240, 0, 0),
        (2, "2020-01", 24, 0, 0),
        (2, "2020-02", 48, 1, pytest.approx(100 / 48)),
    ]


def test_truncated_latest_day_is_refetch_candidate():
    readings = make_hourly_readings(
        1, DAY, [None, 1, None] + [1] * 24
    ) + make_hourly_readings(2, DAY, [1] * 27)
    readings += make_hourly_readings(3, DAY, [1] * 24) + make_hourly_readings(
        9, DAY, [1]
    )
    plants = [*registry(1, 3), (2, "Unrated", "Wind")]
    candidates = run_named_query("refetch_candidates", readings=readings, plants=plants)
    assert candidates == [(DAY, 1, 1, 10), (NEXT_DAY, 2, 42, 210)]


def test_over_capacity_flags_only_hourly_totals_strictly_above_positive_capacity():
    readings = make_hourly_readings(1, DAY, [10, 6, 10.5]) + [
        (DAY, 1, 1, 6),
        (DAY, None, 1, 99),
        (DAY, 0, 2, 5),
    ]
    plants = [(1, "Sold", "Wind", 10, None, "2019-01-01"), (2, "Zero", "Wind", 0)]
    assert run_named_query("over_capacity_days", readings=readings, plants=plants) == [
        (1, DAY, 2, 12, 2.5)
    ]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "over_capacity_days",
            ["excess_mwh"],
            [(23 * (MAX_READING - 10),)] * 30 + [(24 * (MAX_READING - 10),)],
        ),
        ("stuck_meter_runs", ["n_hours"], [(23,)] * 30 + [(24,)]),
        ("mirrored_plant_pairs", ["mirrored_mwh"], [(69 * MAX_READING,)] * 45),
        ("mirrored_meters", ["meter_id", "mirrored_mwh"], [(0, 69 * MAX_READING)] * 9),
        ("overlap_groups", ["group_id", "n_links"], [(0, 9)] * 10),
        (
            "reported_gap_breakdown",
            ["impossible_gwh"],
            [(pytest.approx(0.714 * (MAX_READING - 10)),)],
        ),
        ("fleet_peak_contribution", ["fleet_mwh"], [(11 * MAX_READING,)] * 11),
        ("ramp_extremes", ["max_step_mwh"], [(0,)] + [(MAX_READING,)] * 10),
    ],
)
def test_audits_handle_meters_stuck_at_max_valid_reading(name, columns, expected):
    readings = [
        row
        for n in range(10)
        for row in make_hourly_readings(n, DAY, ([0] + [MAX_READING] * 23) * 3)
    ]
    readings += make_hourly_readings(10, DAY, [MAX_READING] * 24)
    tables = {
        "plants": registry(*range(11)),
        "annual_reports": [(1, 2020, [("Wind", 1)])],
    }
    assert run_named_query(name, *columns, readings=readings, **tables) == expected


def test_finds_unregistered_plants_in_history_and_feed():
    readings = [(DAY, 0, 7, 2), (None, 0, 7, 3), (DAY, 0, 1, 1)]
    rows = (
        make_response_rows(DAY, 7, 1)
        + make_response_rows(DAY, 8, 2)
        + make_response_rows(DAY, 1, 1)
        + [(DAY, 1, DAY, "0", "ALL")]
    )
    tables = {
        "plants": registry(1),
        "plant_id_changes": [(7, 1), (6, 1)],
        "feed_rows": rows,
    }
    assert run_named_query("unregistered_plants", readings=readings, **tables) == [
        (7, 2, 5, DAY, DAY, 1, True),
        (8, 0, 0, None, None, 2, False),
    ]


def test_market_name_history_lists_each_name_with_id_and_date_range():
    names = [
        (DAY, "OLD-X-1"),
        (NEXT_DAY, "OLD-X-1"),
        (NEXT_DAY, "NEW-X-001"),
        (DAY, "TOTAL"),
    ]
    rows = [(day, 1, day, "0", name) for day, name in names]
    assert run_named_query(
        "market_name_history", feed_rows=rows, plants=registry(1)
    ) == [
        (1, "NEW-X-001", "Plant 1", NEXT_DAY, NEXT_DAY, 1),
        (1, "OLD-X-1", "Plant 1", DAY, NEXT_DAY, 2),
        (None, "TOTAL", None, DAY, DAY, 1),
    ]


def test_ownership_cutoff_is_inclusive_and_ignores_null_dates():
    plants = [
        (1, "Sold", "Wind", 1, None, DAY),
        (2, "Silent", "Wind", 1, None, DAY),
        *registry(3),
    ]
    readings = [
        (DAY, 23, 1, 1),
        (NEXT_DAY, 0, 1, 2),
        (NEXT_DAY, None, 1, 4),
        (None, 0, 1, 8),
    ]
    assert run_named_query("ownership_cut_audit", readings=readings, plants=plants) == [
        (1, DAY, 1, 1, 2, 6, NEXT_DAY),
        (2, DAY, 0, 0, 0, 0, None),
    ]


def test_retired_ids_resolve_transitively_and_count_until_sale_date():
    readings = [
        (DAY, 0, plant_id, mwh) for plant_id, mwh in {1: 1, 7: 2, 8: 4, 5: 8}.items()
    ]
    tables = {
        "plants": [(1, "Sold", "Wind", 1, None, DAY)],
        "plant_id_changes": [(8, 7), (7, 1), (5, 6), (6, 5)],
        "readings": [*readings, (NEXT_DAY, 0, 7, 16)],
    }
    assert run_named_query("restated_plant_annual", **tables) == [(1, 2020, 3, 7, 6)]


def test_complex_rollup_includes_all_descendants_and_excludes_cycles():
    parents = {1: None, 2: 1, 3: 2, 4: 404, 5: 6, 6: 5}
    plants = [
        (n, str(n), "Wind", n if n < 3 else None, None, None, 1, parent_id)
        for n, parent_id in parents.items()
    ]
    readings = [row for n in (2, 3, 4, 5) for row in monthly(n, {"2020-01": 125})]
    assert run_named_query("complex_rollup", readings=readings, plants=plants) == [
        (1, 2020, 0.2, 3, 1, 3),
        (4, 2020, 0.1, 1, 1, None),
    ]


def test_feed_scan_includes_attempts_without_rows_and_rows_without_attempts():
    attempts = [
        attempt(DAY),
        attempt(DAY),
        attempt(DAY, 2, "", None),
        attempt("2022-05-01"),
    ]
    rows = (
        make_response_rows(DAY, 1, 2)
        + make_response_rows(DAY, 2, 1, total=None)
        + make_response_rows(NEXT_DAY, 1, 1, total="")
    )
    assert run_named_query(
        "scan_landed_feed", fetch_attempts=attempts, feed_rows=rows
    ) == [
        (DAY, 1, True, False, 4, 3, 2, 1),
        (DAY, 2, True, True, None, 0, 0, 0),
        (NEXT_DAY, 1, False, False, None, 1, 1, 0),
    ]


def test_quality_profile_counts_row_under_every_failed_check():
    fields = [
        (DAY, "7", "A-1", " 4.5 "),
        (NEXT_DAY, "24:00", "A-9", "-1"),
        ("2020-02-30", None, "ALL", "1,5"),
        (None, "07:00", None, "NaN"),
    ]
    (profile,) = run_named_query(
        "feed_quality_profile",
        feed_rows=[(DAY, 1, *f) for f in fields],
        plants=registry(1),
    )
    assert profile == (DAY, 1, 4, 2, 1, 2, 1, 2, 2, 1)


def test_retry_outcomes_pair_consecutive_attempts_per_request_date():
    attempts = [
        attempt(DAY, 9),
        attempt(DAY, 2, "timeout"),
        attempt(DAY, 2, "timeout"),
        attempt(DAY, 5),
    ]
    tables = {"feed_rows": make_response_rows(DAY, 1, number=9), "plants": registry(1)}
    assert run_named_query(
        "retry_outcomes", fetch_attempts=[*attempts, attempt(NEXT_DAY, 3)], **tables
    ) == [
        ("api_error", "empty_response", 1),
        ("empty_response", "ok", 1),
        ("empty_response", None, 1),
        ("ok", None, 1),
    ]


def test_fetch_log_audit_flags_recovered_and_unlogged_days():
    readings = make_hourly_readings(1, "2019-05-16", [1] * 24) + [
        ("2019-05-17", 0, 1, 1),
        ("2019-05-20", 0, 1, 1),
    ]
    log = [(f"2019-05-{day}", "api_error") for day in (16, 17, 18, 25)]
    assert run_named_query(
        "fetch_log_audit", readings=readings, plants=registry(1), fetch_log=log
    ) == [
        ("2019-05-16", "api_error", 24, "recovered"),
        ("2019-05-19", None, 0, "unlogged"),
        ("2019-05-20", None, 1, "unlogged"),
    ]


def test_restatement_diff_uses_only_accepted_responses_for_stored_days():
    readings = [(DAY, 0, plant_id, 1) for plant_id in (1, 2, 3, 9)]
    rows = (
        make_response_rows(DAY, 1, 1)
        + make_response_rows(DAY, 2, 1, total="1.5")
        + make_response_rows(DAY, 4, 2)
    )
    rows += (
        make_response_rows(DAY, 3, 1, dated="2019-12-31")
        + make_response_rows(DAY, 1, number=2)
        + make_response_rows(NEXT_DAY, 1)
    )
    tables = {
        "fetch_attempts": [attempt(DAY), attempt(NEXT_DAY)],
        "plants": registry(1, 2, 3, 4),
    }
    assert run_named_query(
        "restatement_diff", readings=readings, feed_rows=rows, **tables
    ) == [
        (DAY, 2, 1, 1, 1, 1.5, "changed"),
        (DAY, 3, 1, 0, 1, 0, "removed"),
        (DAY, 4, 0, 2, 0, 2, "added"),
    ]
