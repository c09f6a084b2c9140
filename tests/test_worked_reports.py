"""Tests for reports and reconciliations, using small inputs and hand-calculated expected values."""

import csv
from pathlib import Path

import pytest

from fleetgen.jobs.dashboard import publish_factor_table
from fleetgen.jobs.publish import publish_fleet_pivot, build_wide_pivot_report
from fleetgen.schemas import PLANTS_SCHEMA, READINGS_SCHEMA
from fleetgen.sources.wide_csv import read_wide
from tests.rows import (
    run_named_query,
    make_df,
    make_hourly_readings,
    to_tuples,
    monthly,
    registry,
    to_sorted_tuples,
)

MONTHS_2023 = [f"2023-{month:02}" for month in range(1, 13)]


def run_gap_breakdown(readings: list, reported_gwh: float, **tables) -> tuple:
    tables = {
        "plants": registry(1),
        "annual_reports": [(1, 2023, [("Wind", reported_gwh)])],
    } | tables
    (row,) = run_named_query("reported_gap_breakdown", readings=readings, **tables)
    return row[2:]


def test_hours_before_first_reading_do_not_count_as_missing():
    assert run_gap_breakdown(
        make_hourly_readings(1, "2023-12-31", [10] * 20, first_hour=4), 0.2
    ) == (0, 0, 0, 0, 0)


def test_month_without_readings_counts_as_fully_missing():
    readings = make_hourly_readings(
        1, "2023-05-31", [10] * 10 + [None] * 720 + [10] * 10, first_hour=14
    )
    assert run_gap_breakdown(readings, 7.4) == pytest.approx((-7.2, 0, 0, 7.2, 0))


def test_gap_breakdown_accounts_for_spikes_and_retired_ids():
    readings = make_hourly_readings(7, "2023-01-01", [10] * 30) + make_hourly_readings(
        1, "2023-01-02", [510] + [10] * 9, 6
    )
    breakdown = run_gap_breakdown(readings, 0.3, plant_id_changes=[(7, 1)])
    assert breakdown == pytest.approx((0.3, 0.5, 0.3, 0, 0.1))


def test_reported_totals_preserve_entry_order_and_raw_values():
    reports = [
        (1, 2023, [("wind", 0), (None, 2), ("wind", None)]),
        (2, 2023, []),
        (3, 2023, None),
    ]
    assert run_named_query("reported_totals", annual_reports=reports) == [
        (1, 2023, 1, "wind", 0),
        (1, 2023, 2, None, 2),
        (1, 2023, 3, "wind", None),
    ]


def test_company_reconciliation_keeps_unmatched_rows_from_both_sides():
    plants = [
        *registry(1),
        (2, "B", "Solar", 1, None, None, 1),
        (3, "No company", "Wind"),
    ]
    readings = [
        ("2023-01-01", 0, n, mwh) for n, mwh in enumerate([20_050, 1000, 5000], start=1)
    ]
    reports = [(1, 2023, [("Wind", 6), ("Wind", 4), ("wind", 50.1)])]
    assert run_named_query(
        "company_reconciliation",
        readings=readings,
        plants=plants,
        annual_reports=reports,
    ) == [
        (1, 2023, "Solar", None, 1, None, "unpublished"),
        (1, 2023, "Wind", 10, 20, 10, "unflagged"),
        (1, 2023, "wind", 50.1, None, -50.1, "shortfall"),
    ]


def test_net_total_is_allocated_proportionally_only_for_reported_years():
    readings = monthly(1, {"2023-01": 600, "2023-02": 200, "2024-01": 5}) + monthly(
        2, {"2023-01": 200}
    )
    tables = {"plants": registry(1, 2), "annual_reports": [(1, 2023, [("Wind", 0.9)])]}
    assert run_named_query("net_monthly_estimate", readings=readings, **tables) == [
        (1, "2023-01", 600, pytest.approx(540)),
        (1, "2023-02", 200, pytest.approx(180)),
        (1, "2024-01", 5, None),
        (2, "2023-01", 200, pytest.approx(180)),
    ]


def test_installed_capacity_includes_sold_plants_and_counts_unrated_plants():
    plants = [
        (1, "A", "Wind", 10, None, "2020-01-01"),
        (2, "B", "Wind", 0),
        (3, "C", "Wind", 2.5),
    ]
    assert run_named_query("capacity_by_fuel", plants=[*plants, (4, "D", "Solar")]) == [
        ("Solar", 1, 1, 0, 0, 0),
        ("Wind", 3, 1, 1, 12.5, 10),
    ]


def test_pivot_zero_fills_cells_for_months_and_plants_with_output():
    plants = [(1, "dere", "Wind"), (2, "Dere", "Wind"), (3, "Idle", "Wind")]
    readings = (
        monthly(1, {"2024-01": 1})
        + monthly(2, {"2024-03": 2})
        + monthly(9, {"2024-02": 3})
    )
    assert run_named_query("plant_pivot", readings=readings, plants=plants) == [
        ("2024-01", "Dere", 1, 0),
        ("2024-01", "dere", 2, 1),
        ("2024-03", "Dere", 1, 2),
        ("2024-03", "dere", 2, 0),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_column_names_differing_only_in_case_round_trip(spark, workspace, file_format):
    readings = make_df(
        READINGS_SCHEMA, monthly(1, {"2024-01": 1}) + monthly(2, {"2024-02": 2})
    )
    plants = make_df(PLANTS_SCHEMA, [(1, "Dere", "Wind"), (2, "DERE", "Wind")])
    target = workspace.report_set("pivot", file_format)
    target.publish(
        {"wide": lambda: build_wide_pivot_report(readings, plants, ["Dere", "DERE"])}
    )
    assert target.read("wide").columns == ["Year-Month", "Dere", "DERE"]
    assert to_sorted_tuples(target.read("wide")) == [
        ("2024-01", 1, 0),
        ("2024-02", 0, 2),
    ]
    assert (
        spark.conf.get("spark.sql.caseSensitive") == "false" and spark.active() is spark
    )


def test_fleet_pivot_is_written_as_standard_csv(spark, tmp_path):
    names = ["", " a.b ", 'Weir, "B"\n2024-01,7.0', "dere", "Çay\r"]
    plants = make_df(PLANTS_SCHEMA, [(n, name, "Wind") for n, name in enumerate(names)])
    values = [12345678, -0.04, -3.5, 0.25, 1]
    readings = [(f"2024-0{2 - n // 4}-01", 0, n, mwh) for n, mwh in enumerate(values)]
    publish_fleet_pivot(
        str(tmp_path), make_df(READINGS_SCHEMA, monthly(1, {"2020-01": 1})), plants
    )
    output_dir = publish_fleet_pivot(
        str(tmp_path), make_df(READINGS_SCHEMA, readings), plants
    )

    expected = [
        ["Year-Month", *names],
        ["2024-01", "0.0", "0.0", "0.0", "0.0", "1.0"],
        ["2024-02", "12345678.0", "0.0", "-3.5", "0.2", "0.0"],
    ]
    (part_path,) = Path(output_dir).glob("part-*")
    with part_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == expected
    assert to_sorted_tuples(read_wide(spark, str(tmp_path))) == list(
        enumerate(expected, start=1)
    )


def test_capacity_factor_table_is_ranked_by_latest_full_year(workspace):
    months = dict.fromkeys(
        [
            *MONTHS_2023,
            *(month.replace("23", "21") for month in MONTHS_2023),
            "2022-01",
        ],
        0,
    )
    readings = (
        monthly(9, months)
        + monthly(1, {"2021-01": 35_916})
        + monthly(2, {"2023-01": 100})
    )
    readings += monthly(3, {"2023-01": 9000})
    plants = [
        (1, "Old", "Wind", 10, None, "2021-12-31"),
        (2, "Zero", "Solar", 0),
        (3, "None", "Wind"),
    ]
    plants.append((4, "Idle", "Wind", 2.5))
    assert run_named_query(
        "capacity_factor_table", readings=readings, plants=plants
    ) == [
        (1, "Zero", "Solar", 0, "2021|2023|Avg 2021-23", "||"),
        (2, "Old", "Wind", 10, "2021|2023|Avg 2021-23", "41|0|20"),
    ]
    target = workspace.report_set("factors", "csv")
    publish_factor_table(
        target, make_df(READINGS_SCHEMA, readings), make_df(PLANTS_SCHEMA, plants)
    )
    assert to_tuples(target.read("annual_total")) == [("TOTAL", 12, 35.9, 0, 0.1, 36)]


def test_dataset_caveats_are_derived_from_input_tables():
    plants = [
        (1, "Gone", "Wind", 0, None, "2023-02-15"),
        (2, "Spare", "Wind", 5),
        (3, "Fine", "Wind", 1),
    ]
    readings = monthly(3, dict.fromkeys(MONTHS_2023, 100)) + monthly(
        1, {"2023-02": 250, "2023-03": 9}
    )
    readings += [("2022-11-30", None, 9, 1500), (None, 0, 9, 1)]
    reports = [(1, 2023, [("Wind", 1), ("wind", 1), ("Coal", 0), (None, 1)])]
    assert run_named_query(
        "dataset_caveats", readings=readings, plants=plants, annual_reports=reports
    ) == [
        ("absent_fuel", "wind", None, "wind is published but not metered."),
        ("coverage_start", "2022-11-30", None, "The readings start on 2022-11-30."),
        ("dormant", "2", 0, "Spare hardly ran in 2023."),
        ("partial_year", "2022", 1.5, "2022 lacks whole months of readings."),
        ("sold", "1", 0.25, "Gone was sold, and counts through 2023-02-15 only."),
        (
            "unrated",
            "1",
            0.25,
            "Gone has no known capacity, and so no capacity factor.",
        ),
    ]
