"""Tests for the dashboard and validation report against hand-calculated expected values."""

import pytest

from fleetgen.jobs.dashboard import publish_dashboard
from fleetgen.operators import dashboard, headline
from fleetgen.operators.rollup import compute_monthly_and_coverage
from fleetgen.operators.years import Years
from fleetgen.plans.dashboard.queries import annual_matrix, annual_matrix_wide
from fleetgen.plans.reports.queries import reconcile_reported, run_summary
from fleetgen.schemas import PLANTS_SCHEMA, READINGS_SCHEMA
from fleetgen.sources.dataset import Dataset
from fleetgen.sources.reports import ReportSet
from tests.rows import make_df, to_tuples, to_sorted_tuples


@pytest.fixture(scope="module")
def published(spark, worked_fleet, tmp_path_factory) -> ReportSet:
    dataset = Dataset(spark, worked_fleet)
    report_set = ReportSet(spark, str(tmp_path_factory.mktemp("dashboard")))
    publish_dashboard(report_set, dataset.readings, dataset.plants)
    return report_set


def test_key_metrics_include_unrated_plant_and_post_sale_readings(published):
    assert to_tuples(published.read("key_metrics")) == [
        (2024, 81.84, "Alpha", "Geothermal", 90, 30, 3, 78, "Jan 2023 - Feb 2025")
    ]


def test_partial_year_labels_have_asterisk(published):
    assert to_tuples(published.read("year_labels"), "label", "avg_label") == [
        (label, "Avg 2023-24") for label in ("2023", "2024", "2025*")
    ]


def test_annual_totals_sum_rounded_values(published):
    assert to_tuples(
        published.read("annual"), "plant_name", "year", "gwh", "total_gwh", "heat"
    ) == [
        ("Alpha", 2023, 72.8, 159.2, 1),
        ("Alpha", 2024, 74.0, 159.2, 1),
        ("Alpha", 2025, 12.4, 159.2, None),
        ("Breeze", 2023, 60, 60, pytest.approx(0.5 * 60 / 66.4)),
        ("Breeze", 2024, 0, 60, None),
        ("Breeze", 2025, 0, 60, None),
    ]
    totals = [("2023", 132.8), ("2024", 74.0), ("2025", 12.4), ("TOTAL", 219.2)]
    assert to_tuples(published.read("annual_totals")) == totals


def test_wide_annual_table_has_one_column_per_year(spark, worked_fleet):
    wide = annual_matrix_wide(spark, worked_fleet)
    assert to_tuples(
        wide, "plant_rank", "plant_name", "gwh_2023", "gwh_2024", "gwh_2025"
    ) == [
        (1, "Alpha", 72.8, 74.0, 12.4),
        (2, "Breeze", 60, 0, 0),
    ]


def test_wide_annual_table_matches_long_format(spark, awkward_fleet):
    wide_by_plant = {
        row.plant_id: row for row in annual_matrix_wide(spark, awkward_fleet).collect()
    }
    long_rows = to_sorted_tuples(
        annual_matrix(spark, awkward_fleet), "plant_id", "year", "gwh"
    )
    assert long_rows and all(
        wide_by_plant[plant_id][f"gwh_{year}"] == gwh
        for plant_id, year, gwh in long_rows
    )


def test_post_sale_year_counts_as_zero_in_mean_capacity_factor(published):
    assert to_tuples(
        published.read("capacity_factor"), "plant_name", "cf_pct", "avg_cf_pct"
    ) == [
        ("Alpha", 83, 84),
        ("Alpha", 84, 84),
        ("Breeze", 34, 17),
        ("Breeze", 0, 17),
    ]


def test_top_plant_capacity_factor_uses_unrounded_output(published):
    assert to_tuples(published.read("top_plant"), "gwh", "cf_pct") == [(74.04, 85)]


def test_seasonal_means_skip_missing_months_and_round_half_even(published):
    first_quarter = published.read("seasonality").filter("month <= 3")
    assert to_tuples(
        first_quarter, "plant_name", "mean_mwh", "annual_avg_gwh", "heat"
    ) == [
        ("Alpha", 6115, 73.5, 1),
        ("Alpha", 6125, 73.5, 1),
        ("Alpha", 6082, 73.5, 1),
        *[("Breeze", 5000, 60, 0)] * 3,
    ]


def test_dashboard_supports_unrated_plants_and_custom_ranking_year(
    spark, worked_fleet, workspace
):
    dataset = Dataset(spark, worked_fleet)
    for year, expected_order in (
        (None, ["Alpha", "Çay", "Breeze"]),
        (2023, ["Alpha", "Breeze", "Çay"]),
    ):
        publish_dashboard(
            workspace.dashboard,
            dataset.readings,
            dataset.plants,
            year,
            keep_unrated=True,
        )
        for table in ("annual", "capacity_factor", "seasonality"):
            names = to_tuples(workspace.dashboard.read(table), "plant_name")
            assert [name for (name,) in dict.fromkeys(names)] == expected_order


def test_reconciles_against_reported_figures(spark, worked_fleet):
    assert to_sorted_tuples(reconcile_reported(spark, worked_fleet)) == [
        (2023, "Geothermal", 70.0, 72.8, 2.8, 4.0, "match"),
        (2023, "Hydroelectric", 17.8, 7.8, -10.0, -56.2, "unflagged"),
        (2023, "Wind", 120.0, 60.0, -60.0, -50.0, "shortfall"),
        (2024, "Geothermal", 20.0, 74.0, 54.0, 270.0, "excess"),
        (2024, "Solar", 0.0, 0.0, 0.0, None, "match"),
        (2024, "Wind", 50.0, 0.0, -50.0, -100.0, "unflagged"),
    ]


def test_run_summary_totals(spark, worked_fleet):
    assert to_tuples(run_summary(spark, worked_fleet)) == [(3, 26, 235.17)]


def make_two_equal_plants(n_months: int):
    plants = make_df(PLANTS_SCHEMA, [(1, "alpha", "Wind", 1), (2, "Zulu", "Solar", 0)])
    months = range(1, n_months + 1)
    readings = make_df(
        READINGS_SCHEMA,
        [(f"2024-{m:02}-01", 0, i, 100) for m in months for i in (1, 2)],
    )
    monthly, coverage = compute_monthly_and_coverage(readings, plants)
    return monthly, coverage, plants, Years.of(monthly)


def test_ties_break_by_name_and_zero_capacity_gives_null_capacity_factor():
    monthly, coverage, plants, years = make_two_equal_plants(n_months=12)
    metrics = headline.key_metrics(monthly, coverage, plants, years)
    assert to_tuples(metrics, "top_plant", "top_fuel", "top_fuel_pct") == [
        ("Zulu", "Solar", 50)
    ]
    ranked = dashboard.rank_plants(
        dashboard.aggregate_plant_annual(monthly, plants), years.latest_full
    )
    factors = dashboard.capacity_factors(ranked, years)
    assert to_sorted_tuples(factors, "plant_rank", "plant_name", "cf_pct") == [
        (1, "Zulu", None),
        (2, "alpha", 14),
    ]


def test_annual_metrics_are_null_without_full_year():
    metrics = headline.key_metrics(*make_two_equal_plants(n_months=11))
    assert to_tuples(metrics) == [
        (None, None, None, None, None, 1, 2, 22, "Jan 2024 - Nov 2024")
    ]
