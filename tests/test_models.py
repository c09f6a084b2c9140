"""Tests for the models on small synthetic fleets, including checks for data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from fleetgen.frames import cast_decimals_to_double
from fleetgen.models import (
    anomalies,
    capacity,
    clusters,
    day_ahead,
    fuel,
    imputation,
    trend,
)
from fleetgen.models.monthly_forecast import backtest
from fleetgen.models.successions import find_nearest_successors, suggest_successions
from fleetgen.operators.rollup import plant_months
from fleetgen.operators.years import Years
from fleetgen.schemas import (
    DOUBLE,
    LONG,
    PLANT_ID_CHANGES_SCHEMA,
    PLANTS_SCHEMA,
    READINGS_SCHEMA,
    record,
)
from tests.comparison import total_absolute_error
from tests.rows import (
    iter_dates,
    make_df,
    make_hourly_readings,
    registry,
    to_sorted_tuples,
)

HOURS = np.arange(24)
HOURLY_PROFILES = {
    "Geothermal": np.full(24, 0.9),
    "Natural Gas": np.where((HOURS >= 17) & (HOURS <= 22), 0.9, 0.1),
    "Solar": np.maximum(0.9 * np.sin((HOURS - 6) * np.pi / 12), 0),
}
FUELS = {plant_id: list(HOURLY_PROFILES)[plant_id % 3] for plant_id in range(12)}
EDGE_CASE_ROWS = [
    (None, 3, 0, 999),
    ("2024-01-02", None, 0, 999),
    ("2024-01-02", 24, 0, 999),
]


def output(
    plant_id: int, fuel_type: str, mw: float, first_day="2024-01-01", n_days=30
) -> list[tuple]:
    noise = np.random.default_rng(plant_id).normal(1, 0.03, 24 * n_days)
    return make_hourly_readings(
        plant_id,
        first_day,
        (mw * np.tile(HOURLY_PROFILES[fuel_type], n_days) * noise).round(3),
    )


def changed(rows: list[tuple], predicate, mwh: float) -> list[tuple]:
    return [(*row[:3], mwh) if predicate(*row[:3]) else row for row in rows]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [
        row
        for i, fuel_type in FUELS.items()
        for row in output(i, fuel_type, 10 * (i + 1))
    ]


@pytest.fixture(scope="module")
def plants() -> list[tuple]:
    return [
        (i, f"Plant {i}", fuel_type, 10 * (i + 1), "North")
        for i, fuel_type in FUELS.items()
    ]


def test_fuel_is_predicted_from_readings_not_own_label(rows, plants):
    mislabelled = [(0, "Plant 0", "Coal"), *plants[1:-1]]
    readings_df = make_df(
        READINGS_SCHEMA, rows + EDGE_CASE_ROWS + [("2024-01-01", 0, 50, 0)]
    )
    classified_df = fuel.classify_fuels(
        readings_df, make_df(PLANTS_SCHEMA, mislabelled)
    )
    predicted = dict(to_sorted_tuples(classified_df, "plant_id", "predicted_fuel"))
    assert predicted.pop(50) in HOURLY_PROFILES and predicted == FUELS


def test_two_labelled_plants_are_each_classified_from_the_other(rows, plants):
    classified_df = fuel.classify_fuels(
        make_df(READINGS_SCHEMA, rows), make_df(PLANTS_SCHEMA, plants[:2])
    )
    assert to_sorted_tuples(classified_df)[:2] == [
        (0, FUELS[0], FUELS[1]),
        (1, FUELS[1], FUELS[0]),
    ]


def test_clustering_separates_hourly_profiles(rows):
    readings_df = make_df(
        READINGS_SCHEMA, rows + EDGE_CASE_ROWS + [("2024-01-01", 0, 50, -1)]
    )
    clustered = to_sorted_tuples(clusters.cluster_profiles(readings_df, n_clusters=3))
    ids, peak_hours, labels, distances = zip(*clustered, strict=True)
    hourly_totals = np.zeros((12, 24))
    for _, hour, plant_id, mwh in rows:
        hourly_totals[plant_id, hour] += mwh
    shares = hourly_totals / hourly_totals.sum(axis=1, keepdims=True)
    centroids = [shares[np.equal(labels, label)].mean(axis=0) for label in labels]

    assert ids == tuple(FUELS) and labels == labels[:3] * 4 and set(labels) == {0, 1, 2}
    assert peak_hours == tuple(shares.argmax(axis=1))
    assert distances == pytest.approx(np.linalg.norm(shares - centroids, axis=1))


def test_single_profile_forms_its_own_cluster():
    readings_df = make_df(
        READINGS_SCHEMA, [("2024-01-01", 9, 1, 2), ("2024-01-01", 4, 1, 2)]
    )
    assert to_sorted_tuples(clusters.cluster_profiles(readings_df)) == [(1, 4, 0, 0)]


def test_capacity_estimate_ignores_spikes_and_own_rated_capacity(rows, plants):
    rows_with_spikes = changed(
        rows, lambda day, hour, _: day[-1] == "5" and hour == 12, 5000
    )
    readings_df = make_df(READINGS_SCHEMA, rows_with_spikes + EDGE_CASE_ROWS)

    def estimate_with_rating(first_plant_mw) -> list[tuple]:
        plants_df = make_df(
            PLANTS_SCHEMA, [(*plants[0][:3], first_plant_mw), *plants[1:]]
        )
        return to_sorted_tuples(capacity.estimate_capacities(readings_df, plants_df))

    unrated = estimate_with_rating(None)
    assert [mw for *_, mw in unrated] == pytest.approx(
        [plant[3] for plant in plants], rel=0.1
    )
    assert unrated[0][1:3] == (None, False) and estimate_with_rating(19)[0][1:] == (
        19,
        True,
        unrated[0][3],
    )


def test_day_ahead_forecast_beats_persistence_baseline_without_leakage(rows, plants):
    def run_forecast(rows: list[tuple]):
        inputs = make_df(READINGS_SCHEMA, rows + EDGE_CASE_ROWS), make_df(
            PLANTS_SCHEMA, plants
        )
        first_day = date(2024, 1, 20)
        blend_weights = day_ahead.fit_blend_weights(*inputs, before=first_day)
        forecast_df = day_ahead.forecast_hours(*inputs, blend_weights, first_day)
        return forecast_df.orderBy("local_date", "local_hour", "plant_id").toPandas()

    rows_with_gap = [row for row in rows if row[0] != "2024-01-24"]
    original = run_forecast(rows_with_gap)
    assert len(original) == 12 * 24 * 10 and np.isfinite(original.forecast_mwh).all()
    assert (
        original.baseline_mwh.isna() == (original.local_date == date(2024, 1, 25))
    ).all()
    assert total_absolute_error(original, "forecast_mwh") < 0.9 * total_absolute_error(
        original, "baseline_mwh"
    )

    perturbed = run_forecast(
        changed(rows_with_gap, lambda day, *_: day == "2024-01-20", 77)
    )
    assert perturbed.forecast_mwh[: 12 * 24].equals(original.forecast_mwh[: 12 * 24])


def test_day_ahead_forecast_uses_plant_history_after_long_gap():
    readings = make_hourly_readings(
        1, "2021-04-01", [50] * 24 * 61
    ) + make_hourly_readings(1, "2021-10-01", [45] * 24)
    inputs = make_df(READINGS_SCHEMA, readings), make_df(PLANTS_SCHEMA, registry(1))
    forecast_df = day_ahead.forecast_hours(*inputs, {}, date(2021, 10, 1))
    assert to_sorted_tuples(forecast_df, "forecast_mwh") == [(50,)] * 24


def test_imputation_fills_gaps_without_leaking_holdout_hours(rows, plants):
    def is_holdout(day: str, hour: int, _) -> bool:
        return (int(day[-2:]) + hour) % 20 == 0

    def run_imputation(rows: list[tuple]) -> list[tuple]:
        reported = [row for row in rows if row[0] != "2024-01-10"] + EDGE_CASE_ROWS
        return to_sorted_tuples(
            imputation.impute_hours(
                make_df(READINGS_SCHEMA, reported), make_df(PLANTS_SCHEMA, plants)
            )
        )

    ground_truth = {
        (plant_id, day, hour): mwh
        for day, hour, plant_id, mwh in rows
        if day == "2024-01-10" or is_holdout(day, hour, plant_id)
    }
    imputed = run_imputation(rows)
    assert [row[:4] for row in imputed] == [
        (*key, None if key[1] == "2024-01-10" else mwh)
        for key, mwh in ground_truth.items()
    ]
    assert sum(abs(row[4] - ground_truth[row[:3]]) for row in imputed) < 0.06 * sum(
        ground_truth.values()
    )
    assert [row[4] for row in run_imputation(changed(rows, is_holdout, 777))] == [
        row[4] for row in imputed
    ]


def test_monthly_forecast_learns_seasonality_from_prior_years_only():
    def run_backtest(last_year_factor: int):
        rows = [
            (f"{year}-{month:02}-01", 0, size, size * month * factor)
            for year, factor in {2022: 1, 2023: 1, 2024: last_year_factor}.items()
            for month in range(1, 13)
            for size in (10, 20, 30)
        ]
        plants_df = make_df(PLANTS_SCHEMA, registry(10, 20, 30, 40, 50))
        idle_and_new = [("2023-01-01", 0, 40, 0), ("2024-01-01", 0, 50, 1)]
        monthly_df = plant_months(
            make_df(READINGS_SCHEMA, rows + idle_and_new), plants_df
        )
        forecast_df = cast_decimals_to_double(
            backtest(monthly_df, plants_df, Years.of(monthly_df))
        )
        return forecast_df.orderBy("plant_id", "period").toPandas()

    original = run_backtest(1)
    assert list(original.plant_id) == sorted([10, 20, 30, 40] * 12)
    assert (
        total_absolute_error(original, "forecast_mwh")
        < total_absolute_error(original, "baseline_mwh") / 4
    )
    assert list(run_backtest(9).forecast_mwh) == pytest.approx(
        list(original.forecast_mwh)
    )


def test_trend_matches_numpy_least_squares():
    rng = np.random.default_rng(0)
    offsets = np.sort(rng.choice(900, 200, replace=False))
    t = offsets / 365.25
    days = list(iter_dates("2019-05-16", 900))
    design_matrix = np.column_stack(
        [np.ones_like(t), t, np.sin(math.tau * t), np.cos(math.tau * t)]
    )
    mwh = (design_matrix @ [500, -20, 30, 40] + rng.normal(0, 25, t.size)).round(3)
    (intercept, slope, *seasonal_coefs), *_ = np.linalg.lstsq(design_matrix, mwh)

    rows = [
        (days[n], None, i, y) for n, y in zip(offsets, mwh, strict=True) for i in (1, 2)
    ]
    plants_df = make_df(
        PLANTS_SCHEMA, [(1, "Kept", "Wind"), (2, "Sold", "Wind", 1, None, "2020-09-30")]
    )
    (fitted,) = to_sorted_tuples(
        trend.fit_output_trends(make_df(READINGS_SCHEMA, rows), plants_df)
    )
    assert fitted == pytest.approx(
        (1, 200, intercept, slope, math.hypot(*seasonal_coefs)), rel=1e-9
    )


def test_single_plant_dip_is_anomalous_but_regional_dip_is_not():
    rows = [row for i in range(8) for row in output(i, "Geothermal", 10, n_days=60)]
    rows_with_regional_dip = changed(rows, lambda day, *_: day == "2024-02-10", 2)
    rows_with_fault = changed(
        rows_with_regional_dip, lambda day, _, i: (day, i) == ("2024-02-20", 3), 4
    )
    anomalies_df = anomalies.find_anomalous_days(
        make_df(READINGS_SCHEMA, rows_with_fault + EDGE_CASE_ROWS),
        make_df(
            PLANTS_SCHEMA, [(i, f"Plant {i}", "Wind", 10, "North") for i in range(8)]
        ),
    )
    assert to_sorted_tuples(anomalies_df, "review_rank", "plant_id", "local_date") == [
        (1, 3, "2024-02-20")
    ]


def test_zero_output_is_anomalous_only_for_rarely_idle_plant():
    baseload_rows, reserve_rows = (
        output(i, "Geothermal", 10, n_days=200) for i in (1, 2)
    )
    rows = changed(
        baseload_rows, lambda day, *_: "2024-03-01" <= day <= "2024-03-16", 0
    )
    rows += changed(reserve_rows, lambda day, *_: day[-2:] not in ("10", "20"), 0)
    anomalies_df = anomalies.find_anomalous_days(
        make_df(READINGS_SCHEMA, rows), make_df(PLANTS_SCHEMA, registry(1, 2))
    )
    outage_days = [(1, day) for day in iter_dates("2024-03-01", 16)]
    assert to_sorted_tuples(anomalies_df, "plant_id", "local_date") == outage_days


def test_closed_plant_is_no_longer_flagged_after_four_weeks():
    rows = output(1, "Geothermal", 10, n_days=200)
    readings_df = make_df(
        READINGS_SCHEMA, changed(rows, lambda day, *_: day >= "2024-03-01", 0)
    )
    anomalies_df = anomalies.find_anomalous_days(
        readings_df, make_df(PLANTS_SCHEMA, registry(1))
    )
    assert to_sorted_tuples(anomalies_df, "local_date") == [
        (day,) for day in iter_dates("2024-03-01", 28)
    ]


def test_partial_days_and_new_plants_are_flagged_only_with_spikes():
    rows = [row for i in range(4) for row in output(i, "Solar", 10)]
    spikes = [(0, "2024-01-20"), (1, "2024-01-04"), (2, "2024-01-01")]
    rows = changed(rows, lambda day, _, i: (i, day) in spikes, 30_000)
    partial_day_hours = {
        "2024-01-20": range(17),
        "2024-01-22": range(5),
        "2024-01-24": [12],
    }
    rows = [row for row in rows if row[1] in partial_day_hours.get(row[0], HOURS)]
    plants_df = make_df(
        PLANTS_SCHEMA, [(i, f"Plant {i}", "Solar", 10, "South") for i in range(4)]
    )
    anomalies_df = anomalies.find_anomalous_days(
        make_df(READINGS_SCHEMA, rows), plants_df
    )
    assert to_sorted_tuples(anomalies_df, "plant_id", "local_date") == spikes


def test_every_day_is_scored_without_lookahead(rows, plants):
    def compute_scores(rows: list[tuple]) -> dict:
        scored_df = anomalies.score_days(
            make_df(READINGS_SCHEMA, rows), make_df(PLANTS_SCHEMA, plants)
        )
        return {
            row[:2]: row[2]
            for row in to_sorted_tuples(scored_df, "plant_id", "local_date", "score")
        }

    early_scores = compute_scores([row for row in rows if row[0] <= "2024-01-20"])
    all_scores = compute_scores(changed(rows, lambda day, *_: day > "2024-01-20", 500))
    assert (
        len(early_scores) == 12 * 20
        and len(all_scores) == 12 * 30
        and np.isfinite([*all_scores.values()]).all()
    )
    assert {key: all_scores[key] for key in early_scores} == pytest.approx(early_scores)


def test_succession_learns_long_gap_and_duplicate_series_does_not_contradict_records():
    capacities = dict(enumerate([5, 15, 45, 135, 400, 1200], start=1))
    rows = [row for i, mw in capacities.items() for row in output(i, "Solar", mw)]
    rows += [
        row
        for i, mw in capacities.items()
        for row in output(20 + i, "Solar", mw, "2024-03-10")
    ]
    rows += [(day, hour, 11, mwh) for day, hour, i, mwh in rows if i == 21]
    rows += output(7, "Geothermal", 9000, "2022-01-01")
    id_changes_df = make_df(
        PLANT_ID_CHANGES_SCHEMA, [*((i, 20 + i) for i in range(1, 6)), (7, 26)]
    )
    suggestions_df = suggest_successions(
        make_df(READINGS_SCHEMA, rows), make_df(PLANTS_SCHEMA), id_changes_df
    )
    assert to_sorted_tuples(
        suggestions_df, "old_plant_id", "new_plant_id", "n_alike", "verdict"
    ) == [
        (1, 21, 2, "confirms"),
        *((i, 20 + i, 1, "confirms") for i in range(2, 6)),
        (6, 26, 1, "proposes"),
    ]


def test_nearest_successors_on_refined_grids_match_brute_force():
    rng = np.random.default_rng(0)
    end_vectors, start_vectors = rng.normal(size=(2, 120, 7)) * rng.choice(
        [0.5, 5], (2, 120, 1)
    )
    offsets = np.abs(end_vectors[:, None] - start_vectors)
    distances = np.where(
        offsets[..., :2].max(axis=2) <= 4, np.linalg.norm(offsets, axis=2), np.inf
    )
    expected = [
        (n, 1000 + row.argmin())
        for n, row in enumerate(distances)
        if row.min() <= 4 * 7**0.5
    ]
    nearest_df = find_nearest_successors(
        make_df(
            record(old_plant_id=LONG, end=ArrayType(DOUBLE)), enumerate(end_vectors)
        ),
        make_df(
            record(new_plant_id=LONG, start=ArrayType(DOUBLE)),
            enumerate(start_vectors, start=1000),
        ),
        max_pairs=4000,
    )
    assert (
        to_sorted_tuples(nearest_df, "old_plant_id", "new_plant_id") == expected
        and len(expected) < 120
    )


def test_successor_is_matched_on_start_date_size_and_profile():
    old_plants = [
        (1, "Solar", 10),
        (2, "Natural Gas", 10),
        (3, "Solar", 90),
        (4, "Geothermal", 500),
    ]
    new_plants = [(11, "Solar", 10), (12, "Natural Gas", 10), (13, "Solar", 90)]
    rows = [row for plant in old_plants for row in output(*plant)]
    rows += [row for plant in new_plants for row in output(*plant, "2024-01-31")]
    rows += output(5, "Natural Gas", 13, n_days=29)
    rows += output(14, "Geothermal", 500, "2024-04-01") + [("2024-01-31", 0, 15, 0)]
    suggestions_df = suggest_successions(
        make_df(READINGS_SCHEMA, rows + EDGE_CASE_ROWS),
        make_df(PLANTS_SCHEMA, registry(12)),
        make_df(PLANT_ID_CHANGES_SCHEMA, [(1, 11), (3, 404)]),
    )
    assert to_sorted_tuples(
        suggestions_df, "old_plant_id", "new_plant_id", "new_plant_name", "verdict"
    ) == [
        (1, 11, None, "confirms"),
        (2, 12, "Plant 12", "proposes"),
        (3, 13, None, "contradicts"),
        (5, 12, "Plant 12", "outmatched"),
    ]
