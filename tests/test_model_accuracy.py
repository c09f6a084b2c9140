"""Tests for held-out model accuracy on the largest sample fleet."""

import numpy as np
import pytest

from fleetgen.models.clusters import hourly_shares
from fleetgen.models.successions import suggest_successions
from fleetgen.plans.learning import queries
from fleetgen.schemas import PLANT_ID_CHANGES_SCHEMA
from fleetgen.sources.dataset import Dataset
from tests.comparison import total_absolute_error
from tests.rows import make_df, to_sorted_tuples


@pytest.fixture
def run(spark, sample_data):
    return lambda query: query(spark, str(sample_data / "sf0.1")).toPandas()


@pytest.mark.parametrize(
    "query", [queries.forecast_monthly_output, queries.forecast_day_ahead]
)
def test_forecasts_beat_their_baseline(run, query):
    result = run(query)
    assert np.isfinite(result.forecast_mwh).all()
    assert total_absolute_error(result, "forecast_mwh") < total_absolute_error(
        result, "baseline_mwh"
    )


def test_imputation_halves_error_of_plant_mean_baseline(run):
    result = run(queries.impute_missing_hours)
    result["mean_mwh"] = result.groupby("plant_id").actual_mwh.transform("mean")
    assert np.isfinite(result.estimate_mwh).all()
    assert (
        total_absolute_error(result, "estimate_mwh")
        < total_absolute_error(result, "mean_mwh") / 2
    )


def test_fuel_classifier_meets_accuracy_threshold(run):
    result = run(queries.classify_fuel)
    assert result.predicted_fuel.notna().all()
    assert (
        result.fuel_type == result.predicted_fuel
    ).sum() >= 0.85 * result.fuel_type.count()


def test_estimated_capacity_is_close_to_rated_capacity(run):
    result = run(queries.estimate_unrated_capacity)
    rated = result[result.is_rated]
    assert (result.estimated_mw > 0).all()
    assert (rated.estimated_mw / rated.capacity_mw - 1).abs().median() <= 0.15


def test_clusters_converge_and_explain_most_variance(run):
    profiles = run(
        lambda spark, data_dir: hourly_shares(Dataset(spark, data_dir).readings)
    )
    result = run(queries.cluster_plant_profiles).merge(profiles)
    shares = np.stack(result.shares)
    centroids = np.stack(
        [shares[result.cluster_no == n].mean(axis=0) for n in set(result.cluster_no)]
    )
    min_distances = np.linalg.norm(shares[:, None] - centroids, axis=2).min(axis=1)
    assert np.isclose(min_distances, result.distance).mean() >= 0.95
    assert (result.distance**2).sum() <= ((shares - shares.mean(axis=0)) ** 2).sum() / 2


def test_suggested_successions_match_recorded_id_changes(run):
    verdicts = run(queries.suggest_id_successions).verdict
    assert (verdicts == "confirms").sum() >= max(
        10, 9 * (verdicts == "contradicts").sum()
    )


def test_succession_precision_and_recall_on_held_out_id_changes(spark, sample_data):
    data = Dataset(spark, str(sample_data / "sf0.1"))
    changes = to_sorted_tuples(data.plant_id_changes, "old_plant_id", "new_plant_id")
    train_changes = changes[::2]
    held_out_changes = set(changes[1::2])
    reporting_ids = {
        plant_id
        for (plant_id,) in data.readings.select("plant_id").distinct().collect()
    }

    suggestions = suggest_successions(
        data.readings, data.plants, make_df(PLANT_ID_CHANGES_SCHEMA, train_changes)
    )
    proposed = set(
        to_sorted_tuples(
            suggestions.where("verdict = 'proposes'"), "old_plant_id", "new_plant_id"
        )
    )
    n_true_positives = len(proposed & held_out_changes)
    assert n_true_positives >= 0.9 * len(proposed)
    assert (
        n_true_positives
        >= 0.8 * sum(old_id in reporting_ids for old_id, _ in held_out_changes)
        > 0
    )
