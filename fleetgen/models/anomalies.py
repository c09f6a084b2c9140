"""Detect days on which a plant's output deviates from both its own history and its neighbours.

A plant's baseline is the hourly median of its recent running days, averaged over the hours reported
on the scored day. A calm day lowers output at every wind farm in a province and is not an anomaly,
so the baseline allows for the neighbours' change, scaled by the plant's historical sensitivity to
it. Neighbours are the other plants with the same fuel and location; their statistics come from
group aggregates, which avoids a pairwise self-join.

Every owned day is scored using only that day and earlier ones, so there is no look-ahead.
"""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetgen.frames import apply_per_group
from fleetgen.functions.calendar import HOURS_PER_DAY
from fleetgen.models.series import map_series
from fleetgen.operators.profiles import build_day_profiles
from fleetgen.operators.ranking import with_global_row_number
from fleetgen.operators.rollup import filter_owned_days
from fleetgen.schemas import DATE, DOUBLE, LONG, record
from fleetgen.session import materialize

RECENT_DAYS = 28

# Warm-up period in running days, during which expected output uses the neighbours' capacity factor.
SETTLED_DAYS = 7

# A plant's error scale is this quantile of its absolute errors, converted to a standard deviation.
_ERROR_QUANTILE = 0.9
_ERROR_QUANTILE_IN_SIGMAS = NormalDist().inv_cdf((1 + _ERROR_QUANTILE) / 2)

# The error scale during warm-up and the minimum error scale, as fractions of plant size.
_YOUNG_ERROR, _LEAST_ERROR = 0.35, 0.02

# Weight of the prior that shrinks a plant's sensitivity to its neighbours' change towards 1.
_SHARING_PRIOR = 0.25

_NEIGHBOUR_KEYS = ["local_date", "fuel_type", "plant_location"]

_BASELINE_SCHEMA = record(
    local_date=DATE,
    n_hours=LONG,
    mean_mw=DOUBLE,
    recent_mw=DOUBLE,
    scale_mw=DOUBLE,
    change=DOUBLE,
)
_SCORES_SCHEMA = record(
    local_date=DATE, mean_mw=DOUBLE, expected_mw=DOUBLE, n_neighbours=LONG, score=DOUBLE
)


def _compare_to_baseline(days: np.ndarray, mwh: np.ndarray, **attributes) -> dict:
    """Compute daily ``mean_mw``, baseline ``recent_mw`` and ``change`` relative to ``scale_mw``."""
    hourly = pd.DataFrame(mwh)
    mean_mw = hourly.mean(axis=1)
    baseline = hourly[mean_mw > 0].rolling(RECENT_DAYS, min_periods=1).median()
    baseline = baseline.reindex(hourly.index).ffill().shift()
    baseline = baseline.mask(baseline.isna(), baseline.mean(axis=1), axis=0)
    recent_mw = baseline.where(hourly.notna()).mean(axis=1)
    scale_mw = mean_mw.where(mean_mw > 0).expanding().median().shift()
    return {
        "local_date": days,
        "n_hours": hourly.count(axis=1),
        "mean_mw": mean_mw,
        "recent_mw": recent_mw,
        "scale_mw": scale_mw,
        "change": ((mean_mw - recent_mw) / scale_mw).clip(-1, 1),
    }


def _with_neighbour_stats(days: DataFrame) -> DataFrame:
    """Add the neighbours' mean capacity factor ``nearby_load`` and the group's ``nearby_change``.

    The mean change excludes the group's minimum and maximum, so one faulty plant does not skew it.
    """
    capacity_factor = (
        "IF(capacity_mw > 0, greatest(0, least(1, mean_mw / capacity_mw)), NULL)"
    )
    group_stats = days.groupBy(*_NEIGHBOUR_KEYS).agg(
        expr("count(*) - 1 AS n_neighbours"),
        expr("count(change) AS n_changes"),
        expr("sum(change) AS changes"),
        expr("min(change) + max(change) AS extremes"),
        expr(f"count({capacity_factor}) AS n_loads"),
        expr(f"sum({capacity_factor}) AS loads"),
    )
    return days.join(group_stats, _NEIGHBOUR_KEYS, "left").selectExpr(
        "plant_id",
        *_BASELINE_SCHEMA.names,
        "IF(capacity_mw > 0, double(capacity_mw), NULL) AS rated_mw",
        "zeroifnull(n_neighbours) AS n_neighbours",
        "zeroifnull(IF(n_changes > 2, (changes - extremes) / (n_changes - 2), changes - change))"
        " AS nearby_change",
        f"try_divide(loads - {capacity_factor}, n_loads - 1) AS nearby_load",
    )


def _score_plant(table: pa.Table) -> dict:
    days = table.sort_by("local_date").to_pandas()
    is_running = days.mean_mw > 0
    is_warmed_up = is_running.cumsum() - is_running >= SETTLED_DAYS

    def sum_cross_products_with_prior(values: pd.Series) -> pd.Series:
        products = (values * days.nearby_change).where(days.change.notna(), 0)
        return _SHARING_PRIOR + products.cumsum().shift(fill_value=0)

    def estimate_past_sigma(errors: pd.Series) -> pd.Series:
        quantiles = errors.abs().expanding().quantile(_ERROR_QUANTILE)
        return quantiles.shift() / _ERROR_QUANTILE_IN_SIGMAS

    sensitivity = (
        sum_cross_products_with_prior(days.change)
        / sum_cross_products_with_prior(days.nearby_change)
    ).clip(0, 1)
    explained_mw = sensitivity * days.nearby_change * days.scale_mw
    adjustment = (days.mean_mw - days.recent_mw).clip(
        explained_mw.clip(upper=0), explained_mw.clip(lower=0)
    )
    history_estimate = days.recent_mw + adjustment
    errors = days.mean_mw - history_estimate
    sigma_at_shutdown = estimate_past_sigma(errors).where(
        is_running.shift(fill_value=False)
    )
    idle_sigma = sigma_at_shutdown.ffill(limit=RECENT_DAYS - 1).fillna(errors.abs())
    sigma = estimate_past_sigma(errors.where(is_running)).where(is_running, idle_sigma)

    neighbour_estimate = (
        (days.rated_mw * days.nearby_load)
        .fillna(history_estimate)
        .fillna(days.rated_mw / 2)
    )
    expected = history_estimate.where(
        is_warmed_up, neighbour_estimate.fillna(days.mean_mw)
    )
    warmup_sigma = _YOUNG_ERROR * days.rated_mw.fillna(days.scale_mw)
    sigma = np.fmax(sigma, _LEAST_ERROR * days.scale_mw).where(
        is_warmed_up, warmup_sigma
    )
    score = (days.mean_mw - expected) / sigma * np.sqrt(days.n_hours / HOURS_PER_DAY)
    return {**days, "expected_mw": expected, "score": score.fillna(0)}


def score_days(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Return each owned plant-day with its ``expected_mw`` and a signed z-score, ``score``.

    A running day is normalised by the errors of earlier running days. A shutdown is normalised by
    the errors of all days before it began, so it only scores high for a plant that is rarely idle,
    and only for its first ``RECENT_DAYS`` days. Scores are scaled down for days with fewer reported
    hours. A plant without a rated capacity scores 0 until it has run.
    """
    attributes = "fuel_type", "plant_location", "capacity_mw"
    profiles = filter_owned_days(build_day_profiles(readings), plants, *attributes)
    days = materialize(map_series(profiles, _compare_to_baseline, _BASELINE_SCHEMA))
    return apply_per_group(
        _with_neighbour_stats(days), ["plant_id"], _score_plant, _SCORES_SCHEMA
    )


def find_anomalous_days(
    readings: DataFrame, plants: DataFrame, min_score: float = 4.0
) -> DataFrame:
    """Return days with ``abs(score) >= min_score``; ``review_rank`` 1 is the most anomalous."""
    flagged = materialize(
        score_days(readings, plants).where(f"abs(score) >= {min_score}")
    )
    return with_global_row_number(
        flagged, [F.abs("score").desc(), "plant_id", "local_date"], "review_rank"
    )
