"""Scale-invariant shape features of a plant's daily generation profile."""

import numpy as np
from pyspark.sql import DataFrame

from fleetgen.models.series import map_days
from fleetgen.operators.profiles import build_day_profiles
from fleetgen.schemas import DOUBLE, record

_PARTS_OF_DAY = {
    "night": slice(0, 5),
    "midday": slice(10, 15),
    "evening": slice(18, 22),
}

SHAPE_FEATURES = (*_PARTS_OF_DAY, "roughness", "swing")

# Keeps the logarithms finite on a perfectly flat day.
_MIN_VARIATION = 0.005


def _mean(hourly: np.ndarray) -> np.ndarray:
    """Return each day's mean over its non-missing hours, or NaN if all are missing."""
    n_observed = np.isfinite(hourly).sum(axis=1)
    return np.nansum(hourly, axis=1) / np.where(n_observed > 0, n_observed, np.nan)


def _compute_shape_features(mwh: np.ndarray) -> dict[str, np.ndarray]:
    mean = _mean(mwh)
    mean[mean <= 0] = np.nan
    peak = np.fmax.reduce(mwh, axis=1)
    trough = np.fmin.reduce(mwh, axis=1)
    return {
        "peak_mwh": np.where(np.isnan(mean), np.nan, peak),
        **{name: _mean(mwh[:, hours]) / mean for name, hours in _PARTS_OF_DAY.items()},
        "roughness": np.log(_mean(np.abs(np.diff(mwh))) / mean + _MIN_VARIATION),
        "swing": np.log((peak - trough) / mean + _MIN_VARIATION),
    }


def extract_day_shapes(readings: DataFrame) -> DataFrame:
    """Return ``peak_mwh`` and the shape features per plant-day; all null on days without output.

    ``night``, ``midday`` and ``evening`` are the mean output in those periods, ``roughness`` is the
    mean absolute hour-to-hour change and ``swing`` is the daily range. Each is normalised by the
    daily mean, and the last two are then log-transformed.
    """
    schema = record(peak_mwh=DOUBLE, **dict.fromkeys(SHAPE_FEATURES, DOUBLE))
    return map_days(build_day_profiles(readings), _compute_shape_features, schema)
