"""Impute missing hourly readings.

The baseline for a missing hour is the plant's moving mean for that hour of day over the surrounding
fortnight. It is corrected by interpolating the residuals of the nearest observed hours. The
correction decays with distance, so short gaps are interpolated and long ones follow the baseline.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fleetgen.functions.calendar import HOURS_PER_DAY
from fleetgen.models.series import map_series
from fleetgen.operators.profiles import build_day_profiles
from fleetgen.operators.rollup import registered
from fleetgen.schemas import DATE, DOUBLE, INT, record

SURROUNDING_DAYS = 15
FADE_HOURS = 24

# An hour is held out for evaluation if its day of month plus its hour is divisible by this.
HOLDOUT_ONE_IN = 20

_ESTIMATES_SCHEMA = record(
    local_date=DATE, local_hour=INT, actual_mwh=DOUBLE, estimate_mwh=DOUBLE
)


def _hourly_moving_mean(observed: np.ndarray) -> np.ndarray:
    """Return a moving mean per hour of day, filling gaps by interpolation or the overall mean."""
    means = (
        pd.DataFrame(observed)
        .rolling(SURROUNDING_DAYS, center=True, min_periods=1)
        .mean()
    )
    return (
        means.interpolate(limit_direction="both")
        .fillna(np.nanmean(observed))
        .to_numpy()
    )


def _estimate(observed: np.ndarray, missing_idx: np.ndarray) -> np.ndarray:
    """Estimate the values at ``missing_idx`` in the flattened day-by-hour matrix."""
    observed_idx = np.flatnonzero(np.isfinite(observed))
    if not observed_idx.size:
        return np.zeros(missing_idx.size)
    baseline = _hourly_moving_mean(observed).ravel()
    values = observed.ravel()[observed_idx]
    correction = np.interp(missing_idx, observed_idx, values - baseline[observed_idx])
    next_pos = np.searchsorted(observed_idx, missing_idx)
    distance = np.abs(
        observed_idx.take([next_pos - 1, next_pos], mode="clip") - missing_idx
    ).min(axis=0)
    estimate = baseline[missing_idx] + correction * np.exp((1 - distance) / FADE_HOURS)
    return estimate.clip(values.min(), values.max())


def _impute_series(days: np.ndarray, mwh: np.ndarray) -> dict:
    calendar = np.arange(days[0], days[-1] + 1)
    series = np.full((calendar.size, HOURS_PER_DAY), np.nan)
    series[(days - days[0]).astype(int)] = mwh
    day_of_month = (calendar - calendar.astype("datetime64[M]")).astype(int) + 1
    is_holdout = (
        day_of_month[:, None] + np.arange(HOURS_PER_DAY)
    ) % HOLDOUT_ONE_IN == 0
    observed = np.where(is_holdout, np.nan, series)

    first, last = np.flatnonzero(np.isfinite(series))[[0, -1]]
    missing_idx = first + np.flatnonzero(np.isnan(observed.ravel()[first : last + 1]))
    day_index, hour = np.divmod(missing_idx, HOURS_PER_DAY)
    return {
        "local_date": calendar[day_index],
        "local_hour": hour,
        "actual_mwh": series.ravel()[missing_idx],
        "estimate_mwh": _estimate(observed, missing_idx),
    }


def impute_hours(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Impute every missing hour between each registered plant's first and last reading.

    About one in twenty reported hours is held out and imputed too. Those rows have an
    ``actual_mwh`` for measuring imputation error.
    """
    return map_series(
        registered(build_day_profiles(readings), plants),
        _impute_series,
        _ESTIMATES_SCHEMA,
    )
