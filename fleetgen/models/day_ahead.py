"""Day-ahead forecasts of hourly output.

The model blends three component forecasts: the previous day's value at that hour, the hour's recent
median and the previous day's closing level. The best weights depend on the fuel and the hour: wind
output persists overnight but decorrelates by noon, while a gas plant repeats its schedule. Training
selects the blend with the lowest absolute error for each fuel and hour.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, posexplode, struct
from pyspark.sql.types import ArrayType

from fleetgen.functions.calendar import HOURS_PER_DAY
from fleetgen.models.series import map_series
from fleetgen.operators.profiles import build_day_profiles
from fleetgen.operators.rollup import registered
from fleetgen.schemas import DATE, DOUBLE, INT, record

RECENT_DAYS = 14
CLOSING_HOURS = 3

# All combinations of three component weights that sum to 1, in steps of 0.2.
_BLEND_WEIGHT_GRID = (
    np.array([weights for weights in product(range(6), repeat=3) if sum(weights) == 5])
    / 5
)
_DEFAULT_BLEND_WEIGHTS = (0.6, 0.4, 0.0)

_ERRORS_SCHEMA = record(local_hour=INT, errors=ArrayType(DOUBLE))
_FORECASTS_SCHEMA = record(
    local_date=DATE,
    local_hour=INT,
    actual_mwh=DOUBLE,
    baseline_mwh=DOUBLE,
    forecast_mwh=DOUBLE,
)

BlendWeights = Mapping[tuple[str, int], tuple[float, ...]]


def _median(values: np.ndarray) -> np.ndarray:
    """Return the median along the last axis, ignoring NaNs and keeping that dimension."""
    last = np.isfinite(values).sum(axis=-1, keepdims=True) - 1
    ordered = np.sort(values, axis=-1)
    low, high = (
        np.take_along_axis(ordered, idx, axis=-1)
        for idx in (last // 2, (last + 1) // 2)
    )
    return (low + high) / 2


def _previous_day_values(days: np.ndarray, mwh: np.ndarray) -> np.ndarray:
    is_consecutive = np.diff(days, prepend=days[0]) == np.timedelta64(1, "D")
    return np.where(is_consecutive[:, None], np.roll(mwh, 1, axis=0), np.nan)


def _component_forecasts(days: np.ndarray, mwh: np.ndarray) -> np.ndarray:
    """Return three finite component forecasts for each day and hour, using only earlier days."""
    history = np.vstack([np.full((RECENT_DAYS, HOURS_PER_DAY), np.nan), mwh[:-1]])
    recent_median = np.nan_to_num(
        _median(sliding_window_view(history, RECENT_DAYS, axis=0))[..., 0]
    )
    previous_day = _previous_day_values(days, mwh)
    closing_level = _median(previous_day[:, -CLOSING_HOURS:])
    components = [
        np.where(np.isnan(x), recent_median, x)
        for x in (previous_day, recent_median, closing_level)
    ]
    return np.stack(components, axis=-1)


def _blend_errors(days: np.ndarray, mwh: np.ndarray, fuel_type: str) -> dict:
    """Compute one plant's total absolute error for each reported hour and candidate blend."""
    errors = np.nansum(
        np.abs(_component_forecasts(days, mwh) @ _BLEND_WEIGHT_GRID.T - mwh[..., None]),
        axis=0,
    )
    hours = np.flatnonzero(np.isfinite(mwh).any(axis=0))
    return {"local_hour": hours, "errors": list(errors[hours])}


def _forecast(
    days: np.ndarray,
    mwh: np.ndarray,
    fuel_type: str,
    blends: BlendWeights,
    first_day: date,
) -> dict:
    weights = [
        blends.get((fuel_type, hour), _DEFAULT_BLEND_WEIGHTS)
        for hour in range(HOURS_PER_DAY)
    ]
    forecast_mask = np.isfinite(mwh) & (days >= np.datetime64(first_day))[:, None]
    day_index, hour = np.nonzero(forecast_mask)
    return {
        "local_date": days[day_index],
        "local_hour": hour,
        "actual_mwh": mwh[forecast_mask],
        "baseline_mwh": _previous_day_values(days, mwh)[forecast_mask],
        "forecast_mwh": (_component_forecasts(days, mwh) * weights).sum(axis=-1)[
            forecast_mask
        ],
    }


def fit_blend_weights(
    readings: DataFrame, plants: DataFrame, before: date
) -> BlendWeights:
    """Grid-search the blend weights for each fuel and hour on days earlier than ``before``."""
    training = build_day_profiles(readings.filter(col("local_date") < before))
    best_blends = (
        map_series(
            registered(training, plants, "fuel_type"), _blend_errors, _ERRORS_SCHEMA
        )
        .select("fuel_type", "local_hour", posexplode("errors").alias("blend", "error"))
        .groupBy("fuel_type", "local_hour", "blend")
        .agg(F.sum(col("error").cast("decimal(28,3)")).alias("error"))
        .groupBy("fuel_type", "local_hour")
        .agg(min_by("blend", struct("error", "blend")))
    )
    return {
        (fuel, hour): tuple(_BLEND_WEIGHT_GRID[blend].tolist())
        for fuel, hour, blend in best_blends.collect()
    }


def forecast_hours(
    readings: DataFrame, plants: DataFrame, blends: BlendWeights, first_day: date
) -> DataFrame:
    """Return hourly actuals, baselines and forecasts for registered plants from ``first_day`` on.

    The baseline is the previous day's value. The recent median uses a plant's latest reported days,
    however old they are.
    """
    profiles = registered(build_day_profiles(readings), plants, "fuel_type")
    forecast_plant = partial(_forecast, blends=blends, first_day=first_day)
    return map_series(profiles, forecast_plant, _FORECASTS_SCHEMA).drop("fuel_type")
