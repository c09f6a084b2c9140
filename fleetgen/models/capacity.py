"""Estimate installed capacity from a plant's sustained output on its highest-output days."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from fleetgen.models.series import map_days
from fleetgen.operators.joins import lookup_join
from fleetgen.operators.profiles import build_day_profiles
from fleetgen.operators.rollup import registered
from fleetgen.schemas import DOUBLE, record
from fleetgen.session import materialize

# Quantile taken over days with positive output. It excludes outliers such as double-counted days.
BEST_DAYS_QUANTILE = 0.97

# A rated capacity that differs from sustained output by more than this factor indicates a
# placeholder value or a dormant plant.
MAX_PLAUSIBLE_HEADROOM = 2.5


def _daily_peaks(mwh: np.ndarray) -> dict[str, np.ndarray]:
    padded = np.pad(mwh, ((0, 0), (1, 1)), constant_values=np.nan)
    rolling_min = np.minimum(mwh, np.fmin(padded[:, :-2], padded[:, 2:]))
    return {
        "held": np.fmax.reduce(rolling_min, axis=1),
        "peak": np.fmax.reduce(mwh, axis=1),
    }


def sustained_output(readings: DataFrame) -> DataFrame:
    """Return ``sustained_mw`` per producing plant id: a high quantile of its daily sustained peaks.

    Peaks are taken over a three-hour rolling minimum, which removes one-hour spikes. Ids that never
    produce for three consecutive hours fall back to their raw daily peaks.
    """
    peaks = map_days(
        build_day_profiles(readings), _daily_peaks, record(held=DOUBLE, peak=DOUBLE)
    )
    quantiles = [
        expr(f"percentile({column}, {BEST_DAYS_QUANTILE}) FILTER (WHERE {column} > 0)")
        for column in ("held", "peak")
    ]
    return (
        peaks.groupBy("plant_id")
        .agg(coalesce(*quantiles).alias("sustained_mw"))
        .dropna()
    )


def estimate_capacities(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Estimate each registered producer's capacity as sustained output times its fuel's headroom.

    Headroom is the geometric mean of rated capacity over sustained output among the fuel's other
    rated plants, shrunk towards 1. The sum uses decimals so that a plant's own term cancels exactly
    and the estimates for rated plants serve as leave-one-out validation.
    """
    is_plausible = f"abs(log_headroom) <= ln({MAX_PLAUSIBLE_HEADROOM})"
    producers = materialize(
        registered(sustained_output(readings), plants, "fuel_type", "capacity_mw")
        .selectExpr("*", "ln(capacity_mw / sustained_mw) AS log_headroom")
        .selectExpr(
            "*",
            f"CAST(IF({is_plausible}, log_headroom, NULL) AS DECIMAL(12, 9)) AS own",
        )
    )
    fuel_stats = producers.groupBy("fuel_type").agg(
        expr("sum(own) AS sum"), expr("count(own) AS n")
    )
    sum_of_others = "double(zeroifnull(sum) - zeroifnull(own))"
    n_others = "n - int(own IS NOT NULL)"
    return lookup_join(producers, fuel_stats, ["fuel_type"]).selectExpr(
        "plant_id",
        "capacity_mw",
        "(capacity_mw > 0) IS TRUE AS is_rated",
        f"sustained_mw * exp({sum_of_others} / ({n_others} + 1)) AS estimated_mw",
    )
