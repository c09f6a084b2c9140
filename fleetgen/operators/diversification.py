"""Correlation and diversification metrics for the daily output of each company's plants."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, try_divide

from fleetgen.operators.joins import apply_to_tile_pairs
from fleetgen.operators.rollup import filter_owned_days, aggregate_plant_days
from fleetgen.schemas import DOUBLE, LONG, record
from fleetgen.session import materialize

MIN_SHARED_DAYS = 30
TILE_SIZE = 256

_CORRELATION_SCHEMA = record(
    plant_a=LONG, plant_b=LONG, n_days=LONG, correlation=DOUBLE
)

# Below this ratio of variance to mean square, floating-point cancellation loses precision.
_MIN_VARIANCE_RATIO = 1e-3


def _get_company_plant_days(readings: DataFrame, plants: DataFrame) -> DataFrame:
    return filter_owned_days(
        aggregate_plant_days(readings),
        plants.filter("company_id IS NOT NULL"),
        "company_id",
    )


def _build_day_matrix(series: pa.ChunkedArray) -> np.ndarray:
    """Pivot lists of ``(day, mwh)`` into a plant-by-day matrix, with NaN for unreported days."""
    list_array = series.combine_chunks()
    days, mwh = (field.to_numpy() for field in list_array.flatten().flatten())
    unique_days, day_indices = np.unique(days, return_inverse=True)
    matrix = np.full((len(list_array), unique_days.size), np.nan)
    matrix[pc.list_parent_indices(list_array).to_numpy(), day_indices] = mwh
    return matrix


def _pearson_rowwise(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Correlate series ``x`` with each row of ``y``, centring each pair on its shared days."""
    is_missing = np.isnan(x + y)
    x, y = (np.where(is_missing, np.nan, arr) for arr in (x, y))
    dx, dy = (arr - np.nanmin(arr, axis=1, keepdims=True) for arr in (x, y))
    dx, dy = (
        np.nan_to_num(arr - np.nanmean(arr, axis=1, keepdims=True)) for arr in (dx, dy)
    )
    with np.errstate(invalid="ignore"):
        return (dx * dy).sum(axis=1) / np.sqrt(
            (dx**2).sum(axis=1) * (dy**2).sum(axis=1)
        )


def _pearson_matrix(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute shared-day counts and correlations for all row pairs using matrix products."""
    has_x, has_y = (np.isfinite(arr).astype(float) for arr in (x, y))
    dx, dy = (
        np.nan_to_num(arr - np.nanmedian(arr, axis=1, keepdims=True)) for arr in (x, y)
    )
    n_days = has_x @ has_y.T
    sum_x, sum_y = dx @ has_y.T, has_x @ dy.T
    sum_sq_x = dx**2 @ has_y.T
    sum_sq_y = has_x @ dy.T**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        correlation = (dx @ dy.T - sum_x * sum_y / n_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
        is_unstable = (
            np.minimum(sq_dev_x / sum_sq_x, sq_dev_y / sum_sq_y) < _MIN_VARIANCE_RATIO
        )
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        correlation[row, is_unstable[row]] = _pearson_rowwise(
            x[row], y[is_unstable[row]]
        )
    return n_days.astype(np.int64), correlation.clip(-1, 1)


def _correlate_tiles(plants: pa.Table, min_days: int) -> dict[str, np.ndarray]:
    """Correlate the plant pairs across two tiles, or within a tile that is paired with itself."""
    ids = plants["plant_id"].to_numpy()
    mwh = _build_day_matrix(plants["series"])
    tile, low, high = (
        plants[name].to_numpy() for name in ("tile", "low_tile", "high_tile")
    )
    n_days, correlation = _pearson_matrix(mwh[tile == low], mwh[tile == high])
    left_ids, right_ids = np.meshgrid(
        ids[tile == low], ids[tile == high], indexing="ij"
    )
    pair_mask = (n_days >= min_days) & ((left_ids < right_ids) | (low[0] < high[0]))
    return {
        "plant_a": np.minimum(left_ids, right_ids)[pair_mask],
        "plant_b": np.maximum(left_ids, right_ids)[pair_mask],
        "n_days": n_days[pair_mask],
        "correlation": correlation[pair_mask],
    }


def compute_plant_correlations(
    readings: DataFrame,
    plants: DataFrame,
    min_days: int = MIN_SHARED_DAYS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of a company's plants over their shared days.

    The output is quadratic in company size, unlike that of ``correlate_with_company``. Plants are
    hashed into tiles of about ``tile_size``. Each task holds two tiles at a time, and pairs are
    never expanded into daily rows. The result is null if a plant is constant on the shared days.
    """
    entry_sql = "struct(unix_date(local_date) AS day, double(production_mwh) AS mwh)"
    company_sizes = (
        plants.groupBy("company_id")
        .agg(count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    series = (
        _get_company_plant_days(readings, plants)
        .groupBy("company_id", "plant_id")
        .agg(expr(f"collect_list({entry_sql}) AS series"))
        .filter(f"size(series) >= {min_days}")
        .join(plants.join(company_sizes, "company_id"), ["company_id", "plant_id"])
        .select("company_id", "plant_id", "series", "n_members")
    )
    correlate = partial(_correlate_tiles, min_days=min_days)
    pairs = apply_to_tile_pairs(
        series, "company_id", "plant_id", tile_size, correlate, _CORRELATION_SCHEMA
    )
    return pairs.select("plant_a", "plant_b", "company_id", "n_days", "correlation")


def correlate_with_company(
    readings: DataFrame, plants: DataFrame, min_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Compute the Pearson correlation of each plant's daily output with the rest of its company.

    Uses the days on which the plant and at least one other in the company reported. The result is
    null if either series is constant. A low value means the plant stabilizes company output.
    """
    plant_days = materialize(_get_company_plant_days(readings, plants).drop("n_rows"))
    totals = plant_days.groupBy("company_id", "local_date").agg(
        expr("count(*) AS n_plants"), expr("sum(production_mwh) AS total_mwh")
    )
    shared_days = plant_days.join(
        totals.filter("n_plants > 1"), ["company_id", "local_date"]
    ).selectExpr(
        "*",
        "double(production_mwh) AS own",
        "double(total_mwh - production_mwh) AS rest",
    )
    both_vary_sql = "min(own) < max(own) AND min(rest) < max(rest)"
    correlation_sql = (
        "try_divide(covar_pop(own, rest), stddev_pop(own) * stddev_pop(rest))"
    )
    return (
        shared_days.groupBy("plant_id", "company_id")
        .agg(
            expr("count(*) AS n_days"),
            expr(f"IF({both_vary_sql}, {correlation_sql}, NULL) AS correlation"),
        )
        .filter(f"n_days >= {min_days}")
    )


def company_diversification(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute each company's diversification ratio without generating plant pairs.

    ``diversification_ratio`` is the sum of the plants' standard deviations of daily output divided
    by that of the company total: 1 if perfectly correlated, higher the more they offset each other.
    Both are computed over the company's reporting days, treating missing plant-days as 0.
    """
    plant_days = materialize(_get_company_plant_days(readings, plants).drop("n_rows"))
    company_stats = (
        plant_days.groupBy("company_id", "local_date")
        .agg(expr("double(sum(production_mwh)) AS total_mwh"))
        .groupBy("company_id")
        .agg(
            expr("count(*) AS n_days"), expr("stddev_pop(total_mwh) AS company_std_mwh")
        )
    )
    plant_stats = plant_days.groupBy("company_id", "plant_id").agg(
        expr("count(*) AS n_reported"),
        expr("avg(double(production_mwh)) AS mean"),
        expr("var_pop(production_mwh) AS variance"),
    )
    zero_filled_variance_sql = (
        "reported * variance + reported * (1 - reported) * mean * mean"
    )
    return (
        plant_stats.join(company_stats, "company_id")
        .selectExpr("*", "n_reported / n_days AS reported")
        .groupBy("company_id", "n_days", "company_std_mwh")
        .agg(
            expr("count(*) AS n_plants"),
            expr(f"sum(sqrt({zero_filled_variance_sql})) AS plant_std_mwh"),
        )
        .withColumn(
            "diversification_ratio", try_divide("plant_std_mwh", "company_std_mwh")
        )
    )
