"""Seasonally adjusted long-term trend of each plant's daily output."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_distinct,
    covar_pop,
    datediff,
    hypot,
    lit,
    sin,
    trunc,
    try_divide,
)

from fleetgen.operators.rollup import filter_owned_days, aggregate_plant_days
from fleetgen.settings import SOURCE_START

DAYS_PER_YEAR = 365.25

_TERMS = ("t", "sine", "cosine")


def _covariance_name(a: str, b: str) -> str:
    return "_".join(["cov", *sorted((a, b))])


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 covariance matrix between the terms and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [col(_covariance_name(term, column)) for column in columns] for term in _TERMS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_output_trends(
    readings: DataFrame,
    plants: DataFrame,
    origin: date = SOURCE_START,
    min_months: int = 18,
) -> DataFrame:
    """Fit ``level + trend * t + annual sinusoid`` to each registered plant's owned days.

    ``t`` is years since ``origin``. Ordinary least squares needs only covariances, which Spark
    aggregates in one pass; Cramer's rule then solves each plant's three normal equations. Plants
    with data in fewer than ``min_months`` months are excluded, because their trend and seasonality
    cannot be reliably separated.
    """
    t = datediff("local_date", lit(origin)) / DAYS_PER_YEAR
    variables = {
        "t": t,
        "sine": sin(math.tau * t),
        "cosine": cos(math.tau * t),
        "mwh": col("production_mwh").cast("double"),
    }
    moments = (
        filter_owned_days(aggregate_plant_days(readings), plants)
        .withColumns(variables)
        .groupBy("plant_id")
        .agg(
            count("*").alias("n_days"),
            count_distinct(trunc("local_date", "month")).alias("n_months"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(
                covar_pop(a, b).alias(_covariance_name(a, b))
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
        .filter(col("n_months") >= min_months)
        .withColumn("determinant", _determinant(_TERMS))
    )
    slopes = {
        term: try_divide(
            _determinant(["mwh" if c == term else c for c in _TERMS]), "determinant"
        )
        for term in _TERMS
    }
    explained_mean = sum(col(term) * col(f"mean_{term}") for term in _TERMS)
    return moments.withColumns(slopes).select(
        "plant_id",
        "n_days",
        (col("mean_mwh") - explained_mean).alias("level_mwh"),
        col("t").alias("trend_mwh_per_year"),
        hypot("sine", "cosine").alias("seasonal_mwh"),
    )
