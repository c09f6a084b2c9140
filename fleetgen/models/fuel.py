"""Predict each plant id's fuel type from its mean daily shape features.

The classifier is Gaussian naive Bayes. Each fuel's sufficient statistics are sums, so subtracting a
plant's own terms gives the model fitted without that plant. Every registered plant therefore gets a
leave-one-out prediction, and a mismatch with the registry is worth reviewing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, count, expr, struct

from fleetgen.models.day_shapes import SHAPE_FEATURES, extract_day_shapes
from fleetgen.session import materialize

# Variance smoothing: a constant floor plus a prior term that shrinks as a fuel gains examples.
_VARIANCE_FLOOR = 0.004
_PRIOR_VARIANCE = 0.05

# Features are normalised by the daily mean and only exceed this when that mean is near zero.
_MAX_FEATURE_VALUE = 6


def mean_shape_features(readings: DataFrame) -> DataFrame:
    """Average each shape feature over a plant id's days with output, excluding outliers."""
    means = [
        expr(f"avg({x}) FILTER (WHERE abs({x}) <= {_MAX_FEATURE_VALUE}) AS {x}")
        for x in SHAPE_FEATURES
    ]
    return extract_day_shapes(readings).groupBy("plant_id").agg(*means)


def _fuel_models(examples: DataFrame) -> Column:
    """Return an array with one struct per fuel: its plant count and per-feature statistics."""
    feature_stats = [
        expr(
            f"struct(count({x}) AS n, sum({x}) AS sum, sum({x} * {x}) AS squares) AS {x}"
        )
        for x in SHAPE_FEATURES
    ]
    fuel_stats = examples.groupBy("fuel_type").agg(
        count("*").alias("n_plants"), *feature_stats
    )
    return fuel_stats.agg(collect_list(struct(*fuel_stats.columns))).scalar()


def _log_likelihood(x: str) -> str:
    """Build SQL for feature ``x``'s leave-one-out log-likelihood under ``model``; 0 if null."""
    own_value = f"IF(is_example, {x}, NULL)"
    n = f"model.{x}.n - int({own_value} IS NOT NULL)"
    mean = f"try_divide(model.{x}.sum - zeroifnull({own_value}), {n})"
    sum_squares = (
        f"model.{x}.squares - zeroifnull(pow({own_value}, 2)) + {_PRIOR_VARIANCE}"
    )
    # Fall back to a standard normal if the feature is null for all of the fuel's other plants.
    variance = f"coalesce(try_divide({sum_squares}, {n}) - pow({mean}, 2) + {_VARIANCE_FLOOR}, 1)"
    return f"zeroifnull(-(pow({x} - zeroifnull({mean}), 2) / {variance} + ln({variance})) / 2)"


def classify_fuels(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Return each reporting plant id's registered ``fuel_type``, if any, and ``predicted_fuel``."""
    labels = plants.select("plant_id", "fuel_type")
    features = materialize(
        mean_shape_features(readings).join(labels, "plant_id", "left")
    )
    score = " + ".join(["ln(n_others)", *map(_log_likelihood, SHAPE_FEATURES)])
    return (
        features.withColumn(
            "models", _fuel_models(features.filter("fuel_type IS NOT NULL"))
        )
        .selectExpr("*", "explode_outer(models) AS model")
        .selectExpr("*", "fuel_type <=> model.fuel_type AS is_example")
        .selectExpr("*", "model.n_plants - int(is_example) AS n_others")
        .selectExpr(
            "*", f"struct({score} AS score, model.fuel_type AS fuel) AS candidate"
        )
        .groupBy("plant_id", "fuel_type")
        .agg(expr("max(IF(n_others > 0, candidate, NULL)).fuel AS predicted_fuel"))
    )
