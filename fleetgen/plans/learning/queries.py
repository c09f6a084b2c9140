"""Models fitted to the readings. Most return predictions with held-out actuals for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetgen.frames import cast_decimals_to_double
from fleetgen.models import (
    anomalies,
    capacity,
    clusters,
    day_ahead,
    fuel,
    imputation,
    monthly_forecast,
    successions,
    trend,
)
from fleetgen.operators.rollup import plant_months
from fleetgen.operators.years import Years
from fleetgen.session import materialize
from fleetgen.sources.dataset import Dataset, Source

FIRST_FORECAST_DAY = date(2021, 10, 1)


def forecast_monthly_output(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest each plant's monthly forecast on the latest full year, training on prior years."""
    dataset = Dataset.of(spark, source)
    monthly_df = materialize(plant_months(dataset.readings, dataset.plants))
    return cast_decimals_to_double(
        monthly_forecast.backtest(monthly_df, dataset.plants, Years.of(monthly_df))
    )


def forecast_day_ahead(
    spark: SparkSession, source: Source, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast day-ahead hourly output from ``first_day`` on, with a previous-day baseline."""
    dataset = Dataset.of(spark, source)
    blend_weights = day_ahead.fit_blend_weights(
        dataset.readings, dataset.plants, before=first_day
    )
    return day_ahead.forecast_hours(
        dataset.readings, dataset.plants, blend_weights, first_day
    )


def impute_missing_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing hours, which the rollup treats as zero, along with held-out hours."""
    dataset = Dataset.of(spark, source)
    return imputation.impute_hours(dataset.readings, dataset.plants)


def classify_fuel(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each ID's fuel from its output, to label unregistered IDs and audit the registry."""
    dataset = Dataset.of(spark, source)
    return fuel.classify_fuels(dataset.readings, dataset.plants)


def cluster_plant_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Group plant IDs into five clusters by daily output profile."""
    return clusters.cluster_profiles(Dataset.of(spark, source).readings)


def estimate_unrated_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate capacity from the readings, so that unrated plants can have a capacity factor."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        capacity.estimate_capacities(dataset.readings, dataset.plants)
    )


def output_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each plant's seasonally adjusted long-term trend to detect declining output."""
    dataset = Dataset.of(spark, source)
    return trend.fit_output_trends(dataset.readings, dataset.plants)


def anomalous_plant_days(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the days that deviate most from a plant's own history and its peers, for review."""
    dataset = Dataset.of(spark, source)
    return anomalies.find_anomalous_days(dataset.readings, dataset.plants)


def suggest_id_successions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the most likely successor for each plant ID that stopped reporting."""
    dataset = Dataset.of(spark, source)
    return successions.suggest_successions(
        dataset.readings, dataset.plants, dataset.plant_id_changes
    )
