"""Year-ahead forecasts of monthly output.

A single plant's history is too short to separate seasonality from noise, so seasonal factors are
pooled across plants with the same fuel. Each plant's level is the median of its latest seasonally
adjusted months, which is robust to outages and partially reported months.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, lit

from fleetgen.functions.calendar import MONTHS_PER_YEAR
from fleetgen.operators.joins import lookup_join
from fleetgen.operators.rollup import registered
from fleetgen.operators.years import Years
from fleetgen.session import materialize

# When fitting seasonal factors, cap monthly output at this multiple of the plant's mean.
MAX_RELATIVE_OUTPUT = 4

_SEASON_KEYS = ["fuel_type", "month"]


def _seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute each fuel's output per calendar month, relative to its plants' means.

    Each factor is shrunk towards 1 by the estimated fraction of variance due to noise. A fuel with
    no consistent pattern, or too few plants to show one, therefore gets no seasonality.
    """
    fuel_window = "OVER (PARTITION BY fuel_type)"
    relative_output = (
        f"least(greatest(production_mwh / plant_mean, 0), {MAX_RELATIVE_OUTPUT})"
    )
    plant_mean = "avg(double(production_mwh)) OVER (PARTITION BY plant_id)"
    monthly_stats = (
        history.selectExpr("*", f"{plant_mean} AS plant_mean")
        .filter("plant_mean > 0")
        .groupBy(*_SEASON_KEYS)
        .agg(
            expr("count(*) AS n"),
            expr(f"avg({relative_output}) - 1 AS departure"),
            expr(f"var_pop({relative_output}) AS variance"),
        )
    )
    pooled_variance = (
        f"try_divide(sum(n * variance) {fuel_window}, sum(n - 1) {fuel_window})"
    )
    return (
        monthly_stats.selectExpr("*", f"{pooled_variance} / n AS noise")
        .selectExpr(
            "*",
            f"greatest(avg(departure * departure - noise) {fuel_window}, 0) AS signal",
        )
        .selectExpr(
            *_SEASON_KEYS,
            "1 + departure * try_divide(signal, signal + noise) AS season",
        )
    )


def forecast_year(monthly: DataFrame, plants: DataFrame, year: int | None) -> DataFrame:
    """Forecast all twelve months of ``year`` for each registered plant from its earlier history.

    ``baseline_mwh`` is the plant's historical monthly mean, a naive benchmark for the forecast.
    """
    target_year = lit(year).cast("int")
    history = registered(monthly.filter(col("year") < target_year), plants, "fuel_type")
    seasonal_factors = materialize(_seasonal_factors(history))

    def with_seasonal_factor(df: DataFrame) -> DataFrame:
        return lookup_join(df, seasonal_factors, _SEASON_KEYS, "left").fillna(
            1.0, "season"
        )

    level = f"median(try_divide(production_mwh, season)) FILTER (WHERE age <= {MONTHS_PER_YEAR})"
    plant_months = (
        with_seasonal_factor(history)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY plant_id ORDER BY period DESC) AS age"
        )
        .groupBy("plant_id", "fuel_type")
        .agg(
            expr("double(sum(production_mwh)) / count(*) AS baseline_mwh"),
            expr(f"zeroifnull({level}) AS level"),
        )
        .selectExpr("*", f"explode(sequence(1, {MONTHS_PER_YEAR})) AS month")
    )
    return with_seasonal_factor(plant_months).select(
        "plant_id",
        format_string("%04d-%02d", target_year, "month").alias("period"),
        "baseline_mwh",
        expr("level * season AS forecast_mwh"),
    )


def backtest(monthly: DataFrame, plants: DataFrame, years: Years) -> DataFrame:
    """Forecast the latest full year out of sample and join the monthly actuals for comparison."""
    actuals = monthly.selectExpr("plant_id", "period", "production_mwh AS actual_mwh")
    forecasts = forecast_year(monthly, plants, years.latest_full)
    return forecasts.join(actuals, ["plant_id", "period"], "left").select(
        "plant_id", "period", "actual_mwh", "baseline_mwh", "forecast_mwh"
    )
