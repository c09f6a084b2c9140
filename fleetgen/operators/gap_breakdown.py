"""Attribute differences from the published totals to known data quality issues in the readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, greatest, least

from fleetgen.functions.calendar import MONTH_START, to_hour_index
from fleetgen.functions.energy import MWH_PER_GWH, WH_PER_MWH
from fleetgen.operators.profiles import HOUR_BITMASK_SQL, build_day_profiles
from fleetgen.operators.registry import map_credited_ids
from fleetgen.operators.rollup import filter_owned_days

CAUSE_COLUMNS = ("impossible_gwh", "retired_id_gwh", "missing_hours_gwh")

_WH_PER_GWH = WH_PER_MWH * MWH_PER_GWH
_AMOUNT_COLUMNS = ("possible_wh", "impossible_wh", "retired_wh")


def _aggregate_credited_months(
    readings: DataFrame, plants: DataFrame, id_changes: DataFrame
) -> DataFrame:
    """Aggregate each plant's reported hours and output while owned, by month across all its ids."""
    profiles = build_day_profiles(
        readings,
        expr("sum(double(reading_wh)) AS day_wh"),
        expr(f"{HOUR_BITMASK_SQL} AS hour_bits"),
        to_hour_index("local_date", "min(local_hour)").alias("first_hour"),
        to_hour_index("local_date", "max(local_hour) + 1").alias("end_hour"),
    )
    id_mapping = map_credited_ids(plants, id_changes).selectExpr(
        "*",
        f"IF(capacity_mw > 0, bigint(capacity_mw * {WH_PER_MWH}), NULL) AS limit_wh",
    )
    excess_sql = "aggregate(wh, 0D, (total, hour) -> total + greatest(double(hour) - limit_wh, 0))"
    agg_exprs = [
        F.min("first_hour").alias("first_hour"),
        F.max("end_hour").alias("end_hour"),
        *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS),
    ]
    return (
        filter_owned_days(profiles, id_mapping, "credited_id", "fuel_type", "limit_wh")
        .selectExpr("*", f"IF(array_max(wh) > limit_wh, {excess_sql}, 0) AS excess_wh")
        .selectExpr(
            "*",
            "day_wh - excess_wh AS possible_wh",
            "IF(plant_id = credited_id, excess_wh, 0) AS impossible_wh",
            "IF(plant_id = credited_id, 0, day_wh - excess_wh) AS retired_wh",
        )
        .repartition("credited_id")
        .groupBy("credited_id", "fuel_type", "local_date")
        .agg(expr("bit_count(bit_or(hour_bits)) AS n_hours"), *agg_exprs)
        .groupBy("credited_id", "fuel_type", expr(f"{MONTH_START} AS month"))
        .agg(expr("sum(n_hours) AS n_hours"), *agg_exprs)
    )


def _fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing month between a plant's first and last month."""
    next_month_sql = "lead(month) OVER (PARTITION BY credited_id ORDER BY month)"
    filled = monthly.selectExpr(
        "*", f"nvl(int(months_between({next_month_sql}, month)), 1) - 1 AS n_absent"
    ).selectExpr("*", "explode(sequence(0, n_absent)) AS n_later")
    fill_exprs = {
        name: expr(f"IF(n_later = 0, {name}, 0)")
        for name in ("n_hours", *_AMOUNT_COLUMNS)
    }
    return filled.withColumns({"month": add_months("month", "n_later"), **fill_exprs})


def quantify_known_causes(
    readings: DataFrame, plants: DataFrame, id_changes: DataFrame
) -> DataFrame:
    """Quantify three known sources of error in the metered total, per year and fuel.

    The total includes ``impossible_gwh``, output above a plant's rated capacity. It excludes
    ``retired_id_gwh``, output reported under a plant's previous ids, and ``missing_hours_gwh``, the
    unreported hours between a plant's first and last owned hour. Missing hours are imputed with the
    month's mean hourly output capped at capacity, falling back to the plant's yearly mean and then
    its all-time mean.
    """

    def hourly_mean_sql(partition_keys: str) -> str:
        window = f"OVER (PARTITION BY {partition_keys})"
        return f"try_divide(sum(possible_wh) {window}, sum(n_hours) {window})"

    mean_exprs = (
        "try_divide(possible_wh, n_hours)",
        *map(hourly_mean_sql, ["credited_id, year", "credited_id"]),
    )
    monthly = (
        _fill_missing_months(_aggregate_credited_months(readings, plants, id_changes))
        .selectExpr("*", "year(month) AS year")
        .selectExpr(
            "*",
            f"coalesce({', '.join(mean_exprs)}) AS hour_wh",
            "min(first_hour) OVER (PARTITION BY credited_id) AS opened",
            "max(end_hour) OVER (PARTITION BY credited_id) AS closed",
        )
    )
    start = greatest("opened", to_hour_index("month", "0"))
    end = least("closed", to_hour_index("add_months(month, 1)", "0"))
    amounts = (
        "impossible_wh",
        "retired_wh",
        (end - start - col("n_hours")) * col("hour_wh"),
    )
    return monthly.groupBy("year", "fuel_type").agg(
        *(
            (F.sum(wh) / _WH_PER_GWH).alias(cause)
            for cause, wh in zip(CAUSE_COLUMNS, amounts, strict=True)
        )
    )


def break_down_differences(reconciled: DataFrame, causes: DataFrame) -> DataFrame:
    """Join each difference to its known causes and compute the residual, ``remaining_gwh``.

    The residual covers the plants' own consumption, output abroad and anything still unexplained.
    """
    joined = reconciled.join(causes, ["year", "fuel_type"], "left").fillna(
        0, list(CAUSE_COLUMNS)
    )
    return joined.selectExpr(
        "year",
        "fuel_type",
        "diff_gwh",
        *CAUSE_COLUMNS,
        "diff_gwh - impossible_gwh + retired_id_gwh + missing_hours_gwh AS remaining_gwh",
    )
