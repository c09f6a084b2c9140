"""Aggregate hourly readings to plant-day and plant-month grain, the basis of most reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    collect_list,
    count,
    explode,
    expr,
    lit,
    spark_partition_id,
)

from fleetgen.functions.calendar import HAS_VALID_DATE, MONTH_START, to_period
from fleetgen.functions.energy import READING_WH, sum_readings
from fleetgen.operators.joins import fits_broadcast
from fleetgen.schemas import MONTHLY_MWH_TYPE
from fleetgen.session import materialize

PLANT_ATTRIBUTES = ("plant_name", "fuel_type", "capacity_mw", "plant_location")
PLANT_DAY_KEYS = ["local_date", "plant_id"]

# True if the group still owned the plant on local_date. owned_to is inclusive.
IS_OWNED = "(owned_to IS NULL OR local_date <= owned_to)"


def select_sold_plants(plants: DataFrame) -> DataFrame:
    """Return the ID and ownership end date of each sold plant."""
    return plants.filter("owned_to IS NOT NULL").select("plant_id", "owned_to")


def registered(df: DataFrame, plants: DataFrame, *attributes: str) -> DataFrame:
    """Inner-join per-plant aggregates to the registry and add the ``attributes`` columns."""
    return df.join(plants.select("plant_id", *attributes), "plant_id")


def filter_owned_days(
    daily: DataFrame, plants: DataFrame, *attributes: str
) -> DataFrame:
    """Filter plant-days to registered plants' ownership periods and add ``attributes``."""
    return (
        registered(daily, plants, "owned_to", *attributes)
        .filter(IS_OWNED)
        .drop("owned_to")
    )


def filter_owned_readings(
    readings: DataFrame, plants: DataFrame, *attributes: str
) -> DataFrame:
    """Filter readings with a valid date to registered plants' ownership periods.

    Returns ``local_date``, ``wh`` and ``attributes``. If the registry is too large to broadcast,
    values are collected into one array per plant, day and partition before the join.
    """
    registry = plants.select("plant_id", "owned_to", *attributes)
    dated = readings.filter(HAS_VALID_DATE).selectExpr(
        *PLANT_DAY_KEYS, f"{READING_WH} AS wh"
    )
    if fits_broadcast(registry):
        owned = dated.join(broadcast(registry), "plant_id").filter(IS_OWNED)
    else:
        grouped = dated.groupBy(*PLANT_DAY_KEYS, spark_partition_id())
        daily = grouped.agg(collect_list("wh").alias("wh"))
        owned = filter_owned_days(daily, registry, *attributes).withColumn(
            "wh", explode("wh")
        )
    return owned.select("local_date", "wh", *attributes)


def count_and_sum() -> tuple[Column, Column]:
    """Return the ``n_rows`` and ``production_mwh`` aggregate expressions for raw readings."""
    return expr("count(*) AS n_rows"), sum_readings().alias("production_mwh")


def aggregate_plant_days(readings: DataFrame, *measures: Column) -> DataFrame:
    """Count and sum readings per plant and day, including duplicates and rows with a null hour."""
    return (
        readings.filter(HAS_VALID_DATE)
        .groupBy(*PLANT_DAY_KEYS)
        .agg(*count_and_sum(), *measures)
    )


def compute_control_totals(readings: DataFrame) -> DataFrame:
    """Compute per-plant control totals over all readings to reconcile two copies of a history."""
    return readings.groupBy("plant_id").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(local_date IS NULL) AS n_undated"),
        expr("count_if(local_hour IS NULL) AS n_no_hour"),
        expr("min(local_date) AS first_date"),
        expr("max(local_date) AS last_date"),
        sum_readings().alias("production_mwh"),
    )


def _aggregate_by_month(df: DataFrame, **measures: Column) -> DataFrame:
    monthly = df.groupBy("plant_id", expr(f"{MONTH_START} AS first_day")).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return monthly.withColumn("period", to_period("first_day")).selectExpr(
        "year(first_day) AS year",
        "month(first_day) AS month",
        "plant_id",
        "period",
        *measures,
    )


def sum_owned_months(df: DataFrame, n_rows: Column, mwh: Column) -> DataFrame:
    """Aggregate dated rows per plant and month, excluding days after their ``owned_to`` date."""
    return _aggregate_by_month(df.filter(IS_OWNED), n_rows=n_rows, production_mwh=mwh)


def aggregate_unrounded_months(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Aggregate readings per plant and month without rounding.

    If the sold plants can be broadcast, the ownership filter runs map-side and only monthly sums
    are shuffled. Otherwise they are joined to daily aggregates. Raw readings are never shuffled.
    """
    sold = select_sold_plants(plants)
    if fits_broadcast(sold):
        joined = readings.filter(HAS_VALID_DATE).join(
            broadcast(sold), "plant_id", "left"
        )
        return sum_owned_months(joined, count("*"), sum_readings())
    daily = aggregate_plant_days(readings).join(sold.hint("merge"), "plant_id", "left")
    return sum_owned_months(daily, F.sum("n_rows"), F.sum("production_mwh"))


def round_monthly_output(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "production_mwh", bround("production_mwh", 1).cast(MONTHLY_MWH_TYPE)
    )


def plant_months(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Return each plant's output per calendar month while owned, rounded to 1 decimal place.

    Includes duplicate and negative readings and unregistered plant IDs. Excludes undated readings
    and those after a sale. Months without readings produce no row.
    """
    return round_monthly_output(aggregate_unrounded_months(readings, plants))


def compute_monthly_and_coverage(
    readings: DataFrame, plants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the monthly rollup and a coverage summary of the unfiltered readings in one scan.

    The summary is a single row with ``n_readings``, ``first_date`` and ``last_date``. Both
    DataFrames derive from one materialized aggregate, so they are cheap to read.
    """
    sold = select_sold_plants(plants)
    include_condition = f"{HAS_VALID_DATE} AND {IS_OWNED}"
    if fits_broadcast(sold):
        joined = readings.join(broadcast(sold), "plant_id", "left").withColumn(
            "n_rows", lit(1)
        )
        mwh = sum_readings(include_condition)
    else:
        daily = readings.groupBy(*PLANT_DAY_KEYS).agg(*count_and_sum())
        joined = daily.join(sold.hint("merge"), "plant_id", "left")
        mwh = expr(f"sum(production_mwh) FILTER (WHERE {include_condition})")
    monthly_stats = _aggregate_by_month(
        joined,
        n_rows=expr(f"sum(n_rows) FILTER (WHERE {include_condition})"),
        production_mwh=mwh,
        n_readings=F.sum("n_rows"),
        first_date=F.min("local_date"),
        last_date=F.max("local_date"),
    )
    monthly_stats = materialize(round_monthly_output(monthly_stats))
    coverage = monthly_stats.selectExpr(
        "zeroifnull(sum(n_readings)) AS n_readings",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
    )
    return monthly_stats.filter("n_rows > 0").drop(*coverage.columns), coverage


def with_plant_attributes(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Add name, fuel, capacity and location to plant-months (null for unregistered plants)."""
    enriched = monthly.join(
        plants.select("plant_id", *PLANT_ATTRIBUTES), "plant_id", "left"
    )
    return enriched.select(
        "year", "month", "plant_id", "period", *PLANT_ATTRIBUTES, "production_mwh"
    )


def aggregate_plant_years(monthly: DataFrame) -> DataFrame:
    """Sum monthly output and count months per plant and year."""
    return monthly.groupBy("plant_id", "year").agg(
        expr("sum(production_mwh) AS production_mwh"), expr("int(count(*)) AS n_months")
    )
