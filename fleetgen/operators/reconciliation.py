"""Reconcile metered output against the totals in the companies' annual reports.

Reported totals are net and may include foreign plants, while meters record gross domestic output.
Differences are expected, so they are reported and never fail a job. Fuel types are matched exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from fleetgen.functions.energy import MWH_PER_GWH, to_rounded_gwh
from fleetgen.functions.rounding import percent
from fleetgen.functions.scores import variance_band
from fleetgen.operators.rollup import registered

_FLEET_KEYS = ["year", "fuel_type"]
_COMPANY_KEYS = ["company_id", "year", "fuel_type"]


def reported_totals(annual_reports: DataFrame) -> DataFrame:
    """Explode each report into one row per entry, unchanged and numbered in report order."""
    entries = annual_reports.selectExpr("*", "posexplode(totals) AS (place, entry)")
    return entries.selectExpr(
        "company_id", "report_year", "place + 1 AS entry_no", "entry.*"
    )


def _sum_reported_gwh(annual_reports: DataFrame, group_cols: list[str]) -> DataFrame:
    entries = reported_totals(annual_reports).withColumnRenamed("report_year", "year")
    valid_entries = entries.filter("fuel_type IS NOT NULL AND reported_gwh IS NOT NULL")
    return valid_entries.groupBy(*group_cols).agg(
        F.sum("reported_gwh").alias("reported_gwh")
    )


def aggregate_fuel_annual(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Aggregate registered plants' GWh and distinct plant count per year and fuel type."""
    by_year_and_fuel = registered(monthly, plants, "fuel_type").groupBy(*_FLEET_KEYS)
    return by_year_and_fuel.agg(
        to_rounded_gwh("sum(production_mwh)").alias("gwh"),
        count_distinct("plant_id").alias("n_plants"),
    )


def reconcile_fleet(
    monthly: DataFrame, plants: DataFrame, annual_reports: DataFrame
) -> DataFrame:
    """Compare reported GWh, summed across companies, with metered GWh per year and fuel type."""
    return (
        _sum_reported_gwh(annual_reports, _FLEET_KEYS)
        .join(aggregate_fuel_annual(monthly, plants), _FLEET_KEYS, "left")
        .selectExpr(*_FLEET_KEYS, "reported_gwh", "zeroifnull(gwh) AS our_gwh")
        .selectExpr("*", "our_gwh - reported_gwh AS diff_gwh")
        .withColumn("diff_pct", percent("diff_gwh", "reported_gwh"))
        .withColumn("band", variance_band("diff_gwh"))
    )


def _sum_company_output(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    with_company = registered(
        monthly, plants.filter("company_id IS NOT NULL"), "company_id", "fuel_type"
    )
    return with_company.groupBy(*_COMPANY_KEYS).agg(
        F.sum("production_mwh").alias("company_mwh")
    )


def reconcile_companies(
    monthly: DataFrame, plants: DataFrame, annual_reports: DataFrame
) -> DataFrame:
    """Compare reported and metered GWh per company, including output with no reported total."""
    return (
        _sum_reported_gwh(annual_reports, _COMPANY_KEYS)
        .join(_sum_company_output(monthly, plants), _COMPANY_KEYS, "full")
        .select(
            *_COMPANY_KEYS,
            "reported_gwh",
            to_rounded_gwh("company_mwh").alias("our_gwh"),
        )
        .selectExpr("*", "zeroifnull(our_gwh) - reported_gwh AS diff_gwh")
        .withColumn("band", variance_band("diff_gwh"))
    )


def allocate_net_monthly(
    monthly: DataFrame, plants: DataFrame, annual_reports: DataFrame
) -> DataFrame:
    """Allocate each reported net total to its plant-months in proportion to gross output.

    One company may be too large for a window partition, so its annual ratios are joined to its
    plants and then to the plant-months by plant id. ``monthly`` is read twice.
    """
    ratio_sql = f"double(reported_gwh * {MWH_PER_GWH}) / company_mwh"
    company_ratios = (
        _sum_company_output(monthly, plants)
        .filter("company_mwh > 0")
        .join(_sum_reported_gwh(annual_reports, _COMPANY_KEYS), _COMPANY_KEYS)
        .groupBy("company_id", "fuel_type")
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(year, {ratio_sql}))) AS ratio_by_year"
            )
        )
    )
    plant_ratios = plants.join(company_ratios, ["company_id", "fuel_type"], "left")
    return registered(monthly, plant_ratios, "ratio_by_year").selectExpr(
        "plant_id",
        "period",
        "production_mwh AS gross_mwh",
        "production_mwh * ratio_by_year[year] AS net_mwh",
    )
