"""Data caveats, derived from the tables, that affect how the figures can be compared."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from fleetgen.functions.energy import to_gwh
from fleetgen.operators.reconciliation import reported_totals
from fleetgen.operators.trends import find_dormant_plants
from fleetgen.operators.years import Years


def _build_caveat_rows(
    df: DataFrame, kind: str, subject: str, template: str, *exprs: str
) -> DataFrame:
    return df.select(
        lit(kind).alias("kind"),
        F.expr(f"string({subject}) AS subject"),
        to_gwh("zeroifnull(mwh)" if "mwh" in df.columns else "NULL").alias("gwh"),
        format_string(template, *(F.expr(f"string({expr})") for expr in exprs)).alias(
            "note"
        ),
    )


def caveats(
    first_day: str | None,
    monthly: DataFrame,
    plants: DataFrame,
    annual_reports: DataFrame,
) -> DataFrame:
    """Return one row per caveat ``kind`` and ``subject``, with a human-readable ``note``.

    ``gwh`` is the total output of the affected year or plant. ``monthly`` is read several times.
    """
    years = Years.of(monthly)
    total_mwh = F.sum("production_mwh").alias("mwh")
    start = monthly.sparkSession.range(1).withColumn("day", lit(first_day)).dropna()
    partial_years = (
        monthly.filter(~col("year").isin(*years.full)).groupBy("year").agg(total_mwh)
    )
    published = reported_totals(annual_reports).filter(
        "fuel_type IS NOT NULL AND reported_gwh > 0"
    )
    metered_fuels = plants.select("fuel_type").distinct()
    absent_fuels = published.select("fuel_type").distinct().subtract(metered_fuels)
    plant_totals = monthly.groupBy("plant_id").agg(total_mwh)

    def build_plant_caveats(
        affected: DataFrame, kind: str, template: str, *exprs: str
    ) -> DataFrame:
        df = affected.join(plant_totals, "plant_id", "left")
        return _build_caveat_rows(
            df, kind, "plant_id", f"%s {template}", "plant_name", *exprs
        )

    sold = plants.filter("owned_to IS NOT NULL")
    unrated = plants.filter("nvl(capacity_mw, 0) = 0")
    caveat_dfs = [
        _build_caveat_rows(
            start, "coverage_start", "day", "The readings start on %s.", "day"
        ),
        _build_caveat_rows(
            partial_years,
            "partial_year",
            "year",
            "%s lacks whole months of readings.",
            "year",
        ),
        _build_caveat_rows(
            absent_fuels,
            "absent_fuel",
            "fuel_type",
            "%s is published but not metered.",
            "fuel_type",
        ),
        build_plant_caveats(
            sold, "sold", "was sold, and counts through %s only.", "owned_to"
        ),
        build_plant_caveats(
            unrated, "unrated", "has no known capacity, and so no capacity factor."
        ),
        build_plant_caveats(
            find_dormant_plants(monthly, plants, years),
            "dormant",
            "hardly ran in %s.",
            "year",
        ),
    ]
    return reduce(DataFrame.unionByName, caveat_dfs)


def to_metadata_rows(caveats_df: DataFrame) -> DataFrame:
    """Format caveats as rows to append to the output of ``reports.build_dataset_metadata``."""
    metadata = caveats_df.selectExpr(
        "'Caveat: ' || kind || ' ' || subject AS field_name", "note AS field_value"
    )
    return metadata.orderBy("field_name")
