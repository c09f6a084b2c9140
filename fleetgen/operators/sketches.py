"""Single-pass approximate statistics for very large histories, shuffling only summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    xxhash64,
    year,
)

from fleetgen.functions.calendar import HAS_VALID_DATE_AND_HOUR, MONTH_START, to_period
from fleetgen.functions.energy import wh_to_mwh
from fleetgen.operators.rollup import filter_owned_readings

PERCENTILES = (5, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a rank error under 0.15 percentage points at 99% confidence.
QUANTILE_SKETCH_SIZE = 2_000

# HyperLogLog with 2^14 buckets has a standard error under 1%.
SKETCH_LOG2_BUCKETS = 14


def estimate_output_quantiles(
    readings: DataFrame, plants: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of registered plants' individual readings per fuel and year."""
    sketch = kll_sketch_agg_bigint("wh", QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([pct / 100 for pct in percentiles])
    )
    aggregated = (
        filter_owned_readings(readings, plants, "fuel_type")
        .groupBy("fuel_type", year("local_date").alias("year"))
        .agg(count("wh").alias("n_rows"), quantiles.alias("values"))
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
        "pct", "wh"
    )
    return aggregated.select("*", exploded).select(
        "fuel_type", "year", "pct", "n_rows", wh_to_mwh("wh").alias("production_mwh")
    )


def build_monthly_sketches(readings: DataFrame) -> DataFrame:
    """Build monthly row counts and mergeable HLL sketches of distinct plant IDs and plant-hours."""
    plant_hour_hash = xxhash64("plant_id", "local_date", "local_hour")
    monthly = (
        readings.filter(HAS_VALID_DATE_AND_HOUR)
        .groupBy(expr(f"{MONTH_START} AS first_day"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("plant_id", SKETCH_LOG2_BUCKETS).alias("ids"),
            hll_sketch_agg(plant_hour_hash, SKETCH_LOG2_BUCKETS).alias("plant_hours"),
        )
    )
    return monthly.withColumn("period", to_period("first_day")).drop("first_day")


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct plant IDs and plant-hours by month, year and overall."""
    return (
        sketches.selectExpr(
            "*", "explode(array(period, left(period, 4), 'all')) AS span"
        )
        .groupBy("span")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_ids"),
            hll_sketch_estimate(hll_union_agg("plant_hours")).alias(
                "approx_plant_hours"
            ),
        )
    )
