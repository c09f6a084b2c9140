"""Data quality audits for readings: duplicates, stuck meters and over-capacity values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from fleetgen.functions.calendar import HOURS_PER_DAY, HAS_VALID_DATE, to_period
from fleetgen.functions.energy import WH_PER_MWH, sum_wh_array_sql, wh_to_mwh
from fleetgen.operators.joins import bloom_filter_matches
from fleetgen.operators.profiles import build_day_profiles, find_hourly_runs
from fleetgen.operators.revisions import SLOT_KEYS
from fleetgen.operators.rollup import PLANT_DAY_KEYS, registered

MIN_STUCK_HOURS = 6


def _find_duplicate_candidates(readings: DataFrame) -> DataFrame:
    """Find the ``hour_bit`` values that may have duplicates, using bitmasks per plant-day.

    The sum of the row masks minus their bitwise OR is the sum of the duplicates' masks. If no two
    duplicates share an hour, there is no carry and the set bits identify the hours exactly.
    Otherwise, every reported hour is a candidate.
    """
    hour_mask = "shiftleft(1L, hour_bit)"
    day_masks = readings.groupBy(*PLANT_DAY_KEYS).agg(
        expr(f"bit_or({hour_mask}) AS seen"),
        expr(f"sum({hour_mask}) - bit_or({hour_mask}) AS extra"),
        expr(f"count(*) - bit_count(bit_or({hour_mask})) AS n_extra"),
    )
    return (
        day_masks.filter("n_extra > 0")
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_DAY - 1})) AS hour_bit")
        .filter("bit_get(IF(bit_count(extra) = n_extra, extra, seen), hour_bit) = 1")
    )


def summarize_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Summarize duplicated slots and the output added by exact duplicates, per id and month.

    Grouping all readings by slot would shuffle the whole history. A first pass finds the few
    hours that may have duplicates, and a Bloom filter drops nearly all other rows before grouping.
    """
    valid_readings = readings.filter(
        f"{HAS_VALID_DATE} AND local_hour IS NOT NULL"
    ).selectExpr("*", f"pmod(local_hour, {HOURS_PER_DAY}) AS hour_bit")
    slot_stats = (
        bloom_filter_matches(
            valid_readings,
            _find_duplicate_candidates(valid_readings),
            PLANT_DAY_KEYS,
            "hour_bit",
        )
        .groupBy(*SLOT_KEYS, "production_mwh")
        .agg(expr("count(*) - 1 AS n_copies"))
        .groupBy(*SLOT_KEYS)
        .agg(
            expr("count(*) AS n_values"),
            expr("sum(n_copies) AS n_copies"),
            expr(
                "sum(n_copies * production_mwh) FILTER (WHERE n_copies > 0) AS copied_mwh"
            ),
        )
    )
    return (
        slot_stats.filter("n_values + n_copies > 1")
        .groupBy("plant_id", to_period("local_date").alias("period"))
        .agg(
            expr("count(*) AS n_repeated_slots"),
            expr("count_if(n_values > 1) AS n_conflicting_slots"),
            expr("max(n_values + n_copies) AS max_rows"),
            expr("sum(n_copies) AS n_copies"),
            expr("zeroifnull(sum(copied_mwh)) AS copied_mwh"),
        )
    )


def find_stuck_runs(profiles: DataFrame, min_hours: int = MIN_STUCK_HOURS) -> DataFrame:
    """Find runs of an identical positive value in day profiles, using ``find_hourly_runs``."""
    return find_hourly_runs(profiles, lambda wh: f"IF({wh} > 0, {wh}, NULL)", min_hours)


def stuck_meter_runs(
    readings: DataFrame, min_hours: int = MIN_STUCK_HOURS
) -> DataFrame:
    """Return runs of hours in which an id reports an identical positive value, with that value."""
    runs = find_stuck_runs(build_day_profiles(readings), min_hours)
    return runs.withColumn("production_mwh", wh_to_mwh("level")).drop("level", "wh")


def over_capacity_days(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Return days on which hourly output exceeds a plant's rated capacity. Includes sold plants."""
    limits = plants.filter("capacity_mw > 0").selectExpr(
        "plant_id", f"bigint(capacity_mw * {WH_PER_MWH}) AS limit_wh"
    )
    days = registered(build_day_profiles(readings), limits, "limit_wh").filter(
        "array_max(wh) > limit_wh"
    )
    excess_sql = sum_wh_array_sql("transform(too_high, hour -> hour - limit_wh)")
    return days.selectExpr(
        "*", "filter(wh, hour -> hour > limit_wh) AS too_high"
    ).select(
        "plant_id",
        "local_date",
        size("too_high").alias("n_hours"),
        wh_to_mwh("array_max(too_high)").alias("peak_mwh"),
        wh_to_mwh(excess_sql).alias("excess_mwh"),
    )
