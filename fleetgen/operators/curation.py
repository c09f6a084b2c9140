"""Validate readings and quarantine unusable ones, so downstream analyses do not have to.

Each reading is assigned the first outcome that applies:

``untimed``        it has no date, or no hour from 0 to 23
``unregistered``   its id is neither registered nor a retired id that maps to a registered plant
``sold``           it is dated after the plant's last owned day
``copy``           it is a duplicate: all readings for the plant-hour agree, and another is retained
``mirrored``       its day is complete, non-constant, has output, and matches the parent plant hourly
``over_capacity``  its plant-hour exceeds the plant's rated capacity
``stuck``          its plant-hour is in a run of six or more with the same positive value
``kept``           none of the above

Most plant-days are regular: they come from one id and have one reading per hour. Their 24 values
describe them fully, so each is shuffled once, as a single row, and both outputs are exploded from
that row. Only readings from irregular days and untimed readings are processed row by row.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from fleetgen.functions.calendar import (
    HOURS_PER_DAY,
    HAS_VALID_DATE_AND_HOUR,
    MONTH_START,
    to_period,
)
from fleetgen.functions.energy import READING_WH, WH_PER_MWH, wh_to_mwh
from fleetgen.operators.joins import (
    bloom_filter_matches,
    lookup_join,
    sparse_join,
    bloom_filter_misses,
)
from fleetgen.operators.meter_audits import find_stuck_runs
from fleetgen.operators.profiles import (
    HOUR_BITMASK_SQL,
    FULL_DAY_BITMASK,
    build_day_profiles,
    aggregate_per_hour,
)
from fleetgen.operators.registry import map_credited_ids
from fleetgen.operators.rollup import IS_OWNED, PLANT_DAY_KEYS
from fleetgen.schemas import READING_MWH_TYPE, READINGS_SCHEMA
from fleetgen.session import materialize_as_parquet, materialize

_DUPLICATE_CHUNK_SIZE = 100_000

_CREDITED_DAY_KEYS = ["credited_id", "local_date"]
_CREDITED_HOUR_KEYS = [*_CREDITED_DAY_KEYS, "local_hour"]
_PLANT_ATTRIBUTE_COLUMNS = ["limit_wh", "parent_plant_id", "is_parent"]


class CurationResult(NamedTuple):
    """The kept plant-hours with their ``n_rows``, and rejected readings with their ``outcome``."""

    hours: DataFrame
    quarantine: DataFrame


def curate(
    readings: DataFrame, plants: DataFrame, id_changes: DataFrame
) -> CurationResult:
    """Assign exactly one outcome to each reading. Quarantined readings keep their raw values."""
    regular_days, reading_counts = _split_regular_days(
        readings, materialize(_map_ids_to_plants(plants, id_changes))
    )
    hourly_totals = materialize_as_parquet(
        _aggregate_plant_hours(reading_counts.filter("fault IS NULL"))
    )
    irregular_days = hourly_totals.groupBy(
        *_CREDITED_DAY_KEYS, *_PLANT_ATTRIBUTE_COLUMNS
    ).agg(
        aggregate_per_hour("max(hour_wh) FILTER (WHERE local_hour = {hour})").alias(
            "wh"
        )
    )
    valid_regular_days = regular_days.filter("fault IS NULL").select(
        *irregular_days.columns
    )
    day_flags = materialize_as_parquet(
        _compute_day_flags(valid_regular_days.union(irregular_days))
    )

    exploded = sparse_join(regular_days, day_flags, _CREDITED_DAY_KEYS).selectExpr(
        "*", "posexplode(wh) AS (local_hour, hour_wh)", "1L AS n_rows"
    )
    regular_hours = _with_outcome(exploded.filter("hour_wh IS NOT NULL"))
    irregular_hours = _with_outcome(
        sparse_join(hourly_totals, day_flags, _CREDITED_DAY_KEYS)
    )

    hour_outcomes = irregular_hours.filter(
        "outcome != 'kept' OR standing_id IS NOT NULL"
    ).select(*_CREDITED_HOUR_KEYS, "outcome", "standing_id")
    irregular_rejects = _select_rejected_readings(
        reading_counts, materialize_as_parquet(hour_outcomes)
    )
    regular_rejects = regular_hours.filter("outcome != 'kept'").withColumn(
        "production_mwh", wh_to_mwh("hour_wh").cast(READING_MWH_TYPE)
    )
    quarantine = irregular_rejects.union(
        regular_rejects.select(*irregular_rejects.columns)
    )
    return CurationResult(
        _select_kept_hours(regular_hours).union(_select_kept_hours(irregular_hours)),
        quarantine,
    )


def aggregate_by_outcome(curated: CurationResult) -> DataFrame:
    """Sum row counts and output by plant, month and outcome. Unmapped ids keep their own id."""
    month = f"{MONTH_START} AS month"
    kept = curated.hours.selectExpr(
        "plant_id", month, "'kept' AS outcome", "n_rows", "production_mwh"
    )
    quarantined = curated.quarantine.selectExpr(
        "nvl(credited_id, plant_id)", month, "outcome", "1", "production_mwh"
    )
    totals = (
        kept.union(quarantined)
        .groupBy("plant_id", "month", "outcome")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("production_mwh").alias("production_mwh"),
        )
    )
    period = coalesce(to_period("month"), lit("undated")).alias("period")
    return totals.select("plant_id", period, "outcome", "n_rows", "production_mwh")


def _map_ids_to_plants(plants: DataFrame, id_changes: DataFrame) -> DataFrame:
    """Map each id to its plant's ``credited_id``. A registered id maps to itself even if retired."""
    retired_ids = map_credited_ids(plants, id_changes).join(
        plants.select("plant_id"), "plant_id", "left_anti"
    )
    registered_ids = plants.selectExpr(
        "plant_id",
        "plant_id AS credited_id",
        "owned_to",
        "capacity_mw",
        "parent_plant_id",
    )
    parents = plants.selectExpr(
        "parent_plant_id AS credited_id", "true AS is_parent"
    ).distinct()
    ids = registered_ids.union(retired_ids.select(*registered_ids.columns)).join(
        parents, "credited_id", "left"
    )
    limit_wh = expr(f"bigint(capacity_mw * {WH_PER_MWH})")
    return ids.withColumn("limit_wh", limit_wh).drop("capacity_mw")


def _split_regular_days(
    readings: DataFrame, id_mapping: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split readings into regular day profiles and all other distinct readings with a ``count``.

    Both outputs include the plant attributes and a ``fault`` column for rejections that do not
    depend on the reading's value. Bloom filter false positives are harmless: both sides of the
    split treat such a day as irregular, so it is just processed row by row.
    """

    def enrich_and_validate(df: DataFrame, has_valid_time: str) -> DataFrame:
        fault = f"""CASE
            WHEN ({has_valid_time}) IS NOT TRUE THEN 'untimed'
            WHEN credited_id IS NULL THEN 'unregistered'
            WHEN NOT {IS_OWNED} THEN 'sold'
        END AS fault"""
        joined = lookup_join(df, id_mapping, ["plant_id"], "left")
        return materialize_as_parquet(
            joined.selectExpr(
                *df.columns, "credited_id", *_PLANT_ATTRIBUTE_COLUMNS, fault
            )
        )

    has_repeats = expr(f"count(*) > bit_count({HOUR_BITMASK_SQL}) AS has_repeats")
    day_profiles = enrich_and_validate(
        build_day_profiles(readings, has_repeats), "true"
    )
    n_ids = (
        "count(*) OVER (PARTITION BY nvl(credited_id, plant_id), local_date) AS n_ids"
    )
    irregular_keys = materialize(
        day_profiles.selectExpr(*PLANT_DAY_KEYS, "has_repeats", n_ids)
        .filter("has_repeats OR n_ids > 1")
        .select(*PLANT_DAY_KEYS)
    )
    untimed = readings.filter(f"({HAS_VALID_DATE_AND_HOUR}) IS NOT TRUE")
    irregular_readings = bloom_filter_matches(
        readings.filter(HAS_VALID_DATE_AND_HOUR), irregular_keys, PLANT_DAY_KEYS
    ).unionByName(untimed)
    reading_counts = enrich_and_validate(
        irregular_readings.groupBy(*READINGS_SCHEMA.names).count(),
        HAS_VALID_DATE_AND_HOUR,
    )
    return (
        bloom_filter_misses(day_profiles, irregular_keys, PLANT_DAY_KEYS),
        reading_counts,
    )


def _aggregate_plant_hours(reading_counts: DataFrame) -> DataFrame:
    """Sum readings per plant-hour. If all values match, deduplicate to one with the smallest id."""
    all_equal = "min(wh) = max(wh)"
    return (
        reading_counts.selectExpr("*", f"{READING_WH} AS wh")
        .groupBy(*_CREDITED_HOUR_KEYS, *_PLANT_ATTRIBUTE_COLUMNS, "fault")
        .agg(
            expr(f"IF({all_equal}, min(wh), sum(count * wh)) AS hour_wh"),
            expr(f"IF({all_equal}, 1, sum(count)) AS n_rows"),
            expr(
                f"IF({all_equal} AND sum(count) > 1, min(plant_id), NULL) AS standing_id"
            ),
        )
    )


def _compute_stuck_bitmasks(days: DataFrame) -> DataFrame:
    """Return a bitmask of stuck hours for each plant-day that overlaps a stuck run."""

    def mask_before(hour: str) -> str:
        clamped_hour = (
            f"greatest(0, least({HOURS_PER_DAY}, {hour} - n_later * {HOURS_PER_DAY}))"
        )
        return f"({FULL_DAY_BITMASK} >> int({HOURS_PER_DAY} - {clamped_hour}))"

    n_later_days = f"int((start_hour + n_hours - 1) div {HOURS_PER_DAY})"
    run_mask = f"{mask_before('start_hour + n_hours')} - {mask_before('start_hour')}"
    return (
        find_stuck_runs(days.select(*PLANT_DAY_KEYS, "wh"))
        .selectExpr("*", f"explode(sequence(0, {n_later_days})) AS n_later")
        .groupBy("plant_id", expr("date_add(start_date, n_later) AS local_date"))
        .agg(expr(f"bit_or({run_mask}) AS stuck_bits"))
    )


def _compute_day_flags(days: DataFrame) -> DataFrame:
    """Return plant-days with ``is_mirrored`` or ``stuck_bits`` set. Both depend on other rows."""
    days = days.withColumnRenamed("credited_id", "plant_id")
    is_comparable = (
        "forall(wh, h -> h IS NOT NULL) AND array_max(wh) > greatest(array_min(wh), 0)"
    )
    parents = days.filter("is_parent").selectExpr(
        "plant_id AS parent_plant_id", "local_date", "wh"
    )
    mirrored = (
        days.filter(f"parent_plant_id != plant_id AND {is_comparable}")
        .join(parents.hint("merge"), parents.columns, "left_semi")
        .selectExpr(*PLANT_DAY_KEYS, "true AS is_mirrored")
    )
    flagged = mirrored.join(_compute_stuck_bitmasks(days), PLANT_DAY_KEYS, "full")
    return flagged.withColumnRenamed("plant_id", "credited_id")


def _with_outcome(hours: DataFrame) -> DataFrame:
    """Add the ``outcome`` column to plant-hours already joined to their day flags."""
    outcome = """CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN is_mirrored THEN 'mirrored'
        WHEN limit_wh > 0 AND hour_wh > limit_wh THEN 'over_capacity'
        WHEN bit_get(stuck_bits, local_hour) = 1 THEN 'stuck'
        ELSE 'kept'
    END"""
    return hours.withColumn("outcome", expr(outcome))


def _select_kept_hours(hours: DataFrame) -> DataFrame:
    return hours.filter("outcome = 'kept'").select(
        col("credited_id").alias("plant_id"),
        "local_date",
        "local_hour",
        "n_rows",
        wh_to_mwh("hour_wh").alias("production_mwh"),
    )


def _select_rejected_readings(
    reading_counts: DataFrame, hour_outcomes: DataFrame
) -> DataFrame:
    """Return the rejected readings, expanding their counts to one row per rejected occurrence."""
    base_outcome = "coalesce(fault, outcome, 'kept')"
    return (
        sparse_join(reading_counts, hour_outcomes, _CREDITED_HOUR_KEYS)
        .selectExpr("*", "nvl(bigint(plant_id = standing_id), count) AS n_standing")
        .selectExpr(
            *READINGS_SCHEMA.names,
            "credited_id",
            f"stack(2, {base_outcome}, n_standing, 'copy', count - n_standing) AS (outcome, n_rows)",
        )
        .filter("outcome != 'kept' AND n_rows > 0")
        .selectExpr(
            "*", f"explode(sequence(1, n_rows, {_DUPLICATE_CHUNK_SIZE})) AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(n_rows, first + {_DUPLICATE_CHUNK_SIZE - 1})))",
        )
        .select(*READINGS_SCHEMA.names, "credited_id", "outcome")
    )
