"""Detect plant ids that report the same meter and therefore double-count its output.

Two ids are mirrored on a day if their 24 hourly values are identical, non-constant and include
positive output. They are linked if they are mirrored on enough days. Days are matched by grouping
on their profile, so ids with no day in common are never compared.

Ids with identical mirrored days form an equivalence set (``twin_set``). Links are computed between
these sets, so any number of exact duplicates of a meter costs the same as one.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, struct

from fleetgen.functions.calendar import HAS_VALID_DATE_AND_HOUR, MONTH_START
from fleetgen.functions.energy import READING_WH, sum_wh
from fleetgen.operators.graph import connected_components, label_local_components
from fleetgen.operators.joins import (
    bloom_filter_matches,
    apply_to_tile_pairs,
    tiled_join,
)
from fleetgen.operators.profiles import (
    HOUR_BITMASK_SQL,
    FULL_DAY_BITMASK,
    build_day_profiles,
)
from fleetgen.operators.rollup import PLANT_DAY_KEYS
from fleetgen.schemas import LONG, SUMMED_MWH_TYPE, record
from fleetgen.session import materialize

MIN_MIRRORED_DAYS = 3
TILE_SIZE = 256

_PROFILE_KEYS = ["local_date", "wh"]
_LINK_COUNT_SCHEMA = record(twin_set=LONG, n_ids=LONG, hub=LONG)

# Checksum modulus in watt-hours, to prevent overflow.
_CHECKSUM_RANGE = 2**40 - 1

# A shared profile is keyed by its date and the smallest id that reports it.
_SHARED_PROFILE_KEYS = ["local_date", "least_id"]


def _find_checksum_matches(readings: DataFrame) -> DataFrame:
    """Return complete plant-days whose checksum matches that of another id.

    The result is a small superset of the mirrored days. The checksum is a weighted sum, so it does
    not depend on how an hour is split into rows.
    """
    residue_sql = f"{READING_WH} % {_CHECKSUM_RANGE}"
    weighted_sql = f"{residue_sql} * (local_hour * local_hour + 1)"
    daily_checksums = (
        readings.filter(HAS_VALID_DATE_AND_HOUR)
        .groupBy(*PLANT_DAY_KEYS)
        .agg(
            expr(
                f"{HOUR_BITMASK_SQL} = {FULL_DAY_BITMASK} AND max({READING_WH}) > 0 AS may_mirror"
            ),
            expr(f"pmod(sum({residue_sql}), {_CHECKSUM_RANGE}) AS plain_sum"),
            expr(f"pmod(sum({weighted_sql}), {_CHECKSUM_RANGE}) AS checksum"),
        )
        .filter("may_mirror")
    )
    checksum_keys = ["local_date", "plain_sum", "checksum"]
    return bloom_filter_matches(
        daily_checksums,
        daily_checksums.groupBy(*checksum_keys).count().filter("count > 1"),
        checksum_keys,
    )


def _get_candidate_profiles(readings: DataFrame) -> DataFrame:
    """Return candidate day profiles that are complete, non-constant and have positive output.

    Constant and idle days are excluded because they can match by chance.
    """
    candidates = bloom_filter_matches(
        readings, _find_checksum_matches(readings), PLANT_DAY_KEYS
    )
    is_complete = expr(f"{HOUR_BITMASK_SQL} = {FULL_DAY_BITMASK} AS is_whole")
    profiles = build_day_profiles(
        candidates, is_complete, sum_wh("reading_wh").alias("day_mwh")
    )
    return profiles.filter("is_whole AND array_max(wh) > greatest(array_min(wh), 0)")


def _find_mirrored_days(readings: DataFrame) -> DataFrame:
    """Return mirrored plant-days, with the smallest id sharing each profile as ``least_id``."""
    profiles = materialize(_get_candidate_profiles(readings))
    shared_profiles = (
        profiles.groupBy(*_PROFILE_KEYS)
        .agg(F.min("plant_id").alias("least_id"), count("*").alias("n_ids"))
        .filter("n_ids > 1")
    )
    return profiles.join(shared_profiles, _PROFILE_KEYS)


def mirrored_meters(
    readings: DataFrame, min_days: int = MIN_MIRRORED_DAYS
) -> DataFrame:
    """Find ids that duplicate a meter on at least ``min_days`` days, with the duplicated output.

    ``meter_id`` is the smallest id that reports the meter on a given day. A meter reported under
    n ids therefore yields n - 1 rows, and no output is counted in more than one row.
    """
    duplicate_days = _find_mirrored_days(readings).filter("plant_id != least_id")
    meters = duplicate_days.groupBy("plant_id", col("least_id").alias("meter_id")).agg(
        expr("count(*) AS n_days"),
        expr("min(local_date) AS first_date"),
        expr("max(local_date) AS last_date"),
        expr("sum(day_mwh) AS mirrored_mwh"),
    )
    return meters.filter(f"n_days >= {min_days}")


def _group_equivalent_ids(readings: DataFrame, min_days: int) -> DataFrame:
    """Assign each id with at least ``min_days`` mirrored days to an equivalence set.

    ``twin_set`` is the smallest id in the set and ``n_twins`` is the set's size.
    """
    histories = materialize(
        _find_mirrored_days(readings)
        .groupBy("plant_id")
        .agg(
            sort_array(collect_list(struct(*_SHARED_PROFILE_KEYS, "day_mwh"))).alias(
                "days"
            )
        )
        .filter(f"size(days) >= {min_days}")
    )
    equivalence_sets = histories.groupBy("days").agg(
        F.min("plant_id").alias("twin_set"), count("*").alias("n_twins")
    )
    return materialize(histories.join(equivalence_sets, "days"))


def _find_linked_groups(
    equivalence_sets: DataFrame, min_days: int, tile_size: int
) -> DataFrame:
    """Return linked set pairs with ``set_a <= set_b``. A set with multiple ids links to itself.

    Days are encoded as monthly bitmasks, so sets are joined per month rather than per day.
    """
    join_keys = ["least_id", "month"]
    monthly_masks = materialize(
        equivalence_sets.filter("plant_id = twin_set")
        .selectExpr("twin_set", "n_twins", "inline(days)")
        .selectExpr("*", f"{MONTH_START} AS month", "day(local_date) - 1 AS day")
        .groupBy("twin_set", "n_twins", *join_keys)
        .agg(
            expr("bit_or(shiftleft(1L, day)) AS bits"),
            expr("collect_list(struct(day, day_mwh)) AS outputs"),
        )
    )
    key_counts = monthly_masks.groupBy(*join_keys).agg(count("*").alias("n_left"))
    with_counts = monthly_masks.join(key_counts, join_keys).selectExpr(
        "*", "n_left AS n_right"
    )
    left = with_counts.withColumnsRenamed(
        {"twin_set": "set_a", "n_twins": "n_a", "bits": "bits_a"}
    )
    right = with_counts.withColumnsRenamed(
        {"twin_set": "set_b", "n_twins": "n_b", "bits": "bits_b"}
    )
    links = (
        tiled_join(left, right.drop("outputs"), join_keys, "set_a", "set_b", tile_size)
        .selectExpr("*", "bits_a & bits_b AS both")
        .filter("both != 0 AND (set_a < set_b OR (set_a = set_b AND n_a > 1))")
        .groupBy("set_a", "set_b", "n_a", "n_b")
        .agg(expr("sum(bit_count(both)) AS n_days"), *_link_aggregates())
    )
    return materialize(links.filter(f"n_days >= {min_days}"))


def _link_aggregates() -> tuple[Column, ...]:
    """Return aggregates for a link's first and last shared date and its total mirrored output."""
    lowest_bit_sql = "bit_count((both & -both) - 1)"
    highest_bit_sql = "length(bin(both)) - 1"
    decimal_type = SUMMED_MWH_TYPE.simpleString()
    shared_mwh_sql = "filter(outputs, own -> bit_get(both, own.day) = 1).day_mwh"
    total_mwh_sql = f"aggregate({shared_mwh_sql}, 0::{decimal_type}, (total, mwh) -> (total + mwh)::{decimal_type})"
    return (
        expr(f"min(date_add(month, {lowest_bit_sql})) AS first_date"),
        expr(f"max(date_add(month, {highest_bit_sql})) AS last_date"),
        expr(f"sum({total_mwh_sql}) AS mirrored_mwh"),
    )


def find_mirrored_pairs(
    readings: DataFrame, min_days: int = MIN_MIRRORED_DAYS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return every linked pair of ids with its mirrored days and double-counted output.

    A meter reported under n ids yields n(n-1)/2 rows, compared with n - 1 in ``mirrored_meters``.
    """
    equivalence_sets = _group_equivalent_ids(readings, min_days)
    links = _find_linked_groups(equivalence_sets, min_days, tile_size)
    with_counts = links.selectExpr("*", "n_a AS n_left", "n_b AS n_right")
    members = equivalence_sets.select("twin_set", "plant_id")
    join_keys = ["set_a", "set_b"]
    left = with_counts.join(members.toDF("set_a", "id_a"), "set_a")
    right = with_counts.select(*join_keys, "n_left", "n_right").join(
        members.toDF("set_b", "id_b"), "set_b"
    )
    pairs = tiled_join(left, right, join_keys, "id_a", "id_b", tile_size)
    return pairs.filter("set_a < set_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS plant_a",
        "greatest(id_a, id_b) AS plant_b",
        "n_days",
        "first_date",
        "last_date",
        "mirrored_mwh",
    )


def _link_tiles(sets: pa.Table, min_days: int) -> dict[str, np.ndarray]:
    """Return each set's linked id count and smallest reachable set within a meter's tile pair.

    Two sets may share several meters. Their link is counted only for the smallest meter id.
    """
    sets = sets.sort_by("twin_set")
    days = sets["days"].combine_chunks()
    profile_keys = np.column_stack(
        [field.to_numpy() for field in days.flatten().flatten()]
    )
    profiles, profile_indices = np.unique(profile_keys, axis=0, return_inverse=True)
    incidence = np.zeros((len(sets), len(profiles)), np.float32)
    incidence[pc.list_parent_indices(days).to_numpy(), profile_indices.ravel()] = 1

    def count_shared_days(meter_mask: np.ndarray) -> np.ndarray:
        return incidence[:, meter_mask] @ incidence[:, meter_mask].T

    meters = profiles[:, 0]
    meter = sets["meter"][0].as_py()
    is_linked = (count_shared_days(meters >= meter) >= min_days) & (
        count_shared_days(meters < meter) == 0
    )
    is_linked &= (count_shared_days(meters == meter) > 0) & ~np.eye(
        len(sets), dtype=bool
    )
    set_ids, set_sizes, tile_ids = (
        sets[name].to_numpy() for name in ("twin_set", "n_twins", "tile")
    )
    belongs_to_tile_pair = (tile_ids[:, None] != tile_ids) | (
        sets["low_tile"][0] == sets["high_tile"][0]
    )
    return {
        "twin_set": set_ids,
        "n_ids": (is_linked & belongs_to_tile_pair) @ set_sizes,
        "hub": set_ids[label_local_components(is_linked)],
    }


def overlap_groups(
    readings: DataFrame, min_days: int = MIN_MIRRORED_DAYS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each linked id with its connected component, the component size and its link count.

    Links are counted within tile pairs, which emit one count and edge per set instead of all pairs.
    """
    equivalence_sets = _group_equivalent_ids(readings, min_days)
    sets_by_meter = equivalence_sets.filter("plant_id = twin_set").selectExpr(
        "twin_set",
        "n_twins",
        "transform(days, own -> struct(own.least_id, unix_date(own.local_date) AS day)) AS days",
        "explode(array_distinct(days.least_id)) AS meter",
    )
    member_counts = (
        sets_by_meter.groupBy("meter")
        .agg(count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    link_fn = partial(_link_tiles, min_days=min_days)
    link_counts = materialize(
        apply_to_tile_pairs(
            sets_by_meter.join(member_counts, "meter"),
            "meter",
            "twin_set",
            tile_size,
            link_fn,
            _LINK_COUNT_SCHEMA,
        )
        .groupBy("twin_set", "hub")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    neighbour_counts = link_counts.groupBy("twin_set").agg(
        F.sum("n_ids").alias("n_neighbours")
    )
    edges = link_counts.filter("hub < twin_set").selectExpr(
        "hub AS low", "twin_set AS high"
    )
    components = connected_components(edges)
    linked_ids = materialize(
        equivalence_sets.join(neighbour_counts, "twin_set", "left")
        .join(components.withColumnRenamed("node", "twin_set"), "twin_set", "left")
        .selectExpr(
            "plant_id",
            "coalesce(component, twin_set) AS group_id",
            "n_twins - 1 + zeroifnull(n_neighbours) AS n_links",
        )
        .filter("n_links > 0")
    )
    member_counts = linked_ids.groupBy("group_id").agg(count("*").alias("n_members"))
    return linked_ids.join(member_counts, "group_id").select(
        "plant_id", "group_id", "n_members", "n_links"
    )
