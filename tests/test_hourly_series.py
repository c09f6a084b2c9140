"""Tests for runs, gaps, duplicates and correlations in hourly series against brute-force results."""

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest

from fleetgen.operators import (
    completeness,
    diversification,
    meter_audits,
    operations,
    overlaps,
)
from fleetgen.schemas import PLANTS_SCHEMA, READINGS_SCHEMA
from tests.rows import (
    iter_dates,
    make_df,
    make_hourly_readings,
    registry,
    to_sorted_tuples,
)

FIRST_DAY = "2023-12-20"


@pytest.fixture(scope="module")
def series() -> list[int | None]:
    """Generate runs of varying length so they start and end at every hour and cross midnight."""
    rng = random.Random(0)
    lengths = [1, 1, 1, 2, 3, 5, 6, 7, 23, 24, 25, 49]
    runs = ([rng.choice([None, -1, 0, 1, 2])] * rng.choice(lengths) for _ in range(400))
    return [1, *(value for run in runs for value in run), 1]


def find_level_runs(values: list, key_fn):
    """Yield ((start day, start hour), key, values) for each maximal run with the same key."""
    days = list(iter_dates(FIRST_DAY, len(values) // 24 + 1))
    for key, run in groupby(enumerate(values), lambda entry: key_fn(entry[1])):
        indices, run_values = zip(*run, strict=True)
        yield (days[indices[0] // 24], indices[0] % 24), key, run_values


@pytest.mark.parametrize("min_hours", [1, 6, 30])
def test_stuck_meter_runs(series, min_hours):
    halved_rows = make_hourly_readings(
        1, FIRST_DAY, [None if mwh is None else mwh / 2 for mwh in series]
    )
    assert to_sorted_tuples(
        meter_audits.stuck_meter_runs(
            make_df(READINGS_SCHEMA, halved_rows * 2), min_hours
        )
    ) == [
        (1, *start, len(run), mwh)
        for start, mwh, run in find_level_runs(series, lambda mwh: mwh)
        if mwh in (1, 2) and len(run) >= min_hours
    ]


@pytest.mark.parametrize("min_hours", [3, 24])
def test_outage_spells(series, min_hours):
    inputs = make_df(
        READINGS_SCHEMA, make_hourly_readings(1, FIRST_DAY, series)
    ), make_df(PLANTS_SCHEMA, registry(1))
    assert to_sorted_tuples(operations.outage_spells(*inputs, min_hours)) == [
        (1, *start, len(run), sum(run))
        for start, is_idle, run in find_level_runs(series, lambda mwh: mwh in (-1, 0))
        if is_idle and len(run) >= min_hours
    ]


def test_missing_hour_gaps(series):
    readings = make_df(READINGS_SCHEMA, make_hourly_readings(1, FIRST_DAY, series))
    assert to_sorted_tuples(completeness.missing_hour_gaps(readings)) == [
        (1, *start, len(run))
        for start, is_missing, run in find_level_runs(series, lambda mwh: mwh is None)
        if is_missing
    ]


def test_detects_mirrored_meters_among_full_and_partial_duplicates():
    rng = random.Random(0)
    meters = {
        plant_id: [rng.randrange(1, 7) for _ in range(6)] for plant_id in range(20)
    }
    meters |= dict.fromkeys(range(20, 30), meters[0])
    rows = [
        row
        for plant_id, days in meters.items()
        for row in make_hourly_readings(
            plant_id, FIRST_DAY, [meter * h for meter in days for h in range(24)]
        )
    ]
    matching_days = {
        (a, b): [x for x, y in zip(meters[a], meters[b], strict=True) if x == y]
        for a, b in combinations(meters, 2)
    }
    edges = {pair: days for pair, days in matching_days.items() if len(days) >= 3}

    pairs = overlaps.find_mirrored_pairs(make_df(READINGS_SCHEMA, rows), tile_size=3)
    assert to_sorted_tuples(pairs, "plant_a", "plant_b", "n_days", "mirrored_mwh") == [
        (*pair, len(days), sum(days) * sum(range(24))) for pair, days in edges.items()
    ]

    min_ids = [
        {meters[i][day]: i for i in sorted(meters, reverse=True)} for day in range(6)
    ]
    match_counts = Counter(
        (i, min_ids[day][meters[i][day]]) for i in meters for day in range(6)
    )
    mirrored = overlaps.mirrored_meters(make_df(READINGS_SCHEMA, rows))
    assert to_sorted_tuples(mirrored, "plant_id", "meter_id", "n_days") == [
        (i, min_id, n_days)
        for (i, min_id), n_days in sorted(match_counts.items())
        if i != min_id and n_days > 2
    ]

    groups = {plant_id: {plant_id} for pair in edges for plant_id in pair}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    assert to_sorted_tuples(
        overlaps.overlap_groups(make_df(READINGS_SCHEMA, rows), tile_size=3)
    ) == [
        (plant_id, min(group), len(group), sum(plant_id in pair for pair in edges))
        for plant_id, group in sorted(groups.items())
    ]


def test_mirror_detection_compares_hourly_sums_not_checksums():
    profile = list(range(-2, 22))
    # These offsets preserve both the daily sum and the sum weighted by the square of the hour.
    colliding_profile = [profile[0] + 3, profile[1] - 4, profile[2] + 1, *profile[3:]]
    rows = make_hourly_readings(1, FIRST_DAY, profile * 3) + make_hourly_readings(
        3, FIRST_DAY, colliding_profile * 3
    )
    rows += make_hourly_readings(2, FIRST_DAY, [mwh + 5_000_000 for mwh in profile * 3])
    rows += make_hourly_readings(2, FIRST_DAY, [-5_000_000] * 72)
    pairs = overlaps.find_mirrored_pairs(make_df(READINGS_SCHEMA, rows))
    assert to_sorted_tuples(pairs) == [
        (1, 2, 3, FIRST_DAY, "2023-12-22", 3 * sum(profile))
    ]


def test_detects_duplicate_readings_for_any_hour_distribution():
    rng = random.Random(0)
    rows = [
        (FIRST_DAY, rng.choice([-1, 0, 1, 2, 3, 23, 24]), plant_id, rng.choice([1, 2]))
        for plant_id in range(300)
        for _ in range(rng.randrange(1, 9))
    ]
    key_counts = Counter((plant_id, hour) for _, hour, plant_id, _ in rows)
    n_duplicate_keys = Counter(
        plant_id for (plant_id, _), n_rows in key_counts.items() if n_rows > 1
    )
    n_duplicate_rows = Counter(row[2] for row in rows) - Counter(
        row[2] for row in set(rows)
    )
    audit = meter_audits.summarize_duplicate_readings(make_df(READINGS_SCHEMA, rows))
    assert to_sorted_tuples(audit, "plant_id", "n_repeated_slots", "n_copies") == [
        (plant_id, n_keys, n_duplicate_rows[plant_id])
        for plant_id, n_keys in n_duplicate_keys.items()
    ]


def test_mirror_detection_ignores_constant_idle_and_incomplete_days():
    values = [5] * 72 + [0, -1] * 36 + [None, *range(23)] * 3
    readings = make_df(
        READINGS_SCHEMA,
        make_hourly_readings(1, FIRST_DAY, values)
        + make_hourly_readings(2, FIRST_DAY, values),
    )
    assert overlaps.find_mirrored_pairs(readings).isEmpty()


@pytest.mark.parametrize("tile_size", [3, 100])
def test_correlations_over_shared_days(tile_size):
    rng = np.random.default_rng(0)
    mwh = (rng.normal(size=(12, 100)) + rng.normal(size=100)).round(3)
    mwh[rng.random(mwh.shape) < 0.05] = np.nan
    mwh[0] = 0.1
    mwh[1, 40:] = np.nan
    mwh[2, :75] = np.nan
    # On the days shared with plant 1, plant 3 is constant and plant 4 is far from its usual level.
    mwh[3, :40] = 7.7
    mwh[4, :40] += 1e8

    days = list(iter_dates(FIRST_DAY, 100))
    rows = [
        (days[d], 0, int(p), f"{mwh[p, d]:.3f}")
        for p, d in np.argwhere(np.isfinite(mwh))
    ]
    expected = []
    for a, b in combinations(range(12), 2):
        x, y = mwh[[a, b]][:, np.isfinite(mwh[a] + mwh[b])]
        if len(x) >= 30:
            has_variance = np.ptp(x) and np.ptp(y)
            correlation = (
                pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
                if has_variance
                else None
            )
            expected.append((a, b, 1, len(x), correlation))

    inputs = make_df(READINGS_SCHEMA, rows), make_df(
        PLANTS_SCHEMA, registry(*range(12))
    )
    assert (
        to_sorted_tuples(
            diversification.compute_plant_correlations(*inputs, tile_size=tile_size)
        )
        == expected
    )
