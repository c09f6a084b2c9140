"""Tests that compare samples and sketches against exact results."""

from collections import Counter

import numpy as np
import pytest

from fleetgen.operators import sketches
from fleetgen.plans.quality.queries import (
    approx_reported_hours,
    stratified_audit_sample,
)
from fleetgen.schemas import PLANTS_SCHEMA
from fleetgen.sources.dataset import Dataset
from tests.rows import (
    make_df,
    make_hourly_readings,
    registry,
    to_sorted_tuples,
    write_tables,
)

EDGE_CASE_ROWS = [
    ("2024-06-01", None, 70, 1),
    ("2024-06-01", None, 70, 1),
    (None, 0, 71, 1),
]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return readings for 50 plants across a year boundary, plus duplicates making up a third of all rows."""
    rng = np.random.default_rng(0)
    values = np.maximum(rng.lognormal(size=(50, 1200)) - 0.5, -0.2).round(3).tolist()
    readings = [
        row
        for n, mwh in enumerate(values)
        for row in make_hourly_readings(n, "2023-12-10", mwh)
    ]
    return readings + [("2024-01-05", 0, 60, 0.5)] * 30_000 + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def folder(rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("data"), readings=rows)


def test_audit_sample_covers_all_strata_uniformly_and_deterministically(
    spark, rows, folder
):
    strata = {}
    for day, _, plant_id, _ in rows[:-1]:
        strata.setdefault((plant_id, int(day[:4])), Counter())[day] += 1
    sample = to_sorted_tuples(stratified_audit_sample(spark, folder))

    assert [row[:4] for row in sample] == [
        (*stratum, draw_index + 1, day_counts.total())
        for stratum, day_counts in sorted(strata.items())
        for draw_index in range(min(24, day_counts.total()))
    ]
    assert Counter(
        (day, hour, plant_id, mwh) for plant_id, *_, day, hour, mwh in sample
    ) <= Counter(rows)
    relative_ranks = [
        sum(n * ((d < day) + (d == day) / 2) for d, n in strata[plant_id, year].items())
        / stratum_size
        for plant_id, year, _, stratum_size, day, *_ in sample
    ]
    assert np.mean(relative_ranks) == pytest.approx(0.5, abs=0.03)
    assert to_sorted_tuples(stratified_audit_sample(spark, folder)) == sample


def test_quantile_rank_error_is_within_one_percentage_point(spark, rows, folder):
    plants_df = make_df(
        PLANTS_SCHEMA, [*registry(*range(40), 60), (70, "Small", "Solar")]
    )
    quantiles = to_sorted_tuples(
        sketches.estimate_output_quantiles(Dataset(spark, folder).readings, plants_df)
    )
    groups = {}
    for day, _, plant_id, mwh in rows[:-1]:
        if plant_id not in range(40, 50):
            groups.setdefault(
                ("Solar" if plant_id == 70 else "Wind", int(day[:4])), []
            ).append(mwh)

    assert len(quantiles) == len(groups) * len(sketches.PERCENTILES)
    for fuel, year, pct, n_rows, mwh in quantiles:
        values = np.array(groups[fuel, year])
        assert n_rows == values.size
        assert (
            100 * np.mean(values < mwh) <= pct + 1
            and 100 * np.mean(values <= mwh) >= pct - 1
        )


def test_monthly_sketches_merge_into_yearly_and_overall_totals(spark, rows, folder):
    keys_by_period = {}
    for day, hour, plant_id, _ in rows[: -len(EDGE_CASE_ROWS)]:
        for period in (day[:7], day[:4], "all"):
            keys_by_period.setdefault(period, []).append((plant_id, day, hour))

    assert to_sorted_tuples(approx_reported_hours(spark, folder)) == [
        (
            period,
            len(keys),
            pytest.approx(len({key[0] for key in keys}), abs=2),
            pytest.approx(len(set(keys)), rel=0.05),
        )
        for period, keys in sorted(keys_by_period.items())
    ]
