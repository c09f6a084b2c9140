"""Tests for the curated hourly table, its quarantine table and market name matching."""

import random
from collections import Counter

from fleetgen.jobs.curate import publish_curated
from fleetgen.operators import joins
from fleetgen.schemas import PLANT_ID_CHANGES_SCHEMA, PLANTS_SCHEMA, READINGS_SCHEMA
from tests.rows import (
    run_named_query,
    make_df,
    make_hourly_readings,
    registry,
    to_sorted_tuples,
)

DAY = "2024-01-01"


def test_every_reading_is_kept_or_quarantined_unchanged_with_first_failed_rule(
    workspace,
):
    plants = [(1, "Parent", "Wind", 100), (2, "Unit", "Wind", 5, None, None, 1, 1)]
    plants += [
        (3, "Sold", "Wind", 10, None, "2024-01-05"),
        (4, "Own parent", "Wind", 0, None, None, 1, 4),
    ]
    varying_mwh = list(range(24))
    valid_rows = (
        make_hourly_readings(1, DAY, varying_mwh)
        + make_hourly_readings(4, DAY, varying_mwh)
        + make_hourly_readings(3, "2024-01-04", [2] * 5 + [None, 2])
    )
    valid_rows += [(DAY, 0, 3, 7), (DAY, 1, 3, 1), (DAY, 1, 3, 1), (DAY, 1, 8, 2)]
    rejected = {
        "untimed": [
            (None, 0, 9, 1),
            (DAY, None, 8, 1),
            (DAY, None, 8, 1),
            (DAY, 24, 1, 1),
        ],
        "unregistered": [(DAY, 0, 9, 1), (DAY, 0, 9, 1), (DAY, 0, 6, 1)],
        "sold": [("2024-01-06", 0, 8, 1)],
        "copy": [(DAY, 0, 8, 7), (DAY, 0, 3, 7), (DAY, 5, 2, 5)],
        "mirrored": make_hourly_readings(2, DAY, varying_mwh),
        "over_capacity": [
            (DAY, 2, 3, 6),
            (DAY, 2, 3, 5),
            *make_hourly_readings(3, "2024-01-05", [11] * 6),
        ],
        "stuck": make_hourly_readings(3, "2024-01-02", [3] * 6, first_hour=21),
    }
    readings = valid_rows + [row for rows in rejected.values() for row in rows]
    id_changes = [(8, 7), (7, 3), (6, 6), (1, 3)]
    inputs = (
        make_df(READINGS_SCHEMA, readings),
        make_df(PLANTS_SCHEMA, plants),
        make_df(PLANT_ID_CHANGES_SCHEMA, id_changes),
    )
    curated, quarantine = publish_curated(workspace.curated, *inputs)

    expected = Counter(
        (*row, outcome) for outcome, rows in rejected.items() for row in rows
    )
    assert (
        Counter(to_sorted_tuples(quarantine, *READINGS_SCHEMA.names, "outcome"))
        == expected
    )
    single_reading_hours = [(*row, 1) for row in valid_rows[:-3]]
    assert to_sorted_tuples(curated, *READINGS_SCHEMA.names, "n_rows") == sorted(
        [*single_reading_hours, (DAY, 1, 3, 4, 3)]
    )


def test_bloom_filter_false_positives_are_not_double_counted(monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    readings = [
        row
        for n in range(80)
        for row in make_hourly_readings(n, DAY, [1, 11, *[3] * 6])
    ]
    duplicates = [(DAY, 0, n, 1) for n in range(30)]
    totals = {"kept": (1, 1), "over_capacity": (1, 11), "stuck": (6, 18)}
    expected = [
        (n, "2024-01", outcome, *total)
        for n in range(80)
        for outcome, total in totals.items()
    ]
    expected += [(n, "2024-01", "copy", 1, 1) for n in range(30)]
    actual = run_named_query(
        "curate_history", readings=readings + duplicates, plants=registry(*range(80))
    )
    assert actual == sorted(expected)


def matches(market_names: list[str], plant_names: dict[int, str]) -> list[tuple]:
    rows = [(DAY, 1, DAY, "0", name) for name in market_names]
    plants = [(plant_id, name, "Wind") for plant_id, name in plant_names.items()]
    return run_named_query("match_market_names", feed_rows=rows, plants=plants)


def test_name_matching_ignores_case_accents_and_short_tokens():
    plants = {1: "Çağlı Dere", 2: "cagli dere 2", 3: "Straße (Ost)", 4: "A B"}
    expected = [
        ("A B-CODE-4", 4, None, None, "unmatched"),
        ("CAGLI-DERE HES-CODE-002", 2, 2, 1, "confirmed"),
        ("DERE OTHER-CAGLI-1", 1, None, None, "unmatched"),
        ("DERE--3", 3, 1, 0.5, "conflict"),
        ("STRASSE-CODE-9", 9, 3, 1, "candidate"),
    ]
    invalid_names = ["DERE-1", "DERE-CODE-", f"DERE-CODE-{2**63}", None]
    assert matches([row[0] for row in expected] * 2 + invalid_names, plants) == expected


def test_name_matching_with_frequent_tokens_agrees_with_brute_force(as_if_huge):
    rng = random.Random(0)
    vocabulary = [letter * 4 for letter in "ABCDEFGHIJKLMNOPQRST"]

    def sample_tokens() -> set[str]:
        return set(rng.choices(vocabulary, range(1, 21), k=rng.randint(1, 9)))

    plant_tokens = [sample_tokens() for _ in range(60)]
    market_tokens = [sample_tokens() for _ in range(200)]
    expected = []
    for market_id, tokens in enumerate(market_tokens):
        scores = [
            len(tokens & candidate) / len(tokens | candidate)
            for candidate in plant_tokens
        ]
        best_id = min(range(60), key=lambda n: (-scores[n], n != market_id, n))
        expected.append(
            (
                market_id,
                *(
                    (best_id, scores[best_id])
                    if scores[best_id] >= 0.5
                    else (None, None)
                ),
            )
        )
    actual = matches(
        [f"{' '.join(tokens)}-X-{n}" for n, tokens in enumerate(market_tokens)],
        dict(enumerate(map(" ".join, plant_tokens))),
    )
    assert sorted(row[1:4] for row in actual) == expected
