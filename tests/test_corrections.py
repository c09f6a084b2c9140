"""Tests for upserts and backfills into the stored history."""

import pytest

from fleetgen.jobs.corrections import backfill, upsert_deliveries
from fleetgen.schemas import READINGS_SCHEMA
from fleetgen.sources.dataset import Dataset
from fleetgen.sources.editions import SnapshotStore
from fleetgen.sources.history import HISTORY_SCHEMA, History
from tests.rows import make_df, to_sorted_tuples, write_tables

STORED_ROWS = [
    ("2024-01-01", 0, 1, 1),
    ("2024-01-01", 0, 1, 2),
    ("2024-01-01", 1, 1, 3),
    ("2024-01-01", None, 1, 4),
    ("2024-01-02", 0, 1, 5),
    ("2024-02-01", 0, 1, 0.04),
    (None, 0, 1, 7),
]

# Each row starts with date, hour, plant ID and MWh, and ends with the requested date.
INCOMING_ROWS = [
    ("2024-01-01", 0, 1, 10, None, "2024-01-01"),
    ("2024-01-01", 0, 1, 10, None, "2024-01-01"),
    ("2024-01-01", None, 1, 99, None, "2024-01-01"),
    ("2024-01-02", 0, 1, 99, None, "2024-01-01"),
    ("2024-02-02", 0, 1, 20, None, "2024-02-02"),
]


@pytest.fixture(params=["in place", "by month", "by month, then by day"])
def history(request, spark, tmp_path, workspace) -> History:
    dataset = Dataset(spark, write_tables(tmp_path / "data", readings=STORED_ROWS))
    workspace.open_history(dataset, copy=request.param != "in place")
    return History(
        spark, workspace.path("history"), by_day=request.param.endswith("day")
    )


def read_stored_rows(history: History) -> list[tuple]:
    return to_sorted_tuples(history.read(), *READINGS_SCHEMA.names)


def test_upsert_replaces_all_rows_for_matching_keys_only(history):
    february_files = set(history.read_days(["2024-02-01"]).inputFiles())
    expected = [
        *[INCOMING_ROWS[0][:4]] * 2,
        *STORED_ROWS[2:-1],
        INCOMING_ROWS[-1][:4],
        STORED_ROWS[-1],
    ]

    upsert_deliveries(history, make_df(HISTORY_SCHEMA, INCOMING_ROWS))
    assert read_stored_rows(history) == expected
    assert february_files <= set(history.read().inputFiles())

    upsert_deliveries(history, make_df(HISTORY_SCHEMA, INCOMING_ROWS))
    assert read_stored_rows(history) == expected


def test_failed_upsert_preserves_existing_rows(history, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    monkeypatch.setattr(SnapshotStore, "publish", raise_storage_error)
    with pytest.raises(OSError, match="went away"):
        upsert_deliveries(history, make_df(HISTORY_SCHEMA, INCOMING_ROWS))
    assert read_stored_rows(history) == STORED_ROWS


def test_backfill_inserts_only_missing_keys(history):
    new_rows = [("2024-01-01", 2, 1, 8)] * 2
    archived = make_df(
        READINGS_SCHEMA,
        [*new_rows, ("2024-01-01", 0, 1, 99), ("2024-01-03", None, 1, 99)],
    )
    for _ in range(2):
        backfill(history, archived)
        assert read_stored_rows(history) == [
            *STORED_ROWS[:3],
            *new_rows,
            *STORED_ROWS[3:],
        ]
