"""Tests that incremental refreshes of the monthly table match a full rebuild."""

from datetime import date

import pytest

from fleetgen.jobs.corrections import backfill, upsert_deliveries
from fleetgen.jobs.ingest import Ingest
from fleetgen.jobs.monthly_table import MonthlyTable
from fleetgen.schemas import (
    FEED_ROWS_SCHEMA,
    FETCH_ATTEMPTS_SCHEMA,
    PLANTS_SCHEMA,
    READINGS_SCHEMA,
)
from fleetgen.settings import RunCalendar
from fleetgen.sources.dataset import Dataset
from fleetgen.sources.history import HISTORY_SCHEMA, History
from tests.rows import (
    attempt,
    make_df,
    make_response_rows,
    to_sorted_tuples,
    write_tables,
)

STORED_ROWS = [
    ("2024-01-01", 0, 1, 10),
    ("2024-01-02", 0, 1, 5),
    ("2024-02-01", 0, 1, 0.04),
]
REGISTRY = [(1, "Kept", "Wind"), (2, "Sold", "Wind", 1, None, "2024-01-31")]


@pytest.fixture(params=["in place", "copied"])
def history(request, spark, tmp_path, workspace) -> History:
    data = Dataset(
        spark, write_tables(tmp_path / "data", readings=[*STORED_ROWS, (None, 0, 1, 1)])
    )
    return workspace.open_history(data, copy=request.param == "copied")


@pytest.fixture
def table(spark, workspace, history) -> MonthlyTable:
    monthly_table = MonthlyTable(
        spark, workspace.path("monthly"), history, make_df(PLANTS_SCHEMA, REGISTRY)
    )
    monthly_table.refresh()
    return monthly_table


def test_refresh_adds_late_days_to_unrounded_totals_once(workspace, history, table):
    days = ["2024-02-09", "2025-01-01"]
    rows = [
        row
        for day in days
        for i in (1, 2)
        for row in make_response_rows(day, i, 1, total="0.04")
    ]
    Ingest(history, workspace.log, make_df(PLANTS_SCHEMA, REGISTRY)).run(
        make_df(FETCH_ATTEMPTS_SCHEMA, map(attempt, days)),
        make_df(FEED_ROWS_SCHEMA, rows),
        RunCalendar(date(2024, 1, 1), date(2025, 1, 2)),
    )
    for _ in range(2):
        table.refresh()
        assert to_sorted_tuples(table.read()) == [
            ("2024-01", 1, 2, 15, "kept"),
            ("2024-02", 1, 2, 0.1, "updated"),
            ("2025-01", 1, 1, 0, "inserted"),
        ]


def test_refresh_applies_upserts_and_backfills(history, table):
    backfill(
        history,
        make_df(
            READINGS_SCHEMA, [("2024-01-01", 1, 1, 100), ("2024-02-01", 1, 1, 200)]
        ),
    )
    upsert_deliveries(
        history, make_df(HISTORY_SCHEMA, [("2024-01-02", 0, 1, 7, None, "2024-01-02")])
    )
    table.refresh()
    assert to_sorted_tuples(table.read()) == [
        ("2024-01", 1, 3, 117, "updated"),
        ("2024-02", 1, 2, 200, "updated"),
    ]


def test_refresh_recomputes_requested_months_after_plant_sale(
    spark, workspace, history, table
):
    sold_plants = make_df(PLANTS_SCHEMA, [(1, "Kept", "Wind", 1, None, "2024-01-01")])
    MonthlyTable(spark, workspace.path("monthly"), history, sold_plants).refresh(
        ["2024-01", "2024-02"]
    )
    assert to_sorted_tuples(table.read()) == [("2024-01", 1, 1, 10, "updated")]


def test_refresh_detects_added_changed_and_removed_sale_dates(
    spark, workspace, history, table
):
    for owned_to, expected in (
        ("2024-01-01", [10]),
        ("2024-01-31", [15]),
        (None, [15, 0]),
    ):
        plants = make_df(
            PLANTS_SCHEMA, [(1, "Kept", "Wind", 1, None, owned_to), REGISTRY[1]]
        )
        MonthlyTable(spark, workspace.path("monthly"), history, plants).refresh()
        assert [
            mwh for _, mwh in to_sorted_tuples(table.read(), "period", "production_mwh")
        ] == expected
