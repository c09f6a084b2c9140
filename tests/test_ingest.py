"""Tests that batch and streaming ingestion load each day exactly once, even after a failure."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from fleetgen.jobs.corrections import refetch
from fleetgen.jobs.daily_run import daily_run
from fleetgen.jobs.ingest import Ingest, RunOutcome, read_ingested_rows
from fleetgen.operators.registry import RegistryError
from fleetgen.operators.rollup import aggregate_plant_days
from fleetgen.schemas import FEED_ROWS_SCHEMA, FETCH_ATTEMPTS_SCHEMA, PLANTS_SCHEMA
from fleetgen.settings import RunCalendar
from fleetgen.sources.dataset import Dataset
from fleetgen.sources.landing import LandingZone
from fleetgen.streaming.deliveries import stream_ingest
from tests.rows import (
    attempt,
    iter_dates,
    make_df,
    to_tuples,
    registry,
    make_response_rows,
    to_sorted_tuples,
    write_tables,
)

CALENDAR = RunCalendar(date(2024, 1, 1), date(2024, 1, 7))

TABLES = {
    "plants": registry(1),
    "readings": [("2024-01-01", 0, 1, 5), (None, 0, 1, 5)],
    "fetch_log": [
        ("2023-12-31", "api_error", "old"),
        ("2024-01-02", "api_error", "recovers"),
    ],
    "fetch_attempts": [attempt(day) for day in iter_dates("2024-01-01", 7)],
    "feed_rows": [
        *make_response_rows("2024-01-01", 1),
        *make_response_rows("2024-01-02", 1),
        *make_response_rows("2024-01-02", 99),
        *make_response_rows("2024-01-02", 1, n_rows=1, dated="2024-01-06"),
        *make_response_rows("2024-01-03", 1, n_rows=3),
        *make_response_rows("2024-01-05", 1, n_rows=2, dated="2023-12-30"),
        *make_response_rows("2024-01-06", 1),
        *make_response_rows("2024-01-07", 1),
    ],
}

ROWS_PER_DAY = {
    "2023-12-30": 2,
    "2024-01-01": 1,
    "2024-01-02": 24,
    "2024-01-03": 3,
    "2024-01-06": 25,
}
EXPECTED_LOG_STATUSES = {
    "2023-12-31": "api_error",
    "2024-01-03": "partial_day",
    "2024-01-04": "empty_response",
    "2024-01-05": "partial_day",
}


class PowerCut(Exception):
    pass


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    return Dataset(spark, write_tables(tmp_path / "data", **TABLES))


def open_ingest(data, workspace, stop_at: str | None = None) -> Ingest:
    def inject_failure(progress: dict) -> None:
        if stop_at in progress["graded_days"]:
            raise PowerCut

    history = workspace.open_history(data)
    log = workspace.open_log(data)
    return Ingest(history, log, data.plants, before_checkpoint=inject_failure)


def assert_fully_ingested(workspace) -> None:
    history_df = workspace.history.read()
    assert (
        dict(to_sorted_tuples(aggregate_plant_days(history_df), "local_date", "n_rows"))
        == ROWS_PER_DAY
    )
    assert history_df.filter("local_date IS NULL").count() == 1
    assert (
        dict(to_sorted_tuples(workspace.log.read(), "local_date", "status"))
        == EXPECTED_LOG_STATUSES
    )


def test_ingest_is_idempotent(data, workspace):
    for n_rows in (54, 0):
        job = open_ingest(data, workspace)
        assert job.run(data.fetch_attempts, data.feed_rows, CALENDAR) == n_rows
        assert_fully_ingested(workspace)
    assert job.pending(CALENDAR) == ["2024-01-04"]


@pytest.mark.parametrize(
    ("stop_at", "n_saved"), [("2024-01-02", 0), ("2024-01-05", 28), ("2024-01-06", 30)]
)
def test_restart_matches_uninterrupted_run(data, workspace, stop_at, n_saved):
    inputs = data.fetch_attempts, data.feed_rows, CALENDAR
    with pytest.raises(PowerCut):
        open_ingest(data, workspace, stop_at).run(*inputs, days_per_checkpoint=2)
    assert read_ingested_rows(workspace.history).count() == n_saved
    assert (
        open_ingest(data, workspace).run(*inputs, days_per_checkpoint=2) == 54 - n_saved
    )
    assert_fully_ingested(workspace)


def test_restart_on_later_date_also_ingests_new_days(data, workspace):
    feed = data.fetch_attempts, data.feed_rows
    with pytest.raises(PowerCut):
        open_ingest(data, workspace, "2024-01-06").run(
            *feed, CALENDAR, days_per_checkpoint=4
        )
    next_day_calendar = RunCalendar(CALENDAR.start, date(2024, 1, 8))
    assert open_ingest(data, workspace).run(*feed, next_day_calendar) == 48


def test_restart_skips_days_already_stored_by_refetch(data, workspace):
    feed = data.fetch_attempts, data.feed_rows
    with pytest.raises(PowerCut):
        open_ingest(data, workspace, "2024-01-06").run(
            *feed, CALENDAR, days_per_checkpoint=4
        )
    refetch(workspace.history, workspace.log, *feed, data.plants)
    assert open_ingest(data, workspace).run(*feed, CALENDAR) == 0
    assert not workspace.history.progress["remaining_days"]


def test_stream_restart_after_mid_batch_failure_writes_no_duplicates(
    spark, data, workspace
):
    zone = LandingZone(spark, workspace.path("landing"))
    checkpoint = workspace.path("checkpoint")
    zone.land_rows(data.feed_rows)
    zone.land_attempts(data.fetch_attempts)

    def follow(checkpoint: str, stop_at: str | None = None) -> None:
        job = open_ingest(data, workspace, stop_at)
        stream_ingest(job, zone.attempt_stream(4), zone.rows, CALENDAR, checkpoint)

    with pytest.raises(StreamingQueryException, match="PowerCut"):
        follow(checkpoint, stop_at="2024-01-06")
    follow(checkpoint)
    assert_fully_ingested(workspace)

    follow(workspace.path("a new checkpoint, which replays every batch"))
    assert_fully_ingested(workspace)


def test_stream_defers_early_delivery_until_calendar_includes_its_date(
    spark, data, workspace
):
    zone = LandingZone(spark, workspace.path("landing"))
    checkpoint = workspace.path("checkpoint")
    zone.land_attempts(data.fetch_attempts.filter("request_date = '2024-01-07'"))
    for calendar, n_rows in (
        (CALENDAR, 0),
        (RunCalendar(CALENDAR.start, date(2024, 1, 8)), 24),
    ):
        job = open_ingest(data, workspace)
        stream_ingest(
            job, zone.attempt_stream(), data.feed_rows_of, calendar, checkpoint
        )
        assert read_ingested_rows(workspace.history).count() == n_rows


def test_daily_run_bootstraps_empty_workspace_and_is_idempotent(
    spark, tmp_path, workspace
):
    feed_only = {
        name: TABLES[name] for name in ("plants", "fetch_attempts", "feed_rows")
    }
    data = Dataset(spark, write_tables(tmp_path / "data", **feed_only))
    snapshots = []
    for n_new_rows in (78, 0):
        totals_df, outcome = daily_run(data, workspace, CALENDAR)
        assert (
            to_tuples(totals_df) == [(n_new_rows, 1, 2, 0.078)]
            and outcome.n_new_rows == n_new_rows
        )
        reports = workspace.reports
        snapshots.append(
            {name: to_tuples(reports.read(name)) for name in reports.guide()}
        )
    assert snapshots[0] == snapshots[1]
    assert snapshots[0]["summary"] == [("2023-12", 2), ("2024-01", 76)]


@pytest.mark.parametrize(("n_empty", "is_advised"), [(2, False), (3, True)])
def test_run_outcome_covers_only_pending_days(workspace, n_empty, is_advised):
    calendar = RunCalendar(date(2024, 1, 1), date(2024, 1, 12))
    stored_day, full_day, partial_day, *other_days = calendar.days
    attempts = [attempt(day, error="timeout") for day in (stored_day, *other_days[:3])]
    attempts += map(attempt, (full_day, partial_day, *other_days[3 : 3 + n_empty]))
    feed_df = make_df(
        FEED_ROWS_SCHEMA,
        make_response_rows(full_day, 1)
        + make_response_rows(partial_day, 1, 2)
        + make_response_rows(partial_day, 9),
    )
    job = Ingest(workspace.history, workspace.log, make_df(PLANTS_SCHEMA, registry(1)))
    outcome = job.catch_up(
        make_df(FETCH_ATTEMPTS_SCHEMA, attempts), feed_df, calendar, {stored_day}
    )
    assert to_sorted_tuples(outcome.as_frame(workspace.spark)) == [
        ("api_error", 3, 0, is_advised),
        ("empty_response", n_empty, 0, is_advised),
        ("not_attempted", 5 - n_empty, 0, is_advised),
        ("ok", 1, 24, is_advised),
        ("partial_day", 1, 2, is_advised),
    ]
    assert ("run again" in str(outcome)) == is_advised


def test_run_outcome_message_when_no_days_pending_or_all_ok():
    assert str(RunOutcome.of([], [])) == "No day was pending."
    assert "Every pending day was ok" in str(
        RunOutcome.of(["day"], [Row(status="ok", n_kept=1)])
    )


def test_duplicate_plant_id_fails_run_before_any_write(spark, tmp_path, workspace):
    tables = TABLES | {"plants": [(1, "One", "Wind"), (1, "Other", "Wind")]}
    with pytest.raises(RegistryError, match="plant_id '1'"):
        daily_run(
            Dataset(spark, write_tables(tmp_path / "data", **tables)),
            workspace,
            CALENDAR,
        )
    assert not Path(workspace.folder).exists()
