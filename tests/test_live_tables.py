"""Tests for streaming live tables, including restarts and micro-batch replays."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetgen.schemas import (
    FEED_ROWS_SCHEMA,
    FETCH_ATTEMPTS_SCHEMA,
    PLANTS_SCHEMA,
    READINGS_SCHEMA,
)
from fleetgen.streaming import distinct, readings
from fleetgen.streaming.deliveries import DayStatusBoard
from fleetgen.streaming.inbox import Inbox
from fleetgen.streaming.runner import LiveTable
from tests.rows import (
    make_arrow_table,
    attempt,
    make_df,
    registry,
    make_response_rows,
    to_sorted_tuples,
)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "live")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes rows to the inbox and runs the stream.

    With ``replay``, the stream fails once just after its write, so the restart replays the batch.
    """
    file_ids = count()
    (tmp_path / "inbox").mkdir()

    def deliver_rows(
        table: LiveTable,
        rows: list[tuple],
        schema=READINGS_SCHEMA,
        replay: bool = False,
    ) -> None:
        inbox = Inbox(spark, str(tmp_path / "inbox"), schema)
        original_apply = table.apply
        pq.write_table(
            make_arrow_table(schema, rows), f"{inbox.folder}/{next(file_ids)}.parquet"
        )

        def apply_then_fail(batch_df, batch_id: int) -> None:
            original_apply(batch_df, batch_id)
            raise OSError("power cut")

        if replay:
            with monkeypatch.context() as patch:
                patch.setattr(table, "apply", apply_then_fail)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    table.follow(inbox.stream())
        table.follow(inbox.stream())

    return deliver_rows


def test_monthly_generation_includes_late_rows_and_rounds_after_summing(
    deliver, folder
):
    plants = make_df(PLANTS_SCHEMA, [(1, "Sold", "Wind", 1, None, "2024-01-10")])
    table = readings.MonthlyGeneration(folder, plants)
    deliver(
        table,
        [("2024-01-10", 0, 1, 0.04), ("2024-01-11", 0, 1, 9), ("2030-01-01", 0, 2, 1)],
    )
    deliver(table, [("2024-01-01", None, 1, 0.04), (None, 0, 1, 9)], replay=True)
    assert to_sorted_tuples(table.read()) == [
        ("2024-01", 1, 2, 0.1),
        ("2030-01", 2, 1, 1),
    ]


def test_deduplicates_readings_across_batches_and_replays(spark, deliver, folder):
    first_batch = [
        ("2024-01-01", 0, 1, 1),
        ("2024-01-01", None, 1, 2),
        ("2024-01-02", 0, 1, 4),
    ]
    second_batch = [
        *first_batch[:2],
        ("2024-01-01", 0, 1, 8),
        ("2024-07-01", 0, 1, 16),
        (None, 0, 1, 1),
    ]
    table = distinct.DeduplicatedDailyTotals(folder, spark)
    deliver(table, [*first_batch, first_batch[0]])
    deliver(table, second_batch, replay=True)
    deliver(table, [("2024-01-02", 1, 1, 4)])
    assert to_sorted_tuples(table.read()) == [
        ("2024-01-01", 1, 3, 11),
        ("2024-01-02", 1, 2, 8),
        ("2024-07-01", 1, 1, 16),
    ]


def test_single_day_batch_rewrites_only_its_partition(spark, deliver, folder):
    table = distinct.DeduplicatedDailyTotals(folder, spark)
    deliver(
        table,
        [
            (f"2024-01-0{day}", 0, plant_id, 1)
            for day in (1, 2, 3)
            for plant_id in (1, 2)
        ],
    )
    deliver(table, [("2024-01-02", 0, 1, 5)])
    assert [path.rpartition("=")[2] for path in table.table.superseded_folders()] == [
        "2024-01-02"
    ]
    assert [mwh for *_, mwh in to_sorted_tuples(table.read())] == [1, 1, 6, 1, 1, 1]


def test_rolling_output_slides_daily_and_includes_partial_windows(deliver, folder):
    table = readings.RollingOutput(
        folder, make_df(PLANTS_SCHEMA, registry(1)), n_days=2
    )
    deliver(table, [("2024-03-11", 0, 1, 1), ("2024-03-11", 0, 9, 100)])
    deliver(table, [("2024-03-10", None, 1, 2)])
    assert to_sorted_tuples(table.read(), "first_date", "n_rows", "production_mwh") == [
        ("2024-03-09", 1, 2),
        ("2024-03-10", 2, 3),
        ("2024-03-11", 1, 1),
    ]


def test_plant_is_flagged_silent_24_hours_after_last_reading(deliver, folder):
    table = readings.PlantActivity(folder, make_df(PLANTS_SCHEMA, registry(1, 2, 3)))
    deliver(
        table,
        [("2024-01-02", 5, 9, 0), ("2024-01-01", 5, 1, 0), ("2024-01-01", 6, 2, 0)],
    )
    deliver(table, [("2024-01-01", 1, 1, 3), ("2024-01-09", None, 3, 3)])
    assert to_sorted_tuples(table.read()) == [
        (1, "2024-01-01", 5, 24, 28, True),
        (2, "2024-01-01", 6, 23, None, False),
        (3, None, None, None, None, True),
    ]


def test_out_of_order_attempt_does_not_overwrite_latest_attempt(deliver, folder):
    day = "2024-01-01"
    feed_df = make_df(FEED_ROWS_SCHEMA, make_response_rows(day, 1, number=5))
    status_table = DayStatusBoard(
        folder, lambda days: feed_df, make_df(PLANTS_SCHEMA, registry(1))
    )
    deliver(status_table, [attempt(day, 4, "timeout")], FETCH_ATTEMPTS_SCHEMA)
    assert to_sorted_tuples(status_table.read()) == [(day, 4, "api_error", 1)]
    deliver(status_table, [attempt(day, 5)], FETCH_ATTEMPTS_SCHEMA)
    deliver(
        status_table,
        [attempt(day, 3), attempt(day, 4, "timeout")],
        FETCH_ATTEMPTS_SCHEMA,
        replay=True,
    )
    assert to_sorted_tuples(status_table.read()) == [(day, 5, "ok", 3)]
