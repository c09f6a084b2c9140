"""Streaming queries over the landing zone.

The queries consume attempt records. Each record is written after its response rows, so the response
is complete by the time a micro-batch sees it. The rows are then read as a static table, pruned to
the batch's days.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, size

from fleetgen.jobs.ingest import Ingest, get_delivered_days
from fleetgen.operators.backlog import list_days
from fleetgen.operators.feed import get_latest_attempts, classify_attempts
from fleetgen.schemas import DATE, INT, LONG, STRING, record
from fleetgen.session import materialize
from fleetgen.settings import RunCalendar
from fleetgen.streaming.runner import LiveTable, run_stream

# Reads feed rows for the given days. Called per batch, as a DataFrame lists its files only once.
RowSource = Callable[[Collection[str]], DataFrame]


def stream_ingest(
    ingest_job: Ingest,
    attempts: DataFrame,
    read_rows: RowSource,
    calendar: RunCalendar,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Ingest each day in a stream of attempt records exactly once.

    The pending days are fixed when a calendar is first streamed, so arrival order cannot change
    them. A day is marked as delivered in the same commit that stores its rows, which makes batch
    replays idempotent. A rejected day stays pending for a later attempt.

    Each calendar has its own checkpoint, so records that arrived before their day was due are
    reprocessed.
    """
    history = ingest_job.history
    calendar_key = f"{calendar.start}_{calendar.as_of}"
    if history.progress.get("streamed_calendar") != calendar_key:
        history.commit(
            streamed_calendar=calendar_key, awaited_days=ingest_job.pending(calendar)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_days = set(history.progress["awaited_days"]) - get_delivered_days(
            history
        )
        if days := [
            day for day in list_days(batch_df, "request_date") if day in pending_days
        ]:
            feed_rows = read_rows(days)
            ingest_job.store(feed_rows, ingest_job.grade(batch_df, feed_rows, days))

    run_stream(
        attempts, f"{checkpoint_dir}/{calendar_key}", process_batch, trigger_interval
    )


class DayStatusBoard(LiveTable):
    """The status of each request date's highest-numbered attempt, regardless of arrival order."""

    schema = record(request_date=DATE, attempt=INT, status=STRING, n_attempts=LONG)
    keys = ("request_date",)

    def __init__(self, folder: str, read_rows: RowSource, plants: DataFrame):
        super().__init__(plants.sparkSession, folder)
        self._read_rows = read_rows
        self._plants = plants

    def changes(self, stream: DataFrame) -> DataFrame:
        return get_latest_attempts(
            stream, size(collect_set("attempt")).alias("n_attempts")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_attempts = materialize(batch_df)
        feed_rows = self._read_rows(list_days(latest_attempts, "request_date"))
        super().apply(
            classify_attempts(latest_attempts, feed_rows, self._plants), batch_id
        )
