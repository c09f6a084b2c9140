"""Incremental ingestion of the days missing from the history table."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from fleetgen.frames import create_literal_df
from fleetgen.functions.calendar import is_in_days
from fleetgen.operators.backlog import (
    RETRY_THRESHOLD_DAYS,
    RETRYABLE_STATUSES,
    list_days,
    merge_fetch_log,
)
from fleetgen.operators.feed import (
    DayStatus,
    select_accepted_rows,
    classify_requested_days,
)
from fleetgen.schemas import BOOLEAN, DATE, INT, LONG, STRING, record
from fleetgen.settings import DEFAULT_COMPLETENESS_RULE, CompletenessRule, RunCalendar
from fleetgen.sources.fetch_log import FetchLog
from fleetgen.sources.history import History, Origin, with_origin

logger = logging.getLogger(__name__)

DAYS_PER_CHECKPOINT = 50

NOT_ATTEMPTED = "not_attempted"

_GRADES_SCHEMA = record(
    request_date=DATE, attempt=INT, status=STRING, n_kept=LONG, detail=STRING
)
_OUTCOMES_SCHEMA = record(request_date=STRING, status=STRING, n_kept=LONG)
_RUN_OUTCOME_SCHEMA = record(
    status=STRING, n_days=LONG, n_new_rows=LONG, retry_advised=BOOLEAN
)


def graded_days(history: History) -> DataFrame:
    """Return every day checkpointed by an ingest, with its latest ``status`` and ``n_kept``."""
    outcomes = history.progress.get("graded_days", {})
    rows = [
        (day, outcome["status"], outcome["n_kept"]) for day, outcome in outcomes.items()
    ]
    outcomes_df = create_literal_df(history.spark, rows, _OUTCOMES_SCHEMA)
    return outcomes_df.withColumn("request_date", expr("date(request_date)"))


def get_delivered_days(history: History) -> set[str]:
    """Return the request dates for which an ingest or a refetch has stored rows."""
    progress = history.progress
    ingested_days = {
        day
        for day, outcome in progress.get("graded_days", {}).items()
        if outcome["n_kept"]
    }
    return ingested_days.union(progress.get("refetched_days", ()))


def read_ingested_rows(history: History) -> DataFrame:
    """Read the rows ingested from the feed, each with its request date."""
    return history.read().filter(Origin.FEED.matches)


@dataclass(frozen=True)
class RunOutcome:
    """Day and row counts by status for one run's pending days. Excludes earlier runs' failures."""

    n_days: Counter[str]
    n_rows: Counter[str]

    @classmethod
    def of(cls, pending_days: Sequence[str], results: Sequence[Row]) -> "RunOutcome":
        n_days = Counter({NOT_ATTEMPTED: len(pending_days) - len(results)})
        n_rows = Counter()
        for result in results:
            n_days[result.status] += 1
            n_rows[result.status] += result.n_kept
        return cls(+n_days, n_rows)

    @property
    def n_new_rows(self) -> int:
        return self.n_rows.total()

    @property
    def retry_advised(self) -> bool:
        return (
            sum(self.n_days[status] for status in RETRYABLE_STATUSES)
            > RETRY_THRESHOLD_DAYS
        )

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (s, n, self.n_rows[s], self.retry_advised)
            for s, n in self.n_days.most_common()
        ]
        return create_literal_df(spark, rows, _RUN_OUTCOME_SCHEMA)

    def __str__(self) -> str:
        if not self.n_days:
            return "No day was pending."
        lines = [
            f"{s}: {n} days, {self.n_rows[s]} rows"
            for s, n in self.n_days.most_common()
        ]
        if set(self.n_days) == {DayStatus.OK}:
            lines.append("Every pending day was ok.")
        if self.retry_advised:
            lines.append(
                "Many days failed in a way that may pass. Fetch them and run again."
            )
        return "\n".join(lines)


@dataclass(frozen=True)
class Ingest:
    """Validates feed deliveries, writes accepted ones to ``history`` and logs the rest to ``log``.

    The ``before_checkpoint`` hook receives the progress about to be saved, after a batch is staged
    but before it is committed. If it raises, the run aborts and the next run retries the batch.
    """

    history: History
    log: FetchLog
    plants: DataFrame
    rule: CompletenessRule = DEFAULT_COMPLETENESS_RULE
    before_checkpoint: Callable[[dict], None] | None = None

    def stored_days(self, calendar: RunCalendar) -> set[str]:
        """Return the days known to have readings, including all such days in ``calendar``.

        Stored days are never removed, so only the first run scans the full history. Later runs
        check only the days that were previously missing.
        """
        known_days = set(self.history.progress.get("stored_days", ()))
        days_to_check = [day for day in calendar.days if day not in known_days]
        readings_df = (
            self.history.read_days(days_to_check) if known_days else self.history.read()
        )
        return known_days.union(list_days(readings_df))

    def pending(
        self, calendar: RunCalendar, stored: set[str] | None = None
    ) -> list[str]:
        """Return the days to fetch, in date order.

        If every row of a delivery is dated on another day, its request date still has no readings.
        That day is excluded anyway, so the delivery is not ingested twice.
        """
        completed_days = (stored or self.stored_days(calendar)) | get_delivered_days(
            self.history
        )
        return [day for day in calendar.days if day not in completed_days]

    def grade(
        self, attempts: DataFrame, feed_rows: DataFrame, days: Sequence[str]
    ) -> list[Row]:
        """Classify and log the ``days`` with a fetch attempt. Return one result per day, by date.

        The log is written before any rows are stored. The log merge is idempotent, so a failure
        between the two steps is safe.
        """
        is_requested = is_in_days("request_date", days)
        filtered_dfs = attempts.filter(is_requested), feed_rows.filter(is_requested)
        classified_df = classify_requested_days(*filtered_dfs, self.plants, self.rule)
        results = sorted(classified_df.select(*_GRADES_SCHEMA.names).collect())
        if results:
            logger.info(
                "Graded days: %s", dict(Counter(result.status for result in results))
            )
            self.log.write(merge_fetch_log(self.log.read(), self._as_frame(results)))
        return results

    def store(self, feed_rows: DataFrame, results: Sequence[Row], **progress) -> int:
        """Commit the classified days' accepted rows in one checkpoint. Return the row count."""
        outcomes = {
            str(result.request_date): {"status": result.status, "n_kept": result.n_kept}
            for result in results
        }
        delivered_df = feed_rows.filter(is_in_days("request_date", outcomes))
        accepted_df = select_accepted_rows(
            delivered_df, self._as_frame(results), self.plants
        )
        staged = self.history.stage(with_origin(accepted_df, Origin.FEED))

        progress["graded_days"] = (
            self.history.progress.get("graded_days", {}) | outcomes
        )
        if self.before_checkpoint:
            self.before_checkpoint(progress)
        self.history.commit(staged, **progress)
        n_added = sum(result.n_kept for result in results)
        logger.info("Checkpoint: %d rows stored from %d days", n_added, len(results))
        return n_added

    def run(
        self,
        attempts: DataFrame,
        feed_rows: DataFrame,
        calendar: RunCalendar,
        days_per_checkpoint: int | None = DAYS_PER_CHECKPOINT,
    ) -> int:
        """Look up the stored days, then run ``catch_up``. Return the number of rows added."""
        stored = self.stored_days(calendar)
        return self.catch_up(
            attempts, feed_rows, calendar, stored, days_per_checkpoint
        ).n_new_rows

    def catch_up(
        self,
        attempts: DataFrame,
        feed_rows: DataFrame,
        calendar: RunCalendar,
        stored: set[str],
        days_per_checkpoint: int | None = DAYS_PER_CHECKPOINT,
    ) -> RunOutcome:
        """Ingest the days that have a fetch attempt and are not in ``stored``, in date order.

        Each checkpoint records the remaining days. An interrupted run resumes from that list rather
        than from gaps in the history, because a stored row may be dated on a later day.
        If ``days_per_checkpoint`` is None, all days are processed in a single batch.
        """
        if days_per_checkpoint is not None and days_per_checkpoint < 1:
            raise ValueError("days_per_checkpoint must be at least 1.")
        pending_days = self.pending(calendar, stored)
        if unfinished_days := self.history.progress.get("remaining_days"):
            logger.info("Resuming an interrupted run at %s", unfinished_days[0])
            newer_days = [day for day in pending_days if day > unfinished_days[-1]]
            pending_days = (
                sorted(set(unfinished_days) - get_delivered_days(self.history))
                + newer_days
            )

        remaining = results = self.grade(attempts, feed_rows, pending_days)
        while remaining:
            batch = remaining[:days_per_checkpoint]
            remaining = remaining[len(batch) :]
            remaining_days = [str(result.request_date) for result in remaining]
            progress = {"remaining_days": remaining_days, "stored_days": sorted(stored)}
            self.store(feed_rows, batch, **progress)
        if self.history.progress.get("remaining_days"):
            self.history.commit(remaining_days=[])
        return RunOutcome.of(pending_days, results)

    def _as_frame(self, results: Sequence[Row]) -> DataFrame:
        return create_literal_df(self.history.spark, results, _GRADES_SCHEMA)
