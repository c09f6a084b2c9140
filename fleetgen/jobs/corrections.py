"""Corrections to stored days: upsert revised deliveries and backfill gaps from archived exports."""

from pyspark.sql import DataFrame

from fleetgen.functions.calendar import is_in_days
from fleetgen.operators.backlog import list_days, merge_fetch_log
from fleetgen.operators.feed import (
    IS_ACCEPTED,
    select_accepted_rows,
    classify_requested_days,
)
from fleetgen.operators.revisions import anti_join_slots
from fleetgen.session import materialize
from fleetgen.sources.fetch_log import FetchLog
from fleetgen.sources.history import History, Origin, with_origin


def upsert_deliveries(history: History, accepted_rows: DataFrame) -> list[str]:
    """Upsert accepted rows into the history, keyed by date, hour and plant.

    Rows with a null hour or a date other than the request date have unreliable keys and are
    dropped. Only days already in the history are joined, and the old files remain current until
    the new ones are fully written. Returns the upserted days.
    """
    valid_rows = accepted_rows.filter(
        "local_hour IS NOT NULL AND local_date = request_date"
    )
    incoming = materialize(with_origin(valid_rows, Origin.FEED))
    if days := list_days(incoming):
        revised_days = list_days(history.read_days(days))
        revisions = incoming.filter(is_in_days("local_date", revised_days))
        retained = history.clustered(
            anti_join_slots(history.read_days(revised_days), revisions)
        )
        refetched = sorted({*history.progress.get("refetched_days", ()), *days})
        history.replace_days(
            revised_days, retained.unionByName(incoming), refetched_days=refetched
        )
    return days


def refetch(
    history: History,
    log: FetchLog,
    attempts: DataFrame,
    feed_rows: DataFrame,
    plants: DataFrame,
) -> list[str]:
    """Upsert all accepted deliveries and clear fetch log entries for days that are now complete."""
    accepted = materialize(
        classify_requested_days(attempts, feed_rows, plants).filter(IS_ACCEPTED)
    )
    days = upsert_deliveries(history, select_accepted_rows(feed_rows, accepted, plants))
    if log.exists():
        log.write(merge_fetch_log(log.read(), accepted))
    return days


def backfill(history: History, archived: DataFrame) -> list[str]:
    """Insert archived readings for hours missing from the history. Returns the days examined."""
    candidates = materialize(
        with_origin(archived.filter("local_hour IS NOT NULL"), Origin.ARCHIVE)
    )
    if days := list_days(candidates):
        history.append(
            history.clustered(anti_join_slots(candidates, history.read_days(days)))
        )
    return days
