"""Daily job: ingest pending days, then publish all reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetgen.jobs.day_counts import refresh_day_counts
from fleetgen.jobs.ingest import Ingest, RunOutcome
from fleetgen.jobs.monthly_table import MonthlyTable
from fleetgen.jobs.publish import publish_reports
from fleetgen.operators.registry import validate_registry
from fleetgen.operators.reports import summarize_run
from fleetgen.session import run_concurrently
from fleetgen.settings import RunCalendar
from fleetgen.sources.dataset import Dataset
from fleetgen.sources.workspace import Workspace


class RunReport(NamedTuple):
    """History totals after the run, and the ingestion outcome of the pending days."""

    totals: DataFrame
    outcome: RunOutcome


def daily_run(
    dataset: Dataset,
    workspace: Workspace,
    calendar: RunCalendar,
    notes: Sequence[tuple[str, str]] = (),
    with_caveats: bool = False,
) -> RunReport:
    """Update the workspace's history, fetch log and reports.

    The first run scans the history twice: dates for daily counts, and values for monthly totals.
    Both results are persisted, so later runs read only changed data and the raw sample's days.
    Rerunning adds no rows and republishes the same reports.
    """
    plants = dataset.plants
    validate_registry(plants, unique=["plant_id"])
    history = workspace.open_history(dataset)
    log = workspace.open_log(dataset)
    monthly_table = MonthlyTable(
        dataset.spark, workspace.path("monthly"), history, plants
    )

    def refresh_counts() -> dict[str, int]:
        return refresh_day_counts(history, workspace.path("day_counts"))

    outcome = Ingest(history, log, plants).catch_up(
        dataset.fetch_attempts,
        dataset.feed_rows,
        calendar,
        stored=set(refresh_counts()),
    )
    counts, _ = run_concurrently(dataset.spark, [refresh_counts, monthly_table.refresh])
    monthly = monthly_table.plant_months()
    inputs = history.read(), plants, dataset.annual_reports, log.read()
    publish_reports(
        workspace.reports, *inputs, calendar, notes, with_caveats, (monthly, counts)
    )
    n_new_rows = lit(outcome.n_new_rows).cast("bigint").alias("n_new_rows")
    return RunReport(summarize_run(monthly, plants).select(n_new_rows, "*"), outcome)
