"""Keep a fleet's hourly history up to date, and publish reports and a dashboard from it."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetgen.functions.calendar import is_in_days
from fleetgen.jobs import corrections
from fleetgen.jobs.csv_import import ChangedExportError, import_exports
from fleetgen.jobs.curate import publish_curated
from fleetgen.jobs.daily_run import daily_run
from fleetgen.jobs.dashboard import publish_dashboard, publish_factor_table
from fleetgen.jobs.ingest import DAYS_PER_CHECKPOINT, Ingest
from fleetgen.jobs.monthly_table import MonthlyTable
from fleetgen.jobs.publish import (
    publish_fleet_pivot,
    publish_reports,
    build_wide_pivot_report,
)
from fleetgen.operators import backlog
from fleetgen.operators.registry import RegistryError, validate_registry
from fleetgen.plans.catalog import TOPICS, get_all_queries, get_topic_queries
from fleetgen.schemas import READINGS_SCHEMA
from fleetgen.session import build_session
from fleetgen.settings import SOURCE_START, RunCalendar
from fleetgen.sources import history_csv
from fleetgen.sources.dataset import Dataset
from fleetgen.sources.history import History
from fleetgen.sources.landing import LandingZone
from fleetgen.sources.reports import FILE_FORMATS, ReportSet
from fleetgen.sources.workspace import Workspace
from fleetgen.streaming import deliveries, distinct, readings
from fleetgen.streaming.inbox import Inbox

LIVE_TABLES = {
    "monthly": lambda path, dataset: readings.MonthlyGeneration(path, dataset.plants),
    "rolling-week": lambda path, dataset: readings.RollingOutput(path, dataset.plants),
    "silent-plants": lambda path, dataset: readings.PlantActivity(path, dataset.plants),
    "distinct-daily": lambda path, dataset: distinct.DeduplicatedDailyTotals(
        path, dataset.spark
    ),
}


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed options for a CLI command."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def data(self) -> Dataset:
        dataset = Dataset(self.spark, self.options.data)
        if not self.options.landing:
            return dataset
        zone = LandingZone(self.spark, self.options.landing)
        days = self.calendar.days
        return dataset.with_tables(
            feed_rows=zone.rows(days), fetch_attempts=zone.attempts(days)
        )

    @property
    def workspace(self) -> Workspace:
        return Workspace(
            self.spark, self.options.output, self.options.format, self.options.by_day
        )

    @property
    def calendar(self) -> RunCalendar:
        return RunCalendar(self.options.start, self.options.as_of)

    def open_history(self) -> History:
        validate_registry(self.data.plants, unique=["plant_id"])
        return self.workspace.open_history(self.data)

    def open_ingest(self) -> Ingest:
        return Ingest(
            self.open_history(), self.workspace.open_log(self.data), self.data.plants
        )

    def show(self, df: DataFrame) -> None:
        df.show(self.options.rows, truncate=60)


def _print_report_descriptions(reports: ReportSet) -> None:
    for name, description in reports.guide().items():
        print(f"{name}: {description}\n    {reports.folder(name)}")


def run(call: Invocation) -> None:
    """Ingest pending days, publish all reports and print the ingestion outcome. Idempotent."""
    metadata_args = call.options.note, call.options.caveats
    report = daily_run(call.data, call.workspace, call.calendar, *metadata_args)
    _print_report_descriptions(call.workspace.reports)
    call.show(report.totals)
    print(report.outcome)


def ingest(call: Invocation) -> None:
    """Ingest the days missing from the history, resuming any interrupted run."""
    n_rows = call.open_ingest().run(
        call.data.fetch_attempts, call.data.feed_rows, call.calendar
    )
    print(f"Added {n_rows} readings.")
    call.show(backlog.recommend_retry(call.workspace.log.read()))


def publish(call: Invocation) -> None:
    """Publish a new snapshot of the reports from the stored history."""
    dataset, workspace = call.data, call.workspace
    inputs = call.open_history().read(), dataset.plants, dataset.annual_reports
    fetch_log = workspace.open_log(dataset).read()
    metadata_args = call.options.note, call.options.caveats
    publish_reports(
        workspace.reports, *inputs, fetch_log, call.calendar, *metadata_args
    )
    _print_report_descriptions(workspace.reports)


def dashboard(call: Invocation) -> None:
    """Rebuild the dashboard tables from the stored history, without ingesting."""
    target = call.workspace.dashboard
    history = call.open_history()
    options = call.options
    publish_dashboard(
        target,
        history.read(),
        call.data.plants,
        options.ranking_year,
        options.keep_unrated,
    )
    _print_report_descriptions(target)
    target.read("key_metrics").show(vertical=True, truncate=False)


def monthly(call: Invocation) -> None:
    """Incrementally refresh the stored plant-month table from the history."""
    root = call.workspace.path("monthly")
    table = MonthlyTable(call.spark, root, call.open_history(), call.data.plants)
    table.refresh(call.options.sum_again)
    call.show(table.read().orderBy("period", "plant_id", ascending=[False, True]))


def pivot(call: Invocation) -> None:
    """Publish a month-by-plant pivot table for the named plants, or as CSV for all plants."""
    history = call.open_history().read()
    plants = call.data.plants
    names = call.options.plant_names
    if names:
        target = call.workspace.report_set("pivot")
        target.publish(
            {"wide_pivot": lambda: build_wide_pivot_report(history, plants, names)}
        )
        _print_report_descriptions(target)
    else:
        print(publish_fleet_pivot(call.workspace.path("fleet_pivot"), history, plants))


def factors(call: Invocation) -> None:
    """Publish capacity factors with one column per full year, and the annual totals row."""
    target = call.workspace.report_set("factor_table")
    publish_factor_table(target, call.open_history().read(), call.data.plants)
    _print_report_descriptions(target)


def curate(call: Invocation) -> None:
    """Publish valid plant-hours and quarantine all other readings with a rejection reason."""
    dataset = call.data
    target = call.workspace.curated
    result = publish_curated(
        target, call.open_history().read(), dataset.plants, dataset.plant_id_changes
    )
    _print_report_descriptions(target)
    call.show(result.quarantine.groupBy("outcome").count().orderBy("outcome"))


def refetch(call: Invocation) -> None:
    """Upsert the accepted deliveries in the run's date range into the history."""
    dataset = call.data
    in_range = is_in_days("request_date", call.calendar.days)
    stores = call.open_history(), call.workspace.open_log(dataset)
    attempts = dataset.fetch_attempts.filter(in_range)
    feed_rows = dataset.feed_rows.filter(in_range)
    days = corrections.refetch(*stores, attempts, feed_rows, dataset.plants)
    print(f"Merged {len(days)} days.")


def import_csv(call: Invocation) -> None:
    """Load valid lines from CSV exports into the history and quarantine invalid ones."""
    counts = import_exports(
        call.options.folder, call.open_history(), call.workspace.quarantine
    )
    print(
        ", ".join(f"{n_lines} lines {outcome}" for outcome, n_lines in counts.items())
    )
    _print_report_descriptions(call.workspace.quarantine)


def backfill(call: Invocation) -> None:
    """Backfill missing hours from CSV exports without overwriting stored hours."""
    parsed = history_csv.parse_lines(
        history_csv.read_lines(call.spark, call.options.folder)
    )
    days = corrections.backfill(
        call.open_history(), history_csv.filter_valid_lines(parsed)
    )
    print(f"Examined {len(days)} days.")


def export_csv(call: Invocation) -> None:
    """Export the full hourly history as CSV."""
    root = call.workspace.path("export")
    print(
        history_csv.export_readings(call.open_history().read(), root, call.options.gzip)
    )


def status(call: Invocation) -> None:
    """Show pending days, logged fetch problems and current report paths."""
    workspace = call.workspace
    history = call.open_history()
    log = workspace.open_log(call.data).read()
    call.show(
        backlog.build_fetch_plan(history.read(), log, call.calendar).orderBy(
            "local_date"
        )
    )
    call.show(backlog.recommend_retry(log))
    _print_report_descriptions(workspace.reports)
    _print_report_descriptions(workspace.dashboard)
    for path in history.superseded_folders():
        print(f"No longer read: {path}")


def follow_feed(call: Invocation) -> None:
    """Ingest each delivery exactly once as its attempt record arrives in the landing zone."""
    zone = LandingZone(call.spark, call.options.folder)
    attempts = zone.attempt_stream(DAYS_PER_CHECKPOINT)
    checkpoint = call.workspace.path("live/feed/checkpoint")
    deliveries.stream_ingest(
        call.open_ingest(),
        attempts,
        zone.rows,
        call.calendar,
        checkpoint,
        call.options.poll_every,
    )


def follow_readings(call: Invocation) -> None:
    """Update a streaming table as Parquet files of readings arrive in a directory."""
    options = call.options
    table = LIVE_TABLES[options.table](
        call.workspace.path(f"live/{options.table}"), call.data
    )
    table.follow(
        Inbox(call.spark, options.folder, READINGS_SCHEMA).stream(), options.poll_every
    )
    call.show(table.read())


def query(call: Invocation) -> None:
    """Run a named query. Use the 'queries' command to list them."""
    query_func = get_all_queries()[call.options.name]
    takes_calendar = "calendar" in inspect.signature(query_func).parameters
    kwargs = {"calendar": call.calendar} if takes_calendar else {}
    dataset = call.workspace.as_kept(call.data) if call.options.output else call.data
    result = query_func(call.spark, dataset, **kwargs)
    if call.options.save:
        result.write.parquet(call.options.save)
    else:
        call.show(result)


COMMANDS = (
    run,
    ingest,
    publish,
    dashboard,
    status,
    monthly,
    pivot,
    factors,
    curate,
    refetch,
    import_csv,
    backfill,
    export_csv,
    follow_feed,
    follow_readings,
    query,
)


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def list_queries() -> None:
    """List the named queries."""
    for topic in TOPICS:
        print(topic)
        for name, query_func in get_topic_queries(topic).items():
            print(f"  {name:<29}{_docstring_summary(query_func)}")


def _add_command(
    subparsers, func: Callable[[Invocation], None]
) -> argparse.ArgumentParser:
    """Register a subcommand with the common options, taking its name and help from ``func``."""
    name = func.__name__.replace("_", "-")
    description = _docstring_summary(func)
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.set_defaults(command=func)
    add = parser.add_argument
    add("--data", required=True, help="folder of the input tables")
    add(
        "--output",
        required=func is not query,
        help="folder of the kept history and reports",
    )
    add(
        "--landing",
        help="landing zone to read the feed from, in place of the input tables",
    )
    add(
        "--start",
        type=date.fromisoformat,
        default=SOURCE_START,
        help="first day to cover",
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="run date (default: today)",
    )
    add(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="file format of new reports",
    )
    add(
        "--by-day",
        action="store_true",
        help="partition new history rows by day, not by month",
    )
    add("--rows", type=int, default=20, help="rows of a result to print")
    add("--master", help="Spark master, unless spark-submit names it")
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgen", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    add_arg = {func: _add_command(commands, func).add_argument for func in COMMANDS}
    commands.add_parser("queries", help=_docstring_summary(list_queries)).set_defaults(
        command=None
    )

    for func in (run, publish):
        add_arg[func](
            "--note",
            action="append",
            default=[],
            nargs=2,
            metavar=("FIELD", "TEXT"),
            help="a row to add to the metadata report",
        )
        add_arg[func](
            "--caveats", action="store_true", help="add derived notes to the metadata"
        )
    add_arg[dashboard](
        "--ranking-year", type=int, help="year whose output orders the plants"
    )
    add_arg[dashboard](
        "--keep-unrated", action="store_true", help="list unrated plants too"
    )
    add_arg[monthly](
        "--sum-again", nargs="+", default=[], help="yyyy-MM months to redo"
    )
    add_arg[pivot](
        "plant_names", nargs="*", metavar="PLANT", help="name in the registry"
    )
    for func in (import_csv, backfill):
        add_arg[func]("folder", help="CSV file, or folder of them")
    add_arg[export_csv]("--gzip", action="store_true", help="compress the files")
    for func in (follow_feed, follow_readings):
        add_arg[func]("folder", help="folder to watch")
        add_arg[func](
            "--poll-every", help="keep running and look this often, as '5 minutes'"
        )
    add_arg[follow_readings](
        "--table", choices=LIVE_TABLES, required=True, help="table to keep"
    )
    add_arg[query]("name", choices=get_all_queries(), metavar="NAME")
    add_arg[query]("--save", help="new folder to write the whole result to, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    if options.command is None:
        list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetgen").setLevel(logging.INFO)
    try:
        options.command(Invocation(build_session(options.master), options))
    except (ChangedExportError, FileNotFoundError, RegistryError) as error:
        print(f"fleetgen: {error}", file=sys.stderr)
        return 1
    return 0
