"""Cluster-scale requirements: efficient plans, a shared checkpoint directory and task retries."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fleetgen import session
from fleetgen.jobs.daily_run import daily_run
from fleetgen.jobs.ingest import Ingest
from fleetgen.jobs.publish import publish_reports
from fleetgen.operators.overlaps import overlap_groups
from fleetgen.plans.catalog import get_all_queries
from fleetgen.schemas import PLANTS_SCHEMA, READINGS_SCHEMA
from fleetgen.settings import DEFAULT_CALENDAR, RunCalendar
from fleetgen.sources.dataset import Dataset
from fleetgen.sources.landing import LandingZone
from fleetgen.sources.table import Table
from fleetgen.sources.workspace import Workspace
from fleetgen.streaming.inbox import Inbox
from fleetgen.streaming.runner import run_stream
from tests.rows import (
    make_arrow_table,
    attempt,
    iter_dates,
    make_df,
    make_hourly_readings,
    registry,
    make_response_rows,
    to_sorted_tuples,
    write_tables,
)

N_FILES = 10
N_READINGS = N_FILES * 20 * 24 * 50


@pytest.fixture(scope="module")
def long_fleet(tmp_path_factory) -> str:
    """Write a dataset of 20 plants (one sold) with one readings file per 50 days."""
    days = ["2022-01-01", "2022-01-02"]
    data_dir = write_tables(
        tmp_path_factory.mktemp("long"),
        plants=[*registry(*range(19)), (19, "Sold", "Solar", 1, None, "2020-06-01")],
        fetch_attempts=map(attempt, days),
        feed_rows=[row for day in days for row in make_response_rows(day, 1)],
    )
    Path(data_dir, "readings.parquet").mkdir()
    for day in list(iter_dates("2020-01-01", 50 * N_FILES))[::50]:
        rows = [
            row
            for n in range(20)
            for row in make_hourly_readings(n, day, range(24 * 50))
        ]
        pq.write_table(
            make_arrow_table(READINGS_SCHEMA, rows),
            f"{data_dir}/readings.parquet/{day}.parquet",
        )
    return data_dir


def iter_stages_since(spark: SparkSession, first_stage_id: int) -> Iterator:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            yield context.statusStore().lastStageAttempt(stage_id)


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's rows ``read`` from files and ``shuffled``, filled on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    for stage in iter_stages_since(spark, first_stage_id):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


@contextmanager
def counting_bytes(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of byte metrics for the block's write stages, filled on exit.

    ``written`` sums their output bytes and ``held`` sums their peak execution memory.
    """
    first_stage_id = spark.sparkContext._jsc.sc().dagScheduler().nextStageId()
    metrics = Counter()
    yield metrics
    for stage in iter_stages_since(spark, first_stage_id):
        if stage.outputRecords():
            metrics.update(
                written=stage.outputBytes(), held=stage.peakExecutionMemory()
            )


@pytest.fixture
def untuned(spark) -> SparkSession:
    """Return a session with Spark's default read and write configuration."""
    return spark.newSession()


@pytest.fixture
def plan_of(spark, awkward_fleet, capsys):
    """Provide a function that returns a named query's physical plan as a list of lines."""

    def explain(name: str) -> list[str]:
        get_all_queries()[name](spark, awkward_fleet).explain()
        return capsys.readouterr().out.splitlines()

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "monthly_generation",
        "daily_completeness",
        "plant_month_completeness",
        "missing_hour_gaps",
        "stuck_meter_runs",
        "outage_spells",
        "over_capacity_days",
        "ramp_extremes",
        "duration_curve",
        "fleet_peak_contribution",
        "company_plant_correlation",
        "ownership_cut_audit",
        "repeated_readings_audit",
        "daily_shape_by_fuel",
        "impute_missing_hours",
        "output_trend",
    ],
)
def test_readings_are_aggregated_before_first_shuffle(plan_of, as_if_huge, name):
    plan = plan_of(name)
    scan_indices = [
        i for i, line in enumerate(plan) if "FileScan parquet [local_date" in line
    ]
    assert scan_indices and not any(
        "Cartesian" in line or "NestedLoop" in line for line in plan
    )
    for scan_idx in scan_indices:
        downstream_ops = [
            line
            for line in plan[:scan_idx]
            if "Exchange" in line or "Aggregate" in line
        ]
        assert "Aggregate" in downstream_ops[-1]


@pytest.mark.parametrize(
    "name",
    [
        "approx_output_quantiles",
        "stratified_audit_sample",
        "stream_monthly_generation",
        "stream_rolling_week",
    ],
)
def test_shuffle_stays_small_without_broadcast_joins(
    spark, long_fleet, as_if_huge, name
):
    with counting_rows(spark) as metrics:
        get_all_queries()[name](spark, long_fleet).collect()
    assert 0 < metrics["shuffled"] < N_READINGS / 4


def test_curation_shuffles_daily_aggregates_even_for_rejected_readings(
    spark, long_fleet
):
    plants = [(n, f"Plant {n}", "Wind", 1, None, "2020-06-01") for n in range(20)]
    data = Dataset(spark, long_fleet).with_tables(plants=make_df(PLANTS_SCHEMA, plants))
    with counting_rows(spark) as metrics:
        totals = to_sorted_tuples(
            get_all_queries()["curate_history"](spark, data), "outcome", "n_rows"
        )
    assert sum(n for _, n in totals) == N_READINGS
    assert sum(n for outcome, n in totals if outcome == "kept") == 20 * 4 * 2
    assert 0 < metrics["shuffled"] < N_READINGS / 4


def test_landing_writes_compressed_feed_rows_without_sorting(untuned, tmp_path):
    days = list(iter_dates("2024-01-01", 30))
    rows = [
        row for n in range(20) for day in days for row in make_response_rows(day, n)
    ]
    feed_rows = Dataset(
        untuned, write_tables(tmp_path / "data", feed_rows=rows)
    ).feed_rows
    zone = LandingZone(untuned, str(tmp_path / "landing"))
    conf_before = untuned.conf.getAll
    with counting_bytes(untuned) as metrics:
        zone.land_rows(feed_rows)
    assert 0 < metrics["written"] < 20 * len(rows) and metrics["held"] == 0
    assert (
        to_sorted_tuples(zone.rows()) == sorted(rows)
        and untuned.conf.getAll == conf_before
    )


def test_replay_and_append_write_readings_without_sorting(
    untuned, long_fleet, tmp_path
):
    readings = Dataset(untuned, long_fleet).readings
    inbox = Inbox(untuned, str(tmp_path / "inbox"), READINGS_SCHEMA)
    table = Table(
        untuned,
        str(tmp_path / "table"),
        READINGS_SCHEMA,
        "trunc(local_date, 'quarter')",
    )
    with counting_bytes(untuned) as metrics:
        for stream in inbox.replay(readings, readings.local_hour % 3):
            run_stream(
                stream,
                str(tmp_path / "checkpoint"),
                lambda batch, _: table.append(batch),
            )
    assert metrics["written"] > 0 and metrics["held"] == 0
    assert (
        table.read().count() == N_READINGS
        and readings.exceptAll(table.read()).isEmpty()
    )


@pytest.mark.parametrize("name", ["key_metrics", "dashboard_rebuild"])
def test_dashboard_scans_history_once(spark, long_fleet, name):
    with counting_rows(spark) as metrics:
        get_all_queries()[name](spark, long_fleet).collect()
    assert N_READINGS <= metrics["read"] < 1.1 * N_READINGS


def test_first_run_scans_history_twice_and_later_runs_are_incremental(
    spark, long_fleet, workspace
):
    data = Dataset(spark, long_fleet)
    calendar = RunCalendar(date(2020, 1, 1), date(2022, 1, 2))
    sample_file_rows = 3 * N_READINGS / N_FILES
    for n_full_scans in (2, 0):
        with counting_rows(spark) as metrics:
            daily_run(data, workspace, calendar)
        assert 0 < metrics["read"] - n_full_scans * N_READINGS < sample_file_rows + 5000
        calendar = RunCalendar(calendar.start, date(2022, 1, 3))


def test_groups_near_duplicate_meters_without_shuffling_all_pairs(spark):
    profiles = [[hour * (day + 1) for hour in range(24)] for day in range(13)]
    readings = []
    for n in range(300):
        meter_days = (
            profiles[day] if day < 4 or n >> day - 4 & 1 else [None] * 24
            for day in range(13)
        )
        readings += make_hourly_readings(
            n, "2024-01-01", [mwh for day in meter_days for mwh in day]
        )
    with counting_rows(spark) as metrics:
        groups = to_sorted_tuples(overlap_groups(make_df(READINGS_SCHEMA, readings)))
    assert (
        groups == [(n, 0, 300, 299) for n in range(300)]
        and metrics["shuffled"] < 300 * 299 / 2
    )


def test_rollup_prunes_scan_and_avoids_python_udfs(plan_of):
    plan = plan_of("monthly_generation")
    (scan,) = (line for line in plan if "FileScan parquet [local_date" in line)
    assert "local_hour" not in scan and "PushedFilters: [IsNotNull(local_date)]" in scan
    assert sum("Exchange hashpartitioning" in line for line in plan) == 1
    assert not any("Python" in line or "Arrow" in line for line in plan)


def test_intermediate_results_use_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    session.get_shared_dir(spark)
    configure({session.CHECKPOINT_SETTING: str(tmp_path)})
    assert Workspace.at(spark).folder.startswith(f"{tmp_path}/")


def test_runtime_defaults_do_not_override_explicit_config(spark, configure):
    configure({"spark.sql.files.openCostInBytes": "8m"})
    session.apply_runtime_defaults(spark)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "8m"


def test_query_does_not_modify_caller_session_config(spark, awkward_fleet):
    caller_session = spark.newSession()
    conf_before = caller_session.conf.getAll
    get_all_queries()["monthly_generation"](caller_session, awkward_fleet).collect()
    assert caller_session.conf.getAll == conf_before


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.fleetgen.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        session.get_shared_dir(spark)


def failing_once(rows: DataFrame) -> DataFrame:
    """Return the same rows, failing each task that reads them at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_task_retries_do_not_change_history_or_reports(spark, awkward_fleet, tmp_path):
    data = Dataset(spark, awkward_fleet)
    calendar = RunCalendar(date(2022, 2, 1), DEFAULT_CALENDAR.as_of)

    def run_pipeline(name: str, wrap_source) -> dict:
        workspace = Workspace(spark, str(tmp_path / name))
        history = workspace.open_history(data)
        reports = workspace.reports
        ingest = Ingest(history, workspace.log, data.plants)
        ingest.run(data.fetch_attempts, wrap_source(data.feed_rows), calendar)
        inputs = (
            wrap_source(history.read()),
            data.plants,
            data.annual_reports,
            workspace.log.read(),
        )
        publish_reports(reports, *inputs, calendar)
        return {
            report: to_sorted_tuples(reports.read(report)) for report in reports.guide()
        }

    assert run_pipeline("shaky", failing_once) == run_pipeline(
        "steady", lambda rows: rows
    )
