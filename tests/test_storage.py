"""Tests for tables, report versions, the fetch log, the landing zone and input formats."""

import csv
from datetime import date
from pathlib import Path

import pytest

from fleetgen.operators import feed
from fleetgen.plans.reports.queries import by_plant_report
from fleetgen.schemas import FETCH_LOG_SCHEMA, INT, PLANTS_SCHEMA, STRING, record
from fleetgen.settings import RunCalendar
from fleetgen.sources.dataset import Dataset
from fleetgen.sources.landing import LandingZone
from fleetgen.sources.reports import FILE_FORMATS, Report, ReportSet
from fleetgen.sources.table import Table
from tests.rows import make_df, to_tuples, registry, to_sorted_tuples

NOTES_SCHEMA = record(key=INT, text=STRING)

# Synthetic values that exercise CSV quoting, escaping and null handling.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#ı😀",
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), NOTES_SCHEMA, "key div 10")


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(table):
    assert not table.exists() and table.read().isEmpty()
    table.append(make_df(NOTES_SCHEMA, [(1, "old"), (2, "old"), (11, "old")]))
    snapshot_df = table.read()
    table.upsert(make_df(NOTES_SCHEMA, [(2, "new"), (3, "new")]), ["key"])

    assert to_sorted_tuples(table.read()) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
        (11, "old"),
    ]
    assert to_sorted_tuples(table.read(["1"])) == [(11, "old")]
    assert to_sorted_tuples(snapshot_df) == [(1, "old"), (2, "old"), (11, "old")]
    (superseded,) = table.superseded_folders()
    assert superseded.endswith("/000001/rows/part=0")


def test_staged_write_is_invisible_and_rejected_after_concurrent_commit(table):
    staged_write = table.stage(make_df(NOTES_SCHEMA, [(1, "slow")]))
    table.append(make_df(NOTES_SCHEMA, [(2, "quick")]))
    with pytest.raises(RuntimeError, match="Another job"):
        table.commit(staged_write)
    assert to_sorted_tuples(table.read()) == [(2, "quick")]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_report_round_trips(spark, tmp_path, file_format):
    reports = ReportSet(spark, str(tmp_path), file_format)
    rows = list(enumerate(EDGE_CASE_STRINGS))
    report = Report(
        make_df(NOTES_SCHEMA, rows),
        "Notes.",
        {"key": "No. (1, 2)", "text": "Free text"},
    )
    reports.publish({"notes": lambda: report})
    assert reports.read("notes").columns == NOTES_SCHEMA.names
    assert to_sorted_tuples(reports.read("notes")) == rows


def test_publish_replaces_previous_version_atomically(workspace):
    def make_report_builder(text: str):
        return lambda: Report(make_df(NOTES_SCHEMA, [(1, text)]), f"About {text}.")

    reports = workspace.reports
    reports.publish(
        {"kept": make_report_builder("first"), "dropped": make_report_builder("first")}
    )
    reports.publish({"kept": make_report_builder("second")})
    with pytest.raises(ZeroDivisionError):
        reports.publish({"kept": make_report_builder("third"), "broken": lambda: 1 / 0})
    workspace.dashboard.publish({"kept": make_report_builder("elsewhere")})

    assert reports.guide() == {"kept": "About second."}
    assert to_tuples(reports.read("kept")) == [(1, "second")]
    with pytest.raises(FileNotFoundError):
        reports.read("dropped")


def test_csv_part_files_preserve_report_order(
    spark, awkward_fleet, workspace, as_if_huge
):
    report_df = by_plant_report(spark, awkward_fleet, workspace.folder)
    parts = sorted(
        Path(workspace.report_set("by_plant").folder("by_plant")).glob("*.csv")
    )
    written_rows = []
    for part in parts:
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert ",".join(header) == (
            "Year-Month,Plant Name,Fuel Type,Installed Capacity (MW),Location,Production (MWh)"
        )
        written_rows += [
            (fields[0], fields[1], float(fields[-1])) for fields in records
        ]
    ordered_df = report_df.orderBy("row_no").fillna("")
    assert len(parts) > 1
    assert written_rows == to_tuples(
        ordered_df, "period", "plant_name", "production_mwh"
    )


def test_fetch_log_is_empty_when_missing_and_round_trips_entries(workspace):
    assert workspace.log.read().isEmpty()
    entries = [
        (f"2024-01-{n + 1:02}", "api_error", text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    workspace.log.write(make_df(FETCH_LOG_SCHEMA, entries[::-1]))
    assert to_tuples(workspace.log.read()) == entries


def test_landed_attempts_preserve_data_needed_for_classification(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    schema = record(total=INT, powerPlantName=STRING, hour=INT, date=STRING, extra=INT)
    complete_df = make_df(
        schema, [(5, "UNIT-1", hour, "2024-01-01") for hour in range(24)]
    )
    zone.land_error(date(2024, 1, 1), 1, "timeout")
    zone.land_response(date(2024, 1, 1), 2, complete_df)
    zone.land_response(date(2024, 1, 2), 1, complete_df.drop("powerPlantName"))
    zone.land_response(date(2024, 1, 3), 1, make_df(schema))
    zone.land_error(date(2024, 1, 4), 1, "")
    # Write synthetic corrupt files to a partition that must not be read.
    for kind in ("rows", "attempts"):
        (tmp_path / kind / "request_date=2024-01-05").mkdir()
        (tmp_path / kind / "request_date=2024-01-05" / "cut.json").write_text(
            '{"attempt":'
        )

    days = RunCalendar(date(2024, 1, 1), date(2024, 1, 5)).days
    status_df = feed.classify_requested_days(
        zone.attempts(days), zone.rows(days), make_df(PLANTS_SCHEMA, registry(1))
    )
    statuses = [
        status for _, status in to_sorted_tuples(status_df, "request_date", "status")
    ]
    assert statuses == ["ok", "schema_mismatch", "empty_response", "api_error"]


def test_manually_maintained_tables_load_from_csv_or_json(spark, tmp_path):
    lines = [",".join(PLANTS_SCHEMA.names), '7,"Mill, ""B""",Wind,,North,2024-01-31,1,']
    (tmp_path / "plants.csv").write_bytes("\r\n".join(lines).encode())
    report = '{"company_id": 1, "report_year": 2023, "totals": [{"reported_gwh": 1.5}]}'
    (tmp_path / "annual_reports.json").write_text(report)

    data = Dataset(spark, str(tmp_path))
    assert to_tuples(data.plants) == [
        (7, 'Mill, "B"', "Wind", None, "North", "2024-01-31", 1, None)
    ]
    assert to_tuples(data.annual_reports.selectExpr("inline(totals)")) == [(None, 1.5)]
    assert data.fetch_log.isEmpty()
    with pytest.raises(FileNotFoundError, match="readings"):
        data.readings.count()
