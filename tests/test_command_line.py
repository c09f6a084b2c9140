"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from fleetgen.cli import main
from fleetgen.plans.catalog import get_all_queries
from fleetgen.schemas import FEED_ROWS_SCHEMA, FETCH_ATTEMPTS_SCHEMA
from fleetgen.sources.landing import LandingZone
from tests.rows import (
    attempt,
    make_df,
    to_tuples,
    registry,
    make_response_rows,
    write_tables,
)


@pytest.fixture
def fleetgen(tmp_path, workspace, capsys):
    """Provide a function that runs a CLI command on a single-plant fleet and returns its stdout."""
    data_dir = write_tables(
        tmp_path / "data",
        plants=registry(1),
        readings=[("2024-01-01", 0, 1, 100)],
        fetch_attempts=[attempt("2024-01-01"), attempt("2024-01-02")],
        feed_rows=make_response_rows("2024-01-01", 1)
        + make_response_rows("2024-01-02", 1),
    )

    def run_command(command: str, *args: str) -> str:
        options = ["--data", data_dir, "--start", "2024-01-01", "--as-of", "2024-01-04"]
        output_options = [] if command == "query" else ["--output", workspace.folder]
        assert main([command, *options, *output_options, *args]) == 0
        return capsys.readouterr().out

    return run_command


def total_mwh(workspace) -> float:
    return to_tuples(workspace.history.read().selectExpr("sum(production_mwh)"))[0][0]


def test_daily_workflow_end_to_end(fleetgen, workspace):
    stdout = fleetgen("run", "--format", "csv", "--note", "Note", "Gross output")
    assert workspace.reports.folder("by_plant") in stdout
    assert stdout.endswith("not_attempted: 1 days, 0 rows\nok: 1 days, 24 rows\n")
    assert to_tuples(workspace.reports.read("metadata"))[-1] == ("Note", "Gross output")
    assert "Added 0 readings" in fleetgen("ingest")
    assert "Jan 2024 - Jan 2024" in fleetgen("dashboard")
    assert "124.0" in fleetgen("monthly")

    assert "Merged 2 days" in fleetgen("refetch")
    assert "48.0" in fleetgen("monthly")
    fleetgen("publish", "--caveats")
    assert dict(to_tuples(workspace.reports.read("metadata"))).keys() > {
        "Caveat: partial_year 2024"
    }
    assert to_tuples(workspace.reports.read("summary")) == [("2024-01", 48)]
    status = fleetgen("status")
    assert "2024-01-03" in status and "No longer read" in status

    fleetgen("pivot", "Plant 1", "Unknown")
    assert to_tuples(workspace.report_set("pivot").read("wide_pivot")) == [
        ("2024-01", 48, 0)
    ]
    (fleet_pivot_file,) = Path(fleetgen("pivot").strip()).glob("part-*")
    assert fleet_pivot_file.read_text() == "Year-Month,Plant 1\n2024-01,48.0\n"
    assert "annual_total" in fleetgen("factors")
    assert "|stuck|48|" in fleetgen("curate").replace(" ", "")


def test_csv_backfill_import_and_export(fleetgen, workspace, tmp_path):
    (tmp_path / "holes.csv").write_text("2024-01-01,0,1,7\n2024-01-01,1,1,7\n")
    (tmp_path / "older.csv").write_text("2023-01-01,0,1,3\n2023-01-01\n")
    fleetgen("backfill", str(tmp_path / "holes.csv"))
    assert "1 lines quarantined" in fleetgen("import-csv", str(tmp_path / "older.csv"))
    assert total_mwh(workspace) == 110
    exported_files = Path(fleetgen("export-csv").strip()).glob("*.csv")
    assert sum(len(part.read_text().splitlines()) - 1 for part in exported_files) == 3


def test_follow_commands_stream_from_directories(spark, fleetgen, workspace, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "landing"))
    zone.land_rows(make_df(FEED_ROWS_SCHEMA, make_response_rows("2024-01-03", 1)))
    zone.land_attempts(make_df(FETCH_ATTEMPTS_SCHEMA, [attempt("2024-01-03")]))
    fleetgen("follow-feed", zone.folder)
    assert total_mwh(workspace) == 124
    assert "Added 0 readings" in fleetgen("ingest", "--landing", zone.folder)

    input_dir = write_tables(tmp_path / "inbox", readings=[("2024-05-01", 0, 1, 2)])
    assert "2024-05" in fleetgen("follow-readings", input_dir, "--table", "monthly")


def test_named_query_reads_inputs_or_stored_history(
    spark, fleetgen, workspace, tmp_path
):
    def count_query_rows(name: str, *options: str) -> int:
        result_path = str(tmp_path / f"{name}-{len(options)}")
        fleetgen("query", name, "--save", result_path, *options)
        return spark.read.parquet(result_path).count()

    fleetgen("ingest")
    assert count_query_rows("pending_days") == 2
    assert count_query_rows("pending_days", "--output", workspace.folder) == 1
    assert (
        count_query_rows("stratified_audit_sample", "--output", workspace.folder) == 24
    )


def test_queries_command_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [line[0] for line in lines if len(line) == 2] == list(get_all_queries())


def test_missing_table_exits_with_clear_error(tmp_path, capsys):
    assert main(["query", "fleet_monthly", "--data", str(tmp_path)]) == 1
    assert "There is no table 'readings'" in capsys.readouterr().err
