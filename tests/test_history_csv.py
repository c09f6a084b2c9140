"""Tests for CSV import and export of the hourly history. The malformed lines are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

import pytest

from fleetgen.jobs.csv_import import (
    QUARANTINE_REPORT,
    ChangedExportError,
    import_exports,
)
from fleetgen.plans.history.queries import export_history_csv
from fleetgen.schemas import READINGS_SCHEMA
from fleetgen.sources import files
from fleetgen.sources.history_csv import export_readings, read_export
from tests.rows import make_df, make_hourly_readings, to_sorted_tuples, write_tables

HEADER = "date,hour,pp_id,production_mwh"

VALID_LINES = {
    "2024-01-01T00:00:00+03:00,07:00,007,-1.5": ("2024-01-01", 7, 7, -1.5),
    '"2024-01-02","7","7","2"': ("2024-01-02", 7, 7, 2),
    '"2024-01-03, Wed",7,7,"1,5"': ("2024-01-03", 7, 7, 0),
    "2024-01-04,24:00,7,": ("2024-01-04", None, 7, 0),
    "2024-01-05,7,7,3\r": ("2024-01-05", 7, 7, 3),
    '2024-01-06,7,7,"""3"""': ("2024-01-06", 7, 7, 0),
}
SKIPPED = [
    "\N{BYTE ORDER MARK}" + HEADER,
    "",
    "\r",
    '"date","hour","pp_id","production_mwh"',
]
INVALID_LINES = {
    " ": "not four fields with closed quotes",
    "2024-01-01,7,7": "not four fields with closed quotes",
    "2024-01-01,7,7,1,": "not four fields with closed quotes",
    '2024-01-01,7,7,"1': "not four fields with closed quotes",
    '2024-01-01,7,"7,1"': "not four fields with closed quotes",
    "2024-02-30,7,7,1": "no valid date",
    "2024-01-01,7,#7,1": "no valid plant id",
    f"2024-01-01,7,{2**63},1": "no valid plant id",
}


def test_every_line_is_loaded_skipped_or_quarantined_once(tmp_path, workspace):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "old.csv").write_bytes(
        "\n".join([*SKIPPED, *INVALID_LINES, *VALID_LINES]).encode()
    )
    counts = import_exports(
        str(tmp_path / "exports"), workspace.history, workspace.quarantine
    )
    assert counts == {
        "loaded": len(VALID_LINES),
        "skipped": len(SKIPPED),
        "quarantined": len(INVALID_LINES),
    }
    assert to_sorted_tuples(workspace.history.read(), *READINGS_SCHEMA.names) == list(
        VALID_LINES.values()
    )

    quarantined = to_sorted_tuples(workspace.quarantine.read(QUARANTINE_REPORT))
    assert {line: reason for _, line, reason in quarantined} == INVALID_LINES
    assert all(source.endswith("/old.csv") for source, _, _ in quarantined)


def test_incremental_import_loads_and_counts_only_new_files(tmp_path, workspace):
    def run_import() -> list[int]:
        return list(
            import_exports(
                str(export_dir), workspace.history, workspace.quarantine
            ).values()
        )

    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text("2024-01-01,0,1,1\nfirst\n")
    assert run_import() == [1, 0, 1]
    (export_dir / "b [100%].csv").write_text(
        f"{HEADER}\n2024-01-02,0,1,2\n2024-01-03,0,1,3\nsecond\n"
    )
    assert run_import() == [2, 1, 1]
    assert run_import() == [0, 0, 0]
    assert to_sorted_tuples(workspace.history.read(), "production_mwh") == [
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(
        workspace.quarantine.read(QUARANTINE_REPORT), "line_text"
    ) == [("first",), ("second",)]

    (export_dir / "a.csv").write_text("2024-01-01,0,1,1\nfirst\n2024-01-04,0,1,4\n")
    with pytest.raises(ChangedExportError, match="a.csv"):
        run_import()


def test_import_from_missing_directory_loads_nothing(tmp_path, workspace):
    counts = import_exports(
        str(tmp_path / "nowhere"), workspace.history, workspace.quarantine
    )
    assert not any(counts.values()) and workspace.history.read().isEmpty()


def test_export_is_lossless_and_replaces_previous_export(spark, tmp_path):
    rows = [
        ("1969-12-31", None, 1, "0.000001"),
        (None, 0, -2, "-999999999999.999999"),
    ] * 2
    readings = make_df(READINGS_SCHEMA, rows)
    export_readings(make_df(READINGS_SCHEMA, [("2024-01-01", 0, 1, 1)]), str(tmp_path))
    export_dir = export_readings(readings.coalesce(1), str(tmp_path))

    assert read_export(spark, str(tmp_path)).collect() == readings.collect()
    (file,) = Path(export_dir).glob("*.csv")
    lines = ["1969-12-31,,1,0.000001", ",0,-2,-999999999999.999999"]
    assert file.read_text().splitlines() == [HEADER, *lines, *lines]


def test_large_export_file_is_read_in_multiple_partitions(spark, tmp_path, configure):
    export_readings(
        make_df(READINGS_SCHEMA, [("2024-01-01", 0, 1, 1)] * 200).coalesce(1),
        str(tmp_path),
    )
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    partition_ids = to_sorted_tuples(
        read_export(spark, str(tmp_path)).selectExpr("spark_partition_id()")
    )
    assert len(partition_ids) == 200 and len(set(partition_ids)) > 1


def test_full_history_export_is_compressed(spark, tmp_path):
    readings = make_hourly_readings(7, "2024-01-01", [n % 50 for n in range(2400)])
    data_dir = write_tables(tmp_path / "data", readings=readings)
    totals = export_history_csv(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_tuples(totals) == [
        (7, 2400, 0, 0, "2024-01-01", "2024-04-09", 58800)
    ]

    lines = [
        HEADER,
        *(f"{day},{hour},7,{mwh}.000000" for day, hour, _, mwh in readings),
    ]
    (file,) = (tmp_path / "out").rglob("part-*")
    assert file.stat().st_size < sum(map(len, lines)) / 3
    assert gzip.decompress(file.read_bytes()).decode().splitlines() == lines


def test_compressed_export_is_split_into_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(files.GZIP_OPTIONS, "maxRecordsPerFile", 4)
    rows = [
        ("1969-12-31", None, 1, "0.000001"),
        (None, 0, -2, "-999999999999.999999"),
    ] * 5
    readings = make_df(READINGS_SCHEMA, rows)
    part_files = Path(
        export_readings(readings.coalesce(1), str(tmp_path), gzip=True)
    ).glob("*.csv.gz")
    contents = [gzip.decompress(part.read_bytes()).decode() for part in part_files]
    assert [text.splitlines()[0] for text in contents] == [HEADER] * 3
    assert Counter(read_export(spark, str(tmp_path)).collect()) == Counter(
        readings.collect()
    )
