"""The CSV exchange format of the hourly history: ``date,hour,pp_id,production_mwh``."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from fleetgen.frames import prevent_inlining, create_literal_df
from fleetgen.functions.parsing import mwh_or_zero, parse_date, parse_hour, parse_id
from fleetgen.schemas import (
    DATE,
    INT,
    LONG,
    READING_MWH_TYPE,
    READINGS_SCHEMA,
    STRING,
    record,
)
from fleetgen.sources import files
from fleetgen.sources.csv_files import read_csv, write_csv
from fleetgen.sources.editions import SnapshotStore

EXCHANGE_SCHEMA = record(
    date=DATE, hour=INT, pp_id=LONG, production_mwh=READING_MWH_TYPE
)
FILES_SCHEMA = record(source_file=STRING, n_bytes=LONG)
LINES_SCHEMA = record(source_file=STRING, line_text=STRING)

# The CSV reader's decimal parser is twice as slow as a cast, so values are read as strings.
_EXPORT_READ_SCHEMA = record(date=DATE, hour=INT, pp_id=LONG, production_mwh=STRING)

# CSV line patterns. A field is any mix of unquoted text and quoted text, which may contain commas.
_FIELD_PATTERN = r'(?:[^,"]++|"[^"]*+")*+'
_RECORD_PATTERN = "^" + ",".join([_FIELD_PATTERN] * len(EXCHANGE_SCHEMA)) + r"\z"


class LineOutcome(StrEnum):
    LOADED = "loaded"
    SKIPPED = "skipped"
    QUARANTINED = "quarantined"


def export_readings(readings: DataFrame, root: str, gzip: bool = False) -> str:
    """Export all readings as a new snapshot under ``root`` and return the output directory.

    If ``gzip`` is set, write ``.csv.gz`` files, which are about a fifth of the size.
    """
    snapshots = SnapshotStore(readings.sparkSession, root)
    draft_id = snapshots.draft()
    path = f"{snapshots.folder(draft_id)}/csv"
    write_csv(
        readings.select(*READINGS_SCHEMA.names).toDF(*EXCHANGE_SCHEMA.names), path, gzip
    )
    snapshots.publish(draft_id, {})
    return path


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest export under ``root``, or return an empty DataFrame if there is none."""
    snapshots = SnapshotStore(spark, root)
    snapshot = snapshots.current()
    if snapshot is None:
        return create_literal_df(spark, [], READINGS_SCHEMA)
    path = f"{snapshots.folder(snapshot.name)}/csv"
    raw_df = read_csv(spark, path, _EXPORT_READ_SCHEMA, has_free_text=False)
    typed_df = raw_df.withColumn(
        "production_mwh", col("production_mwh").cast(READING_MWH_TYPE)
    )
    return typed_df.toDF(*READINGS_SCHEMA.names)


def write_lines(history_lines: DataFrame, path: str) -> None:
    """Write lines as text, partitioned by export. A large export may span several part files."""
    sorted_df = history_lines.sortWithinPartitions("file_name", "line_no")
    sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the paths and sizes of the files that ``read_lines`` reads, without opening them."""
    if not files.exists(spark, path):
        return create_literal_df(spark, [], FILES_SCHEMA)
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select("_metadata.file_path", "length").toDF(*FILES_SCHEMA.names)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` with its source file. A missing directory yields no rows.

    External exports are read as text rather than CSV because every line must be accounted for,
    and the CSV reader drops empty lines and accepts unclosed quotes.
    """
    if not files.exists(spark, path):
        return create_literal_df(spark, [], LINES_SCHEMA)
    reader = spark.read.schema(record(line_text=STRING))
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(col("_metadata.file_path").alias("source_file"), "line_text")


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if it has quotes but not four valid fields."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    unquoted_fields = transform(
        raw_fields, lambda field: regexp_replace(field, '^"(.*)"$', "$1")
    )
    split_fields = split(line, ",", len(EXCHANGE_SCHEMA) + 1)
    return when(~line.contains('"'), split_fields).when(
        line.rlike(_RECORD_PATTERN), unquoted_fields
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add the reading columns, the outcome and any quarantine reason.

    Empty lines and headers are skipped. A valid record needs four fields, a date and a plant id.
    As in the feed, an unparseable hour becomes null and an unparseable value becomes 0.
    """
    trimmed_line = btrim("line_text", lit("\N{BYTE ORDER MARK}\r"))
    parsed_df = lines.withColumn(
        "fields", prevent_inlining(_fields(trimmed_line))
    ).withColumns(
        {
            "is_skipped": col("fields").isin(lit([""]), lit(EXCHANGE_SCHEMA.names)),
            "local_date": parse_date("get(fields, 0)"),
            "local_hour": parse_hour("get(fields, 1)"),
            "plant_id": parse_id("get(fields, 2)"),
            "production_mwh": mwh_or_zero("get(fields, 3)"),
        }
    )
    reason_expr = """CASE
        WHEN is_skipped THEN NULL
        WHEN NOT array_size(fields) <=> 4 THEN 'not four fields with closed quotes'
        WHEN local_date IS NULL THEN 'no valid date'
        WHEN plant_id IS NULL THEN 'no valid plant id'
    END"""
    outcome_expr = f"""CASE
        WHEN is_skipped THEN '{LineOutcome.SKIPPED}'
        WHEN reason IS NULL THEN '{LineOutcome.LOADED}'
        ELSE '{LineOutcome.QUARANTINED}'
    END"""
    classified_df = parsed_df.withColumn("reason", expr(reason_expr)).withColumn(
        "outcome", expr(outcome_expr)
    )
    return classified_df.select(
        *lines.columns, *READINGS_SCHEMA.names, "outcome", "reason"
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(f"outcome = '{LineOutcome.LOADED}'")


def filter_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(f"outcome = '{LineOutcome.QUARANTINED}'")
