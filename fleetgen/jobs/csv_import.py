"""Import external CSV exports into the history."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from fleetgen.frames import create_literal_df
from fleetgen.sources.history import History, Origin, with_origin
from fleetgen.sources.history_csv import (
    FILES_SCHEMA,
    LineOutcome,
    filter_quarantined_lines,
    filter_valid_lines,
    list_files,
    parse_lines,
    read_lines,
)
from fleetgen.sources.reports import Report, ReportSet

QUARANTINE_REPORT = "quarantined_lines"

_IMPORTED_FILES = "imported_files"


class ChangedExportError(ValueError):
    """Raised when a file has changed since import, so its new lines cannot be identified."""


def import_exports(
    path: str, history: History, quarantine: ReportSet
) -> dict[str, int]:
    """Load valid lines from the new files under ``path`` and quarantine invalid ones.

    Returns this run's loaded, skipped and quarantined line counts, which sum to the total lines in
    those files. Each file is recorded in the same commit as its rows, so none is imported twice.
    """
    spark = history.spark
    imported = history.attachment(_IMPORTED_FILES, FILES_SCHEMA)
    new_files = _find_new_files(list_files(spark, path), imported)
    if not new_files:
        return dict.fromkeys(map(str, LineOutcome), 0)

    parsed = parse_lines(
        read_lines(spark, path).filter(col("source_file").isin(*new_files))
    )
    metrics = Observation()
    observed = parsed.observe(
        metrics,
        *(count_if(col("outcome") == o.value).alias(o.value) for o in LineOutcome),
    )
    staged = history.stage(with_origin(filter_valid_lines(observed), Origin.ARCHIVE))

    rejected = filter_quarantined_lines(parsed).select(
        "source_file", "line_text", "reason"
    )
    if QUARANTINE_REPORT in quarantine.guide():
        existing = quarantine.read(QUARANTINE_REPORT).join(
            imported, "source_file", "left_semi"
        )
        rejected = existing.unionByName(rejected)
    quarantine.publish(
        {QUARANTINE_REPORT: lambda: Report(rejected, "Lines that were not loaded.")}
    )
    all_files = imported.union(
        create_literal_df(spark, new_files.items(), FILES_SCHEMA)
    )
    history.commit(staged, **history.attach(staged, _IMPORTED_FILES, all_files))
    return metrics.get


def _find_new_files(source_files: DataFrame, imported: DataFrame) -> dict[str, int]:
    """Return new file sizes by path. The collected result is no larger than a scan's file list."""
    known = imported.selectExpr("source_file", "n_bytes AS n_imported")
    changes = source_files.join(known, "source_file", "left").filter(
        "NOT n_bytes <=> n_imported"
    )
    sizes = {}
    for path, n_bytes, n_imported in changes.collect():
        if n_imported is not None:
            raise ChangedExportError(
                f"{path} has changed since its import; use a backfill for it."
            )
        sizes[path] = n_bytes
    return sizes
