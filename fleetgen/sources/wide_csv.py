"""Read and write wide CSV tables with few rows and any number of columns.

Spark's planning and code generation cost grows with every column, so one column per plant does not
scale to a large fleet. Instead, each row is a single string, built and parsed with SQL expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, expr, sort_array, struct

from fleetgen.sources.editions import SnapshotStore

_CELLS_PER_BLOCK = 10_000


def _concat_ordered(order_col: str, value_col: str, separator: str = ",") -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, value_col)))[value_col], separator
    )


def write_wide(cells: DataFrame, root: str) -> str:
    """Publish ``(line, column_no, cell)`` rows in order as one CSV file; return its directory."""
    quote_expr = r"""IF(cell RLIKE r'[",\r\n]|^\z', '"' || replace(cell, '"', '""') || '"', cell)"""
    lines = (
        cells.selectExpr("line", "column_no", f"{quote_expr} AS field")
        .groupBy("line", expr(f"column_no div {_CELLS_PER_BLOCK} AS block"))
        .agg(_concat_ordered("column_no", "field").alias("fields"))
        .groupBy("line")
        .agg(_concat_ordered("block", "fields").alias("text"))
    )
    snapshots = SnapshotStore(cells.sparkSession, root)
    draft_id = snapshots.draft()
    path = f"{snapshots.folder(draft_id)}/csv"
    lines.repartition(1).sortWithinPartitions("line").select("text").write.text(path)
    snapshots.publish(draft_id, {})
    return path


def read_wide(spark: SparkSession, root: str) -> DataFrame:
    """Read the current snapshot as ``line_no`` (1 for the header) and an array of ``cells``.

    Quoted cells may contain line breaks, so a new record starts only after an even number of
    quote characters.
    """
    snapshots = SnapshotStore(spark, root)
    snapshot = snapshots.current()
    if snapshot is None:
        raise FileNotFoundError(f"No table is published in {root}")
    field_pattern = """("(?:[^"]++|"")*+"|[^,"]*+),"""
    unquote_expr = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return (
        spark.read.text(f"{snapshots.folder(snapshot.name)}/csv", lineSep="\n")
        .selectExpr(
            "value",
            "struct(_metadata.file_block_start, monotonically_increasing_id() AS serial) AS place",
            """length(value) - length(replace(value, '"')) AS n_quotes""",
        )
        .selectExpr(
            "*",
            "(sum(n_quotes) OVER (ORDER BY place) - n_quotes) % 2 = 0 AS starts_line",
        )
        .selectExpr("*", "count_if(starts_line) OVER (ORDER BY place) AS line_no")
        .groupBy("line_no")
        .agg(_concat_ordered("place", "value", "\n").alias("text"))
        .selectExpr(
            "line_no",
            f"transform(regexp_extract_all(text || ',', r'{field_pattern}'), f -> {unquote_expr}) AS cells",
        )
    )
