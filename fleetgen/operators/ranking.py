"""Row numbers, ranks and medians computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetgen.session import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` and add consecutive row numbers starting at 1.

    The sort is range-partitioned, and only one row count per partition is collected to compute
    the offsets. The sorted rows are materialized first, so a retried task sees the same partition
    boundaries that the counts were based on.
    """
    position_cols = {
        "block": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("block").agg(F.min("serial"), count("*")).collect()
    )
    offsets, next_row_number = {}, 1
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += n_rows
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.select(
        *df.columns, expr(f"serial + array({offsets_sql})[block] AS {output_col}")
    )


def with_peer_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's exact ``peer_median`` and ``peer_max``, and each row's ``peer_rank``.

    The rank is 1 plus the number of peers with a higher value. ``value_col`` must be rounded: the
    windows run over its histogram, whose size depends on the value range rather than the number
    of plants. ``df`` is read twice, so it should be cheap to recompute.
    """
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    histogram = df.groupBy(*group_cols, value_col).agg(expr("count(*) AS n_equal"))
    ranked = histogram.selectExpr(
        "*",
        f"sum(n_equal) OVER ({partition_by} ORDER BY {value_col} DESC) AS last_place",
        f"sum(n_equal) OVER ({partition_by}) AS n_peers",
    ).selectExpr("*", "last_place - n_equal + 1 AS first_place")

    def value_at(position: str) -> str:
        return f"max(IF({position} BETWEEN first_place AND last_place, {value_col}, NULL)) OVER ({partition_by})"

    middle_values = value_at("(n_peers + 1) div 2"), value_at("n_peers div 2 + 1")
    statistics = ranked.selectExpr(
        *group_cols,
        value_col,
        "int(first_place) AS peer_rank",
        f"({' + '.join(middle_values)}) * 0.5 AS peer_median",
        f"max({value_col}) OVER ({partition_by}) AS peer_max",
    )
    return df.join(statistics, [*group_cols, value_col])
