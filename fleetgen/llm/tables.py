"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    floor,
    lit,
    log2,
    pmod,
    transform,
    xxhash64,
)

from fleetgen.frames import repartition_by_keys
from fleetgen.operators.joins import fits_broadcast
from fleetgen.session import new_work_dir
from fleetgen.sources.files import get_fs_and_path

ROW_KEY = ["id_hash", "text_hash"]

# Directories ``materialize`` created for the current ``materialize_steps`` call; set during a step.
_owned_folders: ContextVar[list[str]] = ContextVar("own_folders")


def row_key() -> list[Column]:
    """Return two hashes that identify a document across scans, even if its ID is null or reused."""
    return [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def row_key_join_condition(other: DataFrame) -> Column:
    """Return the condition for joining documents to ``other`` on the row key."""
    id_hash, text_hash = row_key()
    return (id_hash == other["id_hash"]) & (text_hash == other["text_hash"])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared work directory and read it back.

    The files survive executor loss. Unlike a checkpoint, they are compact and let later steps read
    only the columns they need.
    """
    path = new_work_dir(df.sparkSession)
    df.write.parquet(path)
    _owned_folders.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result and keeping only the last.

    Once a step's result is written, the other tables materialized by this call are deleted, so
    intermediate data does not accumulate across steps. The input's files are never deleted.
    """
    created_dirs = []
    for step in steps:
        token = _owned_folders.set(created_dirs)
        try:
            df = materialize(step(df))
        finally:
            _owned_folders.reset(token)
        while len(created_dirs) > 1:
            fs, path = get_fs_and_path(df.sparkSession, created_dirs.pop(0))
            fs.delete(path, True)
    return df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    The struct is evaluated once per row, however many later filters and columns refer to it.
    """
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, explode(array(struct_expr)))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per ``key``, salting the key to avoid skew.

    Each key's rows are spread across partitions by a hash of ``salt_by``, and lookup rows are
    replicated only for the salts that occur. ``df`` is scanned twice, so it should be cheap to read.
    """
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(
        salt_col, pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))
    )
    replicated = salted.select(key, salt_col).distinct().join(lookup_df, key)
    return salted.join(replicated, [key, salt_col], "left").drop(salt_col)


def with_group_totals(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Add per-``key`` aggregates to each row without moving all of a key's rows to one task.

    The aggregates get their own shuffle, which lets adaptive query execution split the join on a
    skewed key.
    """
    return df.join(df.groupBy(key).agg(*aggs).hint("rebalance"), key)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it is within the broadcast limit."""
    return broadcast(df) if fits_broadcast(df) else df


def repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions so rows with the same key are adjacent."""
    return repartition_by_keys(df, [key]).sortWithinPartitions(key)


def most_frequent(
    counts: DataFrame, item_col: str, limit: int, per: Column
) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count`` for each value of ``per``.

    ``per`` must have low cardinality. The cutoff comes from a histogram of the counts, which avoids
    sorting the rows. Ties are broken by a hash of ``item_col``.
    """
    jittered_count = col("count") + pmod(xxhash64(item_col), lit(1024)) / 1024
    count_bin = floor(256 * log2(jittered_count))
    histogram = counts.groupBy(per.alias("part"), count_bin.alias("grade")).count()
    running_count = F.sum("count").over(
        Window.partitionBy("part").orderBy(desc("grade"))
    )
    top_bins = histogram.withColumn("fits", running_count <= limit).filter("fits")
    cutoffs = top_bins.groupBy("part").min("grade").collect()
    if not cutoffs:
        return counts.limit(0)
    min_bin_by_group = create_map(
        *(lit(value) for cutoff in cutoffs for value in cutoff)
    )
    return counts.filter(count_bin >= min_bin_by_group[per])
