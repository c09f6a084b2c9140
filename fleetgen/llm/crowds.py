"""Handling of dense clusters: large chosen-path join nodes with members too similar to split.

Every member is compared with the cluster's most representative member, the *pivot*. This connects
near-duplicates in linear time. A member not connected to the pivot, an *outlier*, may still match
any other member. Prefix filtering (Xiao et al., 2008) finds those matches with no false negatives:
with the cluster's shingles ordered rarest first, two matching sets must share a shingle early
enough in both for the remaining shingles to reach the similarity threshold.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from fleetgen.llm.batches import map_rows
from fleetgen.llm.shingle_sets import group_by_jaccard, iter_node_shingle_sets
from fleetgen.llm.similarity import SimilarityConfig
from fleetgen.llm.tables import repartition_and_sort, materialize, with_group_totals


def group_by_pivot(dense_nodes_df: DataFrame) -> DataFrame:
    """Return the distinct ``member`` rows of each dense cluster, keyed by its ``pivot``.

    A node's pivot is the member with the largest total ``count`` across all dense nodes. Nodes from
    different trees that cover the same near-duplicates usually share a pivot, so they merge into
    one cluster.
    """
    total_count = F.sum("count").over(Window.partitionBy("member"))
    pivot_col = F.max(struct("company", "member")).member.alias("pivot")
    with_pivot_df = with_group_totals(
        dense_nodes_df.withColumn("company", total_count), "node", pivot_col
    )
    return materialize(with_pivot_df.select("pivot", "member").distinct())


def compare_with_pivots(
    clusters_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each cluster's members in blocks, replicating the pivot to every block.

    Return each member's ``hub`` (the smallest member ID it is connected to in its block), its
    outlier flag ``is_stray``, its shingle set ``size``, and its candidate prefix ``shingles``: the
    ``n_foreign`` shingles absent from the pivot, then enough of the others to fill the prefix.
    """
    counted_df = with_group_totals(
        clusters_df, "pivot", _n_blocks(lit(True), similarity).alias("n_blocks")
    )
    blocks_expr = "IF(member = pivot, sequence(0, n_blocks - 1), array(pmod(hash(member), n_blocks)))"
    blocks_df = counted_df.withColumn("block", explode(expr(blocks_expr))).join(
        texts_df, "member"
    )
    nodes_df = blocks_df.select(array("pivot", "block").alias("node"), "member", "text")
    schema = (
        "pivot long, member long, hub long, is_stray boolean,"
        " size long, n_foreign long, shingles array<long>"
    )
    compare = partial(_compare_blocks, similarity=similarity)
    return materialize(
        map_rows(repartition_and_sort(nodes_df, "node"), compare, schema)
    )


def build_outlier_nodes(
    compared_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build roughly leaf-sized nodes so that every match involving an outlier falls within one."""
    prefix_index_df = materialize(_prefix_filter_nodes(compared_df, similarity))
    with_bounds_df = with_group_totals(
        prefix_index_df,
        "node",
        expr("min(size) AS least_size"),
        expr("max(reach) AS most_reach"),
        expr("min(size) FILTER (WHERE is_stray) AS least_stray_size"),
        expr("max(reach) FILTER (WHERE is_stray) AS most_stray_reach"),
    )
    candidates_df = materialize(
        with_bounds_df.selectExpr(
            "node",
            "pivot",
            "member",
            "is_stray AND reach >= least_size AND size <= most_reach AS seeks",
            "reach >= least_stray_size AND size <= most_stray_reach AS is_sought",
        ).filter("seeks OR is_sought")
    )
    has_pairs = expr(
        "count(*) > 1 AND bool_or(seeks) AND bool_or(is_sought) AS has_pairs"
    )
    is_leaf = (count("*") <= similarity.leaf_size).alias("is_leaf")
    nodes_df = materialize(
        with_group_totals(candidates_df, "node", has_pairs, is_leaf).filter("has_pairs")
    )
    block_pairs_df = _build_block_pairs(nodes_df.filter("NOT is_leaf"), similarity)
    return nodes_df.filter("is_leaf").select("node", "member").union(block_pairs_df)


def _n_blocks(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return the number of half-leaf-sized blocks needed for the rows matching ``condition``."""
    return ceil(2 * count_if(condition) / similarity.leaf_size)


def _compare_blocks(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple]:
    for (pivot, block), shingle_sets in iter_node_shingle_sets(
        batches, similarity.shingle_words
    ):
        groups = group_by_jaccard(shingle_sets, similarity.least_share)
        component_ids = dict(zip(shingle_sets, shingle_sets, strict=True)) | {
            m: group[0] for group in groups for m in group
        }
        for member, shingles in shingle_sets.items():
            is_in_pivot = np.isin(shingles, shingle_sets[pivot], assume_unique=True)
            non_pivot_shingles = shingles[~is_in_pivot]
            prefix_length = int(len(shingles) * (1 - similarity.least_share)) + 1
            is_pivot_replica = member == pivot and block > 0
            n_common = (
                0
                if is_pivot_replica
                else max(prefix_length - len(non_pivot_shingles), 0)
            )
            prefix_shingles = np.concatenate(
                [non_pivot_shingles, shingles[is_in_pivot][:n_common]]
            ).view(np.int64)
            is_outlier = component_ids[member] != component_ids[pivot]
            yield pivot, member, component_ids[member], is_outlier, len(shingles), len(
                non_pivot_shingles
            ), prefix_shingles


def _prefix_filter_nodes(
    compared_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Emit a ``node`` for each shingle that could be the rarest one a member shares with a match.

    ``reach`` is the maximum size of a set that the member could match through that shingle. The
    pivot's shingles sort last, by hash, so only the other shingles need frequency counts.
    """
    postings_df = compared_df.select(
        "*", posexplode("shingles").alias("place", "shingle")
    ).select(
        xxhash64("pivot", "shingle").alias("node"),
        *("pivot", "member", "is_stray", "size", "n_foreign", "place"),
    )
    non_pivot_df = with_group_totals(
        postings_df.filter("place < n_foreign"), "node", count("*").alias("n_uses")
    )
    frequency_window = Window.partitionBy("pivot", "member").orderBy(
        desc("n_uses"), "node"
    )
    rarity_rank = col("n_foreign") - row_number().over(frequency_window)
    shared_df = (
        non_pivot_df.filter("n_uses > 1")
        .withColumn("place", rarity_rank)
        .drop("n_uses")
    )
    numerator, denominator = similarity.least_share.as_integer_ratio()
    return (
        shared_df.unionByName(postings_df.filter("place >= n_foreign"))
        .withColumn(
            "reach",
            expr(f"(size - place) * {numerator + denominator} div {numerator} - size"),
        )
        .filter(f"reach * {denominator} >= size * {numerator}")
        .drop("n_foreign", "place")
    )


def _build_block_pairs(
    oversized_nodes_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair every probe (``seeks``) block with every target (``is_sought``) block in its cluster."""
    members_df = oversized_nodes_df.groupBy("pivot", "member").agg(
        bool_or("seeks").alias("seeks"), bool_or("is_sought").alias("is_sought")
    )
    n_rows = _n_blocks(col("seeks"), similarity).alias("n_rows")
    n_columns = _n_blocks(col("is_sought"), similarity).alias("n_columns")
    row_start = "pmod(hash(member), n_rows) * n_columns"
    column_index = "pmod(hash(member), n_columns)"
    row_tiles = (
        f"IF(seeks, sequence({row_start}, {row_start} + n_columns - 1), array())"
    )
    column_tiles = f"IF(is_sought, sequence({column_index}, n_rows * n_columns - 1, n_columns), array())"
    return (
        with_group_totals(members_df, "pivot", n_rows, n_columns)
        .selectExpr("*", f"explode(array_union({row_tiles}, {column_tiles})) AS tile")
        .selectExpr("xxhash64('tile', pivot, tile) AS node", "member")
    )
