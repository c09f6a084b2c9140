"""Join strategies that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct
from pyspark.sql.types import ArrayType, StringType, StructType

from fleetgen.frames import TableFunction, apply_per_group, repartition_by_keys
from fleetgen.session import materialize

# Session config key for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_LIMIT_SETTING = "spark.fleetgen.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

SALTS_PER_TASK = 8
FILTER_WORDS = 2**21

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the join hash table size of ``df`` from its rows, strings and numeric arrays."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    fixed_size = f"count(*) * {_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)}"
    variable_sizes = [f"zeroifnull(sum(octet_length({name})))" for name in string_cols]
    variable_sizes += [
        f"zeroifnull(sum(array_size({name}))) * {_FIELD_BYTES}" for name in array_cols
    ]
    return df.selectExpr(" + ".join([fixed_size, *variable_sizes])).collect()[0][0]


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a table that grows with the fleet fits the session's broadcast limit."""
    limit = lookup.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return estimate_size_bytes(lookup) <= int(limit)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join skewed ``rows`` to a smaller ``lookup`` of unknown size.

    The lookup's size is estimated first. If it fits the limit, it is broadcast to avoid a shuffle.
    Otherwise, rows are counted per key and only hot keys, those with more than one task's share of
    the rows, are salted. There are fewer hot keys than tasks, so the lookup grows very little.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(rows.groupBy(*keys).count())
    skew = col("count") * n_partitions / key_counts.selectExpr("sum(count)").scalar()
    hot_keys = key_counts.filter(skew > 1).select(
        struct(*keys).alias("hot_key"), skew.alias("shares")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        flagged = df.join(broadcast(hot_keys), struct(*keys) == col("hot_key"), "left")
        with_n_salts = flagged.selectExpr(
            "*", f"nvl(ceil(shares * {SALTS_PER_TASK}), 1) AS n_salts"
        )
        return with_n_salts.selectExpr(*df.columns, f"{salt_sql} AS salt")

    salted_rows = add_salt(
        rows, f"pmod(hash(spark_partition_id(), {', '.join(rows.columns)}), n_salts)"
    )
    salted_lookup = add_salt(lookup, "explode(sequence(0, n_salts - 1))")
    return salted_rows.join(salted_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def bloom_filter_matches(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], bit_offset: str = "0"
) -> DataFrame:
    """Return all ``rows`` with keys in ``build_side``, plus any false positives, without a shuffle.

    The build-side keys are hashed into a Bloom filter of at most ``FILTER_WORDS`` 64-bit words,
    which bounds the broadcast size. The false positive rate grows with the number of keys.

    ``bit_offset`` names an additional small integer key, such as the hour. Rows that differ only in
    that key map to the same word, which improves CPU cache locality during a scan.
    """
    return rows.join(*_build_bloom_filter(build_side, keys, bit_offset), "left_semi")


def bloom_filter_misses(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact complement of ``bloom_filter_matches``. Equal keys get the same result."""
    return rows.join(*_build_bloom_filter(build_side, keys), "left_anti")


def sparse_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join when few ``rows`` match, using a Bloom filter to avoid shuffling most of the rest.

    Both inputs are scanned twice, so they should be materialized.
    """
    joined = bloom_filter_matches(rows, lookup, keys).join(lookup, list(keys), "left")
    return joined.unionByName(
        bloom_filter_misses(rows, lookup, keys), allowMissingColumns=True
    )


def _build_bloom_filter(
    build_side: DataFrame, keys: Sequence[str], bit_offset: str = "0"
) -> tuple[DataFrame, Column]:
    """Return the words of a Bloom filter and the join condition that tests membership."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"(({key_hash} >> 12) & {FILTER_WORDS - 1})"
    first_bit, second_bit = (
        f"int(({key_hash} >> {shift}) & 63) + {bit_offset}" for shift in (0, 6)
    )
    mask = f"(shiftleft(1L, {first_bit}) | shiftleft(1L, {second_bit}))"
    words = build_side.groupBy(expr(f"{word_index} AS word_no")).agg(
        expr(f"bit_or({mask}) AS word")
    )
    return broadcast(words), expr(
        f"word_no = {word_index} AND (word & {mask}) = {mask}"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    tile_size: int,
) -> DataFrame:
    """Inner join on ``keys`` for pairwise comparisons, splitting large keys into tiles.

    Both inputs must have ``n_left`` and ``n_right``, the key's row count on each side. Rows are
    hashed into tiles of about ``tile_size``, and each tile pair becomes a separate join key. This
    distributes a hot key across the cluster while still producing each row pair exactly once.
    """
    tile_keys = [*keys, "left_tile", "right_tile"]

    def assign_tiles(
        rows: DataFrame, id_col: str, this_side: str, other_side: str
    ) -> DataFrame:
        n_tiles, n_other_tiles = (
            f"int(ceil(n_{side} / {tile_size}))" for side in (this_side, other_side)
        )
        replicated = rows.selectExpr(
            "*",
            f"pmod(hash({id_col}), {n_tiles}) AS {this_side}_tile",
            f"explode(sequence(0, {n_other_tiles} - 1)) AS {other_side}_tile",
        )
        return repartition_by_keys(replicated.drop("n_left", "n_right"), tile_keys)

    left_tiles = assign_tiles(left, left_id, "left", "right")
    right_tiles = assign_tiles(right, right_id, "right", "left")
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop(
        "left_tile", "right_tile"
    )


def apply_to_tile_pairs(
    rows: DataFrame,
    key: str,
    id_col: str,
    tile_size: int,
    func: TableFunction,
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to every tile pair within each ``key``, for all-pairs matrix computations.

    Rows must have ``n_members``, their key's row count, and are hashed into tiles of about
    ``tile_size``. ``func`` receives each row's own ``tile`` along with the pair's ``low_tile`` and
    ``high_tile``, which are equal when a tile is paired with itself.
    """
    pair_keys = [key, "low_tile", "high_tile"]
    replicated = (
        rows.selectExpr("*", f"ceil(n_members / {tile_size}) AS n_tiles")
        .selectExpr("*", f"pmod(hash({id_col}), n_tiles) AS tile")
        .selectExpr("*", "explode(sequence(0, n_tiles - 1)) AS other")
        .selectExpr(
            "*", "least(tile, other) AS low_tile", "greatest(tile, other) AS high_tile"
        )
    )
    return apply_per_group(
        repartition_by_keys(replicated, pair_keys), pair_keys, func, schema
    )
