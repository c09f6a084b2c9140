"""Mix sources to target weights using Pfair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and concatenated, and that stream is split into fixed-size
blocks. Block ``k`` of a source with weight ``w`` is released at slot ``floor(k / w)`` and has
deadline ``ceil((k + 1) / w)``. Every slot goes to the released block with the earliest deadline.
After any number of slots, each source is then less than one block away from its target share.

With integer weights, the schedule's period is the sum of the weights. One period is precomputed,
and Spark derives each document's position arithmetically, avoiding a global sort of any source.
"""

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetgen.frames import create_literal_df
from fleetgen.llm.tables import (
    broadcast_if_small,
    get_shuffle_partitions,
    materialize,
    unique_column_name,
    text_or_empty,
)

Weights = Mapping[str | None, float | Fraction]

# Size limits for the two broadcast tables: one row per source, and one row per slot of a period.
MAX_SOURCES = 100_000
MAX_PERIOD = 1_000_000


class ScheduleSlot(NamedTuple):
    """The slot assigned to a source's block within a period. ``turn`` is the block's index."""

    source: int
    turn: int
    release: int
    deadline: int
    slot: int


def pfair_schedule(parts: Sequence[int]) -> Iterator[ScheduleSlot]:
    """Yield one period in slot order for integer weights ``parts``. Ties break by source index."""
    period = sum(parts)
    pending = [(0, source, 0) for source in range(len(parts))]
    ready = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            release, source, block_idx = heapq.heappop(pending)
            deadline = -(-(block_idx + 1) * period // parts[source])
            heapq.heappush(ready, (deadline, source, block_idx, release))
        deadline, source, block_idx, release = heapq.heappop(ready)
        yield ScheduleSlot(source, block_idx, release, deadline, slot)
        if block_idx + 1 < parts[source]:
            heapq.heappush(
                pending,
                ((block_idx + 1) * period // parts[source], source, block_idx + 1),
            )


def tempered_weights(
    sizes: Mapping[str | None, int],
    exponent: float = 0.7,
    max_boost: float = 3,
    parts: int = 10_000,
) -> Weights:
    """Return weights proportional to ``size ** exponent``, so that large sources do not dominate.

    Upsampling relative to the largest source is capped at ``max_boost``. The weights are integers
    of at least 1 that sum to approximately ``parts``.
    """
    max_size = max(sizes.values(), default=1)
    boosted = {
        s: n * min((max_size / n) ** (1 - exponent), max_boost)
        for s, n in sizes.items()
    }
    total = math.fsum(boosted.values())
    return {
        source: max(1, round(parts * size / total)) for source, size in boosted.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Mapping[str | None, int]], Weights] = tempered_weights,
    block_chars: int = 32_768,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents so that each ``source`` gets its target share of the characters.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the source
    sizes. The mix ends once every document has been included. A source that is exhausted earlier
    starts another epoch; after ``max_epochs`` epochs its slots stay empty.

    Returns one row per document chunk in a block, to be read in ``position`` order. Each row has
    the document's columns, with ``text`` sliced to the chunk, plus ``target_weight``, ``epoch``,
    ``block``, ``release``, ``deadline``, ``slot``, ``position``, ``piece_start`` and
    ``piece_chars``. Existing columns with these names are overwritten.

    Null is treated as a regular source. Sources without a positive weight are excluded, and weights
    are renormalized over the sources that have documents. Null or empty text counts as one
    character, and long text spans as many blocks as needed. Duplicate rows and rows with a null id
    are treated as separate documents and shuffled independently. Empty input gives empty output.
    """
    if block_chars < 1 or max_epochs < 1:
        raise ValueError("block_chars and max_epochs must be at least 1.")
    hash_col, span_col, plan_col, epoch_col, block_col, schedule_col = (
        unique_column_name(docs, f"mix_{name}")
        for name in "lot extent lane epoch block turn".split()
    )
    source, docs = col("source").cast("string"), _with_shuffle_hash(
        docs, seed, hash_col
    )
    hash_bucket = shiftright(hash_col, 62 - get_shuffle_partitions(docs).bit_length())
    by_bucket = docs.groupBy(source.alias("source"), hash_bucket.alias("lots"))
    bucket_sizes = materialize(by_bucket.agg(F.sum(_char_count()).alias("chars")))
    sizes = _source_sizes(bucket_sizes)
    int_weights = _to_integer_weights(
        weights(sizes) if callable(weights) else weights, sizes
    )
    plan_df, schedule_df = _build_schedule(
        docs, int_weights, sizes, block_chars, max_epochs
    )

    span = col(span_col)
    plan = col(plan_col)
    schedule = col(schedule_col)
    doc_start = col(epoch_col) * plan.chars + span.start
    doc_end = least(doc_start + span.chars, plan.supply)
    chunks = (
        _with_stream_offsets(
            docs, xxhash64(source, hash_bucket), col(hash_col), bucket_sizes, span_col
        )
        .join(_broadcast_as(plan_df, plan_col), source.eqNullSafe(plan.source))
        .withColumn(
            epoch_col,
            explode(
                _overlapping_block_indices(lit(0), plan.supply - span.start, plan.chars)
            ),
        )
        .withColumn(
            block_col,
            explode(_overlapping_block_indices(doc_start, doc_end, lit(block_chars))),
        )
        .join(
            _broadcast_as(schedule_df, schedule_col),
            (schedule.source == plan.number)
            & (schedule.turn == col(block_col) % plan.parts),
        )
    )
    period = sum(int_weights.values())
    slot_offset = call_function("div", col(block_col), plan.parts) * period
    block_start = col(block_col) * block_chars
    chunk_start = greatest(doc_start, block_start)
    chunk_end = least(doc_end, block_start + block_chars)
    output_cols = {
        "text": substring(
            "text",
            (chunk_start - doc_start + 1).cast("int"),
            (chunk_end - chunk_start).cast("int"),
        ),
        "target_weight": plan.parts / period,
        "epoch": col(epoch_col),
        "block": col(block_col),
        "release": slot_offset + schedule.release,
        "deadline": slot_offset + schedule.deadline,
        "slot": slot_offset + schedule.slot,
        "position": (slot_offset + schedule.slot) * block_chars
        + chunk_start
        - block_start,
        "piece_start": chunk_start - doc_start,
        "piece_chars": chunk_end - chunk_start,
    }
    return chunks.withColumns(output_cols).drop(
        hash_col, span_col, plan_col, epoch_col, block_col, schedule_col
    )


def _char_count() -> Column:
    return greatest(length(text_or_empty()), lit(1)).cast("long")


def _overlapping_block_indices(
    start: Column, end: Column, block_size: Column
) -> Column:
    """Return the indices of the blocks of length ``block_size`` that overlap ``[start, end)``."""
    return sequence(
        *(
            call_function("div", pos.cast("long"), block_size)
            for pos in (start, end - 1)
        )
    )


def _broadcast_as(df: DataFrame, struct_col: str) -> DataFrame:
    return broadcast(df.select(struct("*").alias(struct_col)))


def _with_shuffle_hash(docs: DataFrame, seed: int, hash_col: str) -> DataFrame:
    """Add a seeded hash that defines the shuffle order. Duplicate rows get different hashes.

    Duplicates always share an id, so only rows with a non-unique id need to be numbered.
    """
    key_col, row_id_col, dup_index_col = (
        unique_column_name(docs, f"mix_{name}") for name in ("id", "row", "copy")
    )
    id_hash = xxhash64("doc_id")
    hashed = docs.withColumn(hash_col, xxhash64("doc_id", "text", lit(seed)))
    dup_ids = materialize(
        docs.groupBy(id_hash.alias(key_col)).count().filter("count > 1").select(key_col)
    )
    if dup_ids.isEmpty():
        return hashed
    dup_ids = broadcast_if_small(dup_ids)
    join_condition = id_hash == col(key_col)
    dup_rows = materialize(
        hashed.join(dup_ids, join_condition, "left_semi").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    dup_indices = _number_duplicates(
        dup_rows.select(row_id_col, xxhash64("source", hash_col)).toDF(
            "row", "original"
        )
    )
    rehashed = dup_rows.join(
        dup_indices.toDF(row_id_col, dup_index_col), row_id_col
    ).withColumn(
        hash_col,
        when(col(dup_index_col) > 0, xxhash64(hash_col, dup_index_col)).otherwise(
            col(hash_col)
        ),
    )
    return hashed.join(dup_ids, join_condition, "left_anti").unionByName(
        rehashed.drop(row_id_col, dup_index_col)
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number each ``row`` from 0 within its ``original`` group, salting the key to avoid skew."""
    salted = df.withColumn(
        "share", pmod(xxhash64("row"), lit(get_shuffle_partitions(df)))
    )
    offset = F.sum("count").over(Window.partitionBy("original").orderBy("share")) - col(
        "count"
    )
    salt_offsets = (
        salted.groupBy("original", "share").count().withColumn("start", offset)
    )
    rank = row_number().over(Window.partitionBy("original", "share").orderBy("row"))
    ranked = salted.withColumn("rank", rank).join(salt_offsets, ["original", "share"])
    return materialize(ranked.selectExpr("row", "start + rank - 1 AS number"))


def _source_sizes(bucket_sizes: DataFrame) -> dict[str | None, int]:
    sizes = bucket_sizes.groupBy("source").sum("chars").take(MAX_SOURCES + 1)
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing."
        )
    return dict(sorted(sizes, key=lambda row: (row.source is None, row.source)))


def _to_integer_weights(
    weights: Weights, sizes: Mapping[str | None, int]
) -> dict[str | None, int]:
    """Reduce the weights, parsed as exact decimals, to the smallest integers in the same ratio."""
    exact_weights = {
        s: Fraction(str(weights[s])) for s in sizes if weights.get(s, 0) > 0
    }
    total = sum(exact_weights.values())
    period = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    if period > MAX_PERIOD:
        raise ValueError(
            "These weights repeat too rarely; round them, or give them as fractions."
        )
    return {
        source: int(weight / total * period) for source, weight in exact_weights.items()
    }


def _build_schedule(
    docs: DataFrame,
    parts: Mapping[str | None, int],
    sizes: Mapping[str | None, int],
    block_chars: int,
    max_epochs: int,
) -> tuple[DataFrame, DataFrame]:
    """Build two lookup tables: the character budget per source, and the slots of one period."""
    schedule = list(pfair_schedule(list(parts.values())))
    slot_by_block = {(entry.source, entry.turn): entry.slot for entry in schedule}

    def get_first_epoch_end(source_idx: int, source: str | None) -> tuple[int, int]:
        full_periods, block_idx = divmod(
            (sizes[source] - 1) // block_chars, parts[source]
        )
        return full_periods, slot_by_block[source_idx, block_idx] + 1

    full_periods, extra_slots = max(
        (get_first_epoch_end(*item) for item in enumerate(parts)), default=(0, 0)
    )
    extra_blocks = Counter(entry.source for entry in schedule[:extra_slots])
    plan_rows = []
    for source_idx, (source, weight) in enumerate(parts.items()):
        capacity = (full_periods * weight + extra_blocks[source_idx]) * block_chars
        plan_rows.append(
            (
                source,
                source_idx,
                weight,
                sizes[source],
                min(capacity, max_epochs * sizes[source]),
            )
        )
    plan_schema = "source string, number long, parts long, chars long, supply long"
    schedule_schema = ", ".join(f"{name} long" for name in ScheduleSlot._fields)
    return (
        create_literal_df(
            docs.sparkSession, plan_rows, StructType.fromDDL(plan_schema)
        ),
        create_literal_df(
            docs.sparkSession, schedule, StructType.fromDDL(schedule_schema)
        ),
    )


def _with_stream_offsets(
    docs: DataFrame,
    bucket_key: Column,
    shuffle_hash: Column,
    bucket_sizes: DataFrame,
    span_col: str,
) -> DataFrame:
    """Add each document's ``start`` and ``chars`` in its source's stream, ordered by shuffle hash.

    A bucket is a hash range within a source, so even the largest source is summed by many tasks.
    The running sum and the join both use the bucket key, so they share one shuffle.
    """
    bucket_col = unique_column_name(docs, "mix_bucket")
    span = col(span_col)
    hash_and_length = struct(shuffle_hash.alias("lot"), _char_count().alias("chars"))
    running_window = (
        Window.partitionBy(bucket_col)
        .orderBy(span.lot)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offsets = docs.withColumns(
        {bucket_col: bucket_key, span_col: hash_and_length}
    ).withColumn(
        span_col,
        span.withField("ahead", F.sum(span.chars).over(running_window) - span.chars),
    )
    bucket_start = F.sum("chars").over(
        Window.partitionBy("source").orderBy("lots")
    ) - col("chars")
    bucket_offsets = bucket_sizes.select(
        xxhash64("source", "lots").alias(bucket_col), bucket_start.alias(span_col)
    )
    start = bucket_offsets[span_col] + doc_offsets[span_col].ahead
    chars = doc_offsets[span_col].chars
    stream_span = struct(start.alias("start"), chars.alias("chars"))
    return doc_offsets.join(bucket_offsets, bucket_col).select(
        docs["*"], stream_span.alias(span_col)
    )
