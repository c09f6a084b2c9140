"""Detect benchmark contamination with SimHash over item-sized windows. Built-in functions only.

Texts are multisets of word shingles, weighted by inverse document frequency (IDF) over the
benchmark items. Each document window has the length of some item, and its fingerprint is the
SimHash of the benchmark shingles it contains. Multi-index hashing (Norouzi, Punjani and Fleet,
2012) finds every item of that length whose fingerprint is within a Hamming radius, and these
candidates are verified by exact weighted Jaccard similarity.

Fingerprinting every length at every position would dominate the runtime. A window therefore starts
only on a shingle found in an item of that length, and is pruned if it has too few benchmark
shingles to reach the threshold. Neither rule discards the window most similar to an item.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    array_union,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetgen.frames import prevent_inlining
from fleetgen.llm.tables import (
    ROW_KEY,
    broadcast_if_small,
    row_key_join_condition,
    let,
    row_key,
    materialize,
    text_or_empty,
)

WORD = r"[\p{L}\p{N}]+"

# A term is a shingle hash with its weight packed into the low bits, so a multiset is a plain array.
MAX_WEIGHT = 15

# The benchmark shingles of a long document are grouped into overlapping chunks of this length.
CHUNK_SIZE = 1024


@dataclass(frozen=True)
class MatchConfig:
    """A window matches an item within ``radius`` bits whose similarity reaches ``threshold``.

    Fingerprints are split into ``n_blocks``. Two fingerprints within the radius differ by at most
    ``radius // n_blocks`` bits in some block, and the index stores all such variants for each item.
    An exact copy is at Hamming distance 0, and a window at the default threshold at about 12.
    """

    shingle_words: int = 3
    threshold: float = 0.5
    radius: int = 17
    n_blocks: int = 6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and threshold must lie in (0, 1]."
            )
        if not 2 <= self.n_blocks <= 64 or not 0 <= self.block_radius <= 3:
            raise ValueError(
                "Take 2 to 64 blocks, and a radius below four times their number."
            )

    @property
    def block_radius(self) -> int:
        return self.radius // self.n_blocks

    @property
    def blocks(self) -> list[range]:
        """The bit positions of each block."""
        boundaries = [64 * i // self.n_blocks for i in range(self.n_blocks + 1)]
        return [range(*bounds) for bounds in pairwise(boundaries)]


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and the highest ``similarity``.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and whitespace are ignored. Items
    and documents shorter than one shingle, including null texts, never match, and an empty
    benchmark yields no matches. Long texts are not truncated. Items with identical text are all
    listed; an item with a null id flags the document but is omitted from ``item_ids``.

    All rows are preserved, including duplicates and null ids, and empty input gives empty output.
    Other columns pass through unless replaced by an output column of the same name.
    """
    matches = _find_contaminated(docs, benchmark, config)
    flags = {
        "contaminated": matches["similarity"].isNotNull(),
        "item_ids": coalesce(matches["item_ids"], array()),
        "similarity": matches["similarity"],
    }
    base = docs.drop(*flags)
    joined = base.join(matches, row_key_join_condition(matches), "left")
    return joined.select(
        base["*"], *(value.alias(name) for name, value in flags.items())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contaminated`` would not flag, unchanged."""
    matches = _find_contaminated(docs, benchmark, config)
    return docs.join(matches, row_key_join_condition(matches), "left_anti")


def simhash(terms: Column) -> Column:
    """Compute a 64-bit SimHash, setting each bit by weighted majority vote of the term hashes.

    Each sum packs the votes for two bits, 32 positions apart, into separate 32-bit lanes.
    """

    def sum_votes(hashed: Column, bit: Column) -> Column:
        def add_vote(acc: Column, term: Column) -> Column:
            lanes = call_function("shiftright", term.hash, bit).bitwiseAND(2**32 + 1)
            return acc + lanes * term.weight

        return aggregate(hashed, lit(0).cast("long"), add_vote)

    def build_fingerprint(hashed: Column, weight: Column) -> Column:
        def majority_bits(lanes: Column) -> Column:
            low = lanes.bitwiseAND(2**32 - 1)
            high = shiftright(lanes, 32)
            return (2 * low > weight).cast("long") + (2 * high > weight).cast(
                "long"
            ) * 2**32

        def set_bits(acc: Column, bit: Column) -> Column:
            return shiftleft(acc, 1).bitwiseOR(
                let(sum_votes(hashed, bit), majority_bits)
            )

        return aggregate(sequence(lit(31), lit(0)), lit(0).cast("long"), set_bits)

    hashed = transform(
        terms,
        lambda term: struct(
            xxhash64(term).alias("hash"), _term_weight(term).alias("weight")
        ),
    )
    return let(
        hashed, lambda h: let(_total_weight(terms), lambda w: build_fingerprint(h, w))
    )


def join_within_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each window exactly once to every item of the same ``size`` within the Hamming radius.

    ``windows`` has a ``fingerprint``, and ``items`` has ``item`` and ``item_fingerprint``.
    """

    def split_blocks(fingerprint: Column) -> list[Column]:
        return [
            shiftright(fingerprint, block.start).bitwiseAND(2 ** len(block) - 1)
            for block in config.blocks
        ]

    def flip_masks_sql(width: int) -> str:
        distances = range(config.block_radius + 1)
        masks = (
            sum(1 << b for b in bits)
            for n in distances
            for bits in combinations(range(width), n)
        )
        return f"array({', '.join(f'{mask}L' for mask in masks)})"

    def explode_blocks(fingerprint_col: str) -> Column:
        return posexplode(array(*split_blocks(col(fingerprint_col)))).alias(
            "block", "bits"
        )

    flip_masks = array(*(expr(flip_masks_sql(len(block))) for block in config.blocks))
    index = (
        items.select(
            "item", "size", "item_fingerprint", explode_blocks("item_fingerprint")
        )
        .withColumn("flip", explode(flip_masks[col("block")]))
        .withColumn("bits", col("bits").bitwiseXOR(col("flip")))
        .drop("flip")
    )
    probes = windows.select("*", explode_blocks("fingerprint"))
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_matches = [
        bit_count(part) <= config.block_radius for part in split_blocks(diff_bits)
    ]
    is_first_match = array_position(array(*block_matches), True) == col("block") + 1
    candidates = probes.join(broadcast_if_small(index), ["size", "block", "bits"])
    return candidates.filter((bit_count(diff_bits) <= config.radius) & is_first_match)


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the row keys of documents that match an item, with ``item_ids`` and ``similarity``."""
    vocabulary, items, oov_weight = _index_benchmark(benchmark, config)
    max_item_size = items.agg(F.max("size")).first()[0] or 1
    shingles = _explode_shingles(docs, row_key(), config).drop("size")
    hits = shingles.join(broadcast_if_small(vocabulary), "shingle")
    windows = _candidate_windows(hits, max_item_size, config)
    windows = windows.withColumn("fingerprint", prevent_inlining(simhash(col("terms"))))
    item_lookup = broadcast_if_small(items.select("item", "item_id", "item_terms"))
    candidates = join_within_radius(windows, items, config).join(item_lookup, "item")

    terms = col("terms")
    item_terms = col("item_terms")
    total_oov_weight = (col("size") - F.size(terms)) * oov_weight
    union_weight = _total_weight(array_union(terms, item_terms)) + total_oov_weight
    similarity = _total_weight(array_intersect(terms, item_terms)) / union_weight
    scored = candidates.withColumn("similarity", prevent_inlining(similarity))
    matches = (
        scored.filter(col("similarity") >= config.threshold)
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return broadcast_if_small(materialize(matches))


def _index_benchmark(
    benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the shingle vocabulary, the fingerprinted items, and the out-of-vocabulary weight."""
    distinct_items = benchmark.select("item_id", "text").distinct()
    n_items = distinct_items.count()

    def idf_weight(doc_freq: Column) -> Column:
        return least(floor(log2(n_items / doc_freq)) + 1, lit(MAX_WEIGHT))

    item_key = xxhash64(xxhash64("item_id"), "text").alias("item")
    shingles = materialize(
        _explode_shingles(distinct_items, [item_key, col("item_id")], config)
    )
    term = col("shingle").bitwiseAND(~MAX_WEIGHT) + idf_weight(count("*"))
    postings = shingles.select("shingle", "item", "size").distinct()
    vocabulary = materialize(
        postings.groupBy("shingle").agg(
            term.alias("term"), collect_set("size").alias("sizes")
        )
    )
    bags = (
        shingles.join(vocabulary, "shingle")
        .groupBy("item", "item_id", "size")
        .agg(_multiset_to_set(collect_list("term")).alias("item_terms"))
    )
    items = materialize(
        bags.withColumn("item_fingerprint", let(col("item_terms"), simhash))
    )
    return vocabulary, items, idf_weight(lit(1))


def _explode_shingles(
    texts: DataFrame, keys: list[Column], config: MatchConfig
) -> DataFrame:
    """Emit one row per ``shingle`` with ``keys``, position ``place`` and shingle count ``size``."""
    words = regexp_extract_all(lower(text_or_empty()), lit(WORD), 0).alias("words")
    n_shingles = F.size("words") - (config.shingle_words - 1)
    shingle_words = [
        col("words")[col("place") + i] for i in range(config.shingle_words)
    ]
    return (
        texts.select(inline(array(struct(*keys, words))))
        .filter(n_shingles > 0)
        .withColumn("place", explode(sequence(lit(0), n_shingles - 1)))
        .withColumns({"shingle": xxhash64(*shingle_words), "size": n_shingles})
        .drop("words")
    )


def _candidate_windows(
    hits: DataFrame, max_item_size: int, config: MatchConfig
) -> DataFrame:
    """Return the row key, ``size`` and benchmark ``terms`` of windows that may reach the threshold.

    Out-of-vocabulary shingles weigh at least as much as any benchmark shingle, so the fraction of
    benchmark shingles in a window is an upper bound on its similarity.
    """
    stride = max(CHUNK_SIZE, max_item_size)
    chunk_ids = expr(
        f"sequence((place - {max_item_size}) div {stride}, place div {stride})"
    )
    chunks = (
        hits.withColumn("stretch", explode(chunk_ids))
        .groupBy(*ROW_KEY, "stretch")
        .agg(sort_array(collect_set(struct("place", "term", "sizes"))).alias("hits"))
    )
    chunk_hits = col("hits")

    def windows_starting_at(hit: Column, idx: Column) -> Column:
        def is_candidate(size: Column) -> Column:
            min_hits = ceil(size * config.threshold - 1e-9).cast("int")
            in_chunk = hit.place < (col("stretch") + 1) * stride
            return in_chunk & (
                get(chunk_hits, idx + min_hits - 1).place < hit.place + size
            )

        def build_window(size: Column) -> Column:
            return struct(
                idx.alias("rank"), size.alias("size"), (hit.place + size).alias("end")
            )

        return transform(F.filter(hit.sizes, is_candidate), build_window)

    windows = chunks.select(
        "*", inline(flatten(transform(chunk_hits, windows_starting_at)))
    )
    lookahead = F.slice(chunk_hits, col("rank") + 1, col("size"))
    terms = _multiset_to_set(
        F.filter(lookahead, lambda hit: hit.place < col("end")).term
    )
    return windows.select(*ROW_KEY, "size", prevent_inlining(terms).alias("terms"))


def _multiset_to_set(terms: Column) -> Column:
    """Convert a multiset to a set by rehashing each duplicate to a new term of the same weight."""

    def rehash_duplicates(sorted_terms: Column) -> Column:
        def rehash_if_duplicate(term: Column, idx: Column) -> Column:
            occurrence_hash = xxhash64(term, idx - array_position(sorted_terms, term))
            rehashed = occurrence_hash.bitwiseAND(~MAX_WEIGHT) + _term_weight(term)
            return when(get(sorted_terms, idx - 1) == term, rehashed).otherwise(term)

        return transform(sorted_terms, rehash_if_duplicate)

    return let(sort_array(terms), rehash_duplicates)


def _term_weight(term: Column) -> Column:
    return term.bitwiseAND(MAX_WEIGHT)


def _total_weight(terms: Column) -> Column:
    return aggregate(
        terms, lit(0).cast("long"), lambda acc, term: acc + _term_weight(term)
    )
