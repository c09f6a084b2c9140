"""Find near duplicates with the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are first deduplicated into one *member*. In each of several
independent trees, members share a node if they match on the MinHash tokens chosen along its path:

* A small node is a *leaf*, whose members are compared pairwise.
* A large node branches again, on tokens selected by its own path.
* A large node that branching barely shrinks is a dense node (*crowd*). The ``crowds`` module finds
  all of its similarity edges.

Signatures prefilter clearly dissimilar members. Every edge is verified on the full shingle sets,
and each task emits only which of its members are connected, never all of their pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from fleetgen.llm.batches import iter_rows, map_rows, apply_text_udf
from fleetgen.llm.crowds import group_by_pivot, compare_with_pivots, build_outlier_nodes
from fleetgen.llm.shingle_sets import (
    MinHasher,
    count_signature_matches,
    find_connected_groups,
    group_by_jaccard,
    iter_node_shingle_sets,
    shingle_sets,
)
from fleetgen.llm.similarity import LEVELS, TOKENS_PER_LEVEL, SimilarityConfig
from fleetgen.llm.tables import (
    ROW_KEY,
    repartition_and_sort,
    row_key,
    salted_left_join,
    materialize,
    text_or_empty,
    with_struct_fields,
    with_group_totals,
)
from fleetgen.operators.graph import connected_components


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and ``kept`` is true if that is
    the row's own id. Text is tokenized on ASCII whitespace, and only A to Z are lowercased.

    Null text and text without words match nothing. Text shorter than a shingle becomes a single
    shingle, and long text is not truncated. Duplicate rows get the same result. Null ids sort
    last, so ``component_id`` is null only if every id in the group is null. Empty input gives
    empty output, and other columns are ignored.
    """
    return _with_group_representatives(docs, similarity).select(
        "doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, with all its columns.

    Ties are broken by a hash of the text. Rows with the same id and text are deduplicated.
    """
    representative_keys = (
        _with_group_representatives(docs, similarity)
        .select("leader.*")
        .select(*ROW_KEY)
        .distinct()
    )
    keyed_docs = docs.select(*row_key(), struct("*").alias("doc")).dropDuplicates(
        ROW_KEY
    )
    return keyed_docs.join(representative_keys, ROW_KEY, "left_semi").select("doc.*")


def _with_group_representatives(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row with a ``leader`` struct: the id and row key of its group representative."""
    texts = docs.select("doc_id", *row_key(), text_or_empty().alias("text"))
    sketch = apply_text_udf(
        partial(
            _compute_sketches,
            similarity=similarity,
            hasher=MinHasher(similarity.n_tokens),
        ),
        "n_shingles long, digest binary, signature binary",
        col("text"),
    )
    doc_sketches = materialize(with_struct_fields(texts, sketch).drop("text"))
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", *ROW_KEY)
    members = materialize(
        doc_sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), first("signature").alias("signature"))
        .withColumn("member", monotonically_increasing_id())
    )
    components = connected_components(
        _find_similarity_edges(texts, members, similarity)
    ).toDF("member", "group")
    member_groups = materialize(
        members.join(components, "member", "left").select(
            "digest", "first", coalesce("group", "member").alias("group")
        )
    )
    representatives = with_group_totals(
        member_groups, "group", F.min("first").alias("leader")
    ).select("digest", "leader")
    result = salted_left_join(
        doc_sketches.drop("signature"), representatives, "digest", struct(*ROW_KEY)
    )
    return result.withColumn("leader", coalesce("leader", sort_key))


def _compute_sketches(
    texts: pa.Array, similarity: SimilarityConfig, hasher: MinHasher
) -> pa.Array:
    sketches = [
        (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            hasher.signature(shingles),
        )
        for shingles in shingle_sets(texts, similarity.shingle_words)
    ]
    fields = {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
    return pa.array(sketches, pa.struct(fields))


def _find_similarity_edges(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough ``(low, high)`` edges to preserve the components of the similarity graph."""
    signatures = members.select("member", "signature")
    leaves, dense_nodes = _build_lsh_forest(signatures, similarity)
    cells = materialize(_split_into_candidate_cells(leaves, signatures, similarity))
    candidates = (
        cells.unionByName(dense_nodes, allowMissingColumns=True)
        if dense_nodes
        else cells
    )
    candidate_keys = members.join(
        candidates.select("member").distinct(), "member"
    ).select("member", "first.*")
    candidate_texts = materialize(
        texts.join(candidate_keys, ROW_KEY).select("member", "text").distinct()
    )
    edge_dfs = []
    if dense_nodes:
        pivot_comparisons = compare_with_pivots(
            group_by_pivot(dense_nodes), candidate_texts, similarity
        )
        edge_dfs.append(pivot_comparisons.select("hub", "member"))
        outlier_nodes = build_outlier_nodes(pivot_comparisons, similarity)
        cells = cells.union(
            _split_into_candidate_cells(outlier_nodes, signatures, similarity)
        )
    edge_dfs.append(
        materialize(_verify_candidate_cells(cells, candidate_texts, similarity))
    )
    return reduce(DataFrame.union, edge_dfs).filter("hub < member").toDF("low", "high")


def _build_lsh_forest(
    signatures: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of the leaves, and those of the dense nodes (None if there are none)."""

    def slice_signature(start: Column, n_tokens: int) -> Column:
        return substring("signature", (2 * start + 1).cast("int"), lit(2 * n_tokens))

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    paths = signatures.withColumn("tree", explode_range(similarity.n_trees)).select(
        xxhash64("tree", slice_signature(2 * col("tree"), 2)).alias("node"),
        lit(math.inf).alias("parent_size"),
        "member",
    )
    level_dfs, all_kinds = [], set()
    for level in range(LEVELS + 1):
        # Branch only while the children have fewer candidate pairs in total than their parent.
        should_branch = (
            similarity.n_branches * col("count") ** 2 < col("parent_size") ** 2
        )
        node_kind = (
            when(col("count") <= similarity.leaf_size, "leaf")
            .when(should_branch & lit(level < LEVELS), "open")
            .otherwise("crowd")
        )
        paths_with_counts = with_group_totals(
            paths, "node", F.count("*").alias("count")
        ).filter("count > 1")
        observation = Observation()
        nodes = paths_with_counts.select(
            "node", "member", "count", node_kind.alias("kind")
        )
        level_dfs.append(
            materialize(nodes.observe(observation, collect_set("kind").alias("kinds")))
        )
        level_kinds = set(observation.get["kinds"])
        all_kinds |= level_kinds
        if "open" not in level_kinds:
            break
        first_token = 2 * similarity.n_trees + level * TOKENS_PER_LEVEL
        token_offset = (
            pmod("node", lit(TOKENS_PER_LEVEL)) + col("branch")
        ) % TOKENS_PER_LEVEL
        parents = level_dfs[-1].filter("kind = 'open'").join(signatures, "member")
        paths = parents.withColumn(
            "branch", explode_range(similarity.n_branches)
        ).select(
            xxhash64(
                "node", "branch", slice_signature(first_token + token_offset, 1)
            ).alias("node"),
            col("count").alias("parent_size"),
            "member",
        )
    nodes = reduce(DataFrame.union, level_dfs)
    dense_nodes = nodes.filter("kind = 'crowd'") if "crowd" in all_kinds else None
    return nodes.filter("kind = 'leaf'").select("node", "member"), dense_nodes


def _split_into_candidate_cells(
    nodes: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each node into cells of members with similar signatures, and deduplicate the cells."""
    min_matches = similarity.least_agreement

    def split_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            _, members, member_signatures = zip(*rows, strict=True)
            for cell in find_connected_groups(
                members, count_signature_matches(member_signatures) >= min_matches
            ):
                yield (cell,)

    node_signatures = nodes.join(signatures, "member").select(
        "node", "member", "signature"
    )
    cells = map_rows(
        repartition_and_sort(node_signatures, "node"),
        split_nodes,
        "members array<long>",
    ).distinct()
    return cells.select(
        xxhash64("members").alias("node"), explode("members").alias("member")
    )


def _verify_candidate_cells(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``member`` with a verified match in a cell to ``hub``, its component's minimum."""

    def verify_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, member_shingles in iter_node_shingle_sets(
            batches, similarity.shingle_words
        ):
            for group in group_by_jaccard(member_shingles, similarity.least_share):
                yield from ((group[0], member) for member in group)

    cell_texts = cells.join(texts, "member").select("node", "member", "text")
    return map_rows(
        repartition_and_sort(cell_texts, "node"), verify_cells, "hub long, member long"
    ).distinct()
