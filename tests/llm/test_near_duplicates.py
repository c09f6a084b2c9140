"""Tests for near-duplicate grouping with the Chosen Path similarity join."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgen.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fleetgen.llm.shingle_sets import (
    MinHasher,
    count_signature_matches,
    pairwise_overlap_sizes,
    shingle_sets,
)
from fleetgen.llm.similarity import SimilarityConfig
from tests.llm import plain
from tests.llm.corpora import (
    TextGenerator,
    collect_sorted_by_id,
    documents,
    with_extra_columns,
)


def get_component_ids(spark, texts: list, **similarity) -> list[int]:
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(**similarity)
    )
    return [row.component_id for row in collect_sorted_by_id(groups_df)]


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


@settings(deadline=None)
@given(
    st.lists(st.text("aAbéÉ \n\x0b\x00", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_overlap_sizes_match_reference(texts, n_words):
    intersection_sizes, union_sizes = pairwise_overlap_sizes(
        list(shingle_sets(pa.array(texts), n_words))
    )
    reference_sets = [plain.shingle_set(text, n_words) for text in texts]
    assert intersection_sizes.tolist() == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]
    assert union_sizes.tolist() == [
        [len(a | b) for b in reference_sets] for a in reference_sets
    ]


def test_minhash_match_counts_have_binomial_mean_and_variance():
    hasher = MinHasher(120)
    texts = [
        make_numbered_words(f"p{n}-", start, start + 90)
        for n in range(500)
        for start in (0, 10)
    ]
    signatures = [
        hasher.signature(shingles) for shingles in shingle_sets(pa.array(texts), 1)
    ]
    match_counts = [
        count_signature_matches(signatures[n : n + 2])[0, 1] for n in range(0, 1000, 2)
    ]
    assert np.mean(match_counts) == pytest.approx(120 * 0.8, abs=0.6)
    assert np.var(match_counts) == pytest.approx(120 * 0.8 * 0.2, rel=0.25)


def test_links_pairs_at_threshold_but_not_below(spark):
    ends = [53] * 300 + [54] * 300
    texts = [
        make_numbered_words(f"p{n}-", 0, length)
        for n, end in enumerate(ends)
        for length in (43, end)
    ]
    assert get_component_ids(spark, texts, shingle_words=4) == [
        *(n - n % 2 for n in range(600)),
        *range(600, 1200),
    ]


def test_transitive_matches_form_one_component(spark):
    texts = [
        make_numbered_words("w", start, start + 100) for start in range(400, -1, -10)
    ]
    assert get_component_ids(spark, texts) == [0] * 41


@pytest.mark.parametrize("leaf_size", [8, 500])
def test_components_match_reference_with_large_clusters_and_boilerplate(
    spark, as_if_huge, leaf_size
):
    generator = TextGenerator()
    original = generator.text(120)
    appendix = generator.text(26)
    boilerplate = generator.text(30)
    texts = [generator.edited(original, n % 5) for n in range(100)]
    texts += [f"{text} {appendix}" for text in texts[:30]]
    texts += [generator.edited(text, 2) for text in texts[::4]]
    texts += [f"{boilerplate} {generator.text(30)}" for _ in range(100)]
    texts += [generator.edited(text, 1) for text in texts[-20:]]
    expected = plain.near_duplicate_labels(texts, 4)
    assert (
        get_component_ids(spark, texts, shingle_words=4, leaf_size=leaf_size)
        == expected
    )
    assert 100 < len(set(expected)) < 200


@pytest.mark.parametrize("seed", [0, 1])
def test_links_documents_sharing_only_frequent_shingles(spark, seed):
    rng = random.Random(seed)
    common_words = make_numbered_words("c", 0, 40).split()
    rare_words = make_numbered_words("r", 0, 25).split()
    texts = [
        " ".join(
            rng.sample(common_words, rng.randint(32, 39))
            + rng.sample(rare_words, 6 + seed)
        )
        for _ in range(150)
    ]
    expected = plain.near_duplicate_labels(texts, 1)
    assert get_component_ids(spark, texts, shingle_words=1, leaf_size=6) == expected
    assert 20 < len(set(expected)) < 130


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = make_numbered_words("w", 0, 200_000)
    other_text = make_numbered_words("x", 0, 99)
    rows = [
        (0, None),
        (1, None),
        (2, " \n"),
        (3, "A b"),
        (4, "a\tB"),
        (5, "b a"),
        (6, long_text),
    ]
    rows += [
        (7, f"{long_text} more"),
        (8, other_text),
        (8, other_text),
        (8, f"{other_text} y"),
        (None, "a b"),
    ]
    ids, texts = zip(*rows, strict=True)
    docs_df = with_extra_columns(
        documents(spark, texts, ids), "kept digest doc id_hash member"
    )
    assert [
        tuple(row)
        for row in collect_sorted_by_id(
            near_duplicate_groups(docs_df).drop("n_shingles")
        )
    ] == [
        (doc_id, component_id, doc_id == component_id)
        for doc_id, component_id in zip(
            ids, [0, 1, 2, 3, 3, 5, 6, 6, 8, 8, 8, 3], strict=True
        )
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [
        (row.doc_id, row.kept) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(n, "mine") for n in (0, 1, 2, 3, 5, 6, 8)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_higher_recall_and_lower_threshold_require_more_trees():
    configs = [{"threshold": 1}, {"recall": 0.9}, {}, {"threshold": 0.5}]
    n_trees = [SimilarityConfig(**config).n_trees for config in configs]
    assert n_trees == sorted(set(n_trees))
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(recall=1)
