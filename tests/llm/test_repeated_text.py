"""Tests for the Burrows-Wheeler index and repeated substring removal."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgen.llm import repeated_text
from fleetgen.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from fleetgen.llm.repeated_text import remove_repeated_substrings
from tests.llm import plain
from tests.llm.corpora import (
    TextGenerator,
    collect_sorted_by_id,
    documents,
    with_extra_columns,
)


def assert_matches_brute_force(spark, texts: list, min_length: int, **options) -> None:
    rows = collect_sorted_by_id(
        remove_repeated_substrings(documents(spark, texts), min_length, **options)
    )
    expected = plain.remove_repeated_spans(texts, min_length)
    assert [(row.kept_bytes, row.removed) for row in rows] == expected
    assert [row.n_removed for row in rows] == [
        sum(end - start for start, end in spans) for _, spans in expected
    ]


def assert_passages_match_brute_force(
    spark, texts: list, n_words: int, ids=None, **options
) -> None:
    rows = collect_sorted_by_id(
        remove_repeated_substrings(
            documents(spark, texts, ids), passage_words=n_words, **options
        )
    )
    assert [row.shared_passages for row in rows] == plain.shared_passages(
        texts, n_words
    )
    assert [
        (row.kept_bytes, row.removed) for row in rows
    ] == plain.remove_repeated_spans(texts, 400)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 255]), min_size=1, max_size=60),
    st.integers(1, 25),
)
def test_lcp_array_matches_common_prefixes_of_sorted_rotations(values, threshold):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, threshold)
    prefixes = [
        (values * (threshold + 1))[offset : offset + threshold]
        for offset in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        len(commonprefix(pair)) for pair in zip([[], *prefixes], prefixes, strict=False)
    ]
    assert build_lcp_array(text, suffix_array, threshold).tolist() == expected


def test_repeats_respect_min_length_and_document_boundaries(spark):
    shared_text, split_text = (TextGenerator(seed).text(100)[:400] for seed in (1, 2))
    texts = [
        f"A{shared_text}B",
        f"C{shared_text}",
        f"D{shared_text[:399]}E",
        split_text,
        split_text[:200],
        split_text[200:],
    ]
    rows = collect_sorted_by_id(remove_repeated_substrings(documents(spark, texts)))
    assert [row.text for row in rows] == ["AB", "C", *texts[2:]]


@pytest.mark.parametrize(
    ("length", "max_group"), [(1, 128), (12, 128), (12, 1), (15, 3)]
)
def test_matches_brute_force_on_random_texts(spark, as_if_huge, length, max_group):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aaabé", k=rng.randrange(120))) for _ in range(80)]
    assert_matches_brute_force(spark, [*texts, "z"], length, max_group=max_group)


@pytest.mark.parametrize("max_group", [4, 128])
def test_matches_brute_force_on_duplicates_shared_passages_and_periodic_texts(
    spark, max_group
):
    generator = TextGenerator()
    passage = generator.text(70)
    original = generator.text(300)
    long_text = generator.text(3000)
    texts = [f"{generator.text(2)} {passage} {generator.text(40)}" for _ in range(60)]
    texts += [generator.edited(original, 3) for _ in range(30)] + [original] * 20
    texts += [
        long_text,
        long_text[3000:9000],
        "q" * 400,
        "r" * 401,
        "st" * 201,
        "uvw" * 5000,
        generator.text(500),
    ]
    assert_matches_brute_force(spark, texts, 400, max_group=max_group)


def test_small_index_and_bucket_sizes_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "INDEX_BYTES", 1)
    monkeypatch.setattr(repeated_text, "BUCKET_WINDOWS", 2)
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaab\0", k=60)) for _ in range(60)]
    assert_matches_brute_force(spark, texts, 10, max_group=1)


@pytest.mark.parametrize("max_group", [2, 128])
def test_shared_passages_must_occur_in_multiple_rows(spark, max_group):
    generator = TextGenerator()
    passage, in_doc_repeat, original, duplicate, long_text = (
        generator.text(n) for n in (51, 60, 300, 70, 9000)
    )
    texts = [f"{generator.text(2)} {passage} {generator.text(40)}" for _ in range(20)]
    texts += [generator.edited(original, 3) for _ in range(10)] + [
        passage.upper(),
        None,
        "",
        " \n",
    ]
    texts += [
        long_text,
        "\t\n".join(long_text.split()[4070:4130]),
        f"{in_doc_repeat} {in_doc_repeat}",
    ]
    texts += ["q " * 13_000, "r " * 13_000, "r " * 51, duplicate, duplicate]
    ids = [*range(len(texts) - 2), None, None]
    assert_passages_match_brute_force(spark, texts, 51, ids, max_group=max_group)


@pytest.mark.parametrize("n_words", [1, 9])
def test_finds_shared_passages_across_small_indexes(
    spark, as_if_huge, monkeypatch, n_words
):
    monkeypatch.setattr(repeated_text, "INDEX_BYTES", 1)
    monkeypatch.setattr(repeated_text, "BUCKET_WINDOWS", 2)
    rng = random.Random(n_words)
    texts = [
        " ".join(rng.choices("aaabé", k=20) * rng.randint(1, 4)) for _ in range(60)
    ]
    assert_passages_match_brute_force(spark, [*texts, "z z"], n_words, max_group=1)


def test_preserves_edge_case_rows(spark):
    text = TextGenerator().text(100)
    texts = [None, "", "ab" * 500_000 + "c", text, text, "é" * 300 + "è"]
    docs_df = with_extra_columns(
        documents(spark, texts, [0, 1, 2, 3, 3, None]), "bytes first removed"
    )
    rows = collect_sorted_by_id(remove_repeated_substrings(docs_df))
    assert [(row.doc_id, row.text) for row in rows] == [
        *((0, ""), (1, ""), (2, "c"), (3, ""), (3, ""), (None, "\ufffd")),
    ]
    assert [row.n_bytes for row in rows] == [0, 0, 1_000_001, len(text), len(text), 602]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
    assert (
        remove_repeated_substrings(documents(spark, []), passage_words=51).collect()
        == []
    )
