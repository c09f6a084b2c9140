"""Tests for benchmark decontamination."""

import random

import pytest
from pyspark.sql.functions import col, transform, xxhash64

from fleetgen.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contaminated,
    simhash,
    join_within_radius,
)
from tests.llm import plain
from tests.llm.corpora import (
    TextGenerator,
    collect_sorted_by_id,
    documents,
    make_df,
    with_extra_columns,
)

BENCHMARK_ITEMS = [
    TextGenerator(seed).text(length)
    for seed, length in enumerate([14, 30, 30, 45, 60], start=10)
]


def benchmark(spark, texts: list, ids=None):
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    return make_df(spark, rows, "item_id long, text string")


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_simhash_bits_match_weighted_majority_vote(spark):
    rng = random.Random(0)
    bags = [
        ([to_signed_int64(rng.getrandbits(64)) for _ in range(size)],)
        for size in (1, 2, 7, 200)
    ]
    hashes_col = transform("terms", lambda term: xxhash64(term))
    df = make_df(spark, bags, "terms array<long>").select(
        "terms", hashes_col, simhash(col("terms"))
    )
    for terms, hashes, fingerprint in df.collect():
        pairs = list(zip(terms, hashes, strict=True))
        votes = [
            sum(t % 16 * (1 if h >> bit & 1 else -1) for t, h in pairs)
            for bit in range(64)
        ]
        assert fingerprint == to_signed_int64(
            sum(1 << bit for bit in range(64) if votes[bit] > 0)
        )


@pytest.mark.parametrize(("radius", "n_blocks"), [(17, 6), (3, 4), (6, 3)])
def test_join_returns_each_pair_within_hamming_radius_once(spark, radius, n_blocks):
    rng = random.Random(0)
    items = [rng.getrandbits(64) for _ in range(20)]
    windows = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        for item in items
        for n_flips in [*range(radius + 3), *[radius] * 20]
    ]
    schema = "{} long, size int, {} long"
    matches_df = join_within_radius(
        make_df(
            spark,
            [(n, 9, to_signed_int64(w)) for n, w in enumerate(windows)],
            schema.format("n", "fingerprint"),
        ),
        make_df(
            spark,
            [(n, 9, to_signed_int64(i)) for n, i in enumerate(items)],
            schema.format("item", "item_fingerprint"),
        ),
        MatchConfig(radius=radius, n_blocks=n_blocks),
    )
    assert sorted(matches_df.select("n", "item").collect()) == [
        (window_id, item_id)
        for window_id, window in enumerate(windows)
        for item_id, item in enumerate(items)
        if (window ^ item).bit_count() <= radius
    ]


def test_similarities_match_brute_force_window_search(spark, as_if_huge):
    generator = TextGenerator()
    items = [
        *BENCHMARK_ITEMS,
        "la la la " * 5 + BENCHMARK_ITEMS[0],
        f"{BENCHMARK_ITEMS[1]} {generator.text(10)}",
    ]
    snippets = [*items, *(generator.edited(item, len(item) // 120) for item in items)]
    snippets += [
        BENCHMARK_ITEMS[3].upper().replace(" ", ",\n"),
        BENCHMARK_ITEMS[4][:100],
        generator.edited(BENCHMARK_ITEMS[4], 25),
        "",
    ]
    snippets += [
        " ".join(reversed(BENCHMARK_ITEMS[2].split())),
        f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[3]}",
        "la " * 40,
    ]
    texts = [
        f"{generator.text(n % 3 * 20)} {snippet} {generator.text(n % 2 * 20)}"
        for n, snippet in enumerate(snippets)
    ]

    rows = collect_sorted_by_id(
        flag_contaminated(documents(spark, texts), benchmark(spark, items))
    )
    for row, scores in zip(
        rows, plain.best_window_similarities(texts, items), strict=True
    ):
        assert row.item_ids == [
            item_id for item_id, score in enumerate(scores) if score >= 0.5
        ]
        assert row.similarity == (
            pytest.approx(max(scores)) if row.contaminated else None
        )
    assert [row.contaminated for row in rows] == [True] * 15 + [False] * 4 + [
        True,
        False,
    ]


def test_detects_item_at_any_offset_in_long_text(spark):
    texts = [
        f"{'pad ' * offset}{BENCHMARK_ITEMS[4]} end" for offset in range(955, 1090, 3)
    ]
    assert (
        drop_contaminated(
            documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = f"{TextGenerator().text(200_000)} {BENCHMARK_ITEMS[0]}"
    texts = [None, "", long_text, BENCHMARK_ITEMS[1], BENCHMARK_ITEMS[1], "to be"]
    ids = [0, 1, 2, 3, 3, None]
    docs = with_extra_columns(
        documents(spark, texts, ids), "similarity id_hash words size place"
    )
    items = benchmark(
        spark,
        [BENCHMARK_ITEMS[0], *[BENCHMARK_ITEMS[1]] * 3, None, "", "to be"],
        [None, 8, 7, 7, 1, 2, 3],
    )
    items = with_extra_columns(items, "doc_id item size")
    assert [
        (r.contaminated, r.item_ids, r.id_hash)
        for r in collect_sorted_by_id(flag_contaminated(docs, items))
    ] == [
        (item_ids is not None, item_ids or [], "mine")
        for item_ids in (None, None, [], [7, 8], [7, 8], None)
    ]
    clean_rows = collect_sorted_by_id(docs)[:2] + collect_sorted_by_id(docs)[5:]
    assert collect_sorted_by_id(drop_contaminated(docs, items)) == clean_rows


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
