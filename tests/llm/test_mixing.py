"""Tests for source mixing with Pfair (proportionate-fair) scheduling."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from fleetgen.llm.mixing import mix_sources, pfair_schedule, tempered_weights
from tests.llm.corpora import TextGenerator, documents, with_extra_columns

WEIGHTS = {"web": 0.5, "books": 0.35, None: 0.15}


def collect_by_position(mix_df) -> list:
    return sorted(mix_df.collect(), key=lambda row: row.position)


@pytest.fixture(scope="module")
def docs(spark):
    generator = TextGenerator()
    texts = [generator.text(generator.random.randint(1, 60)) for _ in range(300)]
    return documents(spark, texts, sources=["web"] * 210 + ["books"] * 60 + [None] * 30)


@pytest.fixture(scope="module")
def mix(docs):
    return collect_by_position(mix_sources(docs, WEIGHTS, block_chars=500))


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_schedules_blocks_within_windows_with_lag_below_one_block(weights):
    block_counts = Counter()
    for entry in pfair_schedule(weights):
        assert (
            entry.release <= entry.slot < entry.deadline
            and entry.turn == block_counts[entry.source]
        )
        block_counts[entry.source] += 1
        for source, weight in enumerate(weights):
            assert (
                abs(
                    block_counts[source]
                    - Fraction((entry.slot + 1) * weight, sum(weights))
                )
                < 1
            )
    assert [block_counts[source] for source in range(len(weights))] == weights


def test_every_prefix_matches_weights_within_one_block(mix):
    char_counts = Counter()
    for chunk in mix:
        assert (
            chunk.position == char_counts.total()
            and chunk.slot == chunk.position // 500
        )
        assert chunk.release <= chunk.slot < chunk.deadline
        char_counts[chunk.source] += len(chunk.text)
        assert all(
            abs(char_counts[s] - weight * char_counts.total()) < 500
            for s, weight in WEIGHTS.items()
        )


def test_first_epoch_contains_all_documents_complete_and_shuffled(docs, mix):
    reconstructed = defaultdict(str)
    for chunk in mix:
        if chunk.epoch == 0:
            assert chunk.piece_start == len(reconstructed[chunk.doc_id])
            reconstructed[chunk.doc_id] += chunk.text
    assert reconstructed == {row.doc_id: row.text for row in docs.collect()}
    assert [doc_id for doc_id in reconstructed if doc_id < 210] != list(range(210))
    assert sum(c.piece_chars for c in mix if c.source == "web" and c.epoch > 0) < 500


def test_mix_is_independent_of_partitioning(docs, mix, configure, as_if_huge):
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_by_position(mix_sources(docs.repartition(5), WEIGHTS, block_chars=500))
        == mix
    )


def test_plan_shuffles_texts_only_once(docs, as_if_huge, capsys):
    mix_sources(docs, WEIGHTS).explain()
    plan_above_scan = capsys.readouterr().out.partition("LocalTableScan [doc_id")[0]
    assert plan_above_scan.count("Exchange hashpartitioning") == 1


def test_spreads_duplicate_rows_across_positions_and_partitions(spark, as_if_huge):
    ids = [*range(1, 301), *[0] * 900]
    docs = documents(spark, [f"text {doc_id:03}" for doc_id in ids], ids)
    mix = collect_by_position(
        mix_sources(docs).withColumn("task", spark_partition_id())
    )
    first_epoch = [chunk for chunk in mix if chunk.epoch == 0]
    assert [chunk.position for chunk in first_epoch] == list(range(0, 8 * 1200, 8))
    assert Counter(chunk.doc_id for chunk in first_epoch) == Counter(ids)

    duplicates = [chunk for chunk in first_epoch if chunk.doc_id == 0]
    assert max(Counter(chunk.task for chunk in duplicates).values()) < 450
    assert all(
        n < 260
        for n in Counter(chunk.position // 2400 for chunk in duplicates).values()
    )
    assert collect_by_position(mix_sources(docs.repartition(5))) == [
        chunk[:-1] for chunk in mix
    ]


def test_stops_source_at_max_epochs_and_excludes_zero_weight_source(spark):
    docs = documents(
        spark, ["x" * 100, "y" * 10, "z"], sources=["large", "small", "unwanted"]
    )
    weights = {"large": 1, "small": 1, "unwanted": 0, "absent": 5}
    mix = collect_by_position(mix_sources(docs, weights, block_chars=10, max_epochs=2))
    assert "".join(chunk.text[0] for chunk in mix) == "xyxy" + "x" * 8
    assert {chunk.target_weight for chunk in mix} == {0.5}


def test_tempered_weights_upsample_small_sources_up_to_cap():
    sizes = {"large": 1600, "small": 400, "tiny": 1}
    assert tempered_weights(sizes, 0.5, 3, parts=2403) == {
        "large": 1600,
        "small": 800,
        "tiny": 3,
    }


def test_assigns_positions_to_edge_case_rows_and_preserves_extra_columns(spark):
    texts = [None, "", "é" * 200_000, "same", "same", "no id"]
    ids = [0, 1, 2, 3, 3, None]
    extra_cols = (
        "slot mix_extent mix_bucket mix_lot mix_row chars bucket start turn row count"
    )
    mix = collect_by_position(
        mix_sources(
            with_extra_columns(documents(spark, texts, ids), extra_cols), max_epochs=1
        )
    )
    char_counts = Counter()
    for chunk in mix:
        assert (
            chunk.position == char_counts.total()
            and chunk.mix_extent == chunk.start == "mine"
        )
        char_counts[chunk.doc_id] += chunk.piece_chars
    assert char_counts == {0: 1, 1: 1, 2: 200_000, 3: 8, None: 5}
    assert [chunk.text for chunk in mix if chunk.doc_id == 0] == [None]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, [])).collect() == []


def test_rejects_weights_with_long_schedule_period(docs):
    with pytest.raises(ValueError, match="round them"):
        mix_sources(docs, {"web": 1 / 3, "books": 0.5})
