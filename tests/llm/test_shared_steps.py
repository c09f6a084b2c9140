"""Tests for the hashing and DataFrame utilities shared by corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from fleetgen.llm.batches import iter_text_slices
from fleetgen.llm.hashing import SortedHashIndex, word_hashes
from fleetgen.llm.tables import (
    most_frequent,
    salted_left_join,
    materialize,
    materialize_steps,
)
from tests.llm import plain
from tests.llm.corpora import make_df

HASHES = st.one_of(st.integers(0, 2**64 - 1), st.integers(0, 9), st.just(2**64 - 1))
FRAGMENTS = st.sampled_from(
    ["a", "A", "aaaaaaaa", "b", "é", "É", "\x00", " ", "\t", "\x0c", "\x1c", "["]
)


@given(st.lists(st.lists(FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=8))
def test_word_hashes_match_iff_words_match(texts):
    hashes, offsets = word_hashes(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in plain.tokenize_lowercase(text)]
    assert np.diff(offsets).tolist() == [len(plain.words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@given(st.sets(HASHES), st.lists(HASHES))
def test_sorted_hash_index_finds_only_indexed_hashes(indexed, probes):
    indexed = sorted(indexed)
    positions = SortedHashIndex(np.array(indexed, np.uint64)).find(
        np.array(indexed + probes, np.uint64)
    )
    assert positions.tolist() == [
        indexed.index(h) if h in indexed else len(indexed) for h in indexed + probes
    ]


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "abc", "d" * 30, "ef", "", "gh"])
    assert [len(texts[row_slice]) for row_slice in iter_text_slices(texts, 10)] == [
        3,
        3,
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(4000).selectExpr(
        "id", "IF(id < 3990, 0, id) AS key", "'mine' AS salt"
    )
    joined_df = salted_left_join(
        skewed_df,
        make_df(spark, [(0, "hot")], "key long, value string"),
        "key",
        col("id"),
    )
    partition_counts_df = (
        joined_df.filter("value = 'hot' AND salt = 'mine'")
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert joined_df.count() == 4000 and sum(counts) == 3990 and max(counts) < 2000


def test_most_frequent_respects_per_group_limit(spark):
    counts_df = spark.range(2000).selectExpr(
        "id", "id % 2 AS part", "IF(id < 20, 1000 - id, 1) AS count"
    )
    top_rows = most_frequent(counts_df, "id", 100, per=col("part")).collect()
    assert {row.id for row in top_rows} >= set(range(20))
    assert all(
        80 <= sum(row.part == part for row in top_rows) <= 100 for part in (0, 1)
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert all(
        str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialize_steps_deletes_only_its_own_intermediate_tables(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    input_df = materialize(spark.range(3))
    table_counts = []

    def double_ids(df):
        table_counts.append(len(list(tmp_path.glob("fleetgen-*"))))
        return materialize(df).selectExpr("2 * id AS id")

    result_df = materialize_steps(input_df, [double_ids] * 4)
    assert table_counts == [1, 2, 2, 2] and len(list(tmp_path.glob("fleetgen-*"))) == 2
    assert sorted(row.id for row in result_df.union(input_df).collect()) == [
        0,
        0,
        1,
        2,
        16,
        32,
    ]
