"""Tests for distributed joins, ranking and graph operators against reference implementations."""

import random
import statistics
from itertools import product

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from fleetgen.operators import graph, joins, ranking
from fleetgen.operators.registry import RegistryError, validate_registry
from fleetgen.schemas import LONG, PLANTS_SCHEMA, STRING, record
from tests.rows import make_df, to_tuples, to_sorted_tuples


def numbers(*columns: str, rows):
    return make_df(record(**dict.fromkeys(columns, LONG)), rows)


def test_broadcast_size_estimate_includes_string_length(configure):
    configure({joins.BROADCAST_LIMIT_SETTING: "1000"})
    schema = record(key=LONG, text=STRING)
    assert joins.fits_broadcast(make_df(schema, [(1, "short"), (2, None)]))
    assert not joins.fits_broadcast(make_df(schema, [(1, "long" * 250)]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(as_if_huge, how):
    df = numbers("key", rows=[(1,)] * 40 + [(2,), (3,), (None,)])
    lookup = numbers("key", "label", rows=[(1, 10), (2, 20), (4, 40)])
    assert to_sorted_tuples(
        joins.lookup_join(df, lookup, ["key"], how)
    ) == to_sorted_tuples(df.join(lookup, "key", how))


def test_salting_distributes_identical_rows_across_partitions(spark, as_if_huge):
    df = spark.range(6400, numPartitions=64).selectExpr("1L AS key")
    joined = joins.lookup_join(df, numbers("key", rows=[(1,)]), ["key"])
    partition_sizes = dict(to_tuples(joined.groupBy(spark_partition_id()).count()))
    assert (
        sum(partition_sizes.values()) == 6400
        and max(partition_sizes.values()) < 6400 / 3
    )


def test_only_hot_keys_are_salted(spark, as_if_huge):
    df = spark.range(900).selectExpr("id", "IF(id < 300, -1, id div 2) AS key")
    joined = joins.lookup_join(df, spark.range(-1, 500).toDF("key"), ["key"])
    partitions_per_key = (
        joined.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert joined.count() == 900 and to_sorted_tuples(
        partitions_per_key.filter("count > 1"), "key"
    ) == [(-1,)]


@pytest.mark.parametrize(
    ("n_words", "most_others"), [(joins.FILTER_WORDS, 5), (8, 2000)]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, n_words, most_others):
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    filtered = joins.bloom_filter_matches(
        spark.range(-5000, 5000), spark.range(-50, 50), ["id"]
    )
    ids = [row.id for row in filtered.collect()]
    assert (
        set(range(-50, 50)) <= set(ids)
        and len(set(ids)) == len(ids) <= 100 + most_others
    )


def test_tiled_join_produces_each_pair_once():
    sizes = {0: (23, 23), 1: (1, 9), 2: (14, 2)}
    left, right = (
        numbers(
            "key",
            name,
            "n_left",
            "n_right",
            rows=[
                (key, n, *size)
                for key, size in sizes.items()
                for n in range(size[side])
            ],
        )
        for side, name in enumerate("ab")
    )
    expected = [
        (key, *pair)
        for key, size in sizes.items()
        for pair in product(*map(range, size))
    ]
    assert (
        to_sorted_tuples(joins.tiled_join(left, right, ["key"], "a", "b", tile_size=4))
        == expected
    )


@pytest.mark.parametrize("n_rows", [0, 3, 500])
def test_rows_are_numbered_across_partitions(as_if_huge, n_rows):
    rng = random.Random(0)
    values = [rng.choice([7, rng.randrange(100)]) for _ in range(n_rows)]
    numbered = ranking.with_global_row_number(
        numbers("value", rows=zip(values)), [desc("value")], "row_no"
    )
    assert to_sorted_tuples(numbered, "row_no", "value") == list(
        enumerate(sorted(values)[::-1], start=1)
    )


def test_peer_statistics_are_exact():
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(-3, 9) for _ in range(size)] for size in (1, 2, 3, 10, 51)
    }
    df = numbers(
        "size", "value", rows=[(size, v) for size in groups for v in groups[size]]
    )
    expected = [
        (
            size,
            value,
            1 + sum(p > value for p in peers),
            statistics.median(peers),
            max(peers),
        )
        for size, peers in groups.items()
        for value in sorted(peers)
    ]
    assert (
        to_sorted_tuples(ranking.with_peer_statistics(df, ["size"], "value"))
        == expected
    )


def test_resolve_chains_handles_any_depth_and_detects_cycles():
    rng = random.Random(0)
    long_chain = {node: node + 1 for node in range(100, 170)}
    chain_into_cycle = {node: node + 1 for node in range(200, 240)} | {240: 235}
    random_edges = {node: rng.randrange(45) for node in range(40)}
    successors = random_edges | long_chain | chain_into_cycle | {99: 99}

    def resolve_chain(node: int) -> tuple:
        for n_steps in range(len(successors) + 1):
            if node not in successors:
                return node, n_steps
            node = successors[node]
        return None, None

    chains = graph.resolve_chains(numbers("node", "successor", rows=successors.items()))
    assert to_sorted_tuples(chains) == [
        (node, *resolve_chain(node)) for node in sorted(successors)
    ]


def test_connected_components_are_labelled_with_min_node_id():
    rng = random.Random(0)
    path = rng.sample(range(100, 160), 60)
    edges = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(40)}
    edges |= {tuple(sorted(path[n : n + 2])) for n in range(59)}
    edges |= {(n, 300) for n in range(200, 230)}

    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for low, high in edges:
            labels[low] = labels[high] = min(labels[low], labels[high])
    components = graph.connected_components(numbers("low", "high", rows=edges))
    assert to_sorted_tuples(components) == sorted(labels.items())


def test_validate_registry_rejects_duplicate_ids_and_names():
    validate_registry(
        make_df(PLANTS_SCHEMA, [(1, "Mill"), (2, "MILL"), (3, "Mill "), (4, "1")])
    )
    with pytest.raises(RegistryError, match="2 rows with plant_id '1'"):
        validate_registry(make_df(PLANTS_SCHEMA, [(1, "Mill"), (1, "Weir")]))
    with pytest.raises(RegistryError, match="2 rows with plant_name 'Mill'"):
        validate_registry(make_df(PLANTS_SCHEMA, [(1, "Mill"), (2, "Mill")]))
