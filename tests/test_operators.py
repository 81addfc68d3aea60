"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountlens.operators import graphs, joins, skew
from accountlens.operators.graphs import connected_components, find_nearest_sources
from accountlens.operators.percentiles import exact_percentiles
from accountlens.operators.running import (
    Running,
    Span,
    with_position,
    with_running_aggregates,
)
from accountlens.sources.scratch import Scratch
from tests.support import AT_SCALE_SETTINGS, rows_of, session_settings, shuffled_rows

FUNCTIONS = {F.sum: sum, F.min: min, F.max: max}
SPANS = {
    Span.BEFORE: lambda other, current: other < current,
    Span.THROUGH: lambda other, current: other <= current,
    Span.ONWARD: lambda other, current: other >= current,
    Span.AFTER: lambda other, current: other > current,
    Span.WHOLE: lambda other, current: True,
}


@pytest.fixture
def lopsided(spark, monkeypatch):
    """Return a skewed DataFrame of 30,000 rows, a third of which are exact duplicates with hot key 0."""
    monkeypatch.setattr(skew, "MAX_KEY_ROWS", 1000)
    monkeypatch.setattr(skew, "PROBED_SHARE", 0.1)
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    return spark.range(30_000, numPartitions=32).select(key.alias("key"))


def generate_graph_edges() -> list[tuple[int, int]]:
    """Generate edges for a long path, a cycle, a star and a random graph, with randomly permuted node IDs."""
    rng = random.Random(5)
    path = [(node, node + 1) for node in range(300)]
    cycle = [(400 + i, 400 + (i + 1) % 21) for i in range(21)]
    star = [(500, leaf) for leaf in range(501, 700)]
    random_edges = {tuple(sorted(rng.sample(range(700, 800), 2))) for _ in range(110)}
    node_ids = rng.sample(range(800), 800)
    return [
        (node_ids[u], node_ids[v]) for u, v in (*path, *cycle, *star, *random_edges)
    ]


def bellman_ford(
    edges: list[tuple[int, int, int]], sources: list[int]
) -> dict[int, tuple[int, int]]:
    """Return each reachable node's shortest distance and nearest source by relaxing all edges until convergence."""
    best = {source: (0, source) for source in sources}
    previous = None
    while best != previous:
        previous = dict(best)
        for u, v, length in edges:
            for start, end in ((u, v), (v, u)):
                if start in best:
                    candidate = (best[start][0] + length, best[start][1])
                    best[end] = min(best.get(end, candidate), candidate)
    return best


@pytest.mark.parametrize("block_size", [None, 1, 7])
def test_running_aggregates_do_not_depend_on_block_size(spark, block_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), step, rng.choice([None, *range(-5, 6)]))
        for step in range(-40, 40)
    ]
    specs = [(function, frame) for function in FUNCTIONS for frame in SPANS]

    def expected(key, step, function, frame):
        values = [
            value
            for group, other, value in rows
            if group == key and SPANS[frame](other, step)
        ]
        non_null = [value for value in values if value is not None]
        return FUNCTIONS[function](non_null) if non_null else None

    result = with_running_aggregates(
        spark.createDataFrame(rows, "key string, step int, value int"),
        ["key"],
        ["step"],
        F.floor(F.col("step") / block_size) if block_size else None,
        **{
            f"{function.__name__}_{frame.name}": Running(
                function, F.col("value"), frame
            )
            for function, frame in specs
        },
    )
    assert Counter(rows_of(result)) == Counter(
        (*row, *(expected(*row[:2], *spec) for spec in specs)) for row in rows
    )


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(3000).select(
        (F.col("id") % 3 == 0).alias("group"),
        (F.col("id") * 7919 % 3001).alias("value"),
    )
    with session_settings(spark, AT_SCALE_SETTINGS):
        numbered = rows_of(with_position(df, ["group"], [F.col("value")]))
    assert [position for _, _, position in numbered] == [
        *range(1, 2001),
        *range(1, 1001),
    ]


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(2)
    values = [int(rng.paretovariate(0.5)) * rng.choice([1, 1, -1]) for _ in range(500)]
    rows = [(None, value) for value in [*values, None]] + [("single", 7)]
    df = spark.createDataFrame(rows, "key string, size bigint")
    quantiles = {"lowest": 0.0, "p50": 0.5, "p99": 0.99, "highest": 1.0}
    null_key_stats, singleton_stats = rows_of(
        exact_percentiles(df, ["key"], "size", quantiles)
    )
    assert null_key_stats[1:] == pytest.approx(
        (500, *np.quantile(values, list(quantiles.values())), max(values))
    )
    assert singleton_stats == ("single", 1, 7, 7, 7, 7, 7)


def test_replicated_rows_are_numbered_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_PER_CHUNK", 4)
    monkeypatch.setattr(joins, "MAX_COPIES_IN_PLACE", 7)
    with shuffled_rows(spark) as shuffle_counts:
        replicated = rows_of(joins.replicate_rows(spark.range(1, 10), F.col("id")))
    assert replicated == [
        (copies, copy) for copies in range(1, 10) for copy in range(1, copies + 1)
    ]
    assert sum(shuffle_counts) == 2 + 3


def test_detects_only_hot_keys(lopsided):
    assert rows_of(skew.find_hot_keys(lopsided, "key"), "key") == [(0,)]
    assert skew.find_hot_keys(lopsided.filter("key > 0"), "key") is None


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, lopsided):
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"), F.explode(F.lit(["x", "y"]))
    )
    with session_settings(spark, AT_SCALE_SETTINGS):
        joined = skew.salted_join(
            lopsided, lookup_df, "key", skew.find_hot_keys(lopsided, "key")
        )
        rows = rows_of(joined.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in rows] == rows_of(lopsided.join(lookup_df, "key"))
    hot_rows_per_task = Counter(task for key, _, task in rows if key == 0)
    assert max(hot_rows_per_task.values()) < hot_rows_per_task.total() / 2


def test_salt_count_is_capped_by_parallelism(spark, lopsided):
    hot_keys = spark.createDataFrame([(0, 10**12)], "key bigint, shares bigint")
    assert (
        skew.salted_join(lopsided, spark.range(1).toDF("key"), "key", hot_keys).count()
        == 10_000
    )


def test_skew_split_processes_each_row_once(lopsided):
    counts = skew.apply_with_skew_split(
        lopsided, "key", lambda df, hot: df.groupBy(F.lit(hot).alias("hot")).count()
    )
    assert rows_of(counts) == [(False, 20_000), (True, 10_000)]


def test_aqe_splits_skewed_join_against_aggregate(spark, lopsided, capsys):
    low_skew_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, AT_SCALE_SETTINGS | low_skew_thresholds):
        joined = joins.skew_join(
            lopsided.withColumn("ballast", F.rand(1)),
            lopsided.groupBy("key").count(),
            "key",
        )
        assert len(joined.collect()) == 30_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_connected_components(spark):
    edges = generate_graph_edges()
    expected = bellman_ford(
        [(*edge, 0) for edge in edges], [node for edge in edges for node in edge]
    )
    actual = dict(
        rows_of(
            connected_components(
                spark.createDataFrame(edges, "node int, neighbour int")
            )
        )
    )
    assert actual.keys() == expected.keys()
    assert all(
        expected[component] == expected[node] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len(set(expected.values()))


def assert_nearest(
    spark, edges: list[tuple[int, int, int]], sources: list[int]
) -> None:
    actual = find_nearest_sources(
        spark.createDataFrame(edges, "node int, neighbour int, length int"),
        spark.createDataFrame([(source,) for source in sources], "node int"),
    )
    assert {
        node: (distance, source) for node, distance, source in rows_of(actual)
    } == bellman_ford(edges, sources)


def test_nearest_sources(spark):
    edges = [(u, v, 1 + (u + v) % 2) for u, v in generate_graph_edges()]
    assert_nearest(
        spark, edges, list({edges[index][0] for index in (0, 200, 305, 330, 540, 560)})
    )


def test_deep_tree_converges_in_few_iterations(spark):
    rng = random.Random(3)
    tree = [(rng.randrange(max(0, node - 4), node), node, 1) for node in range(1, 2000)]
    with patch.object(
        graphs, "_improved", side_effect=graphs._improved
    ) as improved_spy:
        assert_nearest(spark, tree, [0])
    assert improved_spy.call_count < 25


def test_converged_components_are_not_rewritten(spark, monkeypatch):
    ladder = [(rung, rung + 100, 1) for rung in range(14)] + [
        (n, n + 1, 1) for n in (*range(13), *range(100, 113))
    ]
    cycle = [(200 + i, 200 + (i + 1) % 3, 1) for i in range(3)]
    bipartite = [
        (hub, node, 1) for hub in (1000, 1001, 1002) for node in range(2000, 2500)
    ]
    row_counts, original_store = [], Scratch.store

    def store_and_count(scratch, df):
        stored = original_store(scratch, df)
        row_counts.append(stored.count())
        return stored

    monkeypatch.setattr(Scratch, "store", store_and_count)
    assert_nearest(spark, ladder + cycle + bipartite, [0, 200, 1000])
    # Each of the last iterations writes one rung of the ladder graph, and possibly a node reached by a corner shortcut.
    assert max(row_counts[-9:]) <= 3
