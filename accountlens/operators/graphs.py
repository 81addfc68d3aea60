"""Algorithms on undirected graphs, represented as DataFrames of edges from ``node`` to ``neighbour``.

Each iteration uses aggregates and joins, so a high-degree node's edges are never collected in one task. Every
iteration is materialized, which truncates lineage and limits recomputation after executor loss to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.operators.joins import skew_join
from accountlens.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by one representative node.

    Uses randomised contraction (Bögeholz et al., "In-database connected component analysis"). In each iteration, every
    node merges into the node with the smallest hash among itself and its neighbours. The graph shrinks by a constant
    factor regardless of topology, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    On alternate iterations, leaf nodes always merge into their neighbour, which collapses any star in one step.
    """
    scratch = Scratch(edges.sparkSession)
    edges = scratch.store(_normalize_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = scratch.store(_choose_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        for end in ("node", "neighbour"):
            edges = (
                skew_join(edges, mapping.toDF(end, "component"), end)
                .drop(end)
                .withColumnRenamed("component", end)
            )
        edges = scratch.store(_normalize_edges(edges))

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        resolved = skew_join(
            previous_mapping, components.toDF("component", "final"), "component"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each reachable ``node``; ties go to the smallest source.

    ``edges`` must be distinct with a positive ``length``, and ``sources`` must be unique by ``node``. Each iteration
    relaxes only the routes ending at nodes that improved in the previous one, and writes only the improvements, so
    converged parts of the graph cost just a scan.

    Routes are initialized from the edges. Tree contraction (Miller and Reif) adds progressively longer shortcuts until
    nothing is left to contract, so chains of any length or branching take a logarithmic number of iterations.
    """
    spark = edges.sparkSession
    node = F.col("node")
    neighbour = F.col("neighbour")
    route_scratch = Scratch(spark)
    distance_scratch = Scratch(spark)
    edge_route = _route_struct(
        neighbour, node, neighbour, F.col("length").cast("bigint"), neighbour
    )
    routes = route_scratch.store(
        _symmetrize_edges(edges).select(
            node, edge_route.alias("route"), F.lit(True).alias("changed")
        )
    )
    initial_best = F.struct(
        F.lit(0).cast("bigint").alias("distance"), node.alias("source")
    )
    frontier = distance_scratch.store(sources.select(node, initial_best.alias("best")))
    contracting = True

    with route_scratch:
        while not frontier.isEmpty():
            valid_routes = route_scratch.everything(routes).filter(
                "changed AND route IS NOT NULL"
            )
            frontier = distance_scratch.store(
                _improved(frontier, valid_routes, distance_scratch.everything(frontier))
            )
            if contracting:
                routes = route_scratch.store(
                    _contract_routes(routes.filter("route IS NOT NULL"))
                )
                contracting = not routes.filter("changed").isEmpty()
    return (
        distance_scratch.everything(frontier)
        .groupBy(node)
        .agg(F.min("best").alias("best"))
        .select(node, "best.*")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    return (
        non_loop_edges.select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "neighbour")
    backward = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    attribute_cols = [
        column for column in edges.columns if column not in ("node", "neighbour")
    ]
    return edges.select(F.inline(F.array(forward, backward)), *attribute_cols)


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(end: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), end).alias("rank"), F.col(end).alias("id")
        )

    can_target_self = (F.count("*") > 1) | F.lit(seed % 2 == 0)
    target = F.least(
        F.when(can_target_self, rank_by_hash("node")), F.min(rank_by_hash("neighbour"))
    )
    return _symmetrize_edges(edges).groupBy("node").agg(target["id"].alias("component"))


def _route_struct(
    first_step: Column, last_step: Column, end: Column, length: Column, lowest: Column
) -> Column:
    """Build a path struct: its second, penultimate and end nodes, its length and its smallest node after the start."""
    steps = first_step.alias("first_step"), last_step.alias("last_step")
    return F.struct(
        *steps, end.alias("end"), length.alias("length"), lowest.alias("lowest")
    )


def _improved(frontier: DataFrame, routes: DataFrame, found: DataFrame) -> DataFrame:
    """Relax the routes ending at ``frontier`` and return the nodes whose new ``best`` improves on ``found``."""
    frontier_routes = skew_join(
        routes.select("node", "route.end", "route.length"),
        frontier.toDF("end", "known"),
        "end",
        "inner",
    )
    candidate = F.struct(
        (F.col("known.distance") + F.col("length")).alias("distance"), "known.source"
    )
    candidates = frontier_routes.groupBy("node").agg(F.min(candidate).alias("best"))
    current_best = (
        found.join(candidates, "node", "left_semi")
        .groupBy("node")
        .agg(F.min("best").alias("held"))
    )
    return (
        candidates.join(current_best, "node", "left")
        .filter(F.isnull("held") | (F.col("best") < F.col("held")))
        .drop("held")
    )


def _contract_routes(routes: DataFrame) -> DataFrame:
    """Extend each route that has exactly one continuation. Routes that dead-end or would form a cycle become null."""
    # At most one outgoing route backtracks, so more than two implies a branch and the routes need not be collected.
    outgoing = F.when(
        F.count("*") <= 2, F.array_distinct(F.array(F.min("route"), F.max("route")))
    )
    adjacency = routes.groupBy(F.col("node").alias("end")).agg(outgoing.alias("ways"))

    route = F.col("route")
    num_continuations = F.array_size("ways_onward")
    continuation = F.get("ways_onward", 0)
    length = route["length"] + continuation["length"]
    lowest = F.least(route["lowest"], continuation["lowest"])
    extended = _route_struct(
        route["first_step"],
        continuation["last_step"],
        continuation["end"],
        length,
        lowest,
    )
    changed = F.coalesce(num_continuations <= 1, F.lit(False))
    next_route = F.when(~changed, route).when(
        route["lowest"] != continuation["lowest"], extended
    )
    return (
        skew_join(routes.withColumn("end", route["end"]), adjacency, "end")
        .withColumn(
            "ways_onward",
            F.filter(
                "ways", lambda candidate: candidate["first_step"] != route["last_step"]
            ),
        )
        .select("node", next_route.alias("route"), changed.alias("changed"))
    )
