"""Stable topological ordering of each conversation's tool calls, using only aggregations and joins.

Both parts of a call's sort key are maxima over its dependency paths: the latest turn on any path, and the length of the
longest path within that turn. They are computed by iteratively propagating values along *routes*. A route links a call
to a direct or transitive dependency (``needed``), and tracks the path ``length`` and the maximum ``value`` seen so far.
A conversation is never collected into a single task.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.operators.joins import skew_join, union_all
from accountlens.sources.scratch import materialize

CALL_KEY = ["conversation", "call_id"]
DEPENDENCY_KEY = ["conversation", "needed"]
MAX_LONG = 2**63 - 1


def add_dependency_order(calls: DataFrame) -> DataFrame:
    """Add the turn at which each call is ``due`` and its topological ``level`` within that turn.

    ``calls`` has one row per ``conversation`` and ``call_id``, with its ``turn`` and ``depends_on`` ids. A call is
    never due before its dependencies. Its level is ``MAX_LONG`` if it is blocked by a cycle, and ``dangling`` flags a
    dependency on an unknown id. Conversations that are already in order skip the iterative steps.
    """
    dependencies = calls.select(
        *CALL_KEY, F.col("turn").alias("due"), F.explode("depends_on").alias("needed")
    )
    edges = materialize(
        skew_join(
            dependencies,
            calls.select(*CALL_KEY, "turn").toDF(*DEPENDENCY_KEY, "needed_due"),
            DEPENDENCY_KEY,
        )
    )
    out_of_order = (
        edges.filter(F.col("needed_due") >= F.col("due"))
        .select("conversation")
        .distinct()
    )
    resolved_edges = edges.filter(F.col("needed_due").isNotNull())
    updated_edges = materialize(
        _propagate_due_turns(
            materialize(
                skew_join(resolved_edges, out_of_order, "conversation", "left_semi")
            )
        )
    )

    partial_results = [
        updated_edges.select(*CALL_KEY, "due"),
        _compute_topological_levels(
            updated_edges.filter(F.col("needed_due") == F.col("due"))
        ),
        edges.filter(F.col("needed_due").isNull()).select(
            *CALL_KEY, F.lit(True).alias("dangling")
        ),
    ]
    defaults = {"due": F.col("turn"), "level": F.lit(0), "dangling": F.lit(False)}
    ordering = (
        union_all(partial_results)
        .groupBy(*CALL_KEY)
        .agg(*(F.max(name).alias(name) for name in defaults))
    )
    return calls.join(ordering, CALL_KEY, "left").withColumns(
        {name: F.coalesce(name, defaults[name]) for name in defaults}
    )


def _propagate_due_turns(edges: DataFrame) -> DataFrame:
    """Raise the due turn of both endpoints of each edge to the latest turn among their transitive dependencies."""
    routes = edges.select(
        *CALL_KEY,
        "needed",
        F.lit(0).alias("length"),
        F.greatest("due", "needed_due").alias("value"),
    )
    latest_turns = (
        union_all([routes, *_iter_flagged_routes(routes, "rose")])
        .groupBy(*CALL_KEY)
        .agg(F.max("value"))
    )
    for join_keys, due_col in ((CALL_KEY, "due"), (DEPENDENCY_KEY, "needed_due")):
        edges = skew_join(edges, latest_turns.toDF(*join_keys, "latest"), join_keys)
        edges = edges.withColumn(due_col, F.coalesce("latest", due_col)).drop("latest")
    return edges


def _compute_topological_levels(edges: DataFrame) -> DataFrame:
    """Compute each call's longest path length. As in Kahn's algorithm, a route that never ends indicates a cycle."""
    edge_length = F.lit(1).cast("bigint")
    routes = edges.select(
        *CALL_KEY, "needed", edge_length.alias("length"), edge_length.alias("value")
    )
    all_ended = F.count_if(F.isnull("ended")) == F.count("ended")
    level = F.when(all_ended, F.max("value")).otherwise(MAX_LONG)
    return (
        union_all([routes, *_iter_flagged_routes(routes, "ended")])
        .groupBy(*CALL_KEY)
        .agg(level.alias("level"))
    )


def _iter_flagged_routes(routes: DataFrame, flag_col: str) -> Iterator[DataFrame]:
    """Advance the routes until convergence, yielding those with ``flag_col`` set after each iteration.

    A conversation has converged once it has no flagged routes or no open routes left.
    """
    is_active = F.bool_or(flag_col) & (F.count("needed") > 0)
    while True:
        routes = materialize(_advanced(routes))
        yield routes.filter(flag_col)
        active_conversations = (
            routes.groupBy("conversation")
            .agg(is_active.alias("goes_on"))
            .filter("goes_on")
            .drop("goes_on")
        )
        if active_conversations.isEmpty():
            return
        routes = skew_join(routes, active_conversations, "conversation", "left_semi")


def _advanced(routes: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, updating each route's value from its target call.

    A route has ``ended`` if its target has no remaining dependencies. If the target has exactly one, the route jumps to
    it. Jumps double in length, so chains and trees take a logarithmic number of iterations and no extra rows.
    """
    next_hop = F.max(F.struct("needed", "length"))
    has_branches = F.min("needed") != F.max("needed")
    targets = (
        routes.groupBy(*CALL_KEY)
        .agg(F.max("value"), next_hop, has_branches)
        .toDF(*DEPENDENCY_KEY, "reached", "onward", "forks")
    )
    # Only a route caught in a cycle can overflow, and its length is never used.
    candidate_value, extended_length = (
        F.try_add("length", addend) for addend in ("reached", "onward.length")
    )
    return skew_join(routes, targets, DEPENDENCY_KEY).select(
        *CALL_KEY,
        F.when(F.col("forks"), F.col("needed"))
        .otherwise(F.col("onward.needed"))
        .alias("needed"),
        F.when(~F.col("forks"), extended_length)
        .otherwise(F.col("length"))
        .alias("length"),
        F.greatest("value", candidate_value).alias("value"),
        (candidate_value > F.col("value")).alias("rose"),
        (F.isnotnull("needed") & F.isnull("onward.needed")).alias("ended"),
    )
