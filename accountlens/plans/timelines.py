"""Point-in-time experiment aggregates. An observation is an account number and an as-of time, such as a renewal date.

When a project's account numbers have few observations, the cheapest plan is to join each experiment to each
observation and filter by time range. Otherwise, experiments and observations are merged into one timeline and running
aggregates are computed in a single pass. Each account-project pair then replicates its smaller side: either the
project's experiments to the account number's timeline, or the account number's observations to the project's timeline.
All strategies give exact results.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.predicates import all_not_null
from accountlens.operators.joins import skew_join, union_all
from accountlens.operators.running import Running, Span, aggregate_as_of
from accountlens.operators.skew import (
    find_frequent_keys,
    find_hot_keys,
    salted_join,
    split_by_keys,
)
from accountlens.plans.experiments import (
    get_account_project_pairs,
    select_started_experiments,
)
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import EXPERIMENTS
from accountlens.sources.scratch import materialize

# Maximum observations per project, summed across its account numbers, for which the pairwise join is used.
MAX_PAIRED_MOMENTS = 32

# Offsets from the as-of time: the time itself, and the next representable timestamp.
NOW = timedelta(0)
JUST_AFTER = timedelta(microseconds=1)


class Measure(NamedTuple):
    """An aggregate over experiments created in ``[since, until)``, with both bounds relative to the as-of time."""

    function: Callable[[Column | str], Column]
    column: str
    since: timedelta | None
    until: timedelta | None


def count_between(since: timedelta | None, until: timedelta) -> Measure:
    """Build a measure counting experiments created in ``[since, until)``, with no lower bound if ``since`` is None."""
    return Measure(F.sum, "copies", since, until)


def latest_before(column: str, until: timedelta) -> Measure:
    """Build a measure for the maximum of ``column`` over experiments created before ``until``."""
    return Measure(F.max, column, None, until)


def earliest_from(column: str, since: timedelta) -> Measure:
    """Build a measure for the minimum of ``column`` over experiments created at or after ``since``."""
    return Measure(F.min, column, since, None)


class Timelines:
    """Timestamped ``experiments`` per account number, mapped through the pairs in ``account_projects``.

    If ``account_projects`` has a ``copies`` column, each experiment is weighted by it. If ``distinct`` is set,
    experiments are deduplicated by ``experiment_id``.
    """

    def __init__(
        self,
        account_projects: DataFrame,
        experiments: DataFrame,
        *,
        distinct: bool = False,
    ) -> None:
        account_projects = (
            account_projects
            if "copies" in account_projects.columns
            else _with_unit_weight(account_projects)
        )
        self._listed = account_projects.select("account_number", "project_id", "copies")
        self._rows = experiments.filter(F.col("created").isNotNull())
        self._experiments = (
            self._rows.dropDuplicates(["experiment_id"]) if distinct else self._rows
        )
        self._hot_projects = find_hot_keys(experiments, "project_id")

    def around(self, observations: DataFrame, **measures: Measure) -> DataFrame:
        """Add ``measures`` to the distinct rows of ``observations``, using their ``account_number`` and time ``at``.

        If no experiment matches, or the account number or time is null, counts are 0 and other measures are null.
        """
        required_cols = sorted(
            {"created", *(measure.column for measure in measures.values())} - {"copies"}
        )
        experiments = self._experiments.select("project_id", *required_cols)
        valid_df = observations.filter(all_not_null("account_number", "at"))
        observation_counts = valid_df.groupBy("account_number").agg(
            F.count("*").alias("moments")
        )
        pairs = skew_join(self._listed, observation_counts, "account_number", "inner")
        high_fanout_keys = find_frequent_keys(
            pairs, "project_id", MAX_PAIRED_MOMENTS, weight="moments"
        )

        partials = [
            self._paired(
                valid_df,
                split_by_keys(self._listed, high_fanout_keys, "project_id")[0],
                experiments,
                measures,
            )
        ]
        if high_fanout_keys is not None:
            account_routes, project_routes = self._routes(
                pairs, high_fanout_keys, len(_offsets(measures))
            )
            events = salted_join(
                experiments, project_routes, "project_id", self._hot_projects
            )
            partials.append(
                _compute_boundary_aggregates(
                    valid_df.join(account_routes, "account_number"),
                    events,
                    "timeline",
                    measures,
                )
            )

        return (
            union_all(
                [
                    observations,
                    *(df.select(*observations.columns, *measures) for df in partials),
                ]
            )
            .groupBy(*observations.columns)
            .agg(
                *(
                    measure.function(name).alias(name)
                    for name, measure in measures.items()
                )
            )
            .fillna(
                0,
                [
                    name
                    for name, measure in measures.items()
                    if measure.function is F.sum
                ],
            )
        )

    def _routes(
        self, pairs: DataFrame, high_fanout_keys: DataFrame, num_offsets: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the account-number-to-timeline and project-to-timeline mappings for high fan-out projects."""
        project_sizes = (
            skew_join(self._rows, high_fanout_keys, "project_id", "left_semi")
            .groupBy("project_id")
            .count()
        )
        key_by_account = F.col("count") <= F.col("moments") * num_offsets
        routes = materialize(skew_join(pairs, project_sizes, "project_id", "inner"))
        key_fields = F.when(key_by_account, F.col("account_number")), F.when(
            ~key_by_account, F.col("project_id")
        )
        routes = routes.withColumn("timeline", F.struct(*key_fields))

        def select_routes(key: str, is_replicated: Column) -> DataFrame:
            identity_routes = _with_unit_weight(
                routes.filter(~is_replicated).select(key, "timeline").distinct()
            )
            return (
                routes.filter(is_replicated)
                .select(key, "timeline", "copies")
                .unionByName(identity_routes)
            )

        return select_routes("account_number", ~key_by_account), select_routes(
            "project_id", key_by_account
        )

    def _paired(
        self,
        observations: DataFrame,
        account_projects: DataFrame,
        experiments: DataFrame,
        measures: dict[str, Measure],
    ) -> DataFrame:
        """Compute ``measures`` for low fan-out projects by joining each experiment to its project's observations."""
        boundary_cols = {
            offset: f"_end_{index}" for index, offset in enumerate(_offsets(measures))
        }
        joined_df = skew_join(account_projects, observations, "account_number", "inner")
        boundaries = joined_df.withColumns(
            {name: F.col("at") + offset for offset, name in boundary_cols.items()}
        )

        def in_period(measure: Measure) -> Column:
            started = (
                F.lit(True)
                if measure.since is None
                else F.col("created") >= F.col(boundary_cols[measure.since])
            )
            ended = (
                F.lit(False)
                if measure.until is None
                else F.col("created") >= F.col(boundary_cols[measure.until])
            )
            return started & ~ended

        values = {
            name: F.when(in_period(measure), F.col(measure.column))
            for name, measure in measures.items()
        }
        return (
            salted_join(experiments, boundaries, "project_id", self._hot_projects)
            .filter(reduce(or_, map(in_period, measures.values())))
            .groupBy(*observations.columns)
            .agg(
                *(
                    measure.function(values[name]).alias(name)
                    for name, measure in measures.items()
                )
            )
        )


def distinct_timelines(extracts: Extracts) -> Timelines:
    """Build timelines for all account numbers from the deduplicated started experiments of their web projects."""
    return Timelines(
        get_account_project_pairs(extracts),
        select_started_experiments(extracts[EXPERIMENTS]),
        distinct=True,
    )


def _with_unit_weight(df: DataFrame) -> DataFrame:
    return df.withColumn("copies", F.lit(1))


def _offsets(measures: dict[str, Measure]) -> list[timedelta]:
    return sorted(
        {
            offset
            for measure in measures.values()
            for offset in (measure.since, measure.until)
        }
        - {None}
    )


def _compute_boundary_aggregates(
    observations: DataFrame, events: DataFrame, key: str, measures: dict[str, Measure]
) -> DataFrame:
    """Compute each period boundary's contribution to an observation's measures.

    A period's count is the running count at its end minus the running count at its start.
    """
    offset = F.col("_offset")
    boundaries = observations.withColumn(
        "_offset", F.explode(F.lit(_offsets(measures)))
    )
    boundaries = boundaries.withColumn("created", F.col("at") + offset)

    running_aggs, values = {}, {}
    for name, (function, column, since, until) in measures.items():
        agg_name = f"_{function.__name__}_{column}"
        running_aggs[agg_name] = Running(
            function, F.col(column), Span.ONWARD if until is None else Span.BEFORE
        )
        if function is F.sum:
            values[name] = (
                F.col(agg_name)
                * F.col("copies")
                * F.when(offset == until, 1).when(offset == since, -1)
            )
        else:
            values[name] = F.when(
                offset == (since if until is None else until), F.col(agg_name)
            )
    return skew_join(
        boundaries,
        aggregate_as_of(boundaries, events, key, "created", **running_aggs),
        [key, "created"],
    ).withColumns(values)
