"""Running sums, minima and maxima over groups that are too large for one task.

A window function sorts an entire group in one task. This module splits each group into consecutive blocks, such as
hours. One window runs within each block, a second runs over one summary row per block, and the results are combined.
No task processes more of a group than one block or the block summaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from accountlens.functions.dates import time_slot
from accountlens.operators.joins import union_all
from accountlens.sources.scratch import materialize


class Span(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    BEFORE = "earlier rows"
    THROUGH = "earlier rows and the row itself"
    ONWARD = "the row itself and later rows"
    AFTER = "later rows"
    WHOLE = "all rows"


@dataclass(frozen=True)
class Running:
    """A running aggregate that applies ``function`` to ``value`` over the window frame ``span``.

    ``function`` must be ``F.sum``, ``F.min`` or ``F.max``. The result is null if the frame has no values.
    """

    function: Callable[[Column | str], Column]
    value: Column
    span: Span

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.function is F.sum:
            return F.coalesce(left + right, left, right)
        return {F.min: F.least, F.max: F.greatest}[self.function](left, right)


def _window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], frame: Span
) -> WindowSpec:
    window = Window.partitionBy(*partition_by)
    if frame is Span.WHOLE:
        return window
    # Reverse the sort for forward-looking frames: Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time.
    direction = F.desc if frame in (Span.ONWARD, Span.AFTER) else F.asc
    frame_end = -1 if frame in (Span.BEFORE, Span.AFTER) else Window.currentRow
    return window.orderBy(*map(direction, order_by)).rowsBetween(
        Window.unboundedPreceding, frame_end
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None,
    keep: Column | None = None,
    **aggregates: Running,
) -> DataFrame:
    """Add running ``aggregates`` partitioned by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    ``order_by`` must be unique within a group. ``block`` splits each group and must be non-null and non-decreasing in
    sort order. If it is None, each group uses a single window, which suits groups that are known to be small.
    ``keep`` filters the output only; all rows still contribute to the aggregates.
    """
    values = {name: aggregate.value for name, aggregate in aggregates.items()}
    prepared = df.withColumns(
        {"_keep": F.lit(True) if keep is None else keep, **values}
    )
    if block is None:
        window_exprs = {
            name: agg.function(name).over(_window_spec(keys, order_by, agg.span))
            for name, agg in aggregates.items()
        }
        result = prepared.withColumns(window_exprs).filter("_keep")
    else:
        result = _aggregate_in_blocks(prepared, keys, order_by, block, aggregates)
    return result.select(*dict.fromkeys([*df.columns, *aggregates]))


def _aggregate_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    aggregates: dict[str, Running],
) -> DataFrame:
    """Combine window aggregates within each block with partial aggregates from the group's other blocks."""
    block_keys = ["_group", "_block"]
    # Two branches read this DataFrame, and Spark reuses the upstream shuffles only if their plans are identical.
    # The keys are therefore non-nullable, so the join adds no null filters, and values go last to match window output.
    group_key = F.struct(*keys) if keys else F.lit(0)
    other_cols = [column for column in df.columns if column not in aggregates]
    keyed = df.select(
        *other_cols,
        group_key.alias("_group"),
        F.coalesce(block, F.lit(0)).alias("_block"),
        *aggregates,
    )

    exclusive_frames = {Span.THROUGH: Span.BEFORE, Span.ONWARD: Span.AFTER}
    within_block = {}
    summary_exprs = []
    across_blocks = []
    combined = {}
    for name, aggregate in aggregates.items():
        agg_expr = aggregate.function(name)
        frame = aggregate.span
        carry_col = f"_carried_{name}"
        summary_exprs.append(agg_expr.alias(name))
        across_blocks.append(
            agg_expr.over(
                _window_spec(["_group"], ["_block"], exclusive_frames.get(frame, frame))
            ).alias(carry_col)
        )
        if frame is Span.WHOLE:
            combined[name] = F.col(carry_col)
        else:
            within_block[name] = agg_expr.over(
                _window_spec(block_keys, order_by, frame)
            )
            combined[name] = aggregate.combine(F.col(name), F.col(carry_col))

    block_summaries = keyed.groupBy(*block_keys).agg(
        F.bool_or("_keep").alias("_keep"), *summary_exprs
    )
    carry = (
        block_summaries.select(*block_keys, "_keep", *across_blocks)
        .filter("_keep")
        .drop("_keep")
    )
    return (
        keyed.withColumns(within_block)
        .filter("_keep")
        .join(carry, block_keys)
        .withColumns(combined)
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    **aggregates: Running,
) -> DataFrame:
    """Add ``position``, a 1-based row number per group in ascending ``order_by``; empty ``keys`` means one group.

    Range partitioning produces evenly sized blocks for sort keys that have no natural ones, such as names. It relies
    on sampling, so the blocks are materialized before two branches of the plan depend on them.
    """
    sort_keys = {f"_order_{index}": column for index, column in enumerate(order_by)}
    partitioned = df.withColumns(sort_keys).repartitionByRange(*keys, *sort_keys)
    materialized = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    position = Running(F.sum, F.lit(1), Span.THROUGH)
    numbered = with_running_aggregates(
        materialized,
        keys,
        list(sort_keys),
        F.col("_range"),
        position=position,
        **aggregates,
    )
    return numbered.drop("_range", *sort_keys)


def aggregate_as_of(
    as_of_df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    **aggregates: Running,
) -> DataFrame:
    """For each distinct ``key`` and ``time_col`` in ``as_of_df``, aggregate that key's earlier or later ``events``.

    Both inputs are unioned into one timeline and processed in a single pass, so the cost scales with the sum of their
    sizes rather than the product. Timestamps must not be null.
    """
    event_values = events.select(
        key,
        time_col,
        *(aggregate.value.alias(name) for name, aggregate in aggregates.items()),
    )
    timeline = (
        union_all(
            [event_values, as_of_df.select(key, time_col, F.lit(True).alias("_asked"))]
        )
        .groupBy(key, time_col)
        .agg(
            F.bool_or("_asked").alias("_asked"),
            *(
                aggregate.function(name).alias(name)
                for name, aggregate in aggregates.items()
            ),
        )
    )
    running_aggs = {
        name: replace(aggregate, value=F.col(name))
        for name, aggregate in aggregates.items()
    }
    return with_running_aggregates(
        timeline,
        [key],
        [time_col],
        time_slot(time_col),
        F.col("_asked"),
        **running_aggs,
    ).drop("_asked")
