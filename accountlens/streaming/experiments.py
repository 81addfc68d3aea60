"""Streaming jobs that maintain experiment counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.predicates import is_running, is_started
from accountlens.operators.joins import shuffle_partitions
from accountlens.operators.skew import find_hot_keys, split_by_keys
from accountlens.plans.cohort_usage import FEATURE_COLUMNS
from accountlens.plans.experiments import (
    get_account_project_pairs,
    count_experiments_by_project,
    select_started_experiments,
    sum_by_account_number,
)
from accountlens.sources.schemas import EXPERIMENTS
from accountlens.sources.scratch import Scratch, materialize
from accountlens.sources.tables import KeyedTable, Table
from accountlens.streaming.feeds import BATCHES, Feed

COUNTERS = {"experiments": "number_of_experiments", **FEATURE_COLUMNS}
WINDOW_COUNTS = ("experiments", "running_experiments")
# Spark aligns windows to the Unix epoch, which is a Thursday.
MONDAY_OFFSET = "4 days"
# Sentinel for null IDs. These rows count as one experiment, but null join keys never match.
NO_ID = -(2**63)
# Batches up to this size fit in a single task, regardless of key skew.
SMALL_BATCH_ROWS = 100_000
# Broadcasting this many IDs takes about 32 MB.
MAX_BROADCAST_IDS = 500_000


def stream_usage_counters(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally maintain the usage report's five counters per account number, counting each experiment once.

    Experiments are deduplicated by ID in the state store. Each batch is pre-aggregated by project before the join to
    account numbers, then added to the stored counters of only the affected account numbers.
    """
    feed = Feed(spark, source, output, "usage_counters")
    counters_table = KeyedTable(spark, f"{feed.folder}/counters", ["account_number"])
    account_projects = materialize(get_account_project_pairs(feed.extracts))

    def upsert_counters(experiments: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            deltas = sum_by_account_number(
                count_experiments_by_project(experiments),
                account_projects,
                list(COUNTERS),
            ).withColumnsRenamed(COUNTERS)
            counters_table.upsert(
                (
                    _merge_counts(counters_table, scratch.store(deltas))
                    if counters_table.exists()
                    else deltas
                ),
                batch_id,
            )

    feed.run(
        select_started_experiments(feed.stream(EXPERIMENTS, batches)).dropDuplicates(
            ["experiment_id"]
        ),
        upsert_counters,
    )
    return counters_table.read()


def stream_weekly_experiments(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count started experiments by type over four-week sliding windows of creation time that start every Monday.

    Batches are deduplicated against a table of previously seen experiments, because a join is much cheaper than a state
    store lookup and write per ID. New experiments are aggregated by week and added to the stored window counts.
    """
    feed = Feed(spark, source, output, "weekly_experiments")
    windows_table = KeyedTable(
        spark, f"{feed.folder}/windows", ["window_start", "experiment_type"]
    )
    seen_table = Table(spark, f"{feed.folder}/experiments")
    experiment_stream = (
        feed.stream(EXPERIMENTS, batches)
        .filter(is_started() & F.col("created_gae").isNotNull())
        .select(
            "experiment_id",
            "created_gae",
            "experiment_type",
            is_running().alias("running"),
        )
    )

    def upsert_window_counts(batch: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            seen_table.append(_deduplicate_batch(batch, seen_table, scratch), batch_id)
            # On replay, deduplication may drop every row, so read the batch's new rows back from its commit.
            counts = _window_counts(
                spark.read.schema(batch.schema).parquet(seen_table.commits()[-1].path)
            )
            if windows_table.exists():
                counts = _merge_counts(
                    windows_table, scratch.store(counts), WINDOW_COUNTS
                )
            windows_table.upsert(counts, batch_id)

    week = F.trunc(F.col("created_gae").cast("date"), "week")
    keyed_stream = experiment_stream.withColumns(
        {"experiment_id": F.coalesce("experiment_id", F.lit(NO_ID)), "week": week}
    )
    feed.run(keyed_stream.drop("created_gae"), upsert_window_counts)
    return windows_table.read()


def _deduplicate_batch(
    batch: DataFrame, seen_table: Table, scratch: Scratch
) -> DataFrame:
    """Return one row per experiment ID in ``batch`` that is not already in ``seen_table``.

    If the batch's IDs are few enough to broadcast, stored IDs are filtered during the scan. Otherwise, all stored IDs
    within the batch's ID range are shuffled too.
    """
    key = "experiment_id"
    row_count, min_id, max_id = batch.agg(F.count("*"), F.min(key), F.max(key)).first()
    if row_count <= SMALL_BATCH_ROWS:
        return seen_table.missing(batch, key).dropDuplicates([key])

    regular_rows, hot_key_rows = split_by_keys(batch, find_hot_keys(batch, key), key)
    candidates = (
        regular_rows
        if hot_key_rows is None
        else scratch.store(regular_rows.unionByName(hot_key_rows.distinct()))
    )
    # These rows compress so well that adaptive query execution would coalesce them into partitions too large to sort.
    num_partitions = shuffle_partitions(batch)
    if seen_table.exists():
        seen_rows = seen_table.read().filter(F.col(key).between(min_id, max_id))
        if row_count <= MAX_BROADCAST_IDS:
            seen_rows = seen_rows.join(
                F.broadcast(candidates.select(key)), key, "left_semi"
            )
        candidates = candidates.join(
            seen_rows.repartition(num_partitions, key), key, "left_anti"
        )
    return candidates.repartition(num_partitions, key).dropDuplicates([key])


def _window_counts(experiments: DataFrame) -> DataFrame:
    """Compute ``WINDOW_COUNTS`` per window and type, pre-aggregating by week to avoid copying each row to four windows."""
    weekly_counts = experiments.groupBy("week", "experiment_type").agg(
        F.count("*").alias("experiments"),
        F.count_if("running").alias("running_experiments"),
    )
    window = F.window(
        F.col("week").cast("timestamp_ntz"), "28 days", "7 days", MONDAY_OFFSET
    )
    return (
        weekly_counts.groupBy(window, "experiment_type")
        .agg(*(F.sum(name).alias(name) for name in WINDOW_COUNTS))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "experiment_type",
            *WINDOW_COUNTS,
        )
    )


def _merge_counts(
    table: KeyedTable,
    deltas: DataFrame,
    counts: Sequence[str] = tuple(COUNTERS.values()),
) -> DataFrame:
    combined = deltas.unionByName(table.read_keys(deltas))
    return combined.groupBy(*deltas.drop(*counts).columns).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
