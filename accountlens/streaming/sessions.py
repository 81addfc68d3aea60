"""Sessionization of each project's experiments by inactivity gap.

Spark's ``session_window`` sorts a whole project in one task, and without a watermark it must re-emit all sessions
after every batch. This module instead aggregates each batch into partial sessions and merges them with stored ones.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.functions.dates import month_number, time_slot
from accountlens.functions.predicates import null_as_false, uses_feature
from accountlens.operators.changes import REMOVED_COLUMN
from accountlens.operators.joins import skew_join
from accountlens.sources.schemas import EXPERIMENTS
from accountlens.sources.tables import KeyedTable
from accountlens.streaming.feeds import BATCHES, Feed, months_within

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("account_id", "session_start")
# Sessions are partitioned by month. The few that cross a month boundary go in this partition, which every batch reads.
SEVERAL_MONTHS = -1


def stream_editing_sessions(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Group each project's experiments into editing sessions. A late-arriving experiment may merge two sessions."""
    feed = Feed(spark, source, output, "editing_sessions")
    sessions_table = KeyedTable(
        spark, f"{feed.folder}/sessions", SESSION_KEY, partition_by=["month"]
    )
    start_month = month_number("session_start")
    end_month = month_number("session_end")
    partition_month = F.when(start_month == end_month, start_month).otherwise(
        SEVERAL_MONTHS
    )

    def upsert_sessions(experiments: DataFrame, batch_id: int) -> None:
        partial_sessions = _build_partial_sessions(experiments).withColumn(
            "is_new", F.lit(True)
        )
        if sessions_table.exists():
            months = months_within(experiments, "created_gae", SESSION_GAP)
            stored_sessions = (
                sessions_table.read()
                .filter(F.col("month").isin(SEVERAL_MONTHS, *months))
                .drop("month")
            )
            partial_sessions = partial_sessions.unionByName(
                _find_extendable_sessions(stored_sessions, experiments).withColumn(
                    "is_new", F.lit(False)
                )
            )
        sessions_table.upsert(
            _merge_sessions(partial_sessions).withColumn("month", partition_month),
            batch_id,
        )

    experiment_stream = (
        feed.stream(EXPERIMENTS, batches)
        .filter(F.col("created_gae").isNotNull())
        .select(
            "experiment_id",
            "account_id",
            "created_gae",
            uses_feature("multivariate").alias("multivariate"),
        )
    )
    feed.run(
        experiment_stream.dropDuplicates(["experiment_id"]).drop("experiment_id"),
        upsert_sessions,
    )
    return sessions_table.read().drop("month")


def _build_partial_sessions(experiments: DataFrame) -> DataFrame:
    """Aggregate experiments into one partial session per project and tumbling window of length ``SESSION_GAP``.

    Rows in one window always belong to the same session, so a project has at most 48 partial sessions and 48 sessions
    per day, regardless of volume.
    """
    return (
        experiments.groupBy(
            "account_id", time_slot("created_gae", SESSION_GAP).alias("slot")
        )
        .agg(
            F.min("created_gae").alias("session_start"),
            F.max("created_gae").alias("session_end"),
            F.count("*").alias("experiments"),
            F.count_if("multivariate").alias("multivariate_experiments"),
        )
        .drop("slot")
    )


def _find_extendable_sessions(sessions: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return stored sessions within ``SESSION_GAP`` of the time range of their project's new experiments."""
    time_bounds = experiments.groupBy("account_id").agg(
        (F.min("created_gae") - SESSION_GAP).alias("earliest"),
        (F.max("created_gae") + SESSION_GAP).alias("latest"),
    )
    overlaps_range = (F.col("session_end") >= F.col("earliest")) & (
        F.col("session_start") <= F.col("latest")
    )
    return (
        skew_join(sessions, time_bounds, "account_id", "inner")
        .filter(overlaps_range)
        .select(*sessions.columns)
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions, returning upserts for sessions with new data and tombstones for superseded stored ones."""
    project_window = Window.partitionBy("account_id").orderBy("session_start", "is_new")
    max_previous_end = F.max("session_end").over(
        project_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = partial_sessions.withColumn(
        "opens",
        ~null_as_false(F.col("session_start") <= max_previous_end + SESSION_GAP),
    )
    with_session_ids = with_start_flags.withColumn(
        "session", F.count_if("opens").over(project_window)
    )

    def apply_session_window(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("account_id", "session"))

    return (
        with_session_ids.withColumns(
            {
                "session_end": apply_session_window(F.max("session_end")),
                "experiments": apply_session_window(F.sum("experiments")),
                "multivariate_experiments": apply_session_window(
                    F.sum("multivariate_experiments")
                ),
                "changed": apply_session_window(F.bool_or("is_new")),
                REMOVED_COLUMN: ~F.col("opens"),
            }
        )
        .filter(F.when(F.col("opens"), F.col("changed")).otherwise(~F.col("is_new")))
        .drop("is_new", "opens", "session", "changed")
    )
