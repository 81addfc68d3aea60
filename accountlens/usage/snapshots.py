"""Backfill of monthly snapshots of experiment counts by age bucket."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import AGE_BUCKET_DAYS, AGE_BUCKETS
from accountlens.functions.dates import timestamp_literal
from accountlens.functions.numbers import age_bucket, sum_where
from accountlens.operators.joins import skew_join
from accountlens.plans.experiments import (
    distinct_experiments,
    get_account_project_pairs,
)
from accountlens.sources.extracts import Extracts
from accountlens.sources.folders import list_names
from accountlens.sources.scratch import output_folder
from accountlens.sources.tables import Table, staging

BUCKETS = {bucket: f"bucket_{bucket}" for bucket in range(1, AGE_BUCKETS + 1)}


def snapshot_table(spark: SparkSession, output: str, snapshot_date: date) -> Table:
    """Return the table for ``snapshot_date``. Each date is stored in its own directory."""
    return Table(spark, f"{output}/usage_snapshots/{snapshot_date}")


def usage_snapshot_backfill(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    first_date: date = date(2024, 7, 1),
    last_date: date = date(2025, 6, 1),
    redo: bool = False,
    dates_per_pass: int = 12,
) -> DataFrame:
    """Backfill and return snapshots of experiment counts by account number and age for each month start in a range.

    Existing snapshots are skipped unless ``redo`` is set, so an interrupted backfill resumes with the remaining dates.
    Each pass over the experiments computes ``dates_per_pass`` snapshots; smaller values lose less work on interruption.
    """
    dates = month_starts(first_date, last_date)
    if not dates:
        raise ValueError(f"no month starts between {first_date} and {last_date}")
    extracts = Extracts(spark, source)
    output_path = output_folder(spark, output)
    tables = {day: snapshot_table(spark, output_path, day) for day in dates}
    pending_dates = [day for day in dates if redo or not tables[day].exists()]

    for date_batch in batched(pending_dates, dates_per_pass):
        snapshots = age_snapshots(extracts, date_batch)
        with staging(spark, tables[date_batch[0]].path) as staging_path:
            snapshots.withColumn("folder", F.col("snapshot_date")).write.parquet(
                staging_path, partitionBy="folder"
            )
            written_partitions = list_names(spark, staging_path)
            for day in date_batch:
                if f"folder={day}" in written_partitions:
                    tables[day].publish(f"{staging_path}/folder={day}")
                else:
                    tables[day].replace(snapshots.limit(0))
    return spark.read.parquet(*(table.current()[-1].path for table in tables.values()))


def month_starts(first_date: date, last_date: date) -> list[date]:
    """Return all month start dates between ``first_date`` and ``last_date``, inclusive."""
    starts = (
        date(year, month, 1)
        for year in range(first_date.year, last_date.year + 1)
        for month in range(1, 13)
    )
    return [start for start in starts if first_date <= start <= last_date]


def age_snapshots(extracts: Extracts, dates: Sequence[date]) -> DataFrame:
    """Count experiments created before the start of each date, per account number, in total and by age bucket."""
    # Clamp experiments that are too old for any bucket on every date to one day, so they aggregate together.
    cutoff_date = min(dates) - timedelta(days=AGE_BUCKETS * AGE_BUCKET_DAYS + 1)
    clamped_created = F.greatest("created", timestamp_literal(cutoff_date))
    daily_counts = (
        distinct_experiments(extracts, F.col("created") < timestamp_literal(max(dates)))
        .groupBy(
            "project_id",
            clamped_created.cast("date").alias("day"),
            (clamped_created > clamped_created.cast("date").cast("timestamp_ntz"))
            .cast("int")
            .alias("past_midnight"),
        )
        .count()
    )
    bucket = age_bucket(F.datediff("snapshot_date", "day") - F.col("past_midnight"))
    return (
        skew_join(
            get_account_project_pairs(extracts), daily_counts, "project_id", "inner"
        )
        .withColumn("snapshot_date", F.explode(F.lit(list(dates))))
        .filter(F.col("day") < F.col("snapshot_date"))
        .withColumn("bucket", bucket)
        .groupBy("snapshot_date", "account_number")
        .agg(
            F.sum("count").alias("experiments"),
            *(
                sum_where(F.col("bucket") == number, "count").alias(name)
                for number, name in BUCKETS.items()
            ),
        )
    )
