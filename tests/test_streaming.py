"""Tests for streaming jobs, including interruptions, restarts and incremental input."""

import os
import re
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from accountlens import streaming
from accountlens.operators import skew
from accountlens.sources.schemas import CUSTOMER_CHANGES, EXPERIMENTS, OPPORTUNITIES
from accountlens.sources.scratch import Scratch
from accountlens.sources.tables import Table
from accountlens.streaming import experiments
from tests.messy import generate_messy_tables
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    executed_plans,
    rows_of,
    session_settings,
    shuffled_rows,
    stopped_after,
    write_rows,
)

FEEDS = {
    "stream_account_dates": OPPORTUNITIES,
    "stream_churn_alerts": CUSTOMER_CHANGES,
    "stream_editing_sessions": EXPERIMENTS,
    "stream_plan_state_counts": CUSTOMER_CHANGES,
    "stream_reactivations": CUSTOMER_CHANGES,
    "stream_usage_counters": EXPERIMENTS,
    "stream_weekly_experiments": EXPERIMENTS,
}


def count_committed_batches(output: str) -> int:
    return len(list(Path(output).glob("*/checkpoint/commits/[0-9]*")))


@pytest.mark.parametrize(("name", "feed"), FEEDS.items())
def test_stream_is_exactly_once_after_mid_batch_failure(
    spark, tmp_path, output, name, feed
):
    job = getattr(streaming, name)
    tables = generate_messy_tables(seed=5)
    source = tmp_path / "extracts"
    rows = tables.pop(feed)
    for table, static_rows in tables.items():
        write_rows(source / f"{table}.parquet", table, static_rows)

    def write_feed_file(part: int, new_rows: list[dict]) -> None:
        write_rows(source / f"{feed}.parquet" / f"{part}.parquet", feed, new_rows)

    for part in range(3):
        write_feed_file(part, rows[part::4])
    with stopped_after(3):
        job(spark, str(source), output=output)
    assert count_committed_batches(output) < 3

    write_feed_file(3, rows[3::4] + rows[::7])
    assert_tables_equal(
        job(spark, str(source), output=output, batches=4),
        run_sql_definition(str(source), name),
    )
    assert count_committed_batches(output) == 4


def test_single_file_is_split_into_batches_and_processed_once(spark, messy, output):
    for _ in range(2):
        dates = streaming.stream_account_dates(spark, messy, output=output, batches=2)
        assert count_committed_batches(output) == 2
    assert_tables_equal(dates, run_sql_definition(messy, "stream_account_dates"))


def test_overwritten_file_is_reprocessed_regardless_of_mtime(
    spark, extracts_of, output
):
    source = extracts_of({})
    path = Path(source, f"{OPPORTUNITIES}.parquet")
    for accounts, mtime in (("a", 1000), ("b", 1000), ("bcd", 0)):
        write_rows(
            path,
            OPPORTUNITIES,
            [
                {"account_id": account, "stage_name": "Cancelled"}
                for account in accounts
            ],
        )
        os.utime(path, (mtime, mtime))
        dates = streaming.stream_account_dates(spark, source, output=output, batches=1)
    assert rows_of(dates, "account_id") == [("a",), ("b",), ("c",), ("d",)]


def test_batch_prunes_monthly_session_partitions(spark, extracts_of, output):
    def stream_sessions(*timestamps: datetime):
        rows = [
            {"experiment_id": int(f"{ts:%m%d%H%M}"), "account_id": 1, "created_gae": ts}
            for ts in timestamps
        ]
        return streaming.stream_editing_sessions(
            spark, extracts_of({EXPERIMENTS: rows}), output=output, batches=1
        )

    stream_sessions(datetime(2025, 1, 10), datetime(2025, 4, 30, 23, 50))
    with executed_plans(spark) as plans:
        sessions = stream_sessions(datetime(2025, 5, 1, 0, 10))
    assert rows_of(sessions, "experiments") == [(1,), (2,)]
    scans = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if re.search("Location.*sessions/commit=", node)
    ]
    assert scans and all(
        re.search(r"PartitionFilters: .*IN \(-1,2430[34],2430[34]\)", scan)
        for scan in scans
    )


def test_weekly_counts_do_not_use_state_store(spark, messy):
    with executed_plans(spark) as plans:
        streaming.stream_weekly_experiments(spark, messy, batches=2)
    assert plans and not any(
        re.search("StreamingDeduplicate|StateStore", plan) for plan in plans
    )


@pytest.mark.parametrize(
    ("small_rows", "broadcast_ids"), [(0, 0), (0, 100), (100, 100)]
)
def test_weekly_counts_keep_first_valid_record_per_id(
    spark, extracts_of, output, small_rows, broadcast_ids
):
    monday = datetime(2025, 6, 2)
    sunday = datetime(1500, 1, 7, 23, 59, 59, 999_999)
    columns = ("experiment_id", "created_gae", "experiment_type", "status")
    initial_rows = [
        (1, monday, "ab", "Running"),
        (None, monday, "ab", "Paused"),
        (2, None, "ab", "Running"),
    ]
    excluded_rows = [(3, monday, "ab", "Not started"), (4, monday, "ab", None)]
    later_rows = [
        (1, sunday, "multipage", "Paused"),
        (None, sunday, "ab", "Running"),
        (3, sunday, None, "Running"),
    ]
    with (
        patch.multiple(
            experiments, SMALL_BATCH_ROWS=small_rows, MAX_BROADCAST_IDS=broadcast_ids
        ),
        patch.multiple(skew, MAX_KEY_ROWS=2, PROBED_SHARE=1.0),
    ):
        for rows in (initial_rows * 3, excluded_rows, later_rows * 2):
            source = extracts_of(
                {EXPERIMENTS: [dict(zip(columns, row)) for row in rows]}
            )
            windows = streaming.stream_weekly_experiments(
                spark, source, output=output, batches=1
            )
    assert rows_of(windows) == [
        (week - timedelta(weeks=offset), week + timedelta(weeks=4 - offset), *counts)
        for week, *counts in ((datetime(1500, 1, 1), None, 1, 1), (monday, "ab", 2, 1))
        for offset in (3, 2, 1, 0)
    ]


@pytest.mark.parametrize("commits", [4, 5])
def test_weekly_counts_resume_after_either_commit_of_large_batch(
    spark, messy, output, commits
):
    with patch.object(experiments, "SMALL_BATCH_ROWS", 0):
        with stopped_after(commits):
            streaming.stream_weekly_experiments(spark, messy, output=output)
        assert count_committed_batches(output) == 1
        windows = streaming.stream_weekly_experiments(spark, messy, output=output)
    assert_tables_equal(windows, run_sql_definition(messy, "stream_weekly_experiments"))


@pytest.mark.parametrize(
    ("repeated_id", "copies"),
    [(0, 1), (0, 300_000), (49_990, 300_000), (49_990, 600_000)],
)
def test_deduplication_does_not_shuffle_all_seen_ids_or_hot_key_duplicates(
    spark, output, repeated_id, copies
):
    seen_ids = Table(spark, output)
    seen_ids.append(spark.range(50_000).toDF("experiment_id"))
    batch = (
        spark.range(49_995, 50_002)
        .union(spark.range(copies).select(F.lit(repeated_id)))
        .toDF("experiment_id")
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), shuffled_rows(spark) as shuffled:
        assert rows_of(
            experiments._deduplicate_batch(batch, seen_ids, Scratch(spark))
        ) == [(50_000,), (50_001,)]
    assert max(shuffled) < 1000


@pytest.mark.parametrize("size", [200_000, 600_000])
def test_large_batch_is_shuffled_once_across_all_partitions(spark, output, size):
    seen_ids = Table(spark, output)
    seen_ids.append(spark.range(1000).toDF("experiment_id"))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled_rows(spark) as shuffled:
        deduped_df = experiments._deduplicate_batch(
            spark.range(size).toDF("experiment_id"), seen_ids, Scratch(spark)
        )
        partition_sizes = dict(
            rows_of(deduped_df.groupBy(F.spark_partition_id()).count())
        )
    assert len(partition_sizes) == 8 and sum(partition_sizes.values()) == size - 1000
    assert sum(shuffled) < 1.05 * size
