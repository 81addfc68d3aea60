"""Tests for extract validation, table commits and shared scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from accountlens.operators.changes import REMOVED_COLUMN
from accountlens.quality import source_column_profile, source_reference_audit
from accountlens.quality.orphans import read_quarantined_orphans
from accountlens.reports import usage_report
from accountlens.sources.extracts import ExtractError, Extracts
from accountlens.sources.schemas import COLUMNS, EXPERIMENTS, PLANS, USERS
from accountlens.sources.scratch import Scratch, scratch_scope, shared_folder
from accountlens.sources.tables import KeyedTable, Table
from accountlens.streaming import stream_usage_counters
from tests.support import rows_of, stopped_after, write_extracts


def test_validation_reports_missing_table(spark, tmp_path):
    with pytest.raises(ExtractError, match=f"table {USERS} cannot be read"):
        Extracts(spark, str(tmp_path)).check([USERS])


def test_validation_reports_all_missing_columns_and_type_mismatches(spark, extracts_of):
    source = extracts_of({})
    pq.write_table(pa.table({"subscription_id": ["14"]}), f"{source}/{PLANS}.parquet")
    pq.write_table(
        pa.table({"user_id": ["U1"], "user_name": ["Ada"]}), f"{source}/{USERS}.parquet"
    )
    with pytest.raises(ExtractError) as exc_info:
        source_column_profile(spark, source)
    assert f"{PLANS}.subscription_id is string, not bigint" in str(exc_info.value)
    assert f"{USERS}.user_role_id is missing" in str(exc_info.value)


def test_job_called_from_python_rejects_table_with_missing_column(spark, tmp_path):
    source = write_extracts(tmp_path / "with space", {})
    path = f"{source}/{EXPERIMENTS}.parquet"
    pq.write_table(pq.read_table(path).drop_columns("status"), path)
    for job in (usage_report, stream_usage_counters):
        with pytest.raises(ExtractError, match=f"{EXPERIMENTS}.status is missing"):
            job(spark, source)


def test_extracts_support_partition_columns(spark, tmp_path):
    users = spark.createDataFrame([("U1", "Ada", "R1")], list(COLUMNS[USERS]))
    users.write.parquet(f"{tmp_path}/{USERS}.parquet", partitionBy="user_role_id")
    assert rows_of(Extracts(spark, str(tmp_path))[USERS]) == rows_of(users)


def test_orphan_rows_are_quarantined_with_all_columns(spark, messy, output):
    audit = source_reference_audit(spark, messy, output=output)
    for table, column, orphan_count in rows_of(
        audit, "child_table", "child_column", "orphan_rows"
    ):
        orphans = read_quarantined_orphans(spark, output, table, column)
        assert dict(orphans.dtypes) == COLUMNS[table]
        assert orphans.count() == orphan_count


def test_table_reads_have_snapshot_isolation(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    with stopped_after(0):
        table.replace(spark.range(10, 20))
    assert rows_of(table.read()) == [(0,), (1,)]

    table.replace(spark.range(5, 6))
    table.append(spark.range(6, 7))
    assert rows_of(table.read()) == [(5,), (6,)]
    assert rows_of(snapshot_df) == [(0,), (1,)]


def test_noop_and_failed_writes_leave_no_files(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(3))
    table.replace(spark.range(2, -1, -1))
    table.append(spark.range(0))
    with stopped_after(0):
        table.append(spark.range(5))
    assert [path.name for path in Path(output).iterdir()] == ["commit=00000000-full"]

    Path(output, "_staging-of-a-killed-writer").mkdir()
    assert table.expirable() == [f"{output}/_staging-of-a-killed-writer"]


def test_append_with_commit_number_is_idempotent(spark, output):
    table = Table(spark, output)
    for commit_number in (0, 0, 1, 0, 1):
        table.append(spark.range(commit_number, commit_number + 1), commit_number)
    assert rows_of(table.read()) == [(0,), (1,)]


def test_partitioned_table_supports_empty_commits(spark, output):
    table = Table(spark, output, partition_by=["parity"])
    for row_count in (0, 2, 0):
        table.append(spark.range(row_count).withColumn("parity", F.col("id") % 2))
        assert table.read().columns == ["id", "parity"]
    assert rows_of(table.read()) == [(0, 0), (1, 1)]


def test_upsert_applies_updates_and_deletes_and_compacts_commits(spark, output):
    table = KeyedTable(spark, output, ["key"], max_parts=2)
    updates = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "c": 2},
        {"a": None, None: 3},
        {"b": None},
        {"a": 5, "z": None},
    ]
    expected = {}
    for update in updates:
        changes = spark.createDataFrame(list(update.items()), "key string, value int")
        table.upsert(changes.withColumn(REMOVED_COLUMN, F.col("value").isNull()))
        expected = {
            key: value
            for key, value in (expected | update).items()
            if value is not None
        }
        assert sorted(rows_of(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(table.current()) == 2


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_path(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.path).exists()
    assert Path(other_scratch.path).exists()


def test_scratch_scope_cleans_up_only_directories_created_in_scope(spark):
    unscoped = Scratch(spark)
    with scratch_scope():
        scoped = Scratch(spark)
    assert [
        Path(scratch.path).exists() for scratch in (unscoped, scoped, Scratch(spark))
    ] == [True, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
