"""Parquet tables with atomic commits, so that failures and reruns never expose partial writes or duplicate rows.

A table is a Parquet directory with partitions such as ``commit=00000000-full`` and ``commit=00000001-part``. Each is
written to a hidden staging path and published with a single rename. The current snapshot consists of the latest full
commit and all later partial commits. Writers never modify or delete published data, so they cannot disrupt readers.

Reading the directory directly is correct until a commit replaces or updates earlier rows. From that commit on,
partitions are named ``revision=...``, so that Spark rejects a direct read instead of mixing versions.

Like Spark's streaming checkpoints, this requires a file system with atomic renames and one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.hashing import compute_content_digest
from accountlens.operators.changes import REMOVED_COLUMN
from accountlens.operators.joins import skew_join
from accountlens.sources.folders import list_names, atomic_rename, resolve_path

COMMIT_NAME = re.compile(r"(?:commit|revision)=(\d+)-(full|part)")
STAGING = "_staging-"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Commit(NamedTuple):
    """A published commit directory. A full commit contains a complete snapshot of the table."""

    number: int
    full: bool
    path: str


def time_folder_name(report_time: datetime) -> str:
    """Format ``report_time`` as a directory name, so that each report time's tables are stored separately."""
    return report_time.isoformat().replace(":", "")


@contextmanager
def staging(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new staging path in ``folder`` that is hidden from readers, and delete unpublished data on exit."""
    path = f"{folder}/{STAGING}{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_path(spark, path)
        file_system.delete(hadoop_path, True)


class Table:
    """A published table that supports full overwrites and appends.

    For idempotent writes, pass a commit ``number`` such as a streaming batch ID. If the table has already reached that
    number, the write is skipped as a replay. Without a number, a write that would change nothing is skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)

    def commits(self) -> list[Commit]:
        """List all commits, oldest first."""
        matches = (
            COMMIT_NAME.fullmatch(name) for name in list_names(self.spark, self.path)
        )
        return sorted(
            Commit(int(match[1]), match[2] == "full", f"{self.path}/{match[0]}")
            for match in matches
            if match
        )

    def current(self) -> list[Commit]:
        """List the commits in the current snapshot. Earlier commits are superseded and may be expired."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        start = max(
            (index for index, commit in enumerate(commits) if commit.full), default=0
        )
        return commits[start:]

    def expirable(self) -> list[str]:
        """List superseded commit paths and orphaned staging paths for a retention policy to delete between runs."""
        superseded = self.commits()[: -len(self.current())] if self.exists() else []
        orphaned = (
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(STAGING)
        )
        return [
            *(commit.path for commit in superseded),
            *(f"{self.path}/{name}" for name in orphaned),
        ]

    def next_number(self) -> int:
        """Return the next commit number."""
        return max((commit.number for commit in self.commits()), default=-1) + 1

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._scan(self.current()).drop("commit")

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, number, full=True)

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, number, full=False)

    def missing(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows of ``df`` whose ``key`` is not in the table. For a small ``df``, the table is scanned but not shuffled."""
        if not self.exists():
            return df
        return df.join(
            self.read().select(key).join(df, key, "left_semi"), key, "left_anti"
        )

    def append_missing(self, df: DataFrame, key: str) -> None:
        """Idempotently append the rows of ``df`` whose ``key`` is not yet in the table."""
        self.append(self.missing(df, key))

    def publish(
        self, staging_path: str, number: int | None = None, *, full: bool = True
    ) -> str:
        """Commit a fully written staging directory and return the commit path."""
        commits = self.commits()
        number = self.next_number() if number is None else number
        is_revision = commits and (
            self._revises(full) or commits[-1].path.startswith(f"{self.path}/revision=")
        )
        commit_path = f"{self.path}/{'revision' if is_revision else 'commit'}={number:08d}-{'full' if full else 'part'}"
        atomic_rename(self.spark, staging_path, commit_path)
        return commit_path

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        df = self.spark.read.option("basePath", self.path).parquet(
            *(commit.path for commit in commits)
        )
        return df.withColumnRenamed("revision", "commit")

    def _write(self, df: DataFrame, number: int | None, *, full: bool) -> None:
        if number is not None and number < self.next_number():
            return
        with staging(self.spark, self.path) as staging_path:
            # Upsert commits are always read in full, so partitioning them would only create small files.
            if self.partition_by and (full or not self._revises(full)):
                self._write_partitions(df, staging_path)
            else:
                df.write.parquet(staging_path)
            if number is not None or self._is_changed_by(staging_path, full):
                self.publish(staging_path, number, full=full)

    def _write_partitions(self, df: DataFrame, staging_path: str) -> None:
        # Rebalancing coalesces each small partition into one file and splits large partitions across tasks.
        df.hint("rebalance", *self.partition_by).write.parquet(
            staging_path, partitionBy=self.partition_by
        )
        if not any("=" in name for name in list_names(self.spark, staging_path)):
            # An empty partitioned write produces no data files, so write an empty one for schema inference.
            partition_path = "/".join(
                [
                    staging_path,
                    *(f"{column}={NULL_PARTITION}" for column in self.partition_by),
                ]
            )
            df.limit(0).drop(*self.partition_by).write.parquet(partition_path)

    def _is_changed_by(self, staging_path: str, full: bool) -> bool:
        if not self.exists():
            return True
        staged_df = self.spark.read.option("basePath", staging_path).parquet(
            f"{staging_path}/[^_.]*"
        )
        return (
            compute_content_digest(staged_df) != compute_content_digest(self.read())
            if full
            else not staged_df.isEmpty()
        )

    def _revises(self, full: bool) -> bool:
        """Return whether a commit of this type (full or partial) supersedes earlier rows."""
        return full


class KeyedTable(Table):
    """A merge-on-read table with upserts by key, whose write cost scales with the changes rather than the table size.

    An upsert writes only the changed keys. After ``max_parts`` partial commits, the next upsert compacts them into
    a full commit to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_parts: int = 16,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, partition_by)
        self.keys = list(keys)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Read the current snapshot with all upserts and deletes applied."""
        base_commit, *delta_commits = self.current()
        base = self._scan([base_commit]).drop("commit")
        if not delta_commits:
            return base
        changes = self._scan(delta_commits)
        if len(delta_commits) > 1:
            versioned_changes = changes.withColumn(
                "commit", F.substring_index("commit", "-", 1).cast("bigint")
            )
            value_columns = changes.drop("commit", *self.keys).columns
            changes = versioned_changes.groupBy(*self.keys).agg(
                *(F.max_by(name, "commit").alias(name) for name in value_columns)
            )
        return self._merge(base, changes.drop("commit"))

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Read the stored rows whose keys appear in ``df``. For a small ``df``, the table is scanned but not shuffled."""
        return skew_join(self.read(), df.select(*self.keys), self.keys, "left_semi")

    def upsert(self, changes: DataFrame, number: int | None = None) -> None:
        """Upsert ``changes`` by key, deleting the keys whose ``REMOVED_COLUMN`` flag is set."""
        if REMOVED_COLUMN not in changes.columns:
            changes = changes.withColumn(REMOVED_COLUMN, F.lit(False))
        if not self.exists():
            self.replace(_drop_tombstones(changes), number)
        elif len(self.current()) > self.max_parts:
            self.replace(self._merge(self.read(), changes), number)
        else:
            self.append(changes, number)

    def _revises(self, full: bool) -> bool:
        return True

    def _merge(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return skew_join(
            base, changes.select(*self.keys), self.keys, "left_anti"
        ).unionByName(_drop_tombstones(changes))


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(REMOVED_COLUMN)).drop(REMOVED_COLUMN)
