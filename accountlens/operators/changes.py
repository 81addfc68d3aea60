"""Deduplication by record version and change detection between table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMOVED_COLUMN = "_removed"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``; a null version is the oldest.

    Uses an aggregate rather than a window, so partial aggregation shuffles only one row per key from each task.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_latest")
    )
    return latest.select(
        *(column if column in keys else f"_latest.{column}" for column in df.columns)
    )


def filter_new_or_updated(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is missing from ``existing`` or has an older version there.

    ``existing`` must have one row per key. Its columns other than the key and version are added to the result.
    """
    existing_versions = existing.withColumn("_stored", F.struct(*version_cols)).drop(
        *version_cols
    )
    is_newer = F.col("_stored").isNull() | (F.struct(*version_cols) > F.col("_stored"))
    return (
        df.join(existing_versions, list(keys), "left").filter(is_newer).drop("_stored")
    )


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two table snapshots with a full outer join on their unique, non-null ``keys``.

    Non-key columns are returned in the ``old`` and ``new`` structs, and ``outcome`` is added, removed, changed or same.
    """
    values = F.struct(*(column for column in new.columns if column not in keys))
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    outcome = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("changed")
    )
    return joined.withColumn("outcome", outcome)


def to_upserts(diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a ``diff_snapshots`` result to upserts, with deletes flagged in ``REMOVED_COLUMN``."""
    changed = diff.filter(F.col("outcome") != "same")
    return changed.select(
        *keys, "new.*", (F.col("outcome") == "removed").alias(REMOVED_COLUMN)
    )
