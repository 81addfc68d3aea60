"""Tests for backfilling monthly snapshots."""

from datetime import date

import pyarrow.compute as pc
import pytest

from accountlens.usage.snapshots import snapshot_table, usage_snapshot_backfill
from tests.support import assert_tables_equal, run_sql_definition, stopped_after

DATES = [date(2025, 4, 1), date(2025, 5, 1), date(2025, 6, 1)]


def test_backfill_resumes_and_redo_rewrites_only_requested_date(spark, messy, output):
    def get_commit_counts() -> list[int]:
        return [
            len(snapshot_table(spark, output, snapshot_date).commits())
            for snapshot_date in DATES
        ]

    with stopped_after(1):
        usage_snapshot_backfill(spark, messy, output=output, first_date=DATES[0])
    assert get_commit_counts() == [1, 0, 0]

    resumed = usage_snapshot_backfill(
        spark, messy, output=output, first_date=DATES[0], dates_per_pass=1
    )
    assert get_commit_counts() == [1, 1, 1]
    assert_tables_equal(
        resumed,
        run_sql_definition(messy, "usage_snapshot_backfill").filter(
            pc.field("snapshot_date") >= DATES[0]
        ),
    )

    usage_snapshot_backfill(
        spark, messy, output=output, first_date=DATES[1], last_date=DATES[1], redo=True
    )
    assert get_commit_counts() == [1, 2, 1]


def test_backfill_rejects_range_without_month_start(spark, messy):
    with pytest.raises(ValueError, match="no month starts"):
        usage_snapshot_backfill(
            spark, messy, first_date=date(2025, 4, 2), last_date=date(2025, 4, 30)
        )
