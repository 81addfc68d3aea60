"""Test ingestion with incremental, out-of-order and replayed batches, and with interrupted jobs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from accountlens import ingest
from accountlens.ingest.experiments import get_loaded_lines_table, get_quarantine_table
from accountlens.sources.schemas import CUSTOMER_CHANGES, EXPERIMENT_LINES
from tests.messy import generate_messy_tables
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    rows_of,
    stopped_after,
)

FEEDS = {
    "experiment_delta_load": EXPERIMENT_LINES,
    "experiment_upsert": EXPERIMENT_LINES,
    "customer_upsert": CUSTOMER_CHANGES,
    "customer_history": CUSTOMER_CHANGES,
}


@pytest.mark.parametrize(("name", "feed"), FEEDS.items())
def test_out_of_order_replayed_and_interrupted_batches_match_full_load(
    spark, extracts_of, output, name, feed
):
    job = getattr(ingest, name)
    tables = generate_messy_tables(seed=4)
    first_batch, second_batch = (
        extracts_of(tables | {feed: tables[feed][start::2]}) for start in (1, 0)
    )
    for batch in (first_batch, second_batch):
        with stopped_after(1):
            job(spark, batch, output=output)
        job(spark, batch, output=output)
    assert_tables_equal(
        job(spark, first_batch, output=output),
        run_sql_definition(extracts_of(tables), name),
    )


def test_late_arriving_change_splits_existing_validity_period(
    spark, extracts_of, output
):
    def write_feed(*changes: tuple[int, int]) -> str:
        customer = {"customer_id": "C", "is_deleted": False}
        rows = [
            customer
            | {
                "change_id": day,
                "changed_at": datetime(2025, 7, day),
                "current_subscription_state_id": state,
            }
            for day, state in changes
        ]
        return extracts_of({CUSTOMER_CHANGES: rows})

    assert (
        ingest.customer_history(
            spark, write_feed((1, 1), (20, 1)), output=output
        ).count()
        == 1
    )
    history = ingest.customer_history(spark, write_feed((10, 2)), output=output)
    assert rows_of(history, "version", "current_subscription_state_id", "valid_to") == [
        (1, 1, datetime(2025, 7, 10)),
        (2, 2, datetime(2025, 7, 20)),
        (3, 1, None),
    ]


def test_partitions_valid_lines_by_day_and_quarantines_invalid_lines(
    spark, extracts_of, output
):
    # Synthetic lines; all but the first are deliberately malformed.
    valid_line = (
        "007\t8\t\\N\t\tmanual\toff\t-1.50\tRunning\tab\t2024-02-29 23:59:59.000001"
    )
    verdicts = {
        valid_line: "ok",
        valid_line + "\t": "bad_shape",
        valid_line.replace("007", " 7"): "bad_id",
        valid_line.replace("-1.50", "1."): "bad_number",
        valid_line.replace("2024", "2025"): "bad_time",
    }
    file_metadata = {"file_name": "night.tsv", "exported_at": datetime(2025, 7, 1, 2)}
    lines = [
        file_metadata | {"line_id": line_id, "raw_line": line}
        for line_id, line in enumerate(verdicts)
    ]
    ingest.experiment_delta_load(
        spark, extracts_of({EXPERIMENT_LINES: lines}), output=output
    )

    columns = (
        "experiment_id",
        "condition_id",
        "audiences",
        "percentage_included",
        "export_day",
    )
    assert rows_of(get_loaded_lines_table(spark, output).read(), *columns) == [
        (7, None, "", -1.5, date(2025, 7, 1))
    ]
    assert list(Path(output).rglob("export_day=2025-07-01"))
    quarantined = rows_of(
        get_quarantine_table(spark, output).read(), "raw_line", "verdict", "file_name"
    )
    assert quarantined == sorted(
        (line, verdict, "night.tsv")
        for line, verdict in verdicts.items()
        if line != valid_line
    )
