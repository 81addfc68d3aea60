"""Helpers for writing test extracts and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from accountlens.definitions import load_sql_definitions
from accountlens.sources.schemas import COLUMNS
from accountlens.sources.tables import Table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
# Simulate large inputs: one task per shuffle partition and no automatic broadcast joins.
AT_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
CSM_ROLE = "Customer Success Manager"


def make_subscriber(account_id: str, **overrides) -> dict:
    """Build a row for an active, in-territory account, then apply ``overrides``."""
    return {
        "account_id": account_id,
        "recurly_subscriber": "Y",
        "owner_id": "U7",
        "region": "EMEA",
    } | overrides


def make_billing_row(customer_id: str, state: int | None, plan: int = 14) -> dict:
    return {
        "customer_id": customer_id,
        "current_subscription_id": plan,
        "current_subscription_state_id": state,
    }


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write ``rows`` as one Parquet file with the schema of ``table``; omitted columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in COLUMNS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extracts(directory: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a complete set of extracts to ``directory``; omitted tables are empty."""
    for table in COLUMNS:
        write_rows(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def query(source: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with the Parquet files and directories in ``source`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(source: str, name: str) -> pa.Table:
    """Run the SQL definition ``name`` against the extracts in ``source``."""
    return query(source, load_sql_definitions()[name])


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in ascending order with nulls first, optionally selecting only ``columns``."""
    table = _to_arrow(result)
    table = (table.select(columns) if columns else table).flatten()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: list(map(_sort_key, row)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding errors."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert _types(actual_table) == _types(
        expected_table
    ), f"columns are {_types(actual_table)}, expected {_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, expected {expected_table.num_rows}"
    if _sorted_columns(actual_table) == _sorted_columns(expected_table):
        return
    for actual_row, expected_row in zip(rows_of(actual_table), rows_of(expected_table)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the Spark session and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_after(commits: int) -> Iterator[None]:
    """Simulate a crash after the given number of published commits, and assert that the block fails with it."""
    original_publish = Table.publish
    commit_counter = count(1)

    def publish_then_fail(*args, **kwargs) -> str:
        if commits:
            path = original_publish(*args, **kwargs)
            if next(commit_counter) < commits:
                return path
        raise RuntimeError("stopped by the test")

    with patch.object(Table, "publish", publish_then_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def run_marker_query() -> int:
        spark.range(0).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_execution_id = run_marker_query()
    yield plans
    executions = map(
        status_store.execution, range(start_execution_id + 1, run_marker_query())
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    record_counts += [
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sorted_columns(table: pa.Table) -> list[pa.ChunkedArray]:
    flat = table.flatten()
    return flat.sort_by([(name, "ascending") for name in flat.column_names]).columns


def _types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.flatten().schema]


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
