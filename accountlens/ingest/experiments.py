"""Jobs that load the nightly experiment files and upsert them into the experiment table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.ingest.lines import FIELDS, OK, parse_lines
from accountlens.operators.changes import get_latest_per_key, filter_new_or_updated
from accountlens.operators.joins import skew_join, union_all, with_columns_of
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import EXPERIMENT_LINES, EXPERIMENTS
from accountlens.sources.scratch import materialize, output_folder
from accountlens.sources.tables import KeyedTable, Table

# Files can arrive out of order. The latest export takes precedence, with ties broken by the highest line ID.
LINE_ORDER_COLUMNS = ("exported_at", "line_id")


def get_loaded_lines_table(spark: SparkSession, output: str) -> Table:
    """Return the table of valid, parsed lines, partitioned by export day."""
    return Table(spark, f"{output}/experiment_lines", partition_by=["export_day"])


def get_quarantine_table(spark: SparkSession, output: str) -> Table:
    """Return the table of invalid raw lines, with their source file and validation result."""
    return Table(spark, f"{output}/quarantined_experiment_lines")


def get_experiments_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that stores the latest version of each experiment."""
    return KeyedTable(spark, f"{output}/experiments", ["experiment_id"])


def experiment_delta_load(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load the nightly experiment files, quarantine invalid lines, and return all stored lines with their ``verdict``.

    Only missing lines are appended to each of the two tables, so the load is idempotent. If a run fails between the
    two writes, the next run completes it.
    """
    lines_df = Extracts(spark, source)[EXPERIMENT_LINES]
    is_valid = F.col("verdict") == OK
    parsed_df = materialize(
        parse_lines(lines_df).withColumn(
            "raw_line", F.when(~is_valid, F.col("raw_line"))
        )
    )
    output_dir = output_folder(spark, output)
    loaded_table = get_loaded_lines_table(spark, output_dir)
    quarantine_table = get_quarantine_table(spark, output_dir)

    export_day = F.col("exported_at").cast("date").alias("export_day")
    loaded_table.append_missing(
        parsed_df.filter(is_valid).select(
            "file_name", *LINE_ORDER_COLUMNS, *FIELDS, export_day
        ),
        "line_id",
    )
    quarantine_table.append_missing(
        parsed_df.filter(~is_valid).select(*lines_df.columns, "verdict"), "line_id"
    )
    stored_df = union_all(
        [loaded_table.read().withColumn("verdict", F.lit(OK)), quarantine_table.read()]
    )
    return stored_df.select("line_id", "verdict", *FIELDS)


def experiment_upsert(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the nightly files into a copy of the experiment table and return the latest version of each experiment.

    Each stored row records its source line. Only newer lines are written, so files can be replayed or merged out of
    order. ``outcome`` indicates whether an experiment was inserted by the files, updated by them, or kept unchanged
    from the extract.
    """
    extracts = Extracts(spark, source)
    table = get_experiments_table(spark, output_folder(spark, output))
    valid_df = (
        parse_lines(extracts[EXPERIMENT_LINES])
        .filter(F.col("verdict") == OK)
        .select(*FIELDS, *LINE_ORDER_COLUMNS)
    )
    if not table.exists():
        snapshot_df = _deduplicate_experiments(extracts[EXPERIMENTS]).withColumn(
            "outcome", F.lit("kept")
        )
        table.replace(with_columns_of(snapshot_df, valid_df))

    latest_df = materialize(
        get_latest_per_key(valid_df, table.keys, LINE_ORDER_COLUMNS)
    )
    existing_df = table.read_keys(latest_df).select(
        "experiment_id", *LINE_ORDER_COLUMNS, "outcome"
    )
    upserts_df = filter_new_or_updated(
        latest_df, existing_df, table.keys, LINE_ORDER_COLUMNS
    )
    outcome = F.when(F.col("outcome").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    table.upsert(upserts_df.withColumn("outcome", outcome))
    return table.read().select(*FIELDS, "outcome", "exported_at")


def _deduplicate_experiments(df: DataFrame) -> DataFrame:
    """Drop duplicate rows. Duplicates are rare, so shuffle only the IDs first, then full rows for duplicated IDs."""
    duplicate_ids_df = materialize(
        df.groupBy("experiment_id").count().filter(F.col("count") > 1).drop("count")
    )
    unique_df, duplicates_df = (
        skew_join(df, duplicate_ids_df, "experiment_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.distinct())
