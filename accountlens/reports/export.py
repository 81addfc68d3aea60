"""CSV export of the account list for the sales teams."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.numbers import round_amount
from accountlens.operators.running import with_position
from accountlens.plans.accounts import ACTIVE, CHURN, billed_accounts
from accountlens.sources.extracts import Extracts
from accountlens.sources.scratch import output_folder
from accountlens.sources.tables import Table, staging

LIST_SCHEMA = "position bigint, account_id string, status string, account_name string, mrr decimal(18,0)"
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def account_list_export(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Export all active and churned accounts as numbered CSV files and return the exported rows.

    When the files are read in filename order, accounts are sorted by status, name and id. An empty name is written
    as ``""`` and a null name as an unquoted empty field.
    """
    accounts = billed_accounts(Extracts(spark, source)).select(
        "account_id",
        F.when(F.col("churned"), CHURN).otherwise(ACTIVE).alias("status"),
        "account_name",
        round_amount(F.col("mrr")).alias("mrr"),
    )
    name = F.col("account_name")
    numbered = with_position(
        accounts, [], [F.col("status"), name.isNull(), name, F.col("account_id")]
    )

    table = Table(spark, f"{output_folder(spark, output)}/account_list")
    with staging(spark, table.path) as staging_path:
        numbered.select("position", *accounts.columns).orderBy(
            "position"
        ).write.options(**CSV_OPTIONS).csv(staging_path)
        return read_account_list(spark, table.publish(staging_path))


def read_account_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported account list, preserving account names exactly."""
    # Spark reads nullValue as null even when quoted. Use a sentinel that matches no name to preserve empty strings.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, schema=LIST_SCHEMA)
