"""Streaming job that derives account start and end dates from opportunities."""

from pyspark.sql import DataFrame, SparkSession

from accountlens.plans.lifetimes import account_dates
from accountlens.sources.schemas import OPPORTUNITIES
from accountlens.sources.tables import KeyedTable
from accountlens.streaming.feeds import BATCHES, Feed


def stream_account_dates(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally maintain each account's start and end dates from opportunities that may arrive out of order.

    Uses the same aggregation as the batch reports. The state store holds only a few values per account.
    """
    feed = Feed(spark, source, output, "account_dates")
    dates_table = KeyedTable(spark, f"{feed.folder}/dates", ["account_id"])
    feed.run(account_dates(feed.stream(OPPORTUNITIES, batches)), dates_table.upsert)
    return dates_table.read()
