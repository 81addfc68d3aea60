"""Reduce booked recurring revenue entries to one amount per account and month.

Entries are deduplicated with an aggregation, so a skewed account's entries are never all shuffled to one task. Each
account then has at most one row per calendar month, so plain window functions are safe. Months are ``month_number``
values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions.dates import month_number
from accountlens.functions.predicates import all_not_null
from accountlens.operators.changes import get_latest_per_key

ACCOUNT_MONTH = ("account_id", "month")
# A month's revenue may be rebooked many times. The latest entry applies, with ties broken by the highest ID.
ENTRY_ORDER = ("recorded_at", "entry_id")
MONEY = "decimal(18,2)"


def is_valid_entry() -> Column:
    """Match entries with a non-null account, month and amount."""
    return all_not_null("account_id", "revenue_month", "amount")


def zero_if_null(amount: Column) -> Column:
    """Replace a null monetary amount with 0."""
    return F.coalesce(amount, F.lit(0).cast(MONEY))


def get_effective_entries(entries: DataFrame) -> DataFrame:
    """Return the latest valid entry per account and ``month``, clamping negative ``mrr`` to 0."""
    month = month_number("revenue_month").alias("month")
    mrr = F.greatest("amount", F.lit(0)).cast(MONEY).alias("mrr")
    valid_entries = entries.filter(is_valid_entry()).select(
        "account_id", month, mrr, *ENTRY_ORDER
    )
    return get_latest_per_key(valid_entries, ACCOUNT_MONTH, ENTRY_ORDER)


def paid_months(entries: DataFrame) -> DataFrame:
    """Return ``mrr`` per account and ``month``, keeping only positive amounts."""
    return (
        get_effective_entries(entries)
        .filter(F.col("mrr") > 0)
        .select(*ACCOUNT_MONTH, "mrr")
    )


def future_mrr_map(start: int, end: int) -> Column:
    """Build the account's month-to-MRR map for ``start`` through ``end`` months after each ``paid_months`` row."""
    window = Window.partitionBy("account_id").orderBy("month").rangeBetween(start, end)
    return F.map_from_entries(F.collect_list(F.struct("month", "mrr")).over(window))


def mrr_in(mrr_by_month: Column | str, month: Column) -> Column:
    """Look up the revenue for ``month`` in a map from ``future_mrr_map``, defaulting to 0."""
    return zero_if_null(F.try_element_at(mrr_by_month, month))
