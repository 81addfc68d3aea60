"""Month-end close: maintain a persisted ledger of MRR movements per account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import REPORT_MONTH
from accountlens.functions.dates import month_number, month_start
from accountlens.functions.predicates import first_matching_label
from accountlens.operators.changes import (
    to_upserts,
    diff_snapshots,
    get_latest_per_key,
    filter_new_or_updated,
)
from accountlens.operators.joins import skew_join
from accountlens.plans.revenue import (
    ACCOUNT_MONTH,
    ENTRY_ORDER,
    is_valid_entry,
    zero_if_null,
    get_effective_entries,
)
from accountlens.sources.extracts import Extracts
from accountlens.sources.literals import create_small_dataframe
from accountlens.sources.schemas import REVENUE_ENTRIES
from accountlens.sources.scratch import materialize, output_folder
from accountlens.sources.tables import KeyedTable, Table


def revenue_ledger(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of MRR movements for all closed months."""
    return KeyedTable(spark, f"{output}/revenue_ledger", ACCOUNT_MONTH)


def quarantined_entries(spark: SparkSession, output: str) -> Table:
    """Return the table of deduplicated raw entries that are missing an account, month or amount."""
    return Table(spark, f"{output}/quarantined_revenue_entries")


def revenue_month_close(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    last_month: date = REPORT_MONTH,
) -> DataFrame:
    """Post revenue entries to the ledger through ``last_month``, quarantine invalid ones, and return the ledger.

    The ledger has a row for each month in which an account's MRR differs from the previous month, classified as new,
    reactivation, churn, expansion or contraction. A month without an entry has zero MRR.

    Loads may be full or incremental, with entries in any order. The effective entry for each account and month is
    persisted, and only accounts with newer entries are recomputed unless ``last_month`` changes. Those entries are
    written last, so a retry after an interrupted run reprocesses the same accounts.
    """
    entries = Extracts(spark, source).check([REVENUE_ENTRIES])[REVENUE_ENTRIES]
    folder = output_folder(spark, output)
    last_month = last_month.replace(day=1)
    ledger = revenue_ledger(spark, folder)
    close_marker = Table(spark, f"{folder}/revenue_closed_through")
    entries_table = KeyedTable(
        spark, f"{folder}/standing_revenue_entries", ACCOUNT_MONTH
    )
    quarantined_entries(spark, folder).append_missing(
        entries.filter(~is_valid_entry()).distinct(), "entry_id"
    )

    changed_entries = effective_entries = materialize(get_effective_entries(entries))
    if entries_table.exists():
        stored_entries = entries_table.read_keys(changed_entries).drop("mrr")
        changed_entries = materialize(
            filter_new_or_updated(
                changed_entries, stored_entries, ACCOUNT_MONTH, ENTRY_ORDER
            )
        )
        effective_entries = entries_table.read().unionByName(changed_entries)

    if close_marker.exists() and close_marker.read().first().month == last_month:
        changed_accounts = changed_entries.select("account_id").distinct()
        effective_entries, stored_movements = (
            skew_join(df, changed_accounts, "account_id", "left_semi")
            for df in (effective_entries, ledger.read())
        )
        ledger.upsert(
            to_upserts(
                diff_snapshots(
                    stored_movements,
                    compute_mrr_movements(effective_entries, last_month),
                    ACCOUNT_MONTH,
                ),
                ACCOUNT_MONTH,
            )
        )
    else:
        if close_marker.exists():
            # Invalidate the marker so that no run updates incrementally until the ledger and its month are both written.
            close_marker.replace(create_small_dataframe(spark, [(None,)], "month date"))
        ledger.replace(compute_mrr_movements(effective_entries, last_month))
        close_marker.replace(
            create_small_dataframe(spark, [(last_month,)], "month date")
        )
    entries_table.upsert(changed_entries)
    return ledger.read()


def compute_mrr_movements(effective_entries: DataFrame, last_month: date) -> DataFrame:
    """Compute ledger rows through ``last_month`` from ``get_effective_entries`` rows, using each key's latest version."""
    month = F.col("month")
    mrr = F.col("mrr")
    previous_mrr = F.col("previous_mrr")
    account_window = Window.partitionBy("account_id").orderBy("month")
    latest_entries = get_latest_per_key(
        effective_entries.repartition("account_id"), ACCOUNT_MONTH, ENTRY_ORDER
    ).withColumns(
        {
            "previous_mrr": zero_if_null(
                F.when(
                    F.lag(month).over(account_window) == month - 1,
                    F.lag(mrr).over(account_window),
                )
            ),
            "is_first": (mrr > 0) & (F.count_if(mrr > 0).over(account_window) == 1),
            "lapses": ~F.lead(month).over(account_window).eqNullSafe(month + 1),
        }
    )
    # If the next month has no entry, generate a zero-MRR row for it.
    is_gap = F.col("gap") == 1
    monthly_mrr = latest_entries.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.col("lapses").cast("int")))
    ).withColumns(
        {
            "month": month + F.col("gap"),
            "previous_mrr": F.when(is_gap, mrr).otherwise(previous_mrr),
            "mrr": zero_if_null(F.when(~is_gap, mrr)),
            "entry_id": F.when(~is_gap, F.col("entry_id")),
        }
    )
    movement_conditions = {
        "new": F.col("is_first") & ~is_gap,
        "reactivation": previous_mrr == 0,
        "churn": mrr == 0,
        "expansion": mrr > previous_mrr,
    }
    return monthly_mrr.filter(
        (mrr != previous_mrr) & (month <= month_number(F.lit(last_month)))
    ).select(
        "account_id",
        month_start(month).alias("month"),
        first_matching_label(movement_conditions, "contraction").alias("movement"),
        previous_mrr,
        mrr,
        "entry_id",
    )
