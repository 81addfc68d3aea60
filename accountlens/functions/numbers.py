"""Rounding, top-coding and formatting of report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.config import AGE_BUCKET_DAYS

AMOUNT_DIGITS = 6
BANDS_PER_LOG_UNIT = 256


def top_code(value: Column, limit: int) -> Column:
    """Replace values above ``limit`` with ``limit + 1``, which represents "more than the limit"."""
    return F.when(value > limit, limit + 1).otherwise(value)


def format_amount(amount: Column) -> Column:
    """Right-align an integer amount in a field that fits a sign and six digits, using ``#`` to mark overflow."""
    overflow_marker = "#" * AMOUNT_DIGITS
    text = (
        F.when(amount <= -(10**AMOUNT_DIGITS), "-" + overflow_marker)
        .when(amount >= 10**AMOUNT_DIGITS, overflow_marker)
        .otherwise(amount.cast("string"))
    )
    return F.lpad(text, AMOUNT_DIGITS + 1, " ")


def round_amount(amount: Column) -> Column:
    """Round a decimal amount to a whole number, with ties rounded away from zero."""
    return F.round(amount).cast("decimal(18,0)")


def sum_amounts(amount: Column) -> Column:
    """Aggregate ``amount`` to an exact decimal sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if no row in the group matches."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def monthly_rate(count: Column, months: Column) -> Column:
    """Return ``count`` per month, rounded half to even to a whole number, or 0 if ``months`` is 0 or null."""
    return F.coalesce(F.bround(F.try_divide(count, months)), F.lit(0.0))


def age_bucket(age_days: Column) -> Column:
    """Bucket an age in whole days: 1 for days 1 to 31, 2 for 32 to 62 and so on. Ages of 0 or less map to null."""
    return F.when(age_days > 0, F.ceil(age_days / AGE_BUCKET_DAYS))


def magnitude_band(value: Column) -> Column:
    """Return the index of the log-scale band (about 0.4% wide) containing ``value``. It is non-decreasing in ``value``.

    Sizes and amounts are long-tailed, so log-scale bands distribute them more evenly than equal-width bands.
    The full 64-bit range needs fewer than 23,000 bands.
    """
    double_value = value.cast("double")
    return F.floor(
        F.signum(double_value) * F.log1p(F.abs(double_value)) * BANDS_PER_LOG_UNIT
    )
