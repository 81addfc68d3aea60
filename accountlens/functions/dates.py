"""Date arithmetic on timezone-naive timestamps.

These functions never cast to a timezone-aware timestamp, so results do not depend on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates map to midnight, and timezone-aware datetimes are converted to UTC."""
    return F.lit(
        (to_naive_utc(value) if isinstance(value, datetime) else value).isoformat()
    ).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval literal of ``num_days`` 24-hour days."""
    return F.lit(timedelta(days=num_days))


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return F.extract(F.lit("DAY"), _to_column(end) - _to_column(start)).cast("bigint")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    seconds = (_to_column(end) - _to_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Truncate ``timestamp`` to the first day of its ``month``, ``quarter`` or ``year``."""
    return F.trunc(_to_column(timestamp).cast("date"), grain)


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the month index of ``timestamp``, where 0 is January of year 0."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Convert an index from ``month_number`` to the first day of that month."""
    return F.make_date(
        F.floor(_to_column(month_index) / 12),
        _to_column(month_index) % 12 + 1,
        F.lit(1),
    )


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates or timestamps, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def calendar_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of complete calendar months from ``start`` to ``end``, negative if ``end`` is earlier.

    A month is complete once the same day of the month and time are reached, so 31 January to 29 February is 0.
    ``months_between`` would return 1, because both dates are month ends.
    """
    start, end = _to_column(start), _to_column(end)
    start_offset, end_offset = (
        ts - period_start(ts, "month").cast("timestamp_ntz") for ts in (start, end)
    )
    partial_month_adjustment = (
        F.when((end > start) & (end_offset < start_offset), 1)
        .when((end < start) & (end_offset > start_offset), -1)
        .otherwise(0)
    )
    return month_diff(start, end) - partial_month_adjustment


def time_slot(
    timestamp: ColumnOrName, duration: timedelta = timedelta(hours=1)
) -> Column:
    """Return the index of the ``duration``-wide time bucket containing ``timestamp``. It is non-decreasing in time."""
    seconds = (_to_column(timestamp) - timestamp_literal(datetime.min)).cast("bigint")
    return F.floor(seconds / duration.total_seconds())
