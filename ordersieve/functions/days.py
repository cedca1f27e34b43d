"""Date and TIMESTAMP_NTZ helpers. None of them depend on the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would attach a time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def descending_timestamp_key(name: str) -> Column:
    """Return a sort key that orders timestamps from newest to oldest when sorted ascending."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) - F.col(name)


def in_date_range(name: str, start_date: date | None, end_date: date | None) -> Column:
    """Check whether a date is between ``start_date`` and ``end_date``, inclusive. None means unbounded."""
    condition = F.lit(True)
    if start_date is not None:
        condition &= F.col(name) >= start_date
    if end_date is not None:
        condition &= F.col(name) <= end_date
    return condition
