"""UTC date and timestamp expressions that do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(instant: Column) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(instant))


def utc_timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. A naive datetime is treated as UTC."""
    return F.expr(f"TIMESTAMP '{dt.replace(tzinfo=dt.tzinfo or UTC).isoformat()}'")


def in_utc_year(instant: Column, year: int) -> Column:
    """Check whether a timestamp is in the UTC year, using a range filter to allow Parquet predicate pushdown."""
    start, end = (
        F.expr(f"make_timestamp({boundary_year}, 1, 1, 0, 0, 0, 'UTC')")
        for boundary_year in (year, year + 1)
    )
    return (instant >= start) & (instant < end)
