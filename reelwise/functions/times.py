"""Time expressions that read wall-clock values as UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, TimestampNTZType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_utc(c, dtype: DataType) -> Column:
    """Whole epoch seconds (rounded down) of a timestamp column read as UTC."""
    col = _col(c)
    if isinstance(dtype, TimestampNTZType):
        return (F.unix_date(F.to_date(col)).cast("long") * 86400 + F.hour(col) * 3600
                + F.minute(col) * 60 + F.floor(F.second(col))).cast("long")
    return F.unix_seconds(col)


def utc_date(c, dtype: DataType) -> Column:
    """Calendar date in UTC."""
    col = _col(c)
    if isinstance(dtype, TimestampNTZType):
        return F.to_date(col)
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def utc_hour(c, dtype: DataType) -> Column:
    """Hour of day 0..23 in UTC."""
    col = _col(c)
    if isinstance(dtype, TimestampNTZType):
        return F.hour(col)
    return F.floor(F.pmod(F.unix_seconds(col), F.lit(86400)) / 3600).cast("int")


# First and last second of the years 1 to 9999.
YEAR_ONE, YEAR_9999 = -62_135_596_800, 253_402_300_799


def epoch_to_yearmonth(c) -> Column:
    """year * 100 + month of epoch seconds in UTC; null outside the years 1 to 9999."""
    seconds = F.when(_col(c).between(YEAR_ONE, YEAR_9999), _col(c))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")
