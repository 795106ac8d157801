"""Access-log times and day partition keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access-log time, e.g. [11/May/2015:03:51:37 +0800]; brackets are literal text.
ACCESS_LOG_TIME_FORMAT = "'['dd/MMM/yyyy:HH:mm:ss Z']'"


def parse_log_time(c, fmt: str = ACCESS_LOG_TIME_FORMAT) -> Column:
    """The instant written in an access-log time text; null for null, ``-`` or any other text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(col, F.lit(fmt))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def day_keys(ts, offset: int = 0, as_of: dt.date | str | None = None) -> tuple[Column, Column]:
    """(yyyy-MM-dd, yyyy/MM/dd) of the UTC date of ``ts`` shifted by ``offset`` days.

    A null time uses ``as_of`` instead (today's UTC date when ``as_of`` is None).
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    fallback = utc_date(F.current_timestamp()) if as_of is None else F.lit(str(as_of)).cast("date")
    day = F.date_add(F.coalesce(utc_date(col), fallback), offset)
    return F.date_format(day, "yyyy-MM-dd"), F.date_format(day, "yyyy/MM/dd")
