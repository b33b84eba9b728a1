"""Reading event times and deriving calendar values, time-zone free."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A local timestamp: date, space or 'T', time, optional fraction of 1-6 digits.
LOCAL_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def local_timestamp(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` (space or 'T') as timestamp_ntz.

    Anything else, including impossible dates and times, gives NULL.  The
    cast to ``timestamp_ntz`` never consults the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(LOCAL_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def event_day(text: Column | str) -> Column:
    """Calendar day of a local event time, NULL when it cannot be read."""
    return local_timestamp(text).cast("date")


def wall_clock_instant(ts_ntz: Column) -> Column:
    """A ``timestamp`` whose UTC reading equals the local wall-clock ``ts_ntz``.

    Streaming watermarks and windows need a ``timestamp``; building it from
    the date and time parts keeps window edges on local day and hour
    boundaries whatever the session time zone is.
    """
    micros = (
        F.unix_date(ts_ntz.cast("date")).cast("bigint") * 86_400_000_000
        + F.hour(ts_ntz).cast("bigint") * 3_600_000_000
        + F.minute(ts_ntz).cast("bigint") * 60_000_000
        + (F.date_part(F.lit("SECOND"), ts_ntz) * 1_000_000).cast("bigint")
    )
    return F.timestamp_micros(micros)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def local_day_range(text: Column | str, start=None, end=None) -> Column:
    """A text-range test implied by the day of a local event time lying in
    ``[start, end]`` (either bound may be omitted).

    A readable local event time starts with its ``YYYY-MM-DD`` day, and such
    days order as text, so ``day >= start`` implies ``text >= 'start'`` and
    ``day <= end`` implies ``text < 'end + 1 day'``.  Unlike the parsed day,
    these comparisons reach the Parquet scan as pushed filters, where
    row-group statistics skip data outside the range.  Use it together with
    the exact test on the parsed day, never instead of it.
    """
    c = F.col(text) if isinstance(text, str) else text
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start.isoformat()))
    if end is not None:
        cond = cond & (c < F.lit((end + dt.timedelta(days=1)).isoformat()))
    return cond
