"""Date expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# reviewTime is written as 'MM d, yyyy', with or without a leading zero.
REVIEW_TIME_SHAPE = r"^[0-9]{1,2} [0-9]{1,2}, [0-9]{4}\z"
REVIEW_TIME_FORMAT = "M d, yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_date(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds, by integer arithmetic; null beyond the range of dates."""
    days = F.floor(_col(c) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")


def parse_review_time(c: Column | str) -> Column:
    """Parse 'MM d, yyyy' text; null when null or not of that shape."""
    c = _col(c)
    return F.when(c.rlike(REVIEW_TIME_SHAPE), F.try_to_date(c, REVIEW_TIME_FORMAT))


def hour_start(c: Column | str) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session zone."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
