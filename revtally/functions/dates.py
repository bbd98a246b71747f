"""Review-day expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a review day in the exports, e.g. "09 12, 2004"; month and day
# may come with or without a leading zero.
REVIEW_TIME_FORMAT = "M d, yyyy"


def review_day(
    unix_col: str = "unixReviewTime", text_col: str = "reviewTime"
) -> Column:
    """The review day as a date.

    ``unixReviewTime`` counts seconds since 1970-01-01 UTC; when it is null the
    text form ``MM D, YYYY`` is parsed instead.  Whole-day arithmetic on the
    seconds keeps the result the same in every session time zone, and
    ``try_to_timestamp`` gives null instead of failing on unreadable text.
    """
    from_unix = F.date_from_unix_date(F.floor(F.col(unix_col) / 86400).cast("int"))
    from_text = F.to_date(F.try_to_timestamp(F.col(text_col), F.lit(REVIEW_TIME_FORMAT)))
    return F.coalesce(from_unix, from_text)


def month_start(day: Column) -> Column:
    """First day of the day's calendar month."""
    return F.trunc(day, "month")


def day_start_micros(day: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(day).cast("bigint") * F.lit(86_400_000_000)
