"""Date parsing rules as null-safe Column expressions.

ANSI mode turns a bad cast into an error, so every parse goes through
``try_to_timestamp``: dirty text becomes null instead of failing the job.
Each value is parsed on its own, so row order never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCRAPE_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"
#: The portal's local time, in which scrape stamps are written.
PORTAL_ZONE = "+08:00"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def parse_posting_date(text: Column) -> Column:
    """ISO date, or ISO timestamp cut to its day; anything else is null.

    Impossible calendar dates (``2024-02-30``), day-first forms, empty text
    and junk all give null.
    """
    as_date = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    as_ts = F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return (
        F.when(text.rlike(_ISO_DATE), as_date)
        .when(text.rlike(_ISO_TIMESTAMP), as_ts)
        .cast("timestamp_ntz")
        .cast("date")
    )


def parse_scrape_day(text: Column) -> Column:
    """Day of a ``yyyy-MM-dd_HH-mm-ss`` scrape stamp, null if it does not fit."""
    return F.try_to_timestamp(text, F.lit(SCRAPE_STAMP_FORMAT)).cast("timestamp_ntz").cast("date")


def month_text(day: Column) -> Column:
    """``yyyy-MM`` of a date, null for null."""
    return F.date_format(day, "yyyy-MM")


def portal_time(ts: Column) -> Column:
    """The portal's wall-clock time of an instant, whatever the session time zone is."""
    return F.convert_timezone(None, F.lit(PORTAL_ZONE), ts)


def scrape_stamp(ts: Column) -> Column:
    """Render an instant as a ``yyyy-MM-dd_HH-mm-ss`` stamp in the portal's local time."""
    return F.date_format(portal_time(ts), SCRAPE_STAMP_FORMAT)
