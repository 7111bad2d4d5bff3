"""Business times written as text, parsed as UTC without depending on the session zone.

A text time is valid when it reads ``YYYY-MM-DD HH:MM:SS`` with an optional
fraction of 1 to 6 digits, or the same with ``T`` in place of the space and a
final ``Z``, and names a real calendar time. A fraction shorter than six
digits is its leading digits (``.5`` is 500,000 microseconds).

The shape is checked with one regular expression; Spark's string-to-timestamp
cast then checks the calendar. A text without its own ``Z`` is given one, so
the result is the same in every session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"
SPACE_FORM = f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_CLOCK}\\z"
ISO_FORM = f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_CLOCK}Z\\z"
TIME_FORM = f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?: {_CLOCK}|T{_CLOCK}Z)\\z"
DATE_FORM = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"

MICROS_PER_DAY = 86_400_000_000


def parse_time(text: Column) -> Column:
    """The UTC timestamp a text time names, or null when it is not valid."""
    utc_text = F.when(F.endswith(text, F.lit("Z")), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIME_FORM), utc_text.try_cast("timestamp"))


def time_form(text: Column, parsed: Column | None = None) -> Column:
    """'space' or 'iso' (T and Z) for a valid text time, 'invalid' otherwise."""
    ts = parse_time(text) if parsed is None else parsed
    return F.when(ts.isNull(), F.lit("invalid")).when(F.endswith(text, F.lit("Z")), F.lit("iso")).otherwise(F.lit("space"))


def text_date(text: Column) -> Column:
    """The date a ``YYYY-MM-DD`` text names, or null unless it is a real date."""
    return F.when(text.rlike(DATE_FORM), text.try_cast("date"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The UTC month of a timestamp as ``YYYY-MM``."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def date_start_utc(d: Column) -> Column:
    """The UTC midnight starting a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def utc_instant(value) -> Column:
    """A timestamp literal for a Python datetime; a naive one is read as UTC.

    Built from epoch microseconds, so it does not depend on the session zone.
    """
    import datetime as dt

    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((value - epoch) // dt.timedelta(microseconds=1)))
