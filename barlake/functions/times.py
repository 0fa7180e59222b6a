"""Strict timestamp parsing and calendar arithmetic.

Timestamps are timezone-naive. Nothing here converts through a timezone-aware timestamp, which would
shift times that fall in the session time zone's daylight saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

_YEAR = r"(?!0000)[0-9]{4}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_TIME = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY}\z"
_DAY_FIRST_TIME = rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR} {_TIME_OF_DAY}\z"


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def parse_dayfirst(text: Column) -> Column:
    """Strictly parse a ``dd/MM/yyyy HH:mm:ss`` timestamp, returning null if invalid."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso_timestamp = F.concat(iso_date, text.substr(11, 9))
    return F.when(text.rlike(_DAY_FIRST_TIME), iso_timestamp.try_cast("timestamp_ntz"))


def hour_bucket(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour, formatted as ``yyyy-MM-dd HH``."""
    return timestamp.cast("string").substr(1, 13)


def years_between(start: Column, end: Column) -> Column:
    """Return the fractional years between two dates, using the average year length."""
    return F.datediff(end, start) / DAYS_PER_YEAR


def add_business_days(start: Column, n_days: Column) -> Column:
    """Add ``n_days`` business days (Monday to Friday) to ``start``. Holidays are not skipped."""
    weekday = F.weekday(start)
    days_from_monday = F.least(weekday, F.lit(4)) + n_days
    n_weekends = F.floor(days_from_monday / 5)
    return F.date_add(start, (days_from_monday + 2 * n_weekends - weekday).cast("int"))
