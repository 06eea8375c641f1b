"""Date and timestamp parsing, and UTC truncation that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from duebook.functions import ColumnOrName, as_column
from duebook.functions.numbers import floor_divide

EPOCH = date(1970, 1, 1)
SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US

# Spark's casts also accept partial dates, padding and trailing text, so validate the full string first.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00)\z"
)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day date with optional zero padding; return null for invalid input."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with `Z` or an offset, up to microsecond precision; otherwise return null."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def time_bucket(instant: ColumnOrName, bucket_width_us: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    return floor_divide(unix_micros(instant), bucket_width_us)


def whole_seconds(instant: ColumnOrName) -> Column:
    """Truncate the timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(instant))


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(instant, HOUR_US) * HOUR_US)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket(instant, DAY_US).cast("int"))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return midnight UTC on the given date as a timestamp."""
    return timestamp_micros(unix_date(day).cast("long") * DAY_US)


def midnight_us(day: date) -> int:
    """Return midnight UTC on the given date as microseconds since the epoch."""
    return (day - EPOCH).days * DAY_US


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return an array of all dates in the inclusive range. `end_date` must not precede `start_date`."""
    return transform(
        sequence(unix_date(start_date), unix_date(end_date)),
        lambda day: date_from_unix_date(day),
    )
