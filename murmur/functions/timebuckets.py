"""Time buckets computed on absolute instants.

Every bucket here is aligned to the Unix epoch and computed from
microseconds since the epoch, so results never depend on the session time
zone (a half-hour zone gives the same bounds) and instants before 1970 get
buckets before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def bucket_start(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` microseconds."""
    us = _micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def minute_start(ts: Column) -> Column:
    return bucket_start(ts, MINUTE_US)


def hour_start(ts: Column) -> Column:
    """UTC hour start of ``ts``."""
    return bucket_start(ts, HOUR_US)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    us = _micros(ts)
    days = ((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(_micros(ts), F.lit(DAY_US)) / F.lit(HOUR_US)).cast("int")


def tumbling_window(ts: Column, width: str = "1 hour") -> Column:
    """Struct ``start``/``end`` of the epoch-aligned window holding ``ts``;
    start inclusive, end exclusive."""
    return F.window(ts, width)


def parse_utc(text: Column) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss`` written in UTC; null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


_WINDOW_TEXT = r"^\{(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}), (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\}$"


def parse_window_text(text: Column) -> Column:
    """The ``{start, end}`` text an hour struct partition key reads back as,
    parsed back to a struct; null when the text does not parse."""
    start = parse_utc(F.regexp_extract(text, _WINDOW_TEXT, 1))
    end = parse_utc(F.regexp_extract(text, _WINDOW_TEXT, 2))
    return F.when(start.isNotNull() & end.isNotNull(), F.struct(start.alias("start"), end.alias("end")))


def format_window_text(window: Column) -> Column:
    """Inverse of :func:`parse_window_text`, in UTC."""
    fmt = "yyyy-MM-dd HH:mm:ss"

    def utc_text(c: Column) -> Column:
        # Shift the instant so that rendering it in the session zone shows UTC.
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), fmt)

    return F.concat(F.lit("{"), utc_text(window["start"]), F.lit(", "), utc_text(window["end"]), F.lit("}"))
