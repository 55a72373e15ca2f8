"""Event-time parsing and UTC calendar units.

A log line names its event time as ISO-8601 text with a UTC offset, for
example ``2024-05-06T14:03:07.120334+00:00``.  Only that exact shape is an
event time: anything else (bare epoch numbers, ``Z`` suffixes, impossible
dates, empty text) gives null rather than an error, so one bad line can
never fail a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Date, ``T``, time, an optional fraction of 1 to 6 digits, then +HH:MM/-HH:MM.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}$"

# Variable-length fraction: the bracketed group accepts 1 to 6 digits.
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str = "timestamp") -> Column:
    """Instant named by ISO-8601 text with an offset; null for other text.

    The regular expression fixes the accepted shape; ``try_to_timestamp``
    then rejects impossible calendar values (month 13, February 30, hour
    24) without raising under ANSI mode.
    """
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN),
                  F.try_to_timestamp(text, F.lit(_ISO_FORMAT)))


def utc_day(ts: Column | str = "event_time") -> Column:
    """UTC calendar day of an instant (the session computes in UTC)."""
    return F.to_date(_col(ts))


def hour_label(ts: Column | str = "event_time") -> Column:
    """UTC hour of an instant as text ``yyyy-MM-dd HH:00``."""
    return F.date_format(F.date_trunc("hour", _col(ts)), "yyyy-MM-dd HH:00")


def minute_window(ts: Column | str = "event_time") -> Column:
    """Tumbling one-minute event-time window ``[start, end)``."""
    return F.window(_col(ts), "1 minute")
