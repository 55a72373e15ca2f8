"""Column expressions shared by every operator."""

from loglens.functions.flags import ERROR_LEVELS, error_flag
from loglens.functions.time import (
    ISO_INSTANT_PATTERN, hour_label, minute_window, parse_event_time, utc_day,
)

__all__ = ["ERROR_LEVELS", "ISO_INSTANT_PATTERN", "error_flag", "hour_label", "minute_window",
           "parse_event_time", "utc_day"]
