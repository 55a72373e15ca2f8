"""Error classification of a log level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Log levels that count as errors.  Matching is exact: case and
#: surrounding spaces matter, so ``error`` or ``ERROR `` is not an error.
ERROR_LEVELS = ("ERROR", "CRITICAL")


def error_flag(level: Column | str = "log_level") -> Column:
    """1 when the level is exactly an error level, else 0 (null too)."""
    level = F.col(level) if isinstance(level, str) else level
    return F.when(level.isin(*ERROR_LEVELS), F.lit(1)).otherwise(F.lit(0)).cast("int")
