"""The five monitoring measures, with half-up decimal rounding.

Every report shows the same measures: row count, error count, error rate
(4 decimals), mean latency (2 decimals) and a 99th-percentile latency.
Rates and means are rounded in exact integer arithmetic, so a rate of
exactly 0.29995 rounds up to 0.3 and reaches a 0.30 alert threshold,
independent of binary floating point and of how many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Relative rank accuracy of the streaming-friendly percentile sketch.
DEFAULT_ACCURACY = 10000

#: Latencies are summed as decimals of this type.  Larger ones (from 10^16 ms
#: on, where doubles have no decimals) are summed as doubles beside them.
_LATENCY_DECIMAL = "decimal(28,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(value: Column | str) -> Column:
    """Whether a double is neither null, NaN nor infinite."""
    return _col(value).isNotNull() & ~F.isnan(_col(value)) & (F.abs(_col(value)) != float("inf"))


def row_count() -> Column:
    """Rows in the group, nulls and repeats included."""
    return F.count(F.lit(1))


def error_count(flag: Column | str = "is_error") -> Column:
    return F.sum(_col(flag)).cast("long")


def _half_up_quotient(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half up, as an exact integer.

    The floor of ``(2 a + b) / (2 b)`` never rounds an intermediate quotient:
    the remainder is taken off first, so the division is exact.  It stays a
    decimal, which no group can overflow.  Null when the denominator is 0.
    """
    return _half_up_of_halves(F.lit(2).cast("decimal(1,0)") * numerator, denominator)


def _half_up_of_halves(halves: Column, denominator: Column) -> Column:
    """round(halves / 2 / denominator) half up."""
    above, below = halves + denominator, F.lit(2).cast("decimal(1,0)") * denominator
    return F.when(denominator > 0, (above - above % below) / below)


def latency_decimal(value: Column | str = "response_time_ms") -> Column:
    """A latency as an exact decimal; null when absent or beyond 10^16."""
    return _col(value).try_cast(_LATENCY_DECIMAL)


def oversized_latency(value: Column | str = "response_time_ms") -> Column:
    """A latency that :func:`latency_decimal` cannot hold; null for others."""
    return F.when(latency_decimal(value).isNull(), _col(value))


def half_up_mean(total: Column, count: Column, scale: int = 2,
                 oversized: Column | None = None) -> Column:
    """``total / count`` rounded half up for aggregated decimal totals.

    ``oversized`` is the sum of the latencies that are not in ``total``, null
    if there are none; ``count`` counts both.
    """
    # Whole numbers and decimals are scaled apart, so no digit is lost.  What is
    # less than half a unit of the sum never changes the rounded quotient.
    factor = F.lit(2 * 10 ** scale).cast("decimal(10,0)")
    whole = F.floor(total).cast("decimal(27,0)")
    rest = F.pmod(total, F.lit(1).cast("decimal(1,0)"))
    halves = whole * factor + F.floor(rest * factor)
    exact = (_half_up_of_halves(halves, count.cast("decimal(20,0)")).cast("double")
             / F.lit(float(10 ** scale)))
    if oversized is None:
        return exact
    rough = (F.coalesce(total.cast("double"), F.lit(0.0)) + oversized) / count
    return F.when(oversized.isNull(), exact).otherwise(F.round(rough, scale))


def mean_half_up(value: Column | str = "response_time_ms", scale: int = 2) -> Column:
    """Exact mean of the non-null values, rounded half up; null if none.

    Values are summed as decimals with 12 places; the rounded mean is the
    half-up integer quotient of the scaled sum by the count.
    """
    return half_up_mean(F.sum(latency_decimal(value)), F.count(_col(value)), scale,
                        F.sum(oversized_latency(value)))


def rate_half_up(numerator: Column | str, denominator: Column | str,
                 scale: int = 4, digits: int = 20) -> Column:
    """numerator / denominator rounded half up; null for a zero denominator.

    Both are whole numbers of up to ``digits`` digits, 28 at most.
    """
    num = _col(numerator).cast(f"decimal({digits},0)") * F.lit(10 ** scale).cast("decimal(10,0)")
    den = _col(denominator).cast(f"decimal({digits},0)")
    return _half_up_quotient(num, den).cast("double") / F.lit(float(10 ** scale))


def p99_approx(value: Column | str = "response_time_ms",
               accuracy: int = DEFAULT_ACCURACY, percentage: float = 0.99) -> Column:
    """An observed value whose rank is within m/accuracy of ceil(0.99 m).

    Uses Spark's mergeable quantile sketch, so groups of any size are
    aggregated map-side and merged without holding their values.
    """
    return F.round(F.percentile_approx(_col(value), percentage, accuracy), 2)


def round_half_up_double(value: Column | str, scale: int = 2) -> Column:
    """Round a double half up on its decimal digits (6 kept before rounding).

    Interpolated values carry noise behind those digits.  Values beyond 10^24
    have no decimals and stay as they are.
    """
    exact = F.round(_col(value).try_cast("decimal(30,6)"), scale).cast("double")
    return F.coalesce(exact, _col(value))
