"""Exact, linearly interpolated percentiles that scale with hot groups.

A per-group exact percentile normally sorts each group inside one task.
When one service carries a third of all traffic that task holds a third
of the data.  Here the work is spread instead:

1. Values are pre-aggregated into a histogram ``(group, value, n)``
   map-side, so repeated latencies cost nothing to shuffle.
2. The histogram is range-partitioned on ``(group, value)``; a hot group
   spans many tasks ("slices"), each holding a contiguous run of values.
3. Each slice computes running counts locally; a small table with one
   row per (slice, group) turns them into global ranks.
4. Only the one or two histogram rows that hold the ranks
   ``floor(p)`` and ``ceil(p)``, with ``p = q (m - 1)``, survive, and the
   percentile interpolates between them.

Other per-group sums (row counts, error counts, latency totals) ride
along in the same slices, so a report needs a single pass over its input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.keys import join_on_keys
from loglens.session import work_root

_SLICE = "_slice"


def value_histogram(df: DataFrame, keys: Sequence[str], value: str,
                    weight: str = "_n") -> DataFrame:
    """Rows per (group, value), aggregated map-side before the shuffle."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(weight))


def percentile_with_totals(hist: DataFrame, keys: Sequence[str], value: str, q: float,
                           out: str, weight: str, totals: Sequence[str] = ()) -> DataFrame:
    """Per group of a histogram: the interpolated ``q`` quantile and sums.

    ``hist`` has one row per ``(keys, value)`` with the count ``weight``
    (null values carry no weight for the percentile).  The result has one
    row per group present, with ``out`` (null when the group has no
    non-null value) and the group sum of every column in ``totals``.
    """
    keys = list(keys)
    val = F.col(value)
    effective = F.when(val.isNull(), F.lit(0)).otherwise(F.col(weight))
    order = [F.col(k).asc_nulls_first() for k in keys] + [val.asc_nulls_first()]
    sliced = (hist.select(*keys, value, effective.alias("_w"), *totals)
              .repartitionByRange(*order)
              .withColumn(_SLICE, F.spark_partition_id()))
    # Several branches below read the slices; stored, their numbers are the same in all.
    work_root(hist.sparkSession)
    sliced = sliced.checkpoint(eager=True)

    slice_key = [_SLICE, *keys]
    in_slice = (Window.partitionBy(*slice_key).orderBy(val.asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, -1))
    ranked = sliced.withColumn("_before_in_slice",
                               F.coalesce(F.sum("_w").over(in_slice), F.lit(0)))

    slices = ranked.groupBy(*slice_key).agg(F.sum("_w").alias("_slice_w"),
                                            *[F.sum(t).alias(t) for t in totals])
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    offsets = (slices
               .withColumn("_slice_before", F.coalesce(F.sum("_slice_w").over(
                   group.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_m", F.sum("_slice_w").over(group))
               .withColumn("_pos", F.lit(q) * (F.col("_m") - 1))
               .withColumn("_lo", F.floor("_pos"))
               .withColumn("_hi", F.ceil("_pos"))
               .select(*slice_key, "_slice_before", "_pos", "_lo", "_hi"))

    located = join_on_keys(ranked.select(*slice_key, value, "_w", "_before_in_slice"),
                           offsets, slice_key)
    first_rank = F.col("_slice_before") + F.col("_before_in_slice")
    last_rank = first_rank + F.col("_w") - 1

    def holds(rank: str):
        return (first_rank <= F.col(rank)) & (last_rank >= F.col(rank))

    ends = (located.where((F.col("_w") > 0) & (holds("_lo") | holds("_hi")))
            .groupBy(*keys)
            .agg(F.max(F.when(holds("_lo"), val)).alias("_v_lo"),
                 F.max(F.when(holds("_hi"), val)).alias("_v_hi"),
                 F.max(F.col("_pos") - F.col("_lo")).alias("_frac"))
            .select(*keys, (F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo")))
                    .alias(out)))
    sums = slices.groupBy(*keys).agg(*[F.sum(t).alias(t) for t in totals]) if totals else \
        slices.select(*keys).distinct()
    return join_on_keys(sums, ends, keys, "left")


def exact_percentile(df: DataFrame, keys: Sequence[str], value: str,
                     q: float, out: str) -> DataFrame:
    """One row per group with a non-null value: ``keys`` and ``out``.

    ``out`` is the linearly interpolated ``q`` quantile of the group's
    non-null values (0-based position ``q * (m - 1)`` in ascending order).
    """
    hist = value_histogram(df.where(F.col(value).isNotNull()), keys, value)
    return percentile_with_totals(hist, keys, value, q, out, "_n").where(F.col(out).isNotNull())
