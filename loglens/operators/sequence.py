"""Global ordering helpers that never gather a table into one task.

A running number or a running maximum over a globally ordered table is
normally a window without ``PARTITION BY``, which sends every row to a
single task.  These helpers range-partition the table instead, compute
the running value inside each slice, and combine slices through a table
with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import work_root

_SLICE = "_slice"


def _sliced(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows with the number of their slice, stored in the shared folder.

    Slices and their totals are read in different branches of a plan; if
    each branch cut its own slices, the numbers would not match.
    """
    work_root(df.sparkSession)
    return (df.repartitionByRange(*order).withColumn(_SLICE, F.spark_partition_id())
            .checkpoint(eager=True))


def global_row_index(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add the 0-based position of each row in the total ``order``.

    ``order`` must be a total order (unique keys) for the result to be
    deterministic.
    """
    columns = df.columns
    sliced = _sliced(df, order)
    local = sliced.withColumn(
        "_in_slice", F.row_number().over(Window.partitionBy(_SLICE).orderBy(*order)) - 1)
    offsets = (local.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("_cnt"))
               .withColumn("_offset", F.coalesce(F.sum("_cnt").over(
                   Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select(_SLICE, "_offset"))
    # One row per slice: bounded by the shuffle width, safe to broadcast.
    return (local.join(F.broadcast(offsets), _SLICE)
            .select(*columns, (F.col("_offset") + F.col("_in_slice")).cast("long").alias(out)))


def running_max(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """Add the maximum of ``value_col`` over all rows up to this one.

    Rows are ordered by the unique column ``order_col``; nulls are
    ignored and the running maximum stays null until a value appears.
    """
    columns = df.columns
    order = [F.col(order_col).asc()]
    sliced = _sliced(df, order)
    local = sliced.withColumn("_max_in_slice", F.max(value_col).over(
        Window.partitionBy(_SLICE).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    before = (local.groupBy(_SLICE).agg(F.max(value_col).alias("_slice_max"))
              .withColumn("_max_before", F.max("_slice_max").over(
                  Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)))
              .select(_SLICE, "_max_before"))
    return (local.join(F.broadcast(before), _SLICE)
            .select(*columns, F.greatest("_max_before", "_max_in_slice").alias(out)))
