"""Joins on grouping keys where null is a key value of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join two per-group tables on ``keys`` treating null as a value.

    Grouping keeps null as its own group (a null service is still a
    service row), so the join must match null to null.  The right side's
    key columns are dropped from the result.  With no keys, ``right``
    must be a whole-table aggregate (a single row).
    """
    if not keys:
        # Without keys the right side is a whole-table aggregate: one row.
        marker = "_one_row_key"
        joined = left.withColumn(marker, F.lit(0)).join(
            F.broadcast(right.withColumn(marker, F.lit(0))), marker, how)
        return joined.drop(marker)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])
