"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storing import stored

LINKS = "a long, b long"


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest value connected with each value of the given links, by repeated halving of paths."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a batch by one link from each value to its smallest."""
    for batch in batches:
        if batch.num_rows:
            nodes, roots = local_roots(batch["a"].to_numpy(), batch["b"].to_numpy())
            keep = nodes != roots
            yield pa.RecordBatch.from_arrays([pa.array(roots[keep]), pa.array(nodes[keep])], ["a", "b"])


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the larger ones, or the smaller ones."""
    if larger:
        ends = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = ends.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    moved = ends.join(lowest, ends["a"] == lowest["node"])
    if larger:
        moved = moved.filter("b > a").select(F.col("low").alias("a"), "b")
    else:
        moved = moved.select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return moved.filter("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each value is linked to one smaller value at most, which has no smaller one itself."""
    ends = links.select(F.col("b").alias("node"), F.col("a").alias("low"), F.lit(False).alias("center"))
    ends = ends.union(links.select("a", F.lit(None).cast("long"), F.lit(True)))
    nodes = ends.groupBy("node").agg(F.min("low").alias("low"), F.max("low").alias("high"), F.max("center").alias("center"))
    return nodes.filter("low < high or (low is not null and center)").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked value: ``node`` and ``component``, the smallest value it is connected with.

    ``links`` has two long columns ``a`` and ``b``; rows with a null or with equal ends are left
    out, repeated links do no harm. Each step links the neighbours of every value to the smallest
    of them (larger and smaller neighbours in turn), until only stars around the smallest values are
    left; the number of steps grows with the logarithm of the graph, and links that are stars already
    need none. Steps are checkpointed, so none repeats earlier work.
    """
    links = links.filter("a != b").mapInArrow(_contract, LINKS).distinct().transform(stored)
    while not _settled(links):
        links = _stars(_stars(links, larger=True), larger=False).transform(stored)
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
