"""Labelled documents to learn from, and the fold that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 12_000


def held_out(doc_id: Column) -> Column:
    """One third of all ids, by the checksum of their text; rows without an id are held out too."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` labelled documents outside the held-out fold: ``text, label``.

    The documents are those with the smallest hashes of their ids, so a run can be repeated. Their
    ids are broadcast; no other text is moved. Labels other than 0 and 1 are not used.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "label")
