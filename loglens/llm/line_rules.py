"""Quality rules: counts per document, and lines that recur across the documents of a host.

Lines are normalised (A-Z as a-z, digits as 0, white space left out) and hashed. For every host and
line the distinct documents are counted. Lines above the limit are boilerplate; a document that
keeps too little of its text without them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storing import stored
from loglens.llm.textbytes import LOWER, SPACE, RangeHasher, TextSlice, Words, combine, find_lines, find_words, mix, text_slices

#: A line is boilerplate when more documents of its host than this hold it, however large the host is.
MOST_DOCUMENTS = 20
#: A document is depleted when less than this share of its words is left.
LEAST_LEFT = 0.3
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(x) for x in "#*$%&|<>"]] = True
_NORMAL = LOWER.copy()
_NORMAL[0x30:0x3A] = 0x30


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Mask of values that another value of the same row equals."""
    keys = mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _later_copies(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Mask of values that an earlier value of the same row equals."""
    keys = mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return found


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _words_in_repeats(words: Words, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mask of words inside a window of eight that its row holds twice or more."""
    windows = combine(hashes, WINDOW_WORDS)
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    inside = np.flatnonzero(rows[: len(windows)] == rows[WINDOW_WORDS - 1 :]) if len(windows) else np.zeros(0, np.int64)
    starts = inside[_repeated(rows[inside], windows[inside])]
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW_WORDS, -1)
    return np.cumsum(covered[:-1]) > 0


def _measure(part: TextSlice) -> list[np.ndarray]:
    """Counts of every row."""
    data, offsets = part.data, part.offsets
    words = find_words(data, offsets)
    rows = np.repeat(np.arange(part.rows), np.diff(words.bounds))
    hashes = RangeHasher(data).hash(words.starts, words.ends)
    characters = ~SPACE[data] & ((data & 0xC0) != 0x80)
    counts = [np.diff(words.bounds), _sums(characters, offsets), _sums(SYMBOLS[data], offsets)]

    lines = find_lines(data, offsets)
    line_rows = np.repeat(np.arange(part.rows), np.diff(lines.bounds))
    line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    real = line_words > 0
    starts, ends, line_rows = lines.starts[real], lines.ends[real], line_rows[real]
    copies = _later_copies(line_rows, RangeHasher(data).hash(starts, ends))
    bounds = np.searchsorted(line_rows, np.arange(part.rows + 1))
    counts += [_sums(copies, bounds), _sums(_words_in_repeats(words, hashes, rows), words.bounds)]
    return counts


def _line_hashes(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every normalised line, whether it has words, and for each row the range of its lines."""
    words, lines = find_words(part.data, part.offsets), find_lines(part.data, part.offsets)
    normal = RangeHasher(_NORMAL[part.data]).hash(words.starts, words.ends)
    first, last = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    # Sum of word hashes, each turned by its place in the line.
    place = np.arange(len(normal), dtype=np.uint64) - np.repeat(first, last - first).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(normal + place * np.uint64(0x9E3779B97F4A7C15)))])
    return (sums[last] - sums[first]).view(np.int64), last > first, lines.bounds


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch["text"]):
            hashes, real, bounds = _line_hashes(part)
            own = [np.unique(hashes[a:b][real[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            rows = pa.array(np.repeat(np.arange(part.first, part.first + part.rows), [len(x) for x in own]))
            yield pa.RecordBatch.from_arrays([batch["document"].take(rows), batch["host"].take(rows), pa.array(np.concatenate(own))], ["document", "host", "line"])


def _cut(texts: pa.Array, common: pa.Array) -> pa.Array:
    """Texts without the lines whose hashes are listed."""
    found = texts.to_pylist()
    listed = common.is_valid().to_numpy(zero_copy_only=False)
    for part in text_slices(texts):
        rows = np.flatnonzero(listed[part.first : part.first + part.rows])
        if len(rows):
            hashes, real, bounds = _line_hashes(part)
            for row in rows:
                a, b = bounds[row], bounds[row + 1]
                gone = real[a:b] & np.isin(hashes[a:b], common[part.first + int(row)].values.to_numpy())
                lines = (found[part.first + row] or "").split("\n")
                found[part.first + row] = "\n".join(x for x, out in zip(lines, gone, strict=True) if not out)
    return pa.array(found, pa.string())


def _with_common_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``_common``: hashes of the common lines in the text, or null."""
    host = F.xxhash64(F.col("source").isNull(), F.col("source").cast("string"))
    # Documents that share this value have the same lines, so they may share the list.
    docs = docs.withColumn("_document", F.xxhash64("doc_id", host, "text"))
    lines = docs.select(F.col("_document").alias("document"), host.alias("host"), "text").mapInArrow(_distinct_lines, "document long, host long, line long").transform(stored)
    common = lines.groupBy("host", "line").agg(F.count("*").alias("documents")).filter(F.col("documents") > MOST_DOCUMENTS).select("host", "line")
    listed = lines.join(common, ["host", "line"]).groupBy(F.col("document").alias("_document")).agg(F.collect_set("line").alias("_common"))
    return docs.join(listed, "_document", "left").drop("_document")


def remove_common_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that more than ``MOST_DOCUMENTS`` documents of the same ``source`` hold.

    ``n_chars`` is set to the new length where lines were removed. Other columns and texts stay as they are.
    """
    cut = F.arrow_udf(_cut, "string")
    found = _with_common_lines(docs)
    found = found.withColumn("text", F.when(F.col("_common").isNotNull(), cut("text", "_common")).otherwise(F.col("text")))
    return found.withColumn("n_chars", F.when(F.col("_common").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.stack(_measure(part)) for part in text_slices(batch["text"])]
        if counts:
            left = [np.diff(find_words(part.data, part.offsets).bounds) for part in text_slices(_cut(batch["text"], batch["_common"]))]
            counts = np.concatenate(counts, axis=1).astype(np.int64)
            removed = counts[0] - np.concatenate(left)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts), pa.array(removed)], ["doc_id", *_COUNTS, "n_removed_words"])


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``n_removed_words`` and ``kept``.

    ``base_failed`` marks documents with under 20 words or with more than 30 percent of their words
    in repeated windows of eight. Others are kept unless they are depleted: boilerplate lines hold
    more than 70 percent of their words, or leave fewer than 20.

    The host is the column ``source``; null is a host of its own. Null and empty texts have no
    words and fail. Repeated rows count as documents of their own and each get a result. Other
    columns are not read.
    """
    schema = "doc_id long, " + ", ".join(f"{x} long" for x in (*_COUNTS, "n_removed_words"))
    measured = _with_common_lines(docs.select("doc_id", "text", "source")).mapInArrow(_measured, schema)
    left = F.col("n_words") - F.col("n_removed_words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    depleted = (F.col("n_removed_words") > 0) & ((left < LEAST_WORDS) | (left < LEAST_LEFT * F.col("n_words")))
    return measured.select("doc_id", *_COUNTS, failed.alias("base_failed"), "n_removed_words", (~failed & ~depleted).alias("kept"))
