"""Benchmark decontamination: passages of benchmark items inside documents.

1. Documents and items become sequences of hashed word n-grams.
2. A window as long as an item is laid over each place where a document shares an n-gram with it;
   a window without a shared n-gram cannot be similar.
3. Every window and every item gets a 64-bit SimHash. Fingerprints are cut into one block more than
   the radius, so two fingerprints within the radius agree in at least one block, and joining on the
   blocks finds every such pair.
4. The pairs found are verified by the exact Jaccard similarity of their n-grams, each n-gram
   weighted by how often it occurs.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.storing import stored

WIDTH = 5
PERCENT = 75
#: Similarity of 0.75 means about 11 differing bits of 64, with a deviation of 3.
RADIUS = 20
#: Benchmark n-grams that are broadcast at once; a larger benchmark is searched in as many parts.
BROADCAST_NGRAMS = 500_000


def _ngrams(text: Column) -> Column:
    """Hashes of all runs of ``WIDTH`` words in order; of the whole text when it has fewer."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", " ")), " ")
    hashed = F.transform(words, lambda x: F.xxhash64(x))
    runs = lambda x: F.transform(F.sequence(F.lit(0), F.size(x) - WIDTH), lambda i: F.xxhash64(*[F.get(x, i + k) for k in range(WIDTH)]))
    # Inside a lambda the word hashes are evaluated once.
    every = F.transform(F.array(hashed), lambda x: F.when(F.size(x) >= WIDTH, runs(x)).otherwise(F.array(F.xxhash64(x))))
    return F.when(F.size(F.filter(words, lambda x: x != "")) == 0, F.array().cast("array<bigint>")).otherwise(F.get(every, F.lit(0)))


def _counted(grams: Column) -> Column:
    """The n-grams with their occurrences told apart, so that sets of them compare as weighted."""
    return F.transform(grams, lambda x, i: F.xxhash64(x, F.size(F.filter(F.slice(grams, F.lit(1), i), lambda y: y == x))))


def _fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of every row's ``grams``: each bit is the majority over all n-grams."""
    bits = [F.sum(F.shiftrightunsigned("gram", k).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"bit{k}") for k in range(64)]
    sums = rows.select(*keys, F.explode("grams").alias("gram")).groupBy(*keys).agg(*bits)
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    join = lambda low, high: reduce(Column.bitwiseOR, [F.shiftleft((F.col(f"bit{k}") > 0).cast("int"), k - low) for k in range(low, high)])
    return sums.select(*keys, F.array(*[join(a, b) for a, b in zip(edges, edges[1:])]).alias("blocks"))


def _distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def _search(docs: DataFrame, items: DataFrame) -> DataFrame:
    seeds = items.select(F.size("grams").alias("length"), F.posexplode("grams").alias("offset", "gram")).distinct()
    rows = docs.select("row", "doc_id", "grams", F.posexplode("grams").alias("place", "gram"))
    start = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
    windows = (
        rows.join(F.broadcast(seeds), "gram")
        .select("row", "doc_id", start.alias("start"), "length", F.slice("grams", start + 1, F.col("length")).alias("grams"))
        .groupBy("row", "doc_id", "start", "length")
        .agg(F.first("grams").alias("grams"))
        .transform(stored)
    )
    keys = ["row", "doc_id", "start", "length"]
    blocks = lambda x, *columns: x.select(*columns, F.col("blocks"), F.posexplode("blocks").alias("block", "value"))
    own = _fingerprints(windows, ["row", "start", "length"])
    theirs = _fingerprints(items.withColumn("length", F.size("grams")), ["item_id", "length"]).withColumnRenamed("blocks", "item_blocks")
    theirs = theirs.select("*", F.posexplode("item_blocks").alias("block", "value"))
    near = blocks(own, "row", "start", "length").join(F.broadcast(theirs), ["length", "block", "value"])
    near = near.filter(_distance(F.col("blocks"), F.col("item_blocks")) <= RADIUS).select("row", "start", "length", "item_id").distinct()
    texts = items.select("item_id", _counted(F.col("grams")).alias("item_grams"))
    pairs = near.join(windows, ["row", "start", "length"]).join(F.broadcast(texts), "item_id")
    shared = F.size(F.array_intersect(_counted(F.col("grams")), "item_grams"))
    pairs = pairs.select(*keys, "item_id", shared.alias("shared"), (F.size("grams") + F.size("item_grams") - shared).alias("all"))
    return pairs.filter(100 * F.col("shared") >= PERCENT * F.col("all")).withColumn("similarity", F.col("shared") / F.col("all"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: ``row, doc_id, item_id, start_word, n_words, similarity``.

    ``row`` numbers the rows of ``docs``, so repeated rows and null ids stay apart. Of several
    windows the most similar counts, then the first. Null and empty texts hold nothing, and items
    without words are found nowhere. Items with equal texts are all reported; ``item_id`` may be
    any type, and items with a null id are one.
    """
    items = benchmark.select("item_id", _ngrams(F.col("text")).alias("grams")).filter(F.size("grams") > 0).transform(stored)
    total = items.agg(F.sum(F.size("grams"))).first()[0] or 0
    parts = max(1, -(-total // BROADCAST_NGRAMS))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _ngrams(F.col("text")).alias("grams"))
    found = reduce(DataFrame.union, [_search(rows, items.filter(F.pmod(F.xxhash64("item_id", "grams"), F.lit(parts)) == k)) for k in range(parts)])
    best = F.max_by(F.struct("start", "length", "similarity"), F.struct("similarity", -F.col("start")))
    return found.groupBy("row", "doc_id", "item_id").agg(best.alias("best")).select(
        "row", "doc_id", "item_id", F.col("best.start").cast("long").alias("start_word"), (F.col("best.length") + WIDTH - 1).cast("long").alias("n_words"), "best.similarity"
    )


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items, where, and how similar the passage is."""
    return find_leaks(docs, benchmark).drop("row")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    A row goes by its id and its text, so a null or repeated id never decides over another text.
    """
    own = lambda x: F.struct(x["doc_id"], F.xxhash64(x["text"]))
    keyed = docs.select(own(docs).alias("doc_id"), "text")
    leaked = find_leaks(keyed, benchmark).select("doc_id").distinct().withColumnRenamed("doc_id", "leaked_row")
    return docs.join(leaked, own(docs).eqNullSafe(leaked["leaked_row"]), "left_anti")
