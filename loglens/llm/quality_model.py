"""Quality classifier: hashed word and character n-gram vectors, averaged per document.

Every word, every pair of neighbouring words and every run of three or four bytes inside a word (its
bordering spaces included) has a learned vector in a hashed table. All pairs of twice the same word
share one vector, which stands for repetition. A document is the mean of its vectors, and a softmax over two
outputs gives its class. The model is trained by stochastic gradient descent in numpy, in one task,
on a bounded sample of labelled documents; its documents are scored in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.labelled import held_out, labelled_sample
from loglens.llm.storing import in_small_batches, stored
from loglens.llm.textbytes import SPACE, RangeHasher, TextSlice, combine, find_words, text_slices

BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 4.0
#: Labelled documents that Spark and Python exchange at once; their features take more room than their texts.
ROWS_AT_ONCE = 500
_FACTOR = np.uint32(2654435761)
_SHIFT = np.uint32(32 - 17)


def _features(part: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each family of features: their buckets, and the range of each row's features."""
    words = find_words(part.data, part.offsets)
    hashes = RangeHasher(part.data).hash(words.starts, words.ends)
    yield (hashes & np.uint64(BUCKETS - 1)).astype(np.int32), words.bounds
    pairs = np.where(hashes[1:] == hashes[:-1], np.uint64(0), combine(hashes, 2))
    within = np.ones(len(pairs), dtype=bool)
    edges = words.bounds[1:-1]
    within[edges[(edges > 0) & (edges <= len(pairs))] - 1] = False
    places = np.flatnonzero(within)
    yield (pairs[places] & np.uint64(BUCKETS - 1)).astype(np.int32), np.searchsorted(places, words.bounds)
    space = SPACE[part.data]
    codes = np.where(space, np.uint8(0x20), part.data).astype(np.uint32)
    for width in (3, 4):
        n = len(codes) - width + 1
        if n <= 0:
            yield np.zeros(0, np.int32), np.zeros_like(part.offsets)
            continue
        gram = codes[:n].copy()
        inner = ~space[1 : n + 1]
        for k in range(1, width):
            gram |= codes[k : k + n] << np.uint32(8 * k)
            if 1 < k < width - 1:
                inner &= ~space[k : k + n]
        # No n-gram reaches into the next row.
        for edge in part.offsets[1:-1]:
            inner[max(0, edge - width + 1) : edge] = False
        places = np.flatnonzero(inner)
        gram = gram[places] + np.uint32(width)
        gram ^= gram >> np.uint32(15)
        yield ((gram * _FACTOR) >> _SHIFT).astype(np.int32), np.searchsorted(places, part.offsets)


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature buckets of each labelled document, and their shares in all its features."""
    for batch in batches:
        buckets, shares = [], []
        for part in text_slices(batch["text"]):
            families = list(_features(part))
            for row in range(part.rows):
                own = np.concatenate([values[bounds[row] : bounds[row + 1]] for values, bounds in families])
                found, times = np.unique(own, return_counts=True)
                buckets.append(found)
                shares.append((times / max(1, times.sum())).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch["label"], pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["label", "buckets", "shares"]
        )


def train(labels: np.ndarray, buckets: list[np.ndarray], shares: list[np.ndarray], seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit the vectors and the softmax; return each bucket's share in the log-odds, and the bias."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    outputs = np.zeros((2, DIMENSIONS), dtype=np.float32)
    bias = np.zeros(2, dtype=np.float32)
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for k in random.permutation(len(labels)):
            mean = shares[k] @ vectors[buckets[k]]
            logits = outputs @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            towards = error @ outputs
            outputs -= rate * np.outer(error, mean)
            bias -= 0.1 * rate * error
            vectors[buckets[k]] -= rate * np.outer(shares[k], towards)
    return vectors @ (outputs[1] - outputs[0]), float(bias[1] - bias[0])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels, buckets, shares = [], [], []
    for batch in batches:
        labels += batch["label"].to_pylist()
        buckets += [x.values.to_numpy() for x in batch["buckets"]]
        shares += [x.values.to_numpy() for x in batch["shares"]]
    if labels:
        weights, bias = train(np.array(labels), buckets, shares)
        yield pa.RecordBatch.from_arrays([pa.array([weights], pa.list_(pa.float32())), pa.array([bias], pa.float64())], ["weights", "bias"])


@in_small_batches(ROWS_AT_ONCE)
def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and bias learned from the labelled sample; without any, every score is one half."""
    sample = labelled_sample(docs, labels, "quality").mapInArrow(_sparse, "label int, buckets array<int>, shares array<float>").transform(stored)
    model = sample.coalesce(1).mapInArrow(_fit, "weights array<float>, bias double").first() if not sample.isEmpty() else None
    return (np.array(model["weights"], np.float32), model["bias"]) if model else (np.zeros(BUCKETS, np.float32), 0.0)


def _scores(model: Broadcast) -> Callable:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in batches:
            for part in text_slices(batch["text"]):
                total, n = np.zeros(part.rows), np.zeros(part.rows)
                for values, bounds in _features(part):
                    sums = np.concatenate([[0.0], np.cumsum(weights[values], dtype=np.float64)])
                    total += np.diff(sums[bounds])
                    n += np.diff(bounds)
                scores = 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + bias, -50, 50)))
                # Slices leave one by one, so no second copy of all texts of the batch is made.
                rows = batch.slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return scored


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability of good quality, ``predicted`` is 1 from one half on. The model is
    learned from the labelled documents whose ids are not held out; only texts are scored. Null
    and empty texts get the score of the bias alone. Repeated rows and null ids are kept. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))
    scored = docs.select("doc_id", "text").mapInArrow(_scores(model), "doc_id long, text string, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects; all columns are kept."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))
    packed = docs.select("text", F.struct(*[F.col(x) for x in docs.columns if x != "text"]).alias("others"))
    scored = packed.mapInArrow(_scores(model), f"text string, others {packed.schema['others'].dataType.simpleString()}, score double")
    return scored.filter("score >= 0.5").select("text", "others.*").select(*docs.columns)
