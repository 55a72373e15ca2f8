"""Toxicity: a weighted lexicon matched by Aho-Corasick in folded texts.

Texts are folded first: lower case, look-alike letters of other scripts and digits that stand for
letters become plain letters, everything else separates words. A lexicon entry is a word or the
beginning of words; its weight is the log-odds of toxic documents among those that hold it. Hits
inside an exception phrase do not count. The sum of weights is normalised by the text's length and
turned into a score by a fitted logistic curve.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.labelled import held_out, labelled_sample
from loglens.llm.storing import stored

#: Letters of other scripts that look like a Latin one, and characters used in place of letters.
LOOK_ALIKES = dict(zip("авеіјкмнорсѕтухԁԛԝαβεικνορτυχ", "abeijkmhopcstyxdqwabeiknoptux", strict=True))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Lengths of word beginnings that may enter the lexicon.
STEM_CHARS = range(4, 9)
LEXICON_SIZE = 2000
LEAST_DOCUMENTS = 4
LEAST_WEIGHT = 2.5


class _Folding(dict):
    """Translation table that is filled as characters appear."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = SUBSTITUTES.get(char) or LOOK_ALIKES.get(char) or char
        self[code] = char if char.isalpha() else " "
        return self[code]


_folding = _Folding()


def fold(text: str) -> str:
    """The text as plain words between single characters of space, one at each end."""
    return f" {text.translate(_folding)} "


@dataclass
class Lexicon:
    """Entries begin with a space, and end with one when they are whole words."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    bias: float = -3.0
    machine: ahocorasick.Automaton = field(init=False, repr=False)

    def __post_init__(self):
        self.machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            self.machine.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            self.machine.add_word(phrase, (len(phrase), 0.0))
        if len(self.machine):
            self.machine.make_automaton()

    def density(self, text: str) -> float:
        """Summed weight of the hits, each word counted by its heaviest entry, over the root of the word count."""
        folded = fold(text)
        hits: dict[int, float] = {}
        excused = []
        for end, (length, weight) in self.machine.iter(folded) if len(self.machine) else ():
            start = end - length + 1
            if weight:
                hits[start] = max(hits.get(start, 0.0), weight)
            else:
                excused.append((start, end))
        for start, end in excused:
            for k in [k for k in hits if start <= k < end]:
                del hits[k]
        return sum(hits.values()) / np.sqrt(len(folded.split()) + 1) if hits else 0.0

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * np.log1p(self.density(text)) + self.bias, -50, 50))))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch["text"].to_pylist():
            words = set(fold(text or "").split())
            found.append(sorted({f" {x} " for x in words} | {f" {x[:n]}" for x in words for n in STEM_CHARS if len(x) >= n}))
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.list_(pa.string()))], ["label", "entries"])


def _phrases(lexicon: Broadcast) -> Callable:
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each hit's phrases with the word before or after it, and the document's density."""
        for batch in batches:
            found, density = [], []
            for text in batch["text"].to_pylist():
                words = fold(text or "").split()
                own = set()
                for k, word in enumerate(words):
                    stems = (f" {word} ", *(f" {word[:n]}" for n in STEM_CHARS))
                    if any(x in lexicon.value.weights for x in stems):
                        own |= {f" {' '.join(words[a:b])} " for a, b in ((k - 1, k + 1), (k, k + 2)) if a >= 0 and b <= len(words)}
                found.append(sorted(own))
                density.append(lexicon.value.density(text or ""))
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.list_(pa.string())), pa.array(density, pa.float64())], ["label", "entries", "density"])

    return phrases


def _curve(density: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve through the densities, by Newton steps with a small penalty."""
    x = np.column_stack([np.log1p(density), np.ones(len(density))])
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -50, 50)))
        slope = x.T @ (p - labels) + 0.1 * fit
        fit -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    return float(fit[0]), float(fit[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Lexicon, exception phrases and curve, learned from the labelled sample.

    At most ``LEXICON_SIZE`` entries and as many phrases are kept, those with the highest weights.
    """
    sample = labelled_sample(docs, labels, "toxic").transform(stored)
    totals = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    counted = lambda rows: rows.select("label", F.explode("entries").alias("entry")).groupBy("entry").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    entries = counted(sample.mapInArrow(_entries, "label int, entries array<string>")).filter(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("weight", odds)
    best = entries.filter(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc("weight"), "entry").limit(LEXICON_SIZE).collect()
    first = Lexicon({row["entry"]: row["weight"] for row in best})
    hits = sample.mapInArrow(_phrases(docs.sparkSession.sparkContext.broadcast(first)), "label int, entries array<string>, density double").transform(stored)
    harmless = counted(hits).filter((F.col("clean") >= LEAST_DOCUMENTS) & (F.col("toxic") == 0)).orderBy(F.desc("clean"), "entry").limit(LEXICON_SIZE).collect()
    rows = hits.select("density", "label").toArrow()
    slope, bias = _curve(rows["density"].to_numpy(), rows["label"].to_numpy())
    return Lexicon(first.weights, frozenset(row["entry"] for row in harmless), slope, bias)


def _scores(lexicon: Broadcast) -> Callable:
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lexicon.value.score(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.float64())], ["doc_id", "score"])

    return scores


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``score`` is higher the likelier a text is toxic; ``predicted`` is 1 from 0.7 on. The lexicon is
    learned from the labelled documents whose ids are not held out; only texts are scored. Null and
    empty texts hold no entry and get the lowest score. Repeated rows and null ids are kept.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(learn_lexicon(docs, labels))
    scored = docs.select("doc_id", "text").mapInArrow(_scores(lexicon), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
