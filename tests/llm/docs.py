"""Documents that the tests build, and plain-Python readings of the rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    rows = [(k, x, "en", f"s{k % 3}", len(x or "")) for k, x in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randint(0, vocabulary)}" for _ in range(words)]


def near_copies() -> dict[int, str | None]:
    """Exact copies, near copies of all degrees, shared passages, odd texts."""
    rng = random.Random(4)
    base, passage = prose(1, 200), prose(2, 40)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \t\n", 4: "one", 5: "ONE", 6: "one two three four", 7: "x" * 100_000}
    for k in range(10, 70):
        own = list(base)
        for _ in range(k % 20):
            own[rng.randrange(len(own))] = f"new{rng.random()}"
        texts[k] = " ".join(own)
    for k in range(70, 110):
        texts[k] = " ".join(prose(k, 60 + k) + passage)
    texts[200], texts[201] = texts[75], texts[75].upper()
    return texts
