import hashlib
import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from loglens.llm.components import connected_components
from loglens.llm.ngram_join import _count_ngrams, left_to_compare, near_duplicates, ngram_frequencies
from loglens.llm.storing import stored
from loglens.llm.suffix_dedup import repeated_report, suffix_array
from tests.llm.docs import WORDS, documents, near_copies, prose


def _smallest_linked(links: list[tuple], nodes: list) -> dict:
    root = {x: x for x in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_paths_and_stars(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 130)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    rows = spark.createDataFrame([*links, (5, None), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(rows).collect()}
    links = [(a, b) for a, b in links if a != b]
    assert got == _smallest_linked(links, sorted({x for link in links for x in link}))


def test_few_ngrams_make_small_counts(spark):
    texts = {1: "a b c d e f", 2: "A b c d e", 3: None}
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts.values(), pa.string())})
    assert sum(x.nbytes for x in _count_ngrams(5)(iter([batch]))) < 100_000
    frequencies = ngram_frequencies(documents(spark, texts).repartition(3), 5)
    assert sorted(frequencies[frequencies > 0]) == [1, 2]


def test_near_duplicates_match_all_pairs(spark):
    texts = near_copies()
    sets = {}
    for k, text in texts.items():
        words = WORDS.findall((text or "").lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _smallest_linked(links, list(texts))
    got = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), want[k]) for k in texts}


def test_common_passages_do_not_make_all_texts_meet(spark):
    """Each text is a row of passages that others have too, so all are connected, and none is similar."""

    def compared(count: int) -> int:
        rng = random.Random(count)
        passages = [k * 40 + np.arange(20) for k in range(count // 10)]
        rows = []
        for node in range(count):
            own = np.concatenate([passages[k] for k in rng.sample(range(len(passages)), 8)])
            rows.append((0, node, own.tolist(), 40))
        members = spark.createDataFrame(rows, "block long, node long, grams array<long>, first int")
        groups = spark.createDataFrame([], "node long, component long")
        parts = left_to_compare(members, groups).groupBy("block").agg(F.count("*").alias("all"), F.count_if("probe").alias("probes"))
        return parts.agg(F.sum(F.col("all") * F.col("probes"))).first()[0]

    few, many = compared(500), compared(2000)
    assert many < 6 * few and many < 2000 * 2000 / 10


def test_near_duplicates_in_large_blocks_match_all_pairs(spark):
    """Near copies hidden among texts of common passages, in a block far larger than the first probes."""
    rng = random.Random(8)
    passages = [prose(1000 + k, 25, 10_000) for k in range(30)]
    texts = {k: " ".join(sum(rng.sample(passages, 5), [])) for k in range(300)}
    for k in range(300, 360):
        words = texts[rng.randrange(k)].split()
        words[rng.randrange(len(words))] = f"new{k}"
        texts[k] = " ".join(words)
    sets = {k: {tuple(x[i : i + 5]) for i in range(len(x) - 4)} for k, x in ((k, x.split()) for k, x in texts.items())}
    links = [(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == _smallest_linked(links, list(texts))


def test_near_duplicates_keep_missing_ids_and_repeated_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (None, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 26, 4), (4, 26, 4), (4, 26, 4), (None, 0, None)], key=str)
    assert near_duplicates(docs.limit(0)).collect() == []


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(2)
    for _ in range(200):
        text = [rng.randint(1, rng.choice([1, 2, 5, 250])) for _ in range(rng.randint(1, 200))] + [0]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_repeated_strings_leave_all_but_the_smallest_id(spark):
    texts = near_copies() | {300: "ab" * 100, 301: "x" + "ab" * 60 + "a" * 200, 302: "é" * 60, 303: "a" * 80 + "é" * 50}
    texts = {k: x if k != 7 else "x" * 3000 for k, x in texts.items()}
    seen, want = set(), {}
    for k, text in sorted(texts.items()):
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        removed = np.zeros(len(data) + 2, dtype=bool)
        for i, x in enumerate(own):
            if x in seen:
                removed[i + 1 : i + 51] = True
        seen.update(own)
        kept = bytes(b for b, gone in zip(data, removed[1:]) if not gone)
        want[k] = (len(data), int(removed.sum()), int((removed[1:] & ~removed[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    got = repeated_report(documents(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want


def test_stored_steps_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {x for folder in folders for x in Path(folder).rglob("shuffle_*")}
    before = files()
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    assert counts.count() == 7 and counts.agg(F.sum("count")).first()[0] == 1000
    known = stored(counts.select("key"))
    # Files are removed in the background; those of the two small counts above may stay.
    for _ in range(50):
        left = {x for x in files() - before if x.stat().st_size > 300}
        if not left:
            break
        time.sleep(0.2)
    assert not left and known.count() == 7
