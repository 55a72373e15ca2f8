import hashlib
import random

from pyspark.sql import functions as F

from loglens.llm import merkle
from tests.llm.docs import SCHEMA


def _digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (row[0], row[3], row[2], row[4], row[1])))


def _rise(nodes: list[tuple[str, list[int]]], proofs: dict[int, list[str]]) -> str:
    """Root of some nodes, each with its documents, whose proofs get the siblings."""
    while len(nodes) > 1:
        above = []
        for low in range(0, len(nodes), 16):
            run = nodes[low : low + 16]
            for k, (_, own) in enumerate(run):
                for doc in own:
                    proofs[doc] += [x for j, (x, _) in enumerate(run) if j != k]
            above.append((_digest(*(x for x, _ in run)), [doc for _, own in run for doc in own]))
        nodes = above
    return nodes[0][0]


def _rows(sizes: dict[str | None, int]) -> list[tuple]:
    rows, rng = [], random.Random(3)
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "Word é " * rng.randint(0, 4), "plain"])
            rows.append((len(rows) * 7 - 50, text, rng.choice([None, "en"]), source, rng.choice([None, 5])))
    rng.shuffle(rows)
    return rows


def test_proofs_equal_those_of_a_tree_built_level_by_level(spark):
    # One source with three levels above its parts, others with one leaf, one run, one part, and a part and a leaf.
    rows = _rows({"hot": 4200, None: 17, "": 1, "é": 16, "z": 256, "y": 257} | {f"s{k}": 1 + k for k in range(14)})
    proofs = {row[0]: [] for row in rows}
    subroots, nodes = {}, []
    for source in sorted({row[3] for row in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(row for row in rows if row[3] == source)
        subroots[source] = _rise([(_leaf(row), [row[0]]) for row in own], proofs)
        nodes.append((subroots[source], [row[0] for row in own]))
    root = _rise(nodes, proofs)

    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in merkle.audit(docs, F.lower("text")).collect()}
    assert len(got) == len(rows)
    for row in rows:
        found = got[row[0]]
        assert (found["leaf"], found["subroot"], found["root"]) == (_leaf(row), subroots[row[3]], root)
        assert found["proof_sha256"] == _digest(*proofs[row[0]])
        assert found["verified"] == (row[1] is None or row[1] == row[1].lower())
        assert (found["folded_root"] == root) == found["verified"]


def test_a_manifest_leads_from_every_leaf_to_the_root(spark):
    rows = [(1, "a", "en", "s", 1)] * 3 + [(None, "b", None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.lit("other")).withColumn("root", F.lit(3))
    found = merkle.manifest(docs).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 5 and {r["folded"] for r in found} == {found[0]["root"]}
    assert merkle.manifest(docs.limit(0)).count() == 0
    alone = merkle.manifest(docs.limit(1)).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof"] == []
