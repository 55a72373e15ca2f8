"""Dataset manifest: one digest for all documents, and for each document a proof that it belongs.

The documents of a source are the leaves of a hash tree, in order of their ids; the roots of the
sources are the leaves of another tree, in order of their names. Every node is the digest of up to
``FANOUT`` nodes below it.

A part is an aligned run of ``PART`` leaves. Parts rise together, as in a butterfly exchange: in
each round the roots of up to ``FANOUT`` neighbouring subtrees are swapped, and every part below
them hashes their common ancestor for itself. What a part receives on its way is the upper end of
its proofs, so nothing has to be sent down again. Only digests are exchanged, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.storing import broadcast_if_small, stored, written
from loglens.operators.keys import join_on_keys
from loglens.operators.sequence import global_row_index

#: Nodes under one digest.
FANOUT = 16
#: Leaves that stay together; two levels of the tree.
PART = FANOUT**2
#: Tables of at most so many sources or groups of subtrees (1 kB each) are broadcast.
BROADCAST_ROWS = 20_000
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of all values in a row: byte count, colon and UTF-8 text of each, or ``-`` for null."""
    texts = [x.cast("string") for x in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to through the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _parents(nodes: Column) -> Column:
    groups = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(groups, lambda k: F.sha2(F.array_join(F.slice(nodes, k * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def _siblings(nodes: Column, place: Column) -> Column:
    """The other nodes under the same parent as the node at ``place``, joined to its left and right."""
    own = place % FANOUT
    before = F.slice(nodes, place - own + 1, own)
    after = F.slice(nodes, place + 2, FANOUT - 1 - own)
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _parts(docs: DataFrame, received: Column | None) -> DataFrame:
    """One row per part: ``source, sources, part, n, leaves, runs``; ``source`` is the place among all ``sources``."""
    leaf = leaf_digest(*(F.col(x) for x in FIELDS))
    other = F.lit(None).cast("string") if received is None else leaf_digest(*(F.col(x) for x in FIELDS[:-1]), received)
    leaves = written(docs.select("doc_id", F.col("source").alias("name"), leaf.alias("leaf"), other.alias("received")))
    order = [F.asc_nulls_first(x) for x in ("name", "doc_id", "leaf", "received")]
    rows = global_row_index(leaves, order, "row").transform(stored)
    sources = rows.groupBy("name").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    sources = global_row_index(sources, order[:1], "source").transform(stored)
    sources = broadcast_if_small(sources.withColumn("sources", F.lit(sources.count())), BROADCAST_ROWS)
    placed = join_on_keys(rows, sources, ["name"]).withColumn("place", F.col("row") - F.col("first"))
    entry = F.struct("place", "doc_id", "leaf", "received")
    parts = placed.groupBy("source", "sources", "n", F.floor(F.col("place") / PART).alias("part")).agg(F.array_sort(F.collect_list(entry)).alias("leaves"))
    return written(parts.withColumn("runs", _parents(F.col("leaves.leaf"))))


def _swap_roots(parts: DataFrame) -> DataFrame:
    """One round: each part receives the roots beside its own and rises to their common ancestor.

    ``place`` is the subtree of a part among the ``nodes`` subtrees of its ``tree``. One part of each
    subtree, that ``speaks``, sends the root. Parts at the top of their tree stay as they are.
    """
    group = F.floor(F.col("place") / FANOUT)
    sent = parts.filter("speaks and nodes > 1").groupBy("tree", group.alias("group")).agg(F.array_sort(F.collect_list(F.struct("place", "node")))["node"].alias("roots"))
    met = parts.withColumn("group", group).join(broadcast_if_small(sent, BROADCAST_ROWS), ["tree", "group"], "left")
    beside = _siblings(F.col("roots"), (F.col("place") % FANOUT).cast("int"))
    met = met.withColumn("beside", F.when(F.col("roots").isNotNull(), beside))
    return met.select(
        "source",
        "sources",
        "part",
        "subroot",
        "tree",
        F.col("group").alias("place"),
        F.ceil(F.col("nodes") / FANOUT).alias("nodes"),
        (F.col("speaks") & (F.col("place") % FANOUT == 0)).alias("speaks"),
        F.coalesce(F.sha2(F.concat("beside.before", "node", "beside.after"), 256), "node").alias("node"),
        F.when(F.col("beside").isNull(), F.col("above")).otherwise(F.concat("above", F.array("beside"))).alias("above"),
    ).transform(stored)


def _risen(parts: DataFrame) -> DataFrame:
    """Parts at the root of their tree, after as many rounds as the largest tree has levels."""
    nodes = parts.agg(F.max("nodes")).first()[0] or 0
    while nodes > 1:
        parts = _swap_roots(parts)
        nodes = -(-nodes // FANOUT)
    return parts


def _proofs(docs: DataFrame, received: Column | None) -> DataFrame:
    parts = _parts(docs, received)
    top = F.when(F.col("n") == 1, F.col("leaves")[0]["leaf"]).when(F.col("n") <= FANOUT, F.col("runs")[0]).otherwise(_parents(F.col("runs"))[0])
    rising = parts.select(
        "source",
        "sources",
        "part",
        F.lit(None).cast("string").alias("subroot"),
        F.col("source").alias("tree"),
        F.col("part").alias("place"),
        F.ceil(F.col("n") / PART).alias("nodes"),
        F.lit(True).alias("speaks"),
        top.alias("node"),
        F.array().cast("array<struct<before:string,after:string>>").alias("above"),
    )
    # The roots of the sources rise in one more tree, for which the first part of each source speaks.
    rising = _risen(rising.transform(stored)).withColumns(
        {"subroot": F.col("node"), "tree": F.lit(0).cast("long"), "place": F.col("source"), "nodes": F.col("sources"), "speaks": F.col("part") == 0}
    )
    risen = _risen(rising.transform(stored)).select("source", "part", "subroot", F.col("node").alias("root"), "above")

    def proven(leaf: Column, k: Column) -> Column:
        levels = F.array(
            F.when(F.col("n") > 1, _siblings(F.col("digests"), k)),
            F.when(F.col("n") > FANOUT, _siblings(F.col("runs"), F.floor(k / FANOUT).cast("int"))),
        )
        return F.struct(leaf["doc_id"].alias("doc_id"), leaf["leaf"].alias("leaf"), leaf["received"].alias("received"), F.filter(levels, lambda x: x.isNotNull()).alias("own"))

    met = parts.withColumn("digests", F.col("leaves.leaf")).join(risen, ["source", "part"])
    rows = met.select("subroot", "root", "above", F.inline(F.transform("leaves", proven)))
    return rows.select("doc_id", "leaf", "received", "subroot", "root", F.concat("own", "above").alias("proof"))


def manifest(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot, root, proof``.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; a leaf is the digest of these five. ``subroot``
    is the root of the document's source, ``root`` that of all documents. ``proof`` holds, level by
    level, the digests ``before`` and ``after`` the document's own, so that ``folded_root`` leads from
    the leaf to the root.

    A null source comes first, and null ids come first in their source. Rows that share an id are
    ordered by their leaves; equal rows have a place and a proof each. An empty table gives no rows.
    Other columns are not read.
    """
    return _proofs(docs, None).drop("received")


def audit(docs: DataFrame, received: Column) -> DataFrame:
    """Check received texts against the manifest of ``docs``.

    Returns one row per document: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``. The
    first five describe ``docs``; ``folded_root`` is the root that the document with the text
    ``received`` leads to, and ``verified`` tells whether it is the right one. Rules for nulls and
    repeated rows are those of ``manifest``.
    """
    found = _proofs(docs, received).withColumn("folded_root", folded_root(F.col("received"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
