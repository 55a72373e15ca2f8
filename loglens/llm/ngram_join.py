"""Near-duplicate join: documents whose sets of word n-grams have a high Jaccard similarity.

The join works on globally ordered n-gram sets, rarest n-grams first:

1. Each document becomes a set of 64-bit n-gram hashes. Documents with equal sets form a class, and
   only classes are compared, so thousands of copies cost no more than one.
2. Two sets can only be similar enough when the first ``n - ceil(t * n) + 1`` n-grams of each, its
   prefix, share a member; and with a prefix that is longer by ``k``, at least ``k + 1`` members.
   With the order taken from a sketch of all n-gram counts and ``k`` an eighth of the set, this
   leaves the classes that may have a partner at all.
3. Among those, n-grams are counted exactly and the sets ordered anew. Classes that now share a
   prefix n-gram fall into the same block.
4. Inside a block the ordered sets of some classes, the probes, are stored in a prefix tree, and
   the other sets are matched against it. Overlaps of a shared path are counted once for all sets
   below it, and a subtree is left as soon as the n-grams that remain cannot reach the threshold.
5. In a block of up to ``PROBES`` classes all are probes, so all pairs are compared. Larger
   blocks first match everything with a few probes. Then they fall apart into the classes around
   each prefix n-gram, and in each part those outside its largest group are matched with everything,
   so each pair that could still add a connection is compared, and texts that are only linked by a
   chain of common passages are not. Blocks are split into chunks, which no group of copies can outgrow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.storing import broadcast_if_small, in_small_batches, stored
from loglens.llm.textbytes import LOWER, RangeHasher, combine, find_words, mix, text_slices

#: Probes that a large block is first matched with.
PROBES = 24
#: N-grams in one chunk of a block.
CHUNK_NGRAMS = 20_000
#: Counters of the frequency sketch that orders n-grams; each task sends them compressed.
SKETCH_SLOTS = 1 << 20
SKETCH_ROW = 1 << 14
#: A table of at most so many document ids or blocks is broadcast; a larger one is joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Documents whose n-grams are in memory together.
ROWS_AT_ONCE = 2_000
#: The prefix is longer by one n-gram for so many of the set, and as many more must be shared.
PREFIX_SHARE = 8


def ngram_hashes(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of every text; A-Z count as a-z.

    A text with fewer than ``width`` words has its whole sequence as its one n-gram, a text
    without words has none.
    """
    for part in text_slices(column):
        data = LOWER[part.data]
        words = find_words(data, part.offsets)
        hashes = RangeHasher(data).hash(words.starts, words.ends)
        grams = combine(hashes, width)
        for row in range(part.rows):
            low, high = words.bounds[row], words.bounds[row + 1]
            if high - low >= width:
                own = np.sort(grams[low : high - width + 1])
                yield part.first + row, own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield part.first + row, combine(hashes[low:high], high - low) if high > low else hashes[:0]


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(SKETCH_SLOTS - 1)).astype(np.int64)


def _count_ngrams(width: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_SLOTS, dtype=np.int64)
        for batch in batches:
            for _, own in ngram_hashes(batch["text"], width):
                # An n-gram set may have several members in one slot.
                np.add.at(counts, _slots(own), 1)
        if counts.any():
            yield _packed_counts(dict(enumerate(counts.reshape(-1, SKETCH_ROW))))

    return count


def _packed_counts(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Compressed counts: a task sees few n-grams, so most of its counters are zero."""
    pack = zstandard.ZstdCompressor(level=1).compress
    counts = [pack(x.tobytes()) for x in rows.values()]
    return pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.int32()), pa.array(counts, pa.binary())], ["part", "counts"])


def _unpacked_counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(counts), np.int64)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
            sums[part] = sums.get(part, 0) + _unpacked_counts(counts.as_py())
    if sums:
        yield _packed_counts(sums)


def ngram_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Documents per n-gram, counted over all of them in a sketch of fixed size.

    N-grams that share a slot share its count, which only affects the order of the sets, not which
    pairs are found.
    """
    counted = docs.select("text").mapInArrow(_count_ngrams(width), "part int, counts binary")
    totals = np.zeros((SKETCH_SLOTS // SKETCH_ROW, SKETCH_ROW), dtype=np.int64)
    for row in counted.repartition(SKETCH_SLOTS // SKETCH_ROW, "part").mapInArrow(_add_counts, counted.schema).collect():
        totals[row["part"]] += _unpacked_counts(bytes(row["counts"]))
    return totals.ravel()


def _rarest(own: np.ndarray, frequencies: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` in the global order: rare n-grams first, equally frequent ones by their hash."""
    return own[np.argsort(frequencies[_slots(own)], kind="stable")[:n]]


def _digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def _mark(digest: bytes) -> int:
    """Short form of a digest; sets that share it only make each other candidates."""
    return int.from_bytes(digest[:8], "little", signed=True) or 1


def _digests(width: int) -> Callable:
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(own), _digest(own)) for _, own in ngram_hashes(batch["text"], width)]
            columns = [batch["doc_id"], pa.array([n for n, _ in sets], pa.int64()), pa.array([x for _, x in sets], pa.binary())]
            columns.append(pa.array([_mark(x) for _, x in sets], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "digest", "mark"])

    return digests


def _least(n: int, percent: int) -> int:
    """N-grams that a set of ``n`` shares with every similar one."""
    return -(-n * percent // 100)


#: Stands for the owner of an n-gram that several sets of a batch have.
_SEVERAL = 0
#: Bits of half a hash.
_HALF = np.uint64(32)


def _packed_prefixes(frequencies: Broadcast, width: int, percent: int, shards: int) -> Callable:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prefix n-grams and their sets, packed by the shard that compares them.

        N-grams that two sets of the batch have are known to be shared: they are counted here, and
        sent once. Half of an n-gram's hash is sent. Those that agree in it and in the shard count as
        shared, also within one set, so this adds candidates and loses none.
        """
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            firsts: dict[int, np.ndarray] = {}
            for _, own in ngram_hashes(batch["text"], width):
                if len(own) and (mark := _mark(_digest(own))) not in firsts:
                    firsts[mark] = _rarest(own, frequencies.value, len(own) - _least(len(own), percent) + len(own) // PREFIX_SHARE + 1)
            if not firsts:
                continue
            marks = np.repeat(np.fromiter(firsts, np.int64, len(firsts)), [len(x) for x in firsts.values()])
            grams = np.concatenate(list(firsts.values()))
            del firsts
            grams = (mix(grams) % np.uint64(shards) << _HALF) | (grams >> _HALF)
            order = np.argsort(grams)
            starts = np.flatnonzero(np.concatenate([[True], np.diff(grams[order]) != 0]))
            several = np.diff(np.append(starts, len(grams))) > 1
            known, counts = np.unique(marks[order[np.repeat(several, np.diff(np.append(starts, len(grams))))]], return_counts=True)
            # What is sent stays in the order of the sets, in which equal marks pack well.
            marks[order[starts[several]]] = _SEVERAL
            once = np.sort(order[starts])
            grams, marks = grams[once], marks[once]
            del order, starts, several, once
            shard, grams = (grams >> _HALF).astype(np.int64), grams.astype(np.uint32)
            order = np.argsort(shard, kind="stable")
            edges = np.searchsorted(shard[order], np.arange(shards + 1))
            parts = [order[a:b] for a, b in zip(edges, edges[1:]) if b > a]
            # The counts may go to any shard.
            home = int(known[0]) % shards if len(known) else 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(shard[x[0]]) for x in parts] + [home], pa.int32()),
                    pa.array([pack(grams[x].tobytes()) for x in parts] + [None], pa.binary()),
                    pa.array([pack(marks[x].tobytes()) for x in parts] + [known.tobytes()], pa.binary()),
                    pa.array([None] * len(parts) + [counts], pa.list_(pa.int64())),
                ],
                ["shard", "grams", "marks", "counts"],
            )

    return packed


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Marks in order, each with the sum of its counts."""
    marks, places = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
    sums = np.zeros(len(marks), dtype=np.int64)
    np.add.at(sums, places, np.concatenate([x for _, x in parts]))
    return marks, sums


def _shared_counts(shards: int) -> Callable:
    def shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each set the number of its prefix n-grams here that another set has, packed by the shard that adds them up."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        kept: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for shard, grams, marks, counts in zip(*(batch[x].to_pylist() for x in batch.schema.names), strict=True):
                if grams is None:
                    found.append((np.frombuffer(marks, np.int64), np.array(counts, np.int64)))
                else:
                    kept.setdefault(shard, []).append((grams, marks))
        while kept:
            _, rows = kept.popitem()
            grams, marks = (np.frombuffer(b"".join(zstandard.decompress(x[k]) for x in rows), kind) for k, kind in enumerate((np.uint32, np.int64)))
            order = np.lexsort((marks, grams))
            grams, marks = grams[order], marks[order]
            new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (marks[1:] != marks[:-1])])
            grams, marks = grams[new], marks[new]
            starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
            sizes = np.diff(np.append(starts, len(grams)))
            several = np.logical_or.reduceat(marks == _SEVERAL, starts)
            shared = np.repeat((sizes > 1) | several, sizes) & (marks != _SEVERAL)
            found.append(np.unique(marks[shared], return_counts=True))
        if found:
            marks, counts = _summed(found)
            target = marks % shards
            order = np.argsort(target, kind="stable")
            edges = np.searchsorted(target[order], np.arange(shards + 1))
            parts = [order[a:b] for a, b in zip(edges, edges[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(target[x[0]]) for x in parts], pa.int32()),
                    pa.array([marks[x].tobytes() for x in parts], pa.binary()),
                    pa.array([counts[x].tobytes() for x in parts], pa.binary()),
                ],
                ["shard", "marks", "counts"],
            )

    return shared_counts


def _total_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = [
        (np.frombuffer(marks, np.int64), np.frombuffer(counts, np.int64))
        for batch in batches
        for marks, counts in zip(batch["marks"].to_pylist(), batch["counts"].to_pylist(), strict=True)
    ]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(found)], ["mark", "shared"])


def _sets(width: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [x for _, x in ngram_hashes(batch["text"], width)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(x) for x in own], pa.binary()), pa.array([x.view(np.int64) for x in own], pa.list_(pa.int64()))],
                ["digest", "grams"],
            )

    return sets


class PrefixTree:
    """Ordered sets with shared beginnings stored once.

    A node holds the run of ranks that all sets below it have next, the smallest size and the
    greatest length of the sets below it, and the sets that end there. A set's size also counts
    n-grams that no other set has; those are not stored.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        # Big-endian bytes compare as the sequences do.
        order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes())
        self.sets, self.sizes = sets, sizes
        self.root = self._grow(order, 0)

    def _grow(self, order: list[int], depth: int) -> tuple:
        first, last = self.sets[order[0]], self.sets[order[-1]]
        n = min(len(first), len(last))
        differing = np.flatnonzero(first[depth:n] != last[depth:n])
        end = depth + int(differing[0]) if len(differing) else n
        ending = [k for k in order if len(self.sets[k]) == end]
        rest = order[len(ending) :]
        children, start = [], 0
        for k in range(1, len(rest) + 1):
            if k == len(rest) or self.sets[rest[k]][end] != self.sets[rest[start]][end]:
                children.append(self._grow(rest[start:k], end))
                start = k
        smallest = min(int(self.sizes[k]) for k in order)
        return first[depth:end], end, smallest, max(len(self.sets[k]) for k in order), ending, children

    def matches(self, present: np.ndarray, length: int, size: int, percent: int, skip: Callable[[int], bool]) -> Iterator[int]:
        """Sets that are similar to the one whose ranks are marked in ``present``."""
        before = np.cumsum(present, dtype=np.int32)
        stack = [(self.root, 0)]
        while stack:
            (run, depth, smallest, longest, ending, children), overlap = stack.pop()
            left = length
            if len(run):
                overlap += int(np.count_nonzero(present[run]))
                left -= int(before[run[-1]])
            # Similar sets share at least p / (100 + p) of their summed sizes.
            if (100 + percent) * (overlap + min(left, longest - depth)) < percent * (size + smallest):
                continue
            for found in ending:
                if (100 + percent) * overlap >= percent * (size + int(self.sizes[found])) and not skip(found):
                    yield found
            stack += [(child, overlap) for child in children]


def _match(percent: int) -> Callable:
    def match(table: pa.Table) -> pa.Table:
        """Links between the probes and the members of one chunk, as many as connect what is similar."""
        nodes = table["node"].to_numpy()
        groups = table["known"].to_numpy()
        probe = table["probe"].to_numpy(zero_copy_only=False)
        sizes = table["n"].to_numpy()
        grams = table["grams"].combine_chunks()
        every, places, counts = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
        rank = np.empty(len(every), dtype=np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(every))
        ends = np.cumsum(grams.value_lengths().to_numpy())[:-1]
        sets = [np.sort(x) for x in np.split(rank[places], ends)]
        probes, members = np.flatnonzero(probe), np.flatnonzero(~probe)
        root = {int(x): int(x) for x in groups}

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        links = []
        if len(probes) and len(members):
            tree = PrefixTree([sets[k] for k in probes], sizes[probes])
            present = np.zeros(len(every), dtype=np.int8)
            for k in members:
                present[sets[k]] = 1
                own = int(groups[k])
                known = lambda p, own=own: find(int(groups[probes[p]])) == find(own)
                for found in tree.matches(present, len(sets[k]), int(sizes[k]), percent, known):
                    other = int(groups[probes[found]])
                    root[find(other)] = find(own)
                    links.append((nodes[k], nodes[probes[found]]))
                present[sets[k]] = 0
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return match


def _matched(members: DataFrame, percent: int) -> DataFrame:
    """Match all members of each block with those that are its probes, chunk by chunk.

    The table has ``block, node, known, n, grams, probe``; rows that share ``known`` are connected
    already.
    """
    chunks = lambda size: F.ceil(F.sum(size) / CHUNK_NGRAMS).cast("int")
    sizes = members.groupBy("block").agg(chunks(F.size("grams")).alias("rows"), chunks(F.when(F.col("probe"), F.size("grams"))).alias("columns"))
    sized = members.join(broadcast_if_small(sizes.filter("columns > 0"), BROADCAST_IDS), "block")
    chunk = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["block", "node", "known", "n", "grams"]
    left = sized.select(*columns, F.lit(False).alias("probe"), chunk("rows").alias("i"), every("columns").alias("j"))
    right = sized.filter("probe").select(*columns, "probe", every("rows").alias("i"), chunk("columns").alias("j"))
    return left.union(right).groupBy("block", "i", "j").applyInArrow(_match(percent), "a long, b long")


def _stars(entries: DataFrame) -> DataFrame:
    """Link all nodes that have an n-gram in common to the smallest of them."""
    shared = entries.groupBy("gram").agg(F.min("node").alias("a"), F.max("node").alias("last")).filter("a != last")
    return entries.join(shared.drop("last"), "gram").select("a", F.col("node").alias("b")).distinct()


def _candidate_blocks(classes: DataFrame, docs: DataFrame, frequencies: Broadcast, width: int, percent: int) -> DataFrame:
    """Classes that may have a similar one: ``block, members, node, n, grams, first``.

    ``grams`` are those that others share, and the ``first`` of them belong to the prefix.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.select("text").mapInArrow(
        _packed_prefixes(frequencies, width, percent, shards), "shard int, grams binary, marks binary, counts array<long>"
    )
    counts = packed.repartition(shards, "shard").mapInArrow(_shared_counts(shards), "shard int, marks binary, counts binary")
    counts = counts.repartition(shards, "shard").mapInArrow(_total_counts, "mark long, shared long")
    # The smallest similar set has ceil(n * percent / 100) n-grams, and a prefix that is longer by its own eighth.
    needed = F.floor(F.ceil(F.col("n") * percent / 100) / PREFIX_SHARE) + 1
    wanted = classes.join(counts, "mark").filter(F.col("shared") >= needed).drop("shared", "mark").transform(stored)
    ids = wanted.select(F.col("first_id").alias("wanted_id")).distinct()
    if wanted.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
    sets = texts.mapInArrow(_sets(width), "digest binary, grams array<long>")
    sets = wanted.select("digest", "node", "n").join(sets, "digest").dropDuplicates(["node"]).select("node", "n", "grams").transform(stored)

    rows = sets.select("node", "n", F.explode("grams").alias("gram"))
    counts = rows.groupBy("gram").agg(F.count("*").alias("sets")).filter("sets > 1").transform(stored)
    ordered = rows.join(counts, "gram").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("shared"))
    # N-grams that no other set has come first in the order; the rest of the prefix is shared.
    ordered = ordered.withColumn("first", F.size("shared") + 1 - F.ceil(F.col("n") * percent / 100)).filter("first > 0")
    ordered = ordered.select("node", "n", F.col("shared.gram").alias("grams"), F.col("first").cast("int").alias("first")).transform(stored)
    stars = _stars(ordered.select("node", F.explode(F.slice("grams", F.lit(1), F.col("first"))).alias("gram")))
    blocks = connected_components(stars).withColumnRenamed("component", "block")
    sizes = broadcast_if_small(blocks.groupBy("block").agg(F.count("*").alias("members")), BROADCAST_IDS)
    # Only the ids move when they are few; the sets stay where they are.
    return ordered.join(broadcast_if_small(blocks.join(sizes, "block"), BROADCAST_IDS), "node")


def left_to_compare(members: DataFrame, groups: DataFrame) -> DataFrame:
    """What may still connect ``groups`` inside blocks: ``block, node, known, probe``.

    ``members`` has ``block, node, grams, first``, the last being the length of the prefix. N-grams
    held by the same classes, such as those of one passage, make one part together, and a part that
    is connected already needs nothing. Near copies that differ in many places make parts that
    overlap a lot; where comparing all parts is more work than the whole block, it stays whole.
    """
    prefix = F.slice("grams", F.lit(1), F.col("first")).alias("prefix")
    known = members.join(groups, "node", "left").select("block", "node", F.coalesce("component", "node").alias("known"), prefix).transform(stored)
    held = known.select("block", "node", "known", F.explode("prefix").alias("gram"))

    marks = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"mark{k}") for k in range(2)]
    sums = [F.sum("size").alias("members"), F.max("size").alias("top"), F.max_by("known", F.struct("size", "known")).alias("largest")]
    parts = held.groupBy("block", "gram", "known").agg(F.count("*").alias("size"), *marks)
    parts = parts.groupBy("block", "gram").agg(*sums, F.bit_xor("mark0").alias("mark0"), F.bit_xor("mark1").alias("mark1")).filter("members > top")
    parts = parts.groupBy("block", "members", "top", "largest", "mark0", "mark1").agg(F.min("gram").alias("gram")).transform(stored)

    whole = known.groupBy("block", "known").agg(F.count("*").alias("size")).groupBy("block").agg(*sums)
    work = F.col("members").cast("double") * (F.col("members") - F.col("top"))
    whole = whole.select("block", F.col("largest").alias("block_largest"), work.alias("block_work"))
    whole = whole.join(parts.groupBy("block").agg(F.sum(work).alias("work")), "block").filter("block_work <= work").transform(stored)
    apart = parts.join(whole, "block", "left_anti").select("gram", "largest")
    apart = held.join(broadcast_if_small(apart, BROADCAST_IDS), "gram").select(F.col("gram").alias("block"), "node", "known", "largest")
    entire = known.join(broadcast_if_small(whole, BROADCAST_IDS), "block").select("block", "node", "known", "block_largest")
    return apart.union(entire).select("block", "node", "known", (F.col("known") != F.col("largest")).alias("probe"))


@in_small_batches(ROWS_AT_ONCE)
def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs without ASCII white space, A-Z as a-z; a document's set holds its distinct runs
    of ``width`` words. Two documents are linked when ``100 * intersection >= percent * union``, and
    ``component_id`` is the smallest id that links lead to, the own one included.

    Null and blank texts have no set, are linked with nothing and are a component each. Repeated
    rows give repeated results. A document with a null id takes part; its component has the
    smallest id that is known, or null. Columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    frequencies = spark.sparkContext.broadcast(ngram_frequencies(docs, width))
    sized = docs.mapInArrow(_digests(width), "doc_id long, n long, digest binary, mark long").transform(stored)
    classes = (
        sized.filter("n > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("mark").alias("mark"))
        .withColumn("node", F.monotonically_increasing_id())
        .transform(stored)
    )
    members = _candidate_blocks(classes, docs, frequencies, width, percent).transform(stored)
    # A block of up to PROBES classes is compared in full; of a larger one about as many are probes.
    drawn = F.pmod(F.xxhash64("node", F.lit(7)), F.lit(1_000_000)) * F.col("members") < F.lit(1_000_000 * PROBES)
    links = _matched(members.withColumn("known", F.col("node")).withColumn("probe", drawn), percent).transform(stored)
    large = members.filter(F.col("members") > PROBES)
    if not large.isEmpty():
        groups = connected_components(links)
        known = broadcast_if_small(left_to_compare(large, groups), BROADCAST_IDS)
        known = members.select("node", "n", "grams").join(known, "node")
        links = groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(_matched(known, percent))

    joined = classes.select("node", "digest", "first_id").join(connected_components(links), "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = joined.join(lowest, "component").select("digest", "component_id")
    return sized.join(found, "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
