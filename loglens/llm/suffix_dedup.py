"""Exact substring deduplication with suffix arrays.

A byte string of ``LENGTH`` bytes that also starts in a document with a smaller id is removed.

1. Each such string is assigned to its anchor, the run of 16 bytes in it with the smallest hash.
   Equal strings have equal anchors, so sending the stretches around an anchor to the shard of its
   hash brings all copies together. Strings that copy a whole stretch of the same batch are settled
   before they are sent, which keeps one copy of a frequent passage from each batch.
2. A shard drops the anchors that only one document has, and builds a suffix array over the others'
   stretches by induced sorting: suffixes are classified, those that begin a falling-to-rising turn
   are sorted by names that are paired until they differ, and all others are induced from them.
3. Equal strings are neighbours in the suffix array. A 64-bit hash of each suffix's first ``LENGTH``
   bytes, compared with that of the preceding suffix, tells them apart; the smallest id among equal
   ones keeps its copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storing import stored
from loglens.llm.textbytes import RangeHasher, mix, text_slices

LENGTH = 50
ANCHOR = 16
WINDOW = LENGTH - ANCHOR + 1
#: Bytes that are cut into stretches together.
BATCH_BYTES = 4 << 20
#: Bytes in one suffix array; more only when a single anchor has more.
SHARD_BYTES = 1 << 20
#: Shards that a task works through one after the other, so that only one of them is unpacked.
SHARDS_PER_TASK = 4
#: Spans of at most so many bytes are broadcast; more are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def _placed(order: np.ndarray, chars: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable grouping of values by character: sorted characters, values, and places within groups."""
    # Two-byte numbers are sorted by counting them.
    by = np.argsort(chars.astype(np.uint16) if size <= 1 << 16 else chars, kind="stable")
    chars = chars[by]
    counts = np.bincount(chars, minlength=size)
    starts = np.cumsum(counts) - counts
    return chars, order[by], np.arange(len(by)) - starts[chars]


def _induce(text: np.ndarray, rising: np.ndarray, turns: np.ndarray, size: int) -> np.ndarray:
    """Suffix array from the order of the turns, one character's bucket after the other."""
    counts = np.bincount(text, minlength=size)
    ends = np.cumsum(counts)
    heads, tails = ends - counts, ends.copy()
    result = np.full(len(text), -1, dtype=np.int64)
    chars, values, places = _placed(turns, text[turns], size)
    own = np.bincount(chars, minlength=size)
    result[ends[chars] - own[chars] + places] = values

    filled = heads.copy()

    def before(chunk: np.ndarray, wanted: bool) -> np.ndarray:
        chunk = chunk[chunk > 0] - 1
        return chunk[rising[chunk] == wanted]

    for char in np.flatnonzero(counts):
        low = heads[char]
        while low < filled[char]:
            high = filled[char]
            found = before(result[low:high], False)
            low = high
            chars, values, places = _placed(found, text[found], size)
            result[filled[chars] + places] = values
            filled += np.bincount(chars, minlength=size)
        found = before(result[ends[char] - own[char] : ends[char]], False)
        chars, values, places = _placed(found, text[found], size)
        result[filled[chars] + places] = values
        filled += np.bincount(chars, minlength=size)

    for char in np.flatnonzero(counts)[::-1]:
        high = ends[char]
        while high > tails[char]:
            low = tails[char]
            found = before(result[low:high][::-1], True)
            high = low
            chars, values, places = _placed(found, text[found], size)
            result[tails[chars] - 1 - places] = values
            tails -= np.bincount(chars, minlength=size)
        found = before(result[heads[char] : filled[char]][::-1], True)
        chars, values, places = _placed(found, text[found], size)
        result[tails[chars] - 1 - places] = values
        tails -= np.bincount(chars, minlength=size)
    return result


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes in order. ``text`` holds small integers and ends with its only 0.

    With ``depth`` the order may ignore what follows the first ``depth`` characters.
    """
    n, size = len(text), int(text.max()) + 1
    text = text.astype(np.int64)
    if n == 1:
        return np.zeros(1, dtype=np.int64)
    # A suffix rises when its first different character is larger; equal ones take the next answer.
    step = np.append(np.sign(text[1:] - text[:-1]), 1)
    following = np.where(step != 0, np.arange(n), n)
    rising = step[np.minimum.accumulate(following[::-1])[::-1]] > 0
    turns = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    order = _induce(text, rising, turns, size)
    is_turn = np.zeros(n, dtype=bool)
    is_turn[turns] = True
    ranked = order[is_turn[order]]
    # Name the stretches between turns; equal stretches get equal names.
    last = np.append(turns[1:], n - 1)
    number = np.zeros(n, dtype=np.int64)
    number[turns] = np.arange(len(turns))
    hashes = RangeHasher(text.astype(np.uint8) if size <= 256 else (text % 251).astype(np.uint8)).hash(turns, last + 1)
    if size > 256:
        hashes = mix(hashes + RangeHasher((text // 251).astype(np.uint8)).hash(turns, last + 1))
    in_order = hashes[number[ranked]]
    names = np.empty(len(turns), dtype=np.int64)
    names[number[ranked]] = np.concatenate([[1], 1 + np.cumsum(in_order[1:] != in_order[:-1])]) if len(turns) else 0
    # Sort the turns' suffixes by pairs of names, twice as many names in each round.
    width = 1
    while len(names) and names.max() < len(names) and (depth is None or 2 * width <= 2 * depth):
        after = np.zeros_like(names)
        after[:-width or None] = names[width:] if width < len(names) else 0
        keys = names * (len(names) + 1) + after
        by = np.argsort(keys)
        keys = keys[by]
        names = names.copy()
        names[by] = np.concatenate([[1], 1 + np.cumsum(keys[1:] != keys[:-1])])
        width *= 2
    return _induce(text, rising, turns[np.argsort(names)], size)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches whose strings have the same anchor: row, start, end, place of the anchor and its hash."""
    n = len(data) - ANCHOR + 1
    inside = np.zeros(max(0, len(data)), dtype=bool)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        inside[start : max(start, end - LENGTH + 1)] = True
    starts = np.flatnonzero(inside)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    hasher = RangeHasher(data)
    hashes = mix((hasher.sums[ANCHOR:] - hasher.sums[:-ANCHOR]) * hasher.inverses[:n])
    bits = np.uint64(int(n).bit_length())
    # The place in the low bits makes the leftmost of equal anchors the smallest.
    least = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (WINDOW - width)], least[WINDOW - width :])
    anchors = (least[starts] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    last = np.append(first[1:], len(starts)) - 1
    begin = starts[first]
    return np.searchsorted(offsets, begin, side="right") - 1, begin, starts[last] + LENGTH, anchors[first], hashes[anchors[first]]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given ranges of an array, one after the other."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _anchor_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes at each place, read as two numbers."""
    hashes = np.empty(len(places), dtype=np.uint64)
    for low in range(0, len(places), 50_000):
        some = places[low : low + 50_000]
        halves = data[some[:, None] + np.arange(ANCHOR)].view(np.uint64)
        hashes[low : low + 50_000] = mix(halves[:, 0] ^ mix(halves[:, 1]))
    return hashes


_FIELDS = (("ids", np.int64), ("texts", np.int32), ("starts", np.int64), ("sizes", np.uint8), ("anchors", np.uint8))
#: Stands for a missing id: after all others.
_NO_ID = np.iinfo(np.int64).max


def _sent(shards: int) -> Callable:
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches packed by shard, and those that a smaller id of the same batch already has."""
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            texts = batch["fingerprint"].to_numpy()
            for part in text_slices(batch["text"], BATCH_BYTES):
                rows, starts, ends, anchors, hashes = _stretches(part.data, part.offsets)
                if not len(rows):
                    continue
                own, text = ids[part.first + rows], texts[part.first + rows]
                whole = RangeHasher(part.data).hash(starts, ends)
                order = np.lexsort((own, whole))
                new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
                smallest = np.empty_like(own)
                smallest[order] = own[order][np.flatnonzero(new)][np.cumsum(new) - 1]
                copied = own > smallest
                place = starts - part.offsets[rows]
                shard = (mix(hashes) % np.uint64(shards)).astype(np.int64)
                columns = {"ids": own, "texts": text, "starts": place, "sizes": ends - starts, "anchors": anchors - starts}
                out: dict[str, list] = {"shard": [], "copied": [], "fields": [], "bytes": []}
                for settled in (False, True):
                    chosen = np.flatnonzero(copied == settled)
                    chosen = chosen[np.argsort(shard[chosen], kind="stable")]
                    edges = np.searchsorted(shard[chosen], np.arange(shards + 1))
                    for k in np.flatnonzero(np.diff(edges)):
                        some = chosen[edges[k] : edges[k + 1]]
                        out["shard"].append(k)
                        out["copied"].append(settled)
                        out["fields"].append(pack(b"".join(columns[name][some].astype(kind).tobytes() for name, kind in _FIELDS)))
                        out["bytes"].append(None if settled else pack(_gather(part.data, starts[some], (ends - starts)[some]).tobytes()))
                types = {"shard": pa.int32(), "copied": pa.bool_(), "fields": pa.binary(), "bytes": pa.binary()}
                yield pa.RecordBatch.from_arrays([pa.array(out[x], kind) for x, kind in types.items()], list(types))

    return sent


def _unpacked(fields: bytes) -> dict[str, np.ndarray]:
    data = zstandard.decompress(fields)
    n, at, found = len(data) // sum(np.dtype(kind).itemsize for _, kind in _FIELDS), 0, {}
    for name, kind in _FIELDS:
        found[name] = np.frombuffer(data, kind, n, at)
        at += n * np.dtype(kind).itemsize
    return found


def _equal_strings(data: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Mask over the bytes of all stretches: a string that starts there also starts under a smaller id."""
    ends = np.cumsum(sizes + 1)
    text = np.ones(int(ends[-1]) + 1, dtype=np.int16)
    real = np.ones(len(text), dtype=bool)
    real[ends - 1] = False
    real[-1] = False
    text[real] = data.astype(np.int16) + 2
    text[-1] = 0
    order = suffix_array(text, depth=LENGTH)
    owner = np.append(np.repeat(np.arange(len(sizes)), sizes + 1), len(sizes))
    room = np.append(ends, len(text))[owner] - 1 - np.arange(len(text))
    order = order[room[order] >= LENGTH]
    # Preceding suffix and whether its first bytes are the same, in text order.
    preceding = np.full(len(text), -1, dtype=np.int64)
    preceding[order[1:]] = order[:-1]
    low = RangeHasher(np.where(real, text - 2, 0).astype(np.uint8))
    places = np.sort(order)
    strings = np.zeros(len(text), dtype=np.uint64)
    strings[places] = low.hash(places, places + LENGTH)
    common = (preceding >= 0) & (strings == strings[preceding])
    groups = np.flatnonzero(~common[order])
    own = ids[owner[order]]
    smallest = np.repeat(np.minimum.reduceat(own, groups), np.diff(np.append(groups, len(order))))
    found = np.zeros(len(text), dtype=bool)
    found[order] = own > smallest
    return found[real]


def _spans(found: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts in the stretches: stretch, first start, end of the last string."""
    edges = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.concatenate([[False], found, [False]])
    first, last = np.flatnonzero(padded[1:] & ~padded[:-1]), np.flatnonzero(~padded[1:] & padded[:-1])
    stretch = np.searchsorted(edges, first, side="right") - 1
    return stretch, first - edges[stretch], last - 1 + LENGTH - edges[stretch]


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove from each text."""

    def spans(ids: np.ndarray, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        # Neighbouring stretches of a text overlap; their spans are merged to send fewer.
        order = np.lexsort((starts, texts, ids))
        ids, texts, starts, ends = ids[order], texts[order], starts[order], ends[order]
        arrays = [pa.array(ids, mask=ids == _NO_ID), pa.array(texts), pa.array(starts), pa.array(ends)]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "fingerprint", "start", "end"])

    kept: dict[int, list[tuple[bytes, bytes]]] = {}
    for batch in batches:
        for shard, copied, fields, data in zip(*(batch[x].to_pylist() for x in ("shard", "copied", "fields", "bytes")), strict=True):
            if copied:
                found = _unpacked(fields)
                yield spans(found["ids"], found["texts"], found["starts"], found["starts"] + found["sizes"])
            else:
                kept.setdefault(shard, []).append((fields, data))
    while kept:
        _, rows = kept.popitem()
        unpacked = [_unpacked(fields) for fields, _ in rows]
        columns = {name: np.concatenate([x[name] for x in unpacked]) for name, _ in _FIELDS}
        data = np.frombuffer(b"".join(zstandard.decompress(x) for _, x in rows), np.uint8)
        del rows, unpacked
        sizes = columns["sizes"].astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        anchors = _anchor_hashes(data, starts + columns["anchors"])
        order = np.lexsort((columns["ids"], anchors))
        groups = np.flatnonzero(np.concatenate([[True], anchors[order][1:] != anchors[order][:-1]]))
        ends = np.append(groups[1:], len(order))
        shared = columns["ids"][order[groups]] != columns["ids"][order[ends - 1]]
        chosen = order[np.repeat(shared, ends - groups)]
        whole = np.zeros(len(sizes), dtype=np.uint64)
        for low in range(0, len(chosen), 50_000):
            some = chosen[low : low + 50_000]
            last = np.cumsum(sizes[some])
            whole[some] = RangeHasher(_gather(data, starts[some], sizes[some])).hash(last - sizes[some], last)
        # Of equal stretches one, of the smallest id, goes into the suffix array; larger ids lose theirs.
        chosen = chosen[np.lexsort((columns["ids"][chosen], whole[chosen], anchors[chosen]))]
        new = np.ones(len(chosen), dtype=bool)
        new[1:] = whole[chosen[1:]] != whole[chosen[:-1]]
        firsts = chosen[new]
        number = np.cumsum(new) - 1
        later = columns["ids"][chosen] > columns["ids"][firsts][number]
        copied = chosen[later]
        if len(copied):
            yield spans(columns["ids"][copied], columns["texts"][copied], columns["starts"][copied], columns["starts"][copied] + sizes[copied])
        alike, number = chosen[~later], number[~later]
        chosen = firsts
        group_sizes = np.diff(np.append(np.flatnonzero(np.concatenate([[True], anchors[chosen][1:] != anchors[chosen][:-1]])), len(chosen))) if len(chosen) else chosen
        # Whole groups of an anchor are added until a suffix array is large enough.
        total = np.cumsum(sizes[chosen])[np.cumsum(group_sizes) - 1] if len(chosen) else np.zeros(0, np.int64)
        cuts = np.searchsorted(total, np.arange(SHARD_BYTES, (total[-1] if len(total) else 0) + SHARD_BYTES, SHARD_BYTES))
        low = 0
        for cut in np.unique(np.minimum(cuts, len(total) - 1)) if len(total) else ():
            high = int(np.cumsum(group_sizes)[cut])
            some, begin = chosen[low:high], low
            low = high
            if len(some):
                found = _equal_strings(_gather(data, starts[some], sizes[some]), sizes[some], columns["ids"][some])
                stretch, first, last = _spans(found, sizes[some])
                # Every stretch of the same id that equals the one compared has the same spans.
                left, right = np.searchsorted(number, stretch + begin), np.searchsorted(number, stretch + begin, side="right")
                own = alike[_gather(np.arange(len(alike)), left, right - left)]
                first, last = np.repeat(first, right - left), np.repeat(last, right - left)
                yield spans(columns["ids"][own], columns["texts"][own], columns["starts"][own] + first, columns["starts"][own] + last)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of each text without overlaps, as pairs of 64-bit numbers."""
    for batch in batches:
        spans = batch["spans"]
        counts = spans.value_lengths().to_numpy()
        flat = spans.flatten()
        starts, ends = (flat.field(x).to_numpy() for x in ("start", "end"))
        if not len(starts):
            continue
        text = np.repeat(np.arange(len(counts)), counts)
        # Each text gets a range of places of its own, so that one pass merges the spans of all.
        room = int(ends.max()) + 1
        order = np.lexsort((starts, text))
        starts, ends, text = (starts + text * room)[order], (ends + text * room)[order], text[order]
        reached = np.maximum.accumulate(ends)
        first = np.concatenate([[True], starts[1:] > reached[:-1]])
        last = np.append(first[1:], True)
        text = text[first]
        pairs = np.column_stack([starts[first] - text * room, reached[last] - text * room]).astype("<i8")
        edges = np.searchsorted(text, np.arange(len(counts) + 1))
        packed = [pairs[a:b].tobytes() for a, b in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_arrays([batch["own_id"], batch["own_text"], pa.array(packed, pa.binary())], ["own_id", "own_text", "spans"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = (text.as_py() or "").encode()
            parts, at, removed = [], 0, 0
            pairs = np.frombuffer(spans.as_py() or b"", "<i8").reshape(-1, 2).tolist()
            for start, end in pairs:
                parts.append(data[at:start])
                removed += end - start
                at = end
            rows.append((len(data), removed, len(pairs), b"".join([*parts, data[at:]])))
        sizes = [pa.array([x[k] for x in rows], pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *sizes, pa.array([x[3] for x in rows], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` holds the UTF-8 bytes that are left, which may cut a character; ``n_spans`` counts the
    removed runs. All strings are judged on the input, so a passage stays in the document with the
    smallest id that has it.

    Null and empty texts stay empty. Rows with the same id don't count as copies of each other. A
    missing id comes after all others. Columns other than ``doc_id`` and ``text`` are not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("fingerprint", F.hash("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = marked.mapInArrow(_sent(tasks * SHARDS_PER_TASK), "shard int, copied boolean, fields binary, bytes binary")
    spans = sent.repartition(tasks, "shard").mapInArrow(_matched, "doc_id long, fingerprint int, start long, end long")
    by_text = spans.groupBy(F.col("doc_id").alias("own_id"), F.col("fingerprint").alias("own_text")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    by_text = by_text.mapInArrow(_merged, "own_id long, own_text int, spans binary").transform(stored)
    # Beside its spans, a text has two numbers and the overhead of a row.
    if (by_text.agg(F.sum(F.length("spans") + 64)).first()[0] or 0) <= BROADCAST_BYTES:
        by_text = F.broadcast(by_text)
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("fingerprint") == F.col("own_text"))
    joined = marked.join(by_text, same, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_report(docs: DataFrame) -> DataFrame:
    """``remove_repeated`` with the digest of what is left in place of the bytes."""
    return remove_repeated(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
