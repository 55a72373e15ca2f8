"""Byte-pair encoding and decoding of whole texts, equal to the tokenizer library's own result.

ASCII white space always separates tokens, so a text is encoded run by run, and frequent runs are
encoded once. A long run without white space is encoded as a tree: its halves first, all leaves in
one parallel batch, then each join is repaired by encoding a window around it. The window grows
until it shares a token, at the same place, with the left and with the right half; encodings that
share a token can be exchanged there, because a sequence is the encoding of its text when every
neighbouring pair is.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Longer runs without white space are encoded as a tree with leaves of at most this many characters.
LEAF_CHARS = 4096
#: Characters on each side of a join that are encoded again at first.
WINDOW_CHARS = 64
#: Encoded runs that a task remembers.
CACHED_RUNS = 1_000_000
#: Texts that are encoded together.
BATCH_ROWS = 200
_BREAKS = str.maketrans("\t\n\r\f\v", "     ")

Tokens = tuple[list[int], list[tuple[int, int]]]


def _tokens(encoding, shift: int) -> Tokens:
    return encoding.ids, [(a + shift, b + shift) for a, b in encoding.offsets]


def _join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, low: int, middle: int, high: int) -> Tokens:
    """Tokens of ``text[low:high]`` from those of its parts before and after ``middle``."""
    width = WINDOW_CHARS
    while True:
        start, end = max(low, middle - width), min(high, middle + width)
        ids, spans = _tokens(tokenizer.encode(text[start:end], add_special_tokens=False), start)
        placed = {(*span, token): k for k, (token, span) in enumerate(zip(ids, spans, strict=True))}
        before = after = None
        if start == low:
            before = (0, 0)
        else:
            for k in range(len(left[0]) - 1, -1, -1):
                if left[1][k][0] < start:
                    break
                if (found := placed.get((*left[1][k], left[0][k]))) is not None:
                    before = (k, found)
                    break
        if end == high:
            after = (len(right[0]), len(ids))
        else:
            for k in range(len(right[0])):
                if right[1][k][1] > end:
                    break
                if (found := placed.get((*right[1][k], right[0][k]))) is not None:
                    after = (k, found)
                    break
        if before and after and before[1] <= after[1]:
            (a, b), (c, d) = before, after
            return left[0][:a] + ids[b:d] + right[0][c:], left[1][:a] + spans[b:d] + right[1][c:]
        width *= 2


def encode_run(tokenizer: Tokenizer, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Token ids of a text without white space, however long."""
    if len(text) <= leaf:
        return tokenizer.encode(text, add_special_tokens=False).ids
    parts = 1 << (len(text) // leaf).bit_length()
    edges = [len(text) * k // parts for k in range(parts + 1)]
    leaves = tokenizer.encode_batch([text[a:b] for a, b in zip(edges, edges[1:])], add_special_tokens=False)
    level = [(_tokens(x, a), a, b) for x, a, b in zip(leaves, edges, edges[1:])]
    while len(level) > 1:
        level = [
            (_join(tokenizer, text, left, right, low, middle, high), low, high)
            for (left, low, middle), (right, _, high) in zip(level[::2], level[1::2])
        ]
    return level[0][0][0]


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes and decodes texts, remembering the runs seen so far."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.runs: dict[str, bytes] = {}
        names = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        self.ends_word = np.array([x.endswith("</w>") for x in names])
        spaced = [f" {x}".encode() for x in names]
        self.name_bytes = np.frombuffer(b"".join(spaced), dtype=np.uint8)
        self.name_ends = np.cumsum([len(x) for x in spaced])
        self.name_sizes = np.array([len(x) for x in spaced])

    def _learn(self, runs: list[str]) -> None:
        """Encode runs that are new. Plain words are encoded as one text, which is faster."""
        words = [x for x in runs if x.isalpha() and len(x) <= LEAF_CHARS]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else ids
        if len(ends) == len(words):
            data, start = ids.tobytes(), 0
            for word, end in zip(words, (4 * ends).tolist(), strict=True):
                self.runs[word] = data[start:end]
                start = end
        rest = [x for x in runs if x not in self.runs]
        short = [x for x in rest if len(x) <= LEAF_CHARS]
        for run, found in zip(short, self.tokenizer.encode_batch_fast(short, add_special_tokens=False), strict=True):
            self.runs[run] = np.array(found.ids, dtype="<u4").tobytes()
        for run in rest:
            if len(run) > LEAF_CHARS:
                self.runs[run] = np.array(encode_run(self.tokenizer, run), dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [x.translate(_BREAKS).split(" ") for x in texts]
        every = set().union(*split)
        every.discard("")
        if len(self.runs) + len(every) > CACHED_RUNS:
            self.runs = {"": b""}
        self.runs[""] = b""
        self._learn([x for x in every if x not in self.runs])
        return [b"".join(map(self.runs.__getitem__, x)) for x in split]

    def decode(self, ids: bytes) -> bytes:
        """The decoded text in UTF-8, special tokens included."""
        tokens = np.frombuffer(ids, dtype="<u4")
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(tokens.tolist(), skip_special_tokens=False).encode()
        if not len(tokens):
            return b""
        # Without a decoder the names are joined by spaces.
        sizes = self.name_sizes[tokens]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.name_ends[tokens] - ends, sizes)
        return self.name_bytes[places].tobytes()[1:]


def _encoded(definition: Broadcast, with_ids: bool) -> Callable:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # It ends with its task: later steps use the same Python processes and need the memory of its runs.
        encoder = TextEncoder(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(start, BATCH_ROWS)
                own = encoder.encode([x or "" for x in rows["text"].to_pylist()])
                columns = {
                    "doc_id": rows["doc_id"],
                    "n_tokens": pa.array([len(x) // 4 for x in own], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in own], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in own], pa.string()),
                }
                if with_ids:
                    columns["token_ids"] = pa.array([np.frombuffer(x, dtype="<i4") for x in own], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return encoded


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and ``token_ids``.

    ``tokenizer_file`` is a definition for the tokenizers library, by default ``word_bpe_49k.json``
    in the folder that ``TOKENIZER_DIR`` names; it is read once and sent to the tasks. The digests
    are over the ids as little-endian unsigned 32-bit integers and over the decoded text.

    Null and empty texts have no tokens. Repeated rows and null ids are kept as they are. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(_encoded(definition, with_ids), columns)
