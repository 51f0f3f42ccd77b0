"""Token sequences of a fixed length with next to no padding.

A document longer than the window gives whole windows and a rest.  The rests
of a block of documents are packed by their histogram: of all ways to fill a
window with two or three rests, non-negative least squares finds how often to
use each so that the histogram is used up.  What rounding leaves is packed
greedily, and the piece that does not fit is cut.  Blocks are packed inside
their task, so no tokens are shuffled, and what does not fill a window is
carried into the next block.  Each task pads one sequence at most.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

WINDOW = 1024
#: A block is packed when its rests hold this many tokens.
BLOCK_TOKENS = 1 << 21
#: Words whose ids a Python worker remembers; beyond it starts afresh, which changes no result.
REMEMBERED_WORDS = 250_000

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONE_SPACE = re.compile(r" (?:\s|\Z)")


def _byte_ranks(model: dict) -> dict[bytes, int]:
    """The ids of a byte-level BPE vocabulary by the bytes they stand for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids must follow the order of its merges")
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte_of for c in token)}


@lru_cache(maxsize=1)  # kept by a Python worker from task to task, with the words it has met
def encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, four little-endian bytes each.

    For byte-level BPE tokenizers with the usual split into words.  No token
    crosses a space that text follows, so the ids of what stands between two
    such spaces are found once and remembered.
    """
    tokenizer = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
    ranks = {k: i for k, i in _byte_ranks(tokenizer["model"]).items() if k.decode("utf-8", "replace") not in special}
    bpe = tiktoken.Encoding("documents", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)

    class Known(dict):
        def __missing__(self, word: str) -> bytes:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            ids = self[word] = np.array(bpe.encode_ordinary(" " + word), "<u4").tobytes()
            return ids

    known = Known()

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            return np.array(bpe.encode(text, allowed_special="all"), "<u4").tobytes()
        first, *rest = re.split(r" (?=\S)", text) if _LONE_SPACE.search(text) else text.split(" ")
        return np.array(bpe.encode_ordinary(first), "<u4").tobytes() + b"".join(map(known.__getitem__, rest))

    return encode


def window_fillings(window: int, present: np.ndarray) -> np.ndarray:
    """Rows of two or three lengths, ascending, that fill the window; the first is 0 for two.

    ``present`` tells which lengths from 0 to the window occur.
    """
    small = np.flatnonzero(present[: window // 3 + 1])
    small = np.union1d(small[small > 0], [0])
    a, b = (x.ravel() for x in np.meshgrid(small, np.flatnonzero(present[: window // 2 + 1]), indexing="ij"))
    c = window - a - b
    fits = (b > 0) & (a <= b) & (b <= c)
    a, b, c = a[fits], b[fits], c[fits]
    return np.stack([a, b, c], axis=1)[present[c]]


def solve_repeats(fillings: np.ndarray, histogram: np.ndarray, steps: int = 80) -> np.ndarray:
    """How often to use each filling, at least 0, so that the histogram is met in least squares.

    Projected gradient steps with momentum; a filling touches three lengths at
    most, so a step costs as much as there are fillings.
    """
    used = lambda x: np.bincount(fillings.ravel(), np.repeat(x, 3), len(histogram)) * (np.arange(len(histogram)) > 0)
    target = np.where(np.arange(len(histogram)) > 0, histogram, 0).astype(float)
    x = ahead = np.zeros(len(fillings))
    # The largest row sum of A'A bounds its largest eigenvalue.
    degree = np.bincount(fillings.ravel(), minlength=len(histogram))
    rate, t = 1 / max(1, 3 * degree[1:].max(initial=1)), 1.0
    for _ in range(steps):
        left = target - used(ahead)
        new = np.maximum(0, ahead + rate * np.where(fillings > 0, left[fillings], 0).sum(axis=1))
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        x, ahead = new, new + (before - 1) / t * (new - x)
    return x


class _Packer:
    """Gives out pieces ``(doc, start, ids, doc_tokens, sequence, offset)`` as sequences fill."""

    def __init__(self, window: int, first_sequence: int) -> None:
        self.window, self.sequence = window, first_sequence
        self.rests: list[list[tuple]] = [[] for _ in range(window)]
        self.tokens = 0

    def fill(self, pieces: list[tuple]) -> Iterator[tuple]:
        at = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.sequence, at
            at += len(ids) // 4
        self.sequence += 1

    def add(self, doc: int | None, ids: bytes) -> Iterator[tuple]:
        total, step = len(ids) // 4, self.window
        whole = total - total % step
        for start in range(0, whole, step):
            yield from self.fill([(doc, start, ids[4 * start : 4 * (start + step)], total)])
        if whole < total:
            self.rests[total - whole].append((doc, whole, ids[4 * whole :], total))
            self.tokens += total - whole

    def pack(self, last: bool) -> Iterator[tuple]:
        histogram = np.array([*map(len, self.rests), 0])
        fillings = window_fillings(self.window, histogram > 0)
        repeats = np.rint(solve_repeats(fillings, histogram)).astype(int) if len(fillings) else np.zeros(0, int)
        for k in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            lengths = [n for n in fillings[k].tolist() if n]
            for _ in range(repeats[k]):
                if any(len(self.rests[n]) < lengths.count(n) for n in lengths):
                    break
                yield from self.fill([self.rests[n].pop() for n in lengths])
        left = deque(p for same in reversed(self.rests) for p in same)
        self.rests, self.tokens = [[] for _ in range(self.window)], 0
        while left:
            room, chosen = self.window, []
            while left and room:
                doc, start, ids, total = left.popleft()
                n = len(ids) // 4
                if n > room:
                    left.appendleft((doc, start + room, ids[4 * room :], total))
                    ids, n = ids[: 4 * room], room
                chosen.append((doc, start, ids, total))
                room -= n
            if room and not last:
                for piece in chosen:
                    self.rests[len(piece[2]) // 4].append(piece)
                    self.tokens += len(piece[2]) // 4
            else:
                yield from self.fill(chosen)


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack all documents' tokens into sequences of at most ``window`` tokens.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file.
    Each document ends with ``end_id``; a null or empty text is that id alone.

    Returns a row per piece: ``doc_id, start`` (tokens of its document before
    it), ``length, ids`` (binary, four little-endian bytes each),
    ``doc_tokens, sequence_id, offset``.  Every token lies in one piece, and the
    pieces of a sequence follow each other without gaps.
    """
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    end = np.uint32(end_id).tobytes()

    def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
        doc, start, ids, total, sequence, at = zip(*pieces)
        longs = lambda x: pa.array(x, pa.int64())
        return pa.RecordBatch.from_arrays(
            [longs(doc), longs(start), longs([len(x) // 4 for x in ids]), pa.array(ids, pa.binary()), longs(total), longs(sequence), longs(at)],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        packer, ready = _Packer(window, TaskContext.get().partitionId() << 36), []
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ready += packer.add(doc.as_py(), encode(text.as_py() or "") + end)
                if packer.tokens >= BLOCK_TOKENS:
                    ready += packer.pack(last=False)
                if len(ready) >= 2000:
                    yield batch_of(ready)
                    ready = []
        ready += packer.pack(last=True)
        if ready:
            yield batch_of(ready)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)
