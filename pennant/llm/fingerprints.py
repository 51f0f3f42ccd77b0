"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once.  The top bits of the hash choose one of
256 bins, and a bin keeps its smallest hash.  An empty bin takes the value of a
filled one, tried in a fixed order that differs by bin, so that short texts
compare as well as long ones.  Two low-order bits of each bin make up the
fingerprint of 64 bytes; ``likeness`` takes off the share of bits that agree by
chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from pennant.llm.stored import stored
from pennant.llm.textbytes import mix, shingles, slices, utf8, words

SHINGLE_WORDS = 5
BINS = 256
BITS = 2

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_TRIES = np.random.default_rng(11).permutation(np.arange(1, BINS))


def fingerprints(texts: pa.Array) -> list[bytes]:
    """The fingerprint of each text; of one without words, no bytes."""
    out: list[bytes] = []
    for start, stop in slices(texts):
        data, bounds = utf8(texts.slice(start, stop - start))
        hashes, _, _, first = words(data, bounds)
        runs, ends = shingles(hashes, first, SHINGLE_WORDS)
        counts = np.diff(ends)
        bins = np.full(len(counts) * BINS, _EMPTY)
        place = np.repeat(np.arange(len(counts)) * BINS, counts) + (runs >> np.uint64(56)).astype(np.int64)
        np.minimum.at(bins, place, runs)
        bins = bins.reshape(-1, BINS)
        filled = bins != _EMPTY
        row, column = np.nonzero(~filled & (counts > 0)[:, None])
        for step in _TRIES:
            if not len(row):
                break
            found = filled[row, column ^ step]
            bins[row[found], column[found]] = bins[row[found], column[found] ^ step]
            row, column = row[~found], column[~found]
        low = (mix(bins) & np.uint64(3)).astype(np.uint8).reshape(-1, BINS // 4, 4)
        packed = low[:, :, 0] | low[:, :, 1] << 2 | low[:, :, 2] << 4 | low[:, :, 3] << 6
        out += [packed[k].tobytes() if n else b"" for k, n in enumerate(counts)]
    return out


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of two texts' shingles, from 0 to 1.

    Two texts without words are alike (1); one with and one without are not (0).
    """
    if not a or not b:
        return float(a == b)
    differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    differ |= differ >> 1
    agree = 1 - int(np.bitwise_count(differ & 0x55).sum()) / BINS
    chance = 1 / (1 << BITS)
    return min(1.0, max(0.0, (agree - chance) / (1 - chance)))


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a binary column ``fingerprint`` in place of the text. Null counts as empty."""
    keep = [c for c in docs.columns if c not in (text_col, "fingerprint")]
    schema = docs.select(*keep).withColumn("fingerprint", F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array(fingerprints(batch.column(text_col)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [made], names=[*keep, "fingerprint"])

    return docs.select(*keep, text_col).mapInArrow(run, schema)


_COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double, text string, part int, edge string"
)


def _compared(ids: list, texts: list[str], following: list[str]) -> dict[str, list]:
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    own, changed, after = (fingerprints(pa.array(x, pa.string())) for x in (texts, edited, following))
    return {
        "doc_id": ids, "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": own, "edited_fingerprint": changed,
        "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
        "near_next": [likeness(a, b) for a, b in zip(own, after)],
    }


def _rows(**columns: list) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    kinds = {"doc_id": pa.int64(), "n_chars": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64(), "part": pa.int32(),
             "fingerprint": pa.binary(), "edited_fingerprint": pa.binary()}
    names = [c.split()[0] for c in _COMPARED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * n), kinds.get(c, pa.string())) for c in names], names=names)


def _with_following(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next; give out the first and last text for the partitions beside."""
    part, held = TaskContext.get().partitionId(), None
    for batch in batches:
        column = batch.column(1)
        for start, stop in slices(column):
            ids = batch.column(0).slice(start, stop - start).to_pylist()
            texts = [t or "" for t in column.slice(start, stop - start).to_pylist()]
            if held is None:
                yield _rows(text=texts[:1], part=[part], edge=["first"])
            else:
                ids, texts = [held[0], *ids], [held[1], *texts]
            if len(texts) > 1:
                yield _rows(**_compared(ids[:-1], texts[:-1], texts[1:]))
            held = ids[-1], texts[-1]
    if held:
        yield _rows(doc_id=[held[0]], text=[held[1]], part=[part], edge=["last"])


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _rows(**_compared(*(batch.column(k).to_pylist() for k in range(3))))


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the fingerprint follows an edit: each text against itself with its second half replaced.

    The last half of a text's characters (rounded down) gives way to the first
    as many of the next document's, in descending order of the id; after the
    last comes the first.  Rows that repeat an id follow each other by text,
    and rows without an id come last.  Null counts as an empty text.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, the last two being the likeness to the edited
    and to the next text.
    """
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange(F.col("doc_id").desc()).sortWithinPartitions(F.col("doc_id").desc(), "text")
    )
    rows = stored(ordered.mapInArrow(_with_following, _COMPARED), "fingerprints")
    # One row for each partition: only these few are ordered as a whole.
    parts = rows.where("edge = 'first'").select("part")
    order = Window.orderBy("part")
    after = parts.select("part", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy(F.lit(0)))).alias("next_part"))
    firsts = rows.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    lasts = rows.where("edge = 'last'").select("part", "doc_id", "text").join(after, "part").join(firsts, "next_part")
    joined = lasts.select("doc_id", "text", "following").mapInArrow(_across, _COMPARED)
    return rows.where("edge is null").union(joined).drop("text", "part", "edge")
