"""Benchmark items inside documents, found by rare word runs and confirmed by alignment.

Runs of five words of each item, or of three words of short ones, are counted in
all documents, and the rare ones serve as seeds.  A document that holds a seed is
aligned with the item around it, word by word, by the Smith-Waterman method, so
that copies with changed, added or missing words score as well.

Items are the given query set.  They are taken in blocks of bounded size, and
each block is held against all documents where these lie, so no text is moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pennant.llm.textbytes import shingles, slices, utf8, words

#: Words in a seed, for items from a number of words on.  A copy that scores enough has at most a
#: quarter of its words changed, so some three words in a row are always intact, if the item has
#: more than eight.  From 40 words on, five in a row are intact in practically every such copy.
SEED_WORDS = {0: 3, 40: 5}
#: Items of fewer words count only where they stand unchanged.
LEAST_EDITED = 5
#: A run that is this many times more frequent than the item's runs usually are
#: is a common phrase and no seed.  The measure is the item's own, so an item that
#: is copied into many documents keeps its seeds.
COMMON_FACTOR = 8
#: Items that are searched for at once.
BLOCK_ITEMS = 20_000
#: The alignment's part of the greatest score that the item could have.
LEAST_SCORE = 0.5

_GAP, _MISMATCH = 1, 1
#: Bytes that part words: all ASCII but letters and digits, so punctuation and case make no difference.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score (1 a match) and the place behind its end in the passage."""
    places = np.arange(len(passage) + 1) * _GAP
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        step = np.where(passage == word, 1, -_MISMATCH)
        new = np.maximum(row - _GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + step)
        row = np.maximum.accumulate(new + places) - places  # gaps in the item
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For slices of texts: first row, word hashes, each text's first word; and for each size of seed the run hashes and each text's first run."""
    for start, stop in slices(texts):
        data, bounds = utf8(texts.slice(start, stop - start))
        hashes, _, _, first = words(data, bounds, _SEPARATORS)
        yield start, hashes, first, [shingles(hashes, first, size) for size in SEED_WORDS.values()]


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places in ``wanted`` whose value is among the sorted ones."""
    place = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return np.flatnonzero(sorted_values[place] == wanted)


def _count_runs(docs: DataFrame, runs: np.ndarray) -> dict[int, int]:
    """How often each of the runs occurs in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(runs), np.int64)
        for batch in batches:
            for _, _, _, sizes in _runs(batch.column(0)):
                for found, _ in sizes:
                    np.add.at(counts, np.searchsorted(runs, found[_find(runs, found)]), 1)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(runs[some].view(np.int64)), pa.array(counts[some])], names=["run", "n"])

    counted = docs.mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return {r["run"] & 0xFFFFFFFFFFFFFFFF: r["n"] for r in counted.collect()}


_MATCHES = "doc_id long, item_id long, score double, first_word long, last_word long"


def _match_block(docs: DataFrame, items: list, least_score: float) -> DataFrame:
    ids, sequences, own_runs = [], [], []
    column = pa.array([i["text"] for i in items], pa.string())
    for start, hashes, first, sizes in _runs(column):
        for k in range(len(first) - 1):
            if first[k] < first[k + 1]:
                runs, bounds = sizes[sum(first[k + 1] - first[k] >= least for least in SEED_WORDS) - 1]
                ids.append(items[start + k]["item_id"])
                sequences.append(hashes[first[k] : first[k + 1]])
                own_runs.append(runs[bounds[k] : bounds[k + 1]])
    if not ids:
        return docs.sparkSession.createDataFrame([], _MATCHES)
    frequency = _count_runs(docs.select("text"), np.unique(np.concatenate(own_runs)))
    seeds = []
    for item, runs in enumerate(own_runs):
        counts = np.array([frequency.get(int(r), 0) for r in runs])
        rare = np.flatnonzero(counts <= COMMON_FACTOR * (1 + np.median(counts)))
        seeds += [(int(runs[at]), item, int(at)) for at in rare]
    seeds.sort()
    values, owners, places = (np.array(x, t) for x, t in zip(zip(*seeds), (np.uint64, np.int64, np.int64)))

    def matches(doc_words: np.ndarray, hits: list[tuple[int, int]]) -> Iterator[tuple]:
        best: dict[int, tuple] = {}
        done: dict[int, int] = {}
        for at, seed in hits:
            # All seeds of the same run follow each other.
            for k in range(seed, int(np.searchsorted(values, values[seed], "right"))):
                item, size = int(owners[k]), len(sequences[owners[k]])
                if at < done.get(item, 0):
                    continue  # inside a passage that is aligned already
                begin = max(0, int(at - places[k]) - size // 2)
                score, end = align(sequences[item], doc_words[begin : begin + 2 * size + 1])
                done[item] = begin + end
                if score >= (least_score if size >= LEAST_EDITED else 1) * size and score > best.get(item, (0,))[0]:
                    back, length = align(sequences[item][::-1], doc_words[begin : begin + end][::-1])
                    best[item] = score, begin + end - length, begin + end - 1
        for item, (score, low, high) in best.items():
            yield ids[item], score / len(sequences[item]), low, high

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for start, hashes, first, sizes in _runs(batch.column(1)):
                hits: dict[int, list[tuple[int, int]]] = {}
                for runs, bounds in sizes:
                    found = _find(values, runs)
                    texts = np.searchsorted(bounds, found, "right") - 1
                    for t, at, seed in zip(texts.tolist(), (found - bounds[texts]).tolist(), np.searchsorted(values, runs[found]).tolist()):
                        hits.setdefault(t, []).append((at, seed))
                for t, own in hits.items():
                    doc_id = batch.column(0)[start + t].as_py()
                    rows += [(doc_id, *m) for m in matches(hashes[first[t] : first[t + 1]], sorted(own))]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[c.split()[0] for c in _MATCHES.split(", ")])

    return docs.mapInArrow(run, _MATCHES)


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of it.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.
    Returns ``doc_id, item_id, score, first_word, last_word``: the share of the
    item that aligns (matches less changes, 1 for a whole copy) and the words
    of the document that it aligns with.  A document has a row for each item,
    with the best place.  Null and empty texts on either side match nothing.
    Items of three or four words count only unchanged, and shorter ones only
    where they are a document's whole text.  Documents without an id are
    searched too.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    blocks = -(-benchmark.count() // BLOCK_ITEMS)
    found = docs.sparkSession.createDataFrame([], _MATCHES)
    for k in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        found = found.union(_match_block(texts, items, least_score))
    return found
