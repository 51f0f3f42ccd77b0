"""Ranked search of documents by their words, with bit-sliced signatures.

The score of a document grows with how often it holds the query's terms, with
their rarity and with the document's shortness (BM25 in whole numbers).

Documents are searched in blocks.  A document's signature is a Bloom filter of
its terms, with one more entry where a term comes twice, and another from four
times on.  The signatures of a block are stored by bit: row r tells for all
documents whether their bit r is set.  The rows of a query term, combined by
AND, give every document that may hold it, and some that do not.  Adding the
weights of the terms over these rows gives each document an upper bound of its
score.  The documents with the highest bounds are scored first, exactly and on
their whole text, and then all others whose bound reaches the last of the best
scores so far.  The result equals that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window, functions as F

from pennant.llm.stored import stored
from pennant.llm.textbytes import mix, slices, utf8, words

#: Bytes between terms: all of ASCII but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
TOP = 10
#: Bits in a document's signature, and bits set for an entry.
SIGNATURE_BITS, ENTRY_BITS = 8192, 2
#: Numbers of occurrences that have an entry of their own.
LEVELS = (1, 2, 4)
#: Items whose terms a search holds at once; more are searched in several turns.
ITEMS_AT_ONCE = 2000
#: Documents in a block, at most, and cells of the arrays that work on a block uses.
_BLOCK_DOCUMENTS, _CELLS = 1000, 1 << 22


@dataclass
class Block:
    """Some documents' distinct terms with their occurrences, in order of document and term."""

    terms: np.ndarray
    counts: np.ndarray
    #: Each document's first term, plus the end, and its number of terms with repeats.
    first: np.ndarray
    lengths: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), np.diff(self.first))


def blocks(texts: pa.Array) -> Iterator[tuple[int, Block]]:
    """Blocks of a column of texts, each with its first row."""
    ranges = [(a, min(a + _BLOCK_DOCUMENTS, stop)) for start, stop in slices(texts) for a in range(start, stop, _BLOCK_DOCUMENTS)]
    for start, stop in ranges:
        hashes, _, _, bounds = words(*utf8(texts.slice(start, stop - start)), SEPARATORS)
        owner = np.repeat(np.arange(stop - start), np.diff(bounds))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(hashes)))
        yield start, Block(hashes[at], counts, np.searchsorted(owner[at], np.arange(stop - start + 1)), np.diff(bounds))


def _rows(terms: np.ndarray, level: int) -> np.ndarray:
    """The signature bits of ``terms`` at a level, ``(entry bit, term)``."""
    hashed = mix(terms + np.uint64(level))
    return np.stack([(hashed >> np.uint64(20 * k)) & np.uint64(SIGNATURE_BITS - 1) for k in range(ENTRY_BITS)]).astype(np.int64)


def signature_slices(block: Block) -> np.ndarray:
    """``(bit, packed documents)``: the signatures of a block, one row for each bit."""
    bits = np.zeros((SIGNATURE_BITS, len(block.lengths)), bool)
    for level, least in enumerate(LEVELS):
        often = block.counts >= least
        bits[_rows(block.terms[often], level), block.owner[often]] = True
    return np.packbits(bits, axis=1)


@dataclass
class Queries:
    """The items' terms, one after the other, as places in a sorted vocabulary."""

    items: list
    vocabulary: np.ndarray
    places: np.ndarray
    first: np.ndarray
    #: Each vocabulary term's weight, and the documents and terms of the whole corpus.
    weights: np.ndarray | None = None
    documents: int = 0
    terms: int = 0

    def saturation(self, occurrences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        m = 25 + (75 * lengths.astype(np.int64) * self.documents) // max(self.terms, 1)
        return (1_000_000_000 * occurrences) // (1000 * occurrences + 8 * m)

    def bounds(self, block: Block) -> np.ndarray:
        """``(item, document)``: no document scores higher."""
        rows, n = signature_slices(block), len(block.lengths)
        longest = np.maximum.reduceat(np.append(block.counts, 0), np.minimum(block.first[:-1], len(block.counts)))
        longest[np.diff(block.first) == 0] = 0
        # A term seen at one level but not the next occurs at most one time less than the next level asks.
        most = [np.full(n, least - 1) for least in LEVELS[1:]] + [longest]
        steps = np.diff([self.saturation(np.minimum(m, longest), block.lengths) for m in most], axis=0, prepend=0)
        out = np.zeros((len(self.items), n), np.int64)
        for level in range(len(LEVELS)):
            hit = rows[_rows(self.vocabulary, level)]
            maybe = np.unpackbits(np.bitwise_and.reduce(hit, axis=0), axis=1, count=n)
            at_once = max(_CELLS // max(n, 1), 1)
            item = 0
            while item < len(self.items):
                stop = max(int(np.searchsorted(self.first, self.first[item] + at_once, "right")) - 1, item + 1)
                own = self.first[item:stop]
                places = self.places[own[0] : self.first[stop]]
                sums = np.add.reduceat(self.weights[places, None] * maybe[places], own - own[0], axis=0)
                out[item:stop] += sums * np.maximum(steps[level], 0)
                item = stop
        return out

    def score(self, block: Block, item: np.ndarray, document: np.ndarray) -> np.ndarray:
        """Exact scores of pairs, from the documents' whole texts."""
        # Occurrences of the vocabulary's terms, looked up by document and term.
        at = np.searchsorted(self.vocabulary, block.terms)
        known = np.flatnonzero(self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == block.terms)
        keys = block.owner[known] * len(self.vocabulary) + at[known]
        step = max(_CELLS // int(np.diff(self.first).max()), 1)
        parts = [self._score(block, known, keys, item[k : k + step], document[k : k + step]) for k in range(0, len(item), step)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def _score(self, block: Block, known: np.ndarray, keys: np.ndarray, item: np.ndarray, document: np.ndarray) -> np.ndarray:
        sizes = np.diff(self.first)[item]
        pair = np.repeat(np.arange(len(item)), sizes)
        place = self.places[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self.first[item], sizes)]
        wanted = document[pair] * len(self.vocabulary) + place
        spot = np.searchsorted(keys, wanted)
        held = spot < len(keys)
        held[held] = keys[spot[held]] == wanted[held]
        pair, place, tf = pair[held], place[held], block.counts[known[spot[held]]]
        scores = np.zeros(len(item), np.int64)
        np.add.at(scores, pair, self.weights[place] * self.saturation(tf, block.lengths[document[pair]]))
        return scores


def _queries(items: list[Row]) -> Queries | None:
    hashes, _, _, first = words(*utf8(pa.array([r.text for r in items], pa.string())), SEPARATORS)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return None
    vocabulary, places = np.unique(hashes, return_inverse=True)
    return Queries([items[k].item for k in filled], vocabulary, places, np.append(first[filled], len(hashes)))


def _count(docs: DataFrame, queries: Queries) -> None:
    """Fill in the corpus's documents and terms, and the weight of each query term."""
    vocabulary = queries.vocabulary

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for _, block in blocks(batch.column("text")):
                at = np.searchsorted(vocabulary, block.terms)
                totals[:-2] += np.bincount(at[vocabulary[np.minimum(at, len(vocabulary) - 1)] == block.terms], minlength=len(vocabulary))[: len(vocabulary)]
                totals[-2:] += (block.lengths > 0).sum(), block.lengths.sum()
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], names=["place", "total"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for place, total in docs.select("text").mapInArrow(tally, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        totals[place] = total
    queries.documents, queries.terms = int(totals[-2]), int(totals[-1])
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * int(df) + 1))) for df in totals[:-2]], np.int64)


def _search(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Each task's best documents for each item."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The task's best so far, by item, falling score and rising id; and each item's last of them.
        items, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(queries.items), np.int64)
        for batch in batches:
            names = np.asarray(batch.column("id"))
            for start, block in blocks(batch.column("text")):
                bounds = queries.bounds(block)
                for first in (True, False):
                    reach = bounds >= least[:, None]
                    if first and bounds.shape[1] > top:
                        highest = np.zeros_like(reach)
                        np.put_along_axis(highest, np.argpartition(-bounds, top, axis=1)[:, :top], True, axis=1)
                        reach &= highest
                    item, document = np.nonzero(reach)
                    bounds[item, document] = 0  # scored, so not to be looked at again
                    exact = queries.score(block, item, document)
                    good = exact >= least[item]
                    items = np.concatenate([items, item[good]])
                    ids = np.concatenate([ids, names[start + document[good]]])
                    scores = np.concatenate([scores, exact[good]])
                    order = np.lexsort((ids, -scores, items))
                    items, ids, scores = items[order], ids[order], scores[order]
                    place = np.arange(len(items)) - np.searchsorted(items, items)
                    items, ids, scores, place = (a[place < top] for a in (items, ids, scores, place))
                    full = place == top - 1
                    least[items[full]] = scores[full]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in (items, ids, scores)], names=["item", "id", "score"])

    return docs.mapInArrow(best, "item long, id long, score long")


def search(
    docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents of each item among all of ``docs``.

    Equal scores are ranked by rising id.  Documents that hold no term of an
    item are not ranked for it, so items without terms (null, empty or signs
    only) have no rows.  Documents without an id count in the statistics but
    cannot be named; repeated rows are ranked each on their own, as are
    repeated items.  ``docs`` ids are whole numbers.

    Items are searched in turns of about ``ITEMS_AT_ONCE``, each of which goes
    through all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    listed = stored(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), "search-items")
    turns = -(-listed.count() // ITEMS_AT_ONCE)
    found = None
    for turn in range(turns):
        own = listed.where(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn)
        queries = _queries(own.collect())
        if queries is None:
            continue
        _count(texts, queries)
        ranked = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id")).alias("rank")
        names = spark.createDataFrame(list(enumerate(queries.items)), listed.select(F.lit(0).cast("long").alias("item"), F.col("item").alias("name")).schema)
        best = _search(texts.where("id is not null"), queries, top).select("item", "id", "score", ranked).where(F.col("rank") <= top)
        best = best.join(names, "item").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
        found = best if found is None else found.union(best)
    return found if found is not None else spark.createDataFrame([], listed.select(
        F.col("item").alias(item_col), F.lit(0).alias("rank"), F.lit(0).cast("long").alias(id_col), F.lit(0).cast("long").alias("score")).schema)
