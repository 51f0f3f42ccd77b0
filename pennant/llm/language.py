"""The language of a text by bit-sliced Bloom filters of n-grams.

One table serves all languages: each slot has a bit for every language, and the
bits that are set in all slots of an n-gram name the languages that contain it.
A text's n-grams are counted by language, the counts are corrected for the
share of n-grams that a filter holds by accident, and the language with the
most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from pennant.llm.textbytes import mix, slices, utf8

#: Bytes in an n-gram, how many of the most frequent each language keeps, and the table's slots.
GRAM_BYTES = 4
GRAMS = 3000
SLOTS = 1 << 17
HASHES = 3
UNKNOWN = "und"


def _grams(data: np.ndarray) -> np.ndarray:
    """The n-gram that begins at each byte, A-Z as a-z and every sign as a space."""
    fold = np.arange(256, dtype=np.uint32)
    fold[:65], fold[91:97], fold[123:128] = 32, 32, 32
    fold[65:91] += 32
    letters = fold[data]
    n = max(len(data) - GRAM_BYTES + 1, 0)
    out = np.zeros(n, np.uint32)
    for k in range(GRAM_BYTES):
        out = (out << np.uint32(8)) | letters[k : k + n]
    return out


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((h >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(HASHES)]


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray
    #: Share of foreign n-grams that each language's filter holds by accident.
    accidents: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language the corrected share of n-grams that the language contains."""
        out = []
        for start, stop in slices(texts):
            data, bounds = utf8(texts.slice(start, stop - start))
            held = np.zeros(len(data) + 1, self.table.dtype)
            grams = _grams(data)
            one, *others = _slots(grams)
            found = self.table[one]
            for slot in others:
                found &= self.table[slot]
            held[: len(found)] = found
            for k in range(1, GRAM_BYTES):  # n-grams that run into the next text
                held[np.maximum(bounds[1:] - k, 0)] = 0
            counts = np.zeros((stop - start, len(self.languages)))
            for k in range(len(self.languages)):
                sums = np.concatenate([[0], np.cumsum((held >> self.table.dtype.type(k)) & 1, dtype=np.int64)])
                counts[:, k] = sums[bounds[1:]] - sums[bounds[:-1]]
            share = counts / np.maximum(np.diff(bounds) - GRAM_BYTES + 1, 1)[:, None]
            out.append(np.clip((share - self.accidents) / (1 - self.accidents), 0, 1))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))


def fit_languages(sample: pd.DataFrame) -> LanguageModel:
    """Filters from ``text, label`` (the language) of a sample of documents, for up to 64 languages."""
    languages = sorted(sample["label"].unique())
    if len(languages) > 64:
        raise ValueError("a slot has bits for 64 languages")
    kind = next(t for t, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if len(languages) <= bits)
    table = np.zeros(SLOTS, kind)
    for k, language in enumerate(languages):
        # A passage that many documents copy counts once.
        lines = sorted({line for text in sample["text"][sample["label"] == language] for line in text.split("\n")})
        grams, counts = np.unique(_grams(np.frombuffer("\n".join(lines).encode(), np.uint8)), return_counts=True)
        for slot in _slots(grams[np.argsort(-counts, kind="stable")[:GRAMS]]):
            table[slot] |= kind(1 << k)
    filled = np.array([((table >> kind(k)) & 1).mean() for k in range(len(languages))])
    return LanguageModel(languages, table, filled**HASHES)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of the text and of columns so named.

    The score is the language's part in the shares of all languages.  A text
    that is null or has no letter is ``und`` with a score of 0.  One with
    letters but no known n-gram goes to the first language with a score of 0.
    """
    keep = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    schema = docs.select(*keep).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    names = pa.array([*model.languages, UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, known = model.shares(batch.column(len(keep))), np.asarray(batch.column(len(keep) + 1))
            best = np.where(known, shares.argmax(axis=1), len(model.languages)) if len(model.languages) else np.zeros(len(batch), int)
            total = shares.sum(axis=1)
            score = np.where(known & (total > 0), shares.max(axis=1, initial=0) / np.maximum(total, 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in range(len(keep))] + [pc.take(names, pa.array(best)), pa.array(score)], names=[*keep, "lang_pred", "score"])

    return docs.select(*keep, F.col(text_col).alias("text to read"), letters.alias("has letters")).mapInArrow(run, schema)
