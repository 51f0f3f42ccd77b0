"""Toxic documents by compression distance.

A text is cut into windows of one word, and each is compressed twice with
zstandard: with a dictionary of ordinary words and with one that also holds
words of toxic text.  A window that the second compresses better has toxic
wording.  How much
a whole document gains is turned into a probability by a curve fitted on
labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

#: The least gain of a window that is no accident of the encoding.
LEAST_GAIN = 3
#: Words whose gain a task remembers.
REMEMBERED_WORDS = 500_000
#: The ordinary dictionary's size in words, and the toxic one's greatest.
ORDINARY_WORDS, TOXIC_WORDS = 500, 2000
#: Rounds in which ordinary words that gain by accident join the ordinary dictionary, and how many each time.
ROUNDS, ROUND_WORDS = 4, 400
#: A toxic word is this many times, and this many standard deviations, more frequent than in ordinary text.
LEAST_RATIO, LEAST_CONTRAST = 4, 8
#: Bytes that both dictionaries must match to save anything.
MATCH_BYTES = 6

_NO_WORD = re.compile(rb"[^a-z\x80-\xff]+")
#: Stands around every word in windows and dictionaries.  A word that is known
#: from its first letter on thus saves clearly more than a known ending.
_GAP = b"  "
#: Stands at the start of every window and in both dictionaries: a window then
#: always has a match, and is never stored uncompressed.
_PRIMER = b"0123456789:;<>?-_+*/%$#@!~^&|[]{}()="
#: Ends every window, since the compressor looks for no match in the last eight bytes.
_TAIL = bytes(range(1, 9))


def _contexts(texts: Iterable[bytes]) -> Counter:
    """How many different words each word follows: copied passages count once."""
    numbers, pairs = {b"": 0}, [np.zeros(0, np.int64)]
    for text in texts:
        words = np.array([0, *(numbers.setdefault(w, len(numbers)) for w in text.split())])
        pairs.append(words[:-1] << 32 | words[1:])
    counts = np.bincount(np.unique(np.concatenate(pairs)) & 0xFFFFFFFF, minlength=len(numbers)).tolist()
    return Counter({word: counts[k] for word, k in numbers.items() if k})


def normalized(text: str | None) -> bytes:
    """Lower-case words parted by spaces."""
    return _NO_WORD.sub(b" ", (text or "").lower().encode())


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    #: Probabilities by total gain; a greater gain has the last one.
    curve: list[float]

    def scorer(self) -> "_Scorer":
        return _Scorer(self)


class _Known(dict):
    """Remembers a function's results; starts afresh when it holds many."""

    def __init__(self, function: Callable[[bytes], int]) -> None:
        self.function = function

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = self.function(word)
        return value


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        self.curve, self.known = model.curve, _Known(self.saved)
        parameters = zstandard.ZstdCompressionParameters(
            window_log=14, hash_log=14, chain_log=14, search_log=8, min_match=MATCH_BYTES, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        self.plain, self.informed = (self._compressor(model.ordinary + d + _PRIMER, parameters) for d in (b"", model.toxic))

    @staticmethod
    def _compressor(content: bytes, parameters: zstandard.ZstdCompressionParameters):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress

    def saved(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves on one window; 0 if fewer than LEAST_GAIN."""
        window = _PRIMER + _GAP + word + _GAP + _TAIL
        saved = len(self.plain(window)) - len(self.informed(window))
        return saved if saved >= LEAST_GAIN else 0

    def gain(self, text: bytes) -> int:
        """Bytes saved over all windows of a text."""
        return sum(map(self.known.__getitem__, text.split()))

    def score(self, text: str | None) -> float:
        return self.curve[min(self.gain(normalized(text)), len(self.curve) - 1)]


def _rising(gains: np.ndarray, labels: np.ndarray, steps: int = 40) -> list[float]:
    """The share of toxic documents by gain, made to never fall (pool adjacent violators)."""
    pools: list[list[float]] = []
    for step in range(steps):
        here = labels[np.minimum(gains, steps - 1) == step]
        pools.append([here.sum(), len(here), 1])
        while len(pools) > 1 and pools[-2][0] * max(pools[-1][1], 1e-9) >= pools[-1][0] * max(pools[-2][1], 1e-9):
            toxic, n, width = pools.pop()
            pools[-1] = [pools[-1][0] + toxic, pools[-1][1] + n, pools[-1][2] + width]
    return [float((toxic + 0.01) / (n + 0.2)) for toxic, n, width in pools for _ in range(width)]


def fit_toxicity(sample: pd.DataFrame) -> ToxicityModel:
    """Dictionaries and curve from ``text, label`` (1: toxic) of a sample of documents."""
    texts, labels = [normalized(t) for t in sample["text"]], sample["label"].to_numpy(int)
    toxic, ordinary = (_contexts(t for t, y in zip(texts, labels) if y == k) for k in (1, 0))
    share = max(toxic.total(), 1) / max(ordinary.total(), 1)
    contrast = {w: (n - share * ordinary[w]) / (share * (ordinary[w] + 1)) ** 0.5 for w, n in toxic.items() if n >= max(5, LEAST_RATIO * share * ordinary[w])}
    chosen = sorted((w for w, x in contrast.items() if x >= LEAST_CONTRAST), key=lambda w: (-contrast[w], w))[:TOXIC_WORDS]
    common = sorted((w for w in ordinary if len(w) >= 4 and w not in chosen), key=lambda w: (-ordinary[w], w))[:ORDINARY_WORDS]
    lined = lambda words: _GAP + _GAP.join(words) + _GAP
    for _ in range(ROUNDS):
        model = ToxicityModel(lined(common), lined(chosen), [0.0])
        scorer, known = model.scorer(), {*chosen, *common}
        # Weighted by what they would add to the gains of ordinary text.
        accidents = {w: n * scorer.saved(w) for w, n in ordinary.items() if w not in known and n * LEAST_RATIO * share > toxic[w]}
        common = sorted((w for w, x in accidents.items() if x), key=lambda w: (accidents[w], w))[-ROUND_WORDS:] + common
    model = ToxicityModel(lined(common), lined(chosen), [0.0])
    scorer = model.scorer()
    model.curve = _rising(np.array([scorer.gain(t) for t in texts], int), labels)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic, in place of any column of that name.

    Null and empty texts have no window and get the score of a text without
    toxic wording.
    """
    keep = [c for c in docs.columns if c != out_col]
    schema = docs.select(*keep).withColumn(out_col, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = pa.array([scorer.score(t.as_py()) for t in batch.column(text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [scores], names=[*keep, out_col])

    return docs.select(*keep).mapInArrow(run, schema)
