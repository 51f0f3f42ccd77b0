"""Document quality by a support vector machine on naive Bayes features.

A document is the set of its n-grams: single words, and runs of up to four word
shapes (how a word begins and ends, and whether it repeats the one before).
Each n-gram's indicator is scaled by the log ratio of its frequency in good and
bad documents, and a linear hinge-loss model is fitted on that by dual
coordinate descent.  A logistic curve turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pennant.llm.textbytes import mix, slices, utf8, words

#: N-grams are hashed into this many features.
FEATURES = 1 << 18
SHAPE_RUN = 4
#: Upper bound of a dual variable, and passes over the sample.
COST, PASSES = 1.0, 15


def _shape_classes() -> np.ndarray:
    """A small number for each byte: lower case, upper case, digit, beyond ASCII, or the sign itself."""
    classes = np.arange(256, dtype=np.uint64) + np.uint64(8)
    classes[97:123], classes[65:91], classes[48:58], classes[128:] = 1, 2, 3, 4
    return classes


def feature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text, in order of their last place."""
    classes, last = _shape_classes(), np.zeros(FEATURES, np.int64)
    for start, stop in slices(texts):
        data, bounds = utf8(texts.slice(start, stop - start))
        hashes, begins, ends, first = words(data, bounds)
        again = np.zeros(len(hashes), np.uint64)
        again[1:] = hashes[1:] == hashes[:-1]
        again[first[:-1][np.diff(first) > 0]] = 0  # a text's first word follows none
        shapes = (classes[data[begins]] << np.uint64(10)) + (classes[data[ends - 1]] << np.uint64(1)) + again
        made = [hashes]
        run = np.zeros(len(hashes), np.uint64)
        for size in range(SHAPE_RUN):  # runs end at their word; those that begin in the text before are left out below
            earlier = np.zeros(len(shapes), np.uint64)
            earlier[size:] = shapes[: max(len(shapes) - size, 0)]
            run = earlier + run * np.uint64(1000003)
            made.append(mix(run + np.uint64(size + 1)))
        every = np.stack([(h >> np.uint64(20)) & np.uint64(FEATURES - 1) for h in made]).astype(np.int64)
        for a, b in zip(first[:-1], first[1:]):
            own = np.concatenate([every[0, a:b]] + [every[k + 1, a + k : b] for k in range(SHAPE_RUN)])
            place = np.arange(len(own))
            last[own] = place
            yield own[last[own] == place]


@dataclass
class QualityModel:
    #: Log ratio times weight, and squared log ratio, of each feature.
    weights: np.ndarray
    squares: np.ndarray
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / max(np.sqrt(self.squares[features].sum()), 1e-9))

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = np.array([self.margin(f) for f in feature_sets(texts)])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Weights of the linear hinge-loss model, by dual coordinate descent on one row at a time."""
    weights, duals, order = np.zeros(FEATURES), np.zeros(len(rows)), np.random.default_rng(3)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            if not len(rows[i]):
                continue
            gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(duals[i] - gradient, 0.0), COST)  # rows have length 1
            weights[rows[i]] += (new - duals[i]) * signs[i] * values[i]
            duals[i] = new
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best (Newton's method)."""
    x, beta = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, x.T @ (good - p) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def fit_quality(sample: pd.DataFrame) -> QualityModel:
    """A model from ``text, label`` (1: good) of a sample of documents.

    Every fourth document fits the curve only.
    """
    rows, good = [r.astype(np.int32) for r in feature_sets(pa.array(sample["text"], pa.string()))], sample["label"].to_numpy(float)
    fits = np.arange(len(rows)) % 4 != 3
    counts = np.ones((2, FEATURES))
    for row, label in ((r, y) for r, f, y in zip(rows, fits, good) if f):
        counts[0 if label == 1 else 1, row] += 1
    ratio = (np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())).astype(np.float32)
    ratio[(counts[0] + counts[1]) < 5] = 0  # seen in one or two documents
    scaled = [ratio[r] / max(np.linalg.norm(ratio[r]), 1e-9) for r in rows]
    chosen = np.flatnonzero(fits)
    weights = _descend([rows[i] for i in chosen], [scaled[i] for i in chosen], 2 * good[chosen] - 1)
    model = QualityModel(weights * ratio, ratio**2, 1.0, 0.0)
    model.slope, model.shift = fit_curve(np.array([model.margin(r) for r in rows])[~fits], good[~fits])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out_col: str = "quality") -> DataFrame:
    """``docs`` with the probability that each text is of good quality, in place of any column of that name.

    Null and empty texts have no features and get the model's score for that.
    """
    keep = [c for c in docs.columns if c != out_col]
    schema = docs.select(*keep).withColumn(out_col, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(text_col)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [scores], names=[*keep, out_col])

    return docs.select(*keep).mapInArrow(run, schema)
