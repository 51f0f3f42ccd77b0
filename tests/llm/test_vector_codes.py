"""Vector codes equal those of plain k-means in Python integers. Vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from pennant.llm.vector_codes import Codebooks, choose_pivots, compress_vectors, pivot_distances, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, parts=8, entries=16, rounds=6):
    """Every distance to every entry, one vector at a time."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in kept]
    order = sorted((i, n) for n, (i, _) in enumerate(kept) if i is not None)[:entries]
    books = [[cut[n][p] for _, n in order] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((distance(v[p], e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        chosen = [[nearest(v, p)[1] for p in range(parts)] for v in cut]
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, c in zip(cut, chosen) if c[p] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    found = [[nearest(v, p) for p in range(parts)] for v in cut]
    return sorted(((i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found)), key=repr)


def coded(df):
    return sorted(((r.id, bytes(r.code).hex(), r.error) for r in df.collect()), key=repr)


def test_codes_equal_plain_quantisation(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(9)]
    rows = [(n, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)], rng.choice([None, 1, 2])) for n in range(400)]
    rows = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    rows += rows[:3] + [(500 + n, rows[7][1], 1) for n in range(150)]  # repeated rows, and many equal vectors
    rows += [(-5, None, 1), (-4, [None] + [0.0] * 15, 1), (-3, [float("nan")] * 16, 2), (-2, [float("inf")] + [0.0] * 15, None), (None, rows[3][1], None)]
    rng.shuffle(rows)
    got = with_label_errors(compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))).cache()
    assert coded(got) == plain(rows)
    sums = {}
    for r in got.collect():
        sums[r.label] = sums.get(r.label, 0) + r.error
    assert {r.label: r.label_error for r in got.collect()} == sums and len(sums) == 3


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [], 1)]])
def test_tables_without_vectors(spark, rows):
    got = with_label_errors(compress_vectors(spark.createDataFrame(rows, SCHEMA)))
    assert got.collect() == [] and "label_error" in got.columns


def test_fewer_vectors_than_entries_and_other_lengths(spark):
    rows = [(3, [0.5] * 8, 1), (1, [-0.5] * 8, 1), (2, [0.1] * 16, 1)]
    assert coded(compress_vectors(spark.createDataFrame(rows, SCHEMA))) == [(1, "00" * 8, 0), (3, "01" * 8, 0)]
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 9, 1)], SCHEMA))


@pytest.mark.parametrize("spread", [1, 3, 5000, 1 << 27])
def test_pruning_never_changes_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    parts, entries = (rng.integers(-spread, spread + 1, size) for size in ((3000, 2, 4), (2, 16, 4)))
    pivots = choose_pivots(entries[:, :9], 4)
    index, error = Codebooks(entries, pivots).nearest(parts, pivot_distances(parts, pivots))
    exact = ((parts[:, :, None] - entries[None]) ** 2).sum(3)
    assert (index == exact.argmin(2)).all() and (error == exact.min(2)).all()  # argmin takes the lower number of a tie
