"""Ranked search equals scoring every document in plain Python. Texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pennant.llm import lexical_search
from pennant.llm.lexical_search import blocks, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain(docs, items, top=10):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    total, filled = sum(sum(c.values()) for _, c in counted), sum(bool(c) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 25 + (75 * sum(c.values()) * filled) // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("turn_size", [2000, 7])
def test_equals_scoring_every_document(spark, monkeypatch, turn_size):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", turn_size)
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)] + ["Éa", "éa", "ÜBER", "don't", "x.y", "日本"]
    text = lambda most: " ".join(rng.choices(vocabulary, [1 / (n + 1) for n in range(len(vocabulary))], k=rng.randrange(most)))
    docs = [(n, text(rng.choice([3, 40, 300]))) for n in range(300)]
    docs += [(900 + n, docs[4][1].upper()) for n in range(30)] + docs[:2]  # copies tie; repeated rows
    docs += [(400, None), (401, ""), (402, "?!"), (None, "w1 w2 w3"), (403, " ".join(vocabulary) * 3000)]
    rng.shuffle(docs)
    items = [(f"i{n}", text(25)) for n in range(20)] + [("none", "absent"), ("null", None), ("", "?"), (None, "w5 w5 W9"), ("i1", "w2")]
    got = search(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(4),
        spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, rank int"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(got) == plain(docs, items)


def test_equals_plain_scoring_of_stored_documents(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/odd/{name}.parquet")
    docs, items = read("documents"), read("benchmark")
    want = plain([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert rows(search(docs, items)) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rows(search(docs.limit(0), items)) == rows(search(docs, items.limit(0))) == []


def test_bounds_are_never_below_the_scores():
    rng = np.random.default_rng(1)
    texts = [" ".join(f"t{n}" for n in rng.zipf(1.4, rng.integers(0, 2000)) % 5000) for _ in range(80)]
    ((_, block),) = blocks(pa.array(texts))
    queries = lexical_search._queries([lexical_search.Row(item=k, text=t[:200]) for k, t in enumerate(texts) if t])
    queries.documents, queries.terms = 80, int(block.lengths.sum())
    queries.weights = rng.integers(0, 9000, len(queries.vocabulary))
    item, document = (a.ravel() for a in np.indices((len(queries.items), 80)))
    exact = queries.score(block, item, document).reshape(-1, 80)
    assert (queries.bounds(block) >= exact).all() and exact.any()
