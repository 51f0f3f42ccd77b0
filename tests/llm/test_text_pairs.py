"""Near duplicates and benchmark copies, against every pair of small invented texts."""

import numpy as np

from pennant.llm.components import connected_components
from pennant.llm.decontamination import align, find_benchmark_copies
from pennant.llm.near_duplicates import link_near_duplicates

DOCS = "doc_id long, text string, n_shingles string"


def _edited(rng, words, share):
    return [f"e{rng.integers(10**9)}" if rng.random() < share else w for w in words]


def _runs(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _groups_of_all_pairs(sets):
    """Each set's group, named by its first member."""
    least = list(range(len(sets)))

    def root(k):
        return k if least[k] == k else root(least[k])

    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    return [root(k) for k in range(len(sets))]


def test_groups_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \t ", "one two", "One  TWO", "one two three", "same text here for all five", "same text here for all five"]
    for group in range(12):
        base = [f"w{rng.integers(10**6)}" for _ in range(120)]
        texts += [" ".join(_edited(rng, base, share)) for share in [0, 0, 0.01, 0.02, 0.03, 0.05, 0.1] * (8 if group == 0 else 1)]
    sets = [_runs(t) for t in texts]
    groups = _groups_of_all_pairs(sets)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in link_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), groups[i], groups[i] == i) for i in range(len(texts))}


def test_large_group_whose_members_are_unlike_its_centre(spark, monkeypatch):
    monkeypatch.setattr("pennant.llm.near_duplicates.BLOCK_MEMBERS", 30)
    rng = np.random.default_rng(8)
    base, texts = [f"w{n}" for n in range(204)], []
    for copy in range(200):
        at = rng.integers(4, 178)
        texts.append(" ".join(base[:at] + [f"c{copy}x{n}" for n in range(22)] + base[at + 22 :]))
    got = link_near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(_groups_of_all_pairs([_runs(t) for t in texts])))


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "a b c d e f", "x"), (5, "a b c d e f", "x"), (5, "a b c d e f", "x"), (3, "a b c d e f", "x"), (None, None, "x")]
    got = sorted(map(tuple, link_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (5, 2, 3, False), (5, 2, 3, False), (3, 2, 3, True), (None, 0, None, True)], key=str)
    assert link_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(200)] + [(900, 901), (901, 900), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 201)}, 901: 900}  # the smallest ids reach no smaller one


def _slow_align(a, b):
    table, best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)], 0
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = max(0, table[i][j] + (1 if x == y else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
            best = max(best, table[i + 1][j + 1])
    return best


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 15))
        assert align(a, b)[0] == _slow_align(a.tolist(), b.tolist())


def test_benchmark_copies_exact_and_edited(spark):
    rng = np.random.default_rng(4)
    items = [[f"q{rng.integers(10**6)}" for _ in range(40)] for _ in range(6)]
    other = lambda n: [f"w{rng.integers(10**6)}" for _ in range(n)]
    texts = {k: " ".join(other(50) + item + other(30)) for k, item in enumerate(items)}
    texts |= {10 + k: " ".join(other(300) + _edited(rng, item, 0.1)).upper() for k, item in enumerate(items)}
    texts |= {100 + k: " ".join(other(200)) for k in range(20)} | {200: None, 201: "", 202: " ".join(items[0][:6] + other(100))}
    benchmark = [(k, ", ".join(item)) for k, item in enumerate(items)] + [(50, None), (51, ""), (52, "tiny")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, item_id string")
    got = find_benchmark_copies(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(k, k) for k in range(6)} | {(10 + k, k) for k in range(6)}
    assert all((r.score, r.first_word, r.last_word) == (1.0, 50, 89) for r in got if r.doc_id < 10)
    assert find_benchmark_copies(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_every_acceptable_copy_of_a_short_item_is_found(spark):
    """Items of 9 to 39 words with up to a quarter of the words changed, at evenly spread and at random places."""
    rng = np.random.default_rng(6)
    new = lambda n: [f"w{rng.integers(10**7)}" for _ in range(n)]
    items, texts, want = [], [], set()
    for size in range(9, 40):
        item, changes = new(size), size // 4
        items.append((size, " ".join(item)))
        # The first word's change would only shorten the copy, which then scores more.
        for places in (np.linspace(size / (changes + 1), size - 1, changes).astype(int), 1 + rng.permutation(size - 2)[:changes]):
            copy = list(item)
            for at in places:
                copy[at] = new(1)[0]
            texts.append((len(texts), " ".join(new(60) + copy + new(60))))
            if align(np.array([hash(w) for w in item]), np.array([hash(w) for w in copy]))[0] >= size / 2:
                want.add((texts[-1][0], size))
    texts += [(1000, "before it four words exactly here after"), (1001, "before it four words here after"), (1002, "ab cd"), (1003, "ab cd ef")]
    items += [(1, "four words exactly here"), (2, "ab cd")]
    got = find_benchmark_copies(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want | {(1000, 1), (1002, 2)} and len(want) > 50
