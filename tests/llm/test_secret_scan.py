"""Secret rules against stated spans, and the network on findings it has not seen.

All texts, keys and passwords here are made up for the tests.
"""

import numpy as np
import pytest

from pennant.llm.secret_scan import LEARNED, covered, find_secrets, fit_secrets, invented_findings, rule_spans, sample_findings

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "B2" * 8


@pytest.fixture(scope="module")
def model():
    return fit_secrets(invented_findings(4000))


@pytest.mark.parametrize("text,spans", [
    ("", []), ("nothing here", []),
    ("my PassWord : 'hunter22' ok", [("assign", 3, 23)]),
    ("api_key=abcde", []),  # five characters
    ("secret=token: abcdefgh", []),  # the short match ends behind 'token'
    ("\"apikey\" : \"abcdef\"", [("assign", 1, 18)]),
    (f"é {ACCESS}", [("access", 2, 22)]), ("AKIA" + "B" * 15, []),
    (HEX[:-1], []), (HEX, [("hex", 0, 24)]), (HEX.upper(), []),
    (f"token={HEX} {HEX}", [("assign", 0, 30), ("hex", 6, 30), ("hex", 31, 55)]),
    ("to\u212aen=abcdefgh", []),  # the Kelvin sign is no k
])
def test_rules(text, spans):
    assert rule_spans(text) == spans


def test_covered_runs_equal_comparing_all():
    rng = np.random.default_rng(2)
    for _ in range(50):
        make = lambda n, most: sorted((int(s), int(s + rng.integers(1, most))) for s in rng.integers(0, 200, n))
        runs, known = make(6, 12), [("hex", *span) for span in make(5, 60)]
        assert covered(runs, known) == [any(s < end and e > start for _, s, e in known) for start, end in runs]


def test_network_on_unseen_findings(model):
    test = invented_findings(2000, seed=99)
    findings = list(zip(test["before"], test["run"], test["after"]))
    found = np.array([s >= min(model.thresholds.values()) for s in model.scores(findings)])
    secret = test["label"].to_numpy() == 1
    assert found[secret].mean() > 0.95 and found[~secret].mean() < 0.02


def test_long_runs_are_read_in_full_whatever_the_block(model):
    plain, run = "a1" * 6000, "a1" * 3000 + "ghp_" + "Zk3" * 12 + "a1" * 3000
    findings = [("password is ", run, ""), ("", "12.12.12.12.12", " x"), ("password is ", plain, "")]
    pooled = model.pooled(findings)
    assert np.allclose(pooled, model.pooled(findings, block=97))
    # The first run has all that the last one has, and more in its middle.
    assert (pooled[0] >= pooled[2] - 1e-5).all() and (pooled[0] > pooled[2] + 0.1).any()


def test_secrets_of_a_table(spark, model):
    key = "ghp_" + "aB3dE5gH7j" * 3 + "kL9mN1"
    rows = [
        (1, f"see {key} there, token={HEX}", "x"), (1, f"see {key} there, token={HEX}", "x"), (2, None, "x"), (3, "", None), (None, ACCESS, "x"),
        (4, "call 123456789012345 or 10.20.30.40 " * 500, "x"), (5, "x" * 200_000 + " " + HEX, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = find_secrets(docs, model)
    assert got.columns == ["doc_id", "text", "secrets"]
    spans = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.secrets]) for r in got.collect()]
    first = (1, [(LEARNED, 4, 44), ("assign", 52, 82), ("hex", 58, 82)])
    assert spans == [first, first, (2, []), (3, []), (None, [("access", 0, 20)]), (4, []), (5, [("hex", 200_001, 200_025)])]
    assert find_secrets(docs.limit(0), model).count() == 0


def test_findings_of_documents_are_labelled_by_the_rules(spark):
    texts = [f"token={HEX} and 123456789012", f"token={HEX} and 123456789012", None, "", "no such run"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    labelled = {(r.before, r.run): r.label for r in sample_findings(docs).itertuples()}
    assert labelled == {("", f"token={HEX}"): 1, (f"en={HEX[5:]} and "[-24:], "123456789012"): 0}
    assert len(sample_findings(docs, findings=1)) == 1 and len(sample_findings(docs.limit(0))) == 0
