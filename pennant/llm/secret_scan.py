"""Secrets in documents: stated rules, and a character network for what they miss.

Three rules find passwords and tokens that are assigned to a telling name,
access keys with a known prefix, and long hexadecimal keys.  Every other run of
characters that could be a credential is read by a convolutional network,
together with the text around it.  It is trained on labelled findings: runs of
the documents, labelled by the rules, and invented ones of many public formats.
Its probabilities are calibrated on findings it has not seen, and its thresholds
are the highest ones that still find a stated share of their secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pennant.llm.quality import fit_curve

#: For each kind of secret: its pattern, the group that must have some length, and that length.
RULES = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LEARNED = "learned"
KINDS = [*RULES, LEARNED]
#: What the network reads: whole runs of at least twelve such characters with a digit among them.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
_DIGIT = re.compile(r"[0-9]")
#: Characters read before and after a run.
BEFORE, AFTER = 24, 8

#: Characters that a filter sees at once, filters, and units of the layer above them.
WIDTH, FILTERS, HIDDEN = 5, 48, 16
#: Symbols of the network: ASCII (127 stands for everything beyond), apart for the surroundings and the run.
_SYMBOLS = 256
#: Runs up to this length are trained on; the network reads longer ones in full.
_TRAINED_LENGTH = 64
#: Share of the secrets kept for calibration that a threshold must find, and the highest threshold.
RECALL, HIGHEST = 0.98, 0.9

FINDING = "before string, run string, after string, label int"
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all rules' findings, by start and then in the rules' order."""
    found = [
        (m.start(), place, kind, m.end())
        for place, (kind, (pattern, group, least)) in enumerate(RULES.items()) for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def candidate_runs(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _RUN.finditer(text) if _DIGIT.search(text, *m.span())]


def surroundings(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[max(start - BEFORE, 0) : start], text[start:end], text[end : end + AFTER]


def _symbols(findings: Sequence[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """All findings' symbols back to back, and where each begins, plus the end."""
    padded = [(before.rjust(BEFORE, "\0"), run, after.ljust(AFTER, "\0")) for before, run, after in findings]
    codes = np.frombuffer("".join(part for parts in padded for part in parts).encode("utf-32-le"), np.uint32)
    lengths = np.array([[len(part) for part in parts] for parts in padded], np.int64).reshape(-1, 3)
    inside = np.repeat(np.tile([False, True, False], len(padded)), lengths.ravel())
    return np.minimum(codes, 127).astype(np.int64) + 128 * inside, np.concatenate([[0], lengths.sum(1).cumsum()])


def _is_plain_hex(run: str) -> bool:
    return not run.strip("0123456789abcdefABCDEF-")


@dataclass
class SecretModel:
    """``filters[place, symbol, filter]`` and the two layers above; a curve for probabilities and the thresholds."""

    filters: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    #: Least probability of a secret, for runs of hexadecimal digits and for others.
    thresholds: dict[bool, float] = field(default_factory=lambda: {True: 0.5, False: 0.5})

    def pooled(self, findings: Sequence[tuple[str, str, str]], block: int = 1 << 14) -> np.ndarray:
        """The greatest answer of each filter over a finding's whole length, in blocks of bounded size."""
        symbols, bounds = _symbols(findings)
        owner = np.repeat(np.arange(len(findings)), np.diff(bounds))
        places = np.flatnonzero(owner[: len(owner) - WIDTH + 1] == owner[WIDTH - 1 :])
        greatest = np.zeros((len(findings), FILTERS), np.float32)
        for start in range(0, len(places), block):
            at = places[start : start + block]
            answers = sum(self.filters[k][symbols[at + k]] for k in range(WIDTH))
            first = np.flatnonzero(np.diff(owner[at], prepend=-1))
            rows = owner[at][first]
            greatest[rows] = np.maximum(greatest[rows], np.maximum.reduceat(answers, first))
        return greatest

    def margins(self, findings: Sequence[tuple[str, str, str]]) -> np.ndarray:
        if not findings:
            return np.zeros(0)
        units = np.maximum(self.pooled(findings) @ self.hidden[:-1] + self.hidden[-1], 0)
        return units @ self.out[:-1] + self.out[-1]

    def scores(self, findings: Sequence[tuple[str, str, str]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(findings) + self.shift, -30, 30)))

    def spans(self, texts: Sequence[str | None]) -> list[list[dict]]:
        """All secrets of each text, by start and kind.  What a rule finds always stays."""
        found = []
        for number, text in enumerate(texts):
            text = text or ""
            by_rule = rule_spans(text)
            found += [(number, kind, start, end) for kind, start, end in by_rule]
            runs = candidate_runs(text)
            found += [(number, LEARNED, *run) for run, known in zip(runs, covered(runs, by_rule)) if not known]
        runs = [surroundings(texts[n], start, end) for n, _, start, end in found]
        kept: list[list[dict]] = [[] for _ in texts]
        for (n, kind, start, end), run, score in zip(found, runs, self.scores(runs)):
            if kind != LEARNED or score >= self.thresholds[_is_plain_hex(run[1])]:
                kept[n].append({"kind": kind, "start": start, "end": end, "score": float(score)})
        return [sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for spans in kept]


def covered(runs: list[tuple[int, int]], by_rule: list[tuple[str, int, int]]) -> list[bool]:
    """Whether each run overlaps a rule's finding; both are in order of their starts."""
    if not by_rule or not runs:
        return [False] * len(runs)
    _, starts, ends = zip(*by_rule)
    before = np.searchsorted(starts, [end for _, end in runs])  # findings that start before the run ends
    reach = np.concatenate([[0], np.maximum.accumulate(ends)])
    return (reach[before] > [start for start, _ in runs]).tolist()


# --- labelled findings ------------------------------------------------------------

def sample_findings(docs: DataFrame, text_col: str = "text", documents: int = 3000, findings: int = 4000) -> pd.DataFrame:
    """Up to ``findings`` runs of up to ``documents`` documents, labelled 1 where a rule finds them.

    The documents are chosen by the hash of their text, so every run takes the
    same ones.  Only the runs and their surroundings reach the driver.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                runs = [run for run in candidate_runs(text) if run[1] - run[0] <= _TRAINED_LENGTH]
                rows += [(*surroundings(text, *run), int(known)) for run, known in zip(runs, covered(runs, rule_spans(text)))]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["before", "run", "after", "label"]), schema=_FINDING_TYPE, preserve_index=False)

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    # Hashes are uniform: this share of their values belongs to about that many documents.
    share = documents / max(texts.count(), 1)
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    return chosen.mapInArrow(label, FINDING).orderBy(F.xxhash64("before", "run", "after"), "before", "run", "after").limit(findings).toPandas()


_FINDING_TYPE = pa.schema([("before", pa.string()), ("run", pa.string()), ("after", pa.string()), ("label", pa.int32())])

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_ALNUM = _LOWER + _UPPER + _DIGITS
#: Public credential formats: what they begin with, and alphabet and length of the rest.
FORMATS = [
    ("ghp_", _ALNUM, 36), ("github_pat_", _ALNUM + "_", 60), ("glpat-", _ALNUM + "-_", 20), ("xoxb-", _DIGITS + _ALNUM + "-", 45),
    ("sk_live_", _ALNUM, 24), ("sk-", _ALNUM, 48), ("AIza", _ALNUM + "-_", 35), ("npm_", _ALNUM, 36), ("SG.", _ALNUM + ".-_", 60), ("eyJhbGciOi", _ALNUM + ".-_", 50),
]
#: Names that secrets are assigned to, beyond those of the rules, and names that tell of harmless values.
TELLING = ["pwd", "pass", "passphrase", "auth", "bearer", "client_key", "private_key", "credential", "access_key", "signing key", "session", "Authorization"]
HARMLESS = ["commit", "sha256", "checksum", "md5", "id", "uuid", "version", "file", "order", "phone", "isbn", "date", "ip", "mail", "host", "url", "build"]


def invented_findings(count: int, seed: int = 7) -> pd.DataFrame:
    """Made-up runs with surroundings: half secrets (1), half harmless values (0)."""
    rng = np.random.default_rng(seed)
    draw = lambda letters, n: "".join(letters[i] for i in rng.integers(0, len(letters), n))
    pick = lambda values: values[rng.integers(0, len(values))]
    word = lambda: draw(_LOWER, rng.integers(2, 9))
    number = lambda most: str(rng.integers(0, most))
    prose = lambda: " ".join(word() for _ in range(4)) + " "
    names = lambda values: pick([str, str.upper, str.capitalize])(pick(values)) + pick([" = \"", ": ", "=", "='", " "])

    def secret() -> tuple[str, str]:
        if rng.random() < 0.5:
            start, letters, length = pick(FORMATS)
            return prose() if rng.random() < 0.5 else prose() + names(TELLING), start + draw(letters, length)
        value = pick([lambda: draw("0123456789abcdef", pick([16, 20])), lambda: draw(_ALNUM + "+/", pick([16, 24, 40, 44])), lambda: draw(_ALNUM + "-_", rng.integers(12, 30))])()
        return prose() + names(TELLING), value

    def harmless() -> tuple[str, str]:
        value = pick([
            lambda: ".".join(number(256).rjust(3, "1") for _ in range(4)), lambda: draw(_DIGITS, rng.integers(12, 20)),
            lambda: f"{word()}.{word()}{number(99)}.example.com", lambda: f"20{number(10)}{number(10)}-0{number(9)}-1{number(9)}T1{number(9)}",
            lambda: "/".join(word() for _ in range(3)) + number(99) + "." + word()[:3], lambda: f"{word()}-{word()}-{number(20)}.{number(20)}.{number(20)}",
            lambda: f"{word()}_{word()}_{number(999)}_{word()}", lambda: f"{number(99)}.{word().capitalize()}{word()}{word()}",
            lambda: draw("0123456789abcdef", pick([16, 20])), lambda: pick("xX0*") * 8 + "0000" + pick("xX0") * int(rng.integers(0, 20)),
        ])()
        named = rng.random() < 0.5 or _is_plain_hex(value) and not value.isdigit()
        return prose() + (names(HARMLESS) if named else ""), value

    rows = []
    for n in range(count):
        before, run = (secret if n % 2 else harmless)()
        if len(run) >= 12:
            rows.append((before[-BEFORE:], run[:_TRAINED_LENGTH], pick(["", "\n", "\" ", " " + word(), "' "])[:AFTER], n % 2))
    return pd.DataFrame(rows, columns=["before", "run", "after", "label"])


# --- training ------------------------------------------------------------------------

def _train(findings: list[tuple[str, str, str]], labels: np.ndarray, passes: int) -> SecretModel:
    """The network's weights by gradient descent with adaptive steps (Adam)."""
    rng = np.random.default_rng(5)
    flat, bounds = _symbols(findings)
    length = BEFORE + _TRAINED_LENGTH + AFTER
    symbols = np.zeros((len(findings), length), np.int64)  # symbol 0: padding behind the end
    place = np.arange(len(flat)) - np.repeat(bounds[:-1], np.diff(bounds))
    symbols[np.repeat(np.arange(len(findings)), np.diff(bounds)), place] = flat
    # Windows that reach beyond a finding's end would see padding that a longer text does not have.
    outside = np.arange(length - WIDTH + 1) > (np.diff(bounds) - WIDTH)[:, None]
    weights = [
        rng.normal(0, 0.1, (WIDTH, _SYMBOLS, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS + 1, HIDDEN)).astype(np.float32), rng.normal(0, HIDDEN**-0.5, HIDDEN + 1).astype(np.float32),
    ]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    columns = np.arange(FILTERS)
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(findings)), max(len(findings) // 64, 1)):
            filters, hidden, out = weights
            seen = symbols[rows]
            answers = sum(filters[k][seen[:, k : length - WIDTH + 1 + k]] for k in range(WIDTH))
            answers[outside[rows]] = -np.inf
            best = answers.argmax(1)
            pooled = np.maximum(np.take_along_axis(answers, best[:, None], 1)[:, 0], 0)
            sums = pooled @ hidden[:-1] + hidden[-1]
            units = np.maximum(sums, 0)
            errors = (1 / (1 + np.exp(-np.clip(units @ out[:-1] + out[-1], -30, 30))) - labels[rows]) / len(rows)
            to_units = errors[:, None] * out[:-1] * (sums > 0)
            to_pooled = to_units @ hidden[:-1].T * (pooled > 0)
            gradients = [np.zeros_like(filters), np.vstack([pooled.T @ to_units, to_units.sum(0)]), np.append(units.T @ errors, errors.sum())]
            for k in range(WIDTH):
                np.add.at(gradients[0][k], (np.take_along_axis(seen, best + k, 1), columns), to_pooled.astype(np.float32))
            step += 1
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)
    return SecretModel(*weights)


def fit_secrets(findings: pd.DataFrame, passes: int = 6, recall: float = RECALL) -> SecretModel:
    """A model from ``before, run, after, label`` (1: secret); every fifth finding sets curve and thresholds only."""
    rows = list(zip(findings["before"], findings["run"].str[:_TRAINED_LENGTH], findings["after"]))
    labels, held = findings["label"].to_numpy(np.float32), np.arange(len(findings)) % 5 == 4
    model = _train([r for r, h in zip(rows, held) if not h], labels[~held], passes)
    kept = [r for r, h in zip(rows, held) if h]
    model.slope, model.shift = fit_curve(model.margins(kept), labels[held])
    scores, plain = model.scores(kept), np.array([_is_plain_hex(run) for _, run, _ in kept])
    for kind in model.thresholds:
        secrets = np.sort(scores[(plain == kind) & (labels[held] == 1)])
        if len(secrets):
            model.thresholds[kind] = min(float(secrets[int((1 - recall) * len(secrets))]), HIGHEST)
    return model


def find_secrets(docs: DataFrame, model: SecretModel, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """``docs`` with all secrets of each text, in place of any column of that name.

    A secret has its kind, its start and end in characters (the end is the
    first character behind it) and the network's probability.  Null and empty
    texts have none.
    """
    keep = [c for c in docs.columns if c != out_col]
    schema = docs.select(*keep).withColumn(out_col, F.lit(None).cast(SPANS)).schema
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array(model.spans(batch.column(text_col).to_pylist()), span_type)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [spans], names=[*keep, out_col])

    return docs.select(*keep).mapInArrow(scan, schema)
