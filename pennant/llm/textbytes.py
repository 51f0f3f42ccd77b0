"""Words and word shingles of many texts at once, as hashes of their UTF-8 bytes.

Splitting on ASCII characters gives the same words on bytes as on characters,
so a whole Arrow column is handled with a few array passes and no per-word
Python work.  Equal words get equal 64-bit hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, so that the arrays of
#: eight bytes per text byte stay small.  A longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z

WHITESPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


#: Powers of the base and of its inverse, made once in each task and grown for long texts.
_POWERS: dict[int, np.ndarray] = {}


def _up_to(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        _POWERS[base] = _powers(base, max(n, SLICE_BYTES + 1))
    return _POWERS[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes together."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield start, stop
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and where each starts, plus the end. Null: empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word, and each text's first word, plus the end.

    ``separators`` marks the bytes that part words.  A word never crosses from
    one text into the next.
    """
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]  # two texts may touch: a word ends and another begins there
    cuts = cuts[(cuts > 0) & (cuts < n)]
    touching = cuts[inside[cuts] & inside[cuts + 1]]
    begins[touching] = ends[touching] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _up_to(_BASE, n + 1), _up_to(_INVERSE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * down[starts])
    return hashes, starts, stops, np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and each text's first run, plus the end.

    A text with fewer words has its whole sequence as one run; without words
    it has none.
    """
    counts = np.diff(first)
    n = max(len(hashes) - size + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = (runs + hashes[k : k + n]) * np.uint64(_BASE + 2 * k)
    runs = mix(runs)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    out = np.zeros(bounds[-1], np.uint64)
    text = np.repeat(np.arange(len(counts)), made)
    at = np.arange(len(out)) - bounds[text] + first[text]
    whole = counts[text] >= size
    out[whole] = runs[at[whole]]
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[t])
        with np.errstate(over="ignore"):
            for h in hashes[first[t] : first[t + 1]]:
                value = (value + h) * np.uint64(_BASE)
        out[bounds[t]] = mix(np.array([value]))[0]
    return out, bounds
