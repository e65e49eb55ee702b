"""Words and hashes of many texts at once as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SEPARATORS = b" \t\n\v\f\r"
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it loses nothing
_random = np.random.default_rng(7)
#: Random 64-bit values for byte values, and odd ones for places in a segment.
_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_PLACES = _random.integers(0, 2**64, 4096, dtype=np.uint64) | np.uint64(1)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts as UTF-8 bytes with their bounds, about ``max_bytes`` at a time.

    A chunk holds whole texts, one at least, so working memory follows the longest text or
    ``max_bytes``, whichever is larger. NULL counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
        yield data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for disjoint, ascending, non-empty segments."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(first, lengths)
    mixed = _VALUES[data[within + np.repeat(starts, lengths)]]
    if int(lengths.max()) > len(_PLACES):
        mixed *= _PLACES[within & (len(_PLACES) - 1)] + (
            (within // len(_PLACES)).astype(np.uint64) * STEP << np.uint64(1))
    else:
        mixed *= _PLACES[within]
    return np.add.reduceat(mixed, first) + lengths.astype(np.uint64) * STEP


def segments(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true values, cut at text bounds: starts, ends, and each text's first run."""
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    before = np.empty(n, bool)
    before[:1] = False
    before[1:] = inside[:-1]
    after = np.empty(n, bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive entries of ``first``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that occur twice or more."""
    order = np.argsort(keys)
    ranked = keys[order]
    equal = ranked[1:] == ranked[:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][equal]] = True
    flags[order[:-1][equal]] = True
    return flags


def repeats_earlier(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that are equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][ranked[1:] == ranked[:-1]]] = True
    return flags
