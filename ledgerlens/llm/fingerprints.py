"""Vectorised fingerprints of token sequences, for code that runs inside tasks.

A sequence of 64-bit tokens (bytes or hashed words) gets a polynomial prefix sum
modulo 2**64, from which the fingerprint of any run of tokens follows in constant
time. Texts are handled in blocks: several documents lie one after the other in one
array, and ``bounds`` holds where each begins and the last ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_STEPS = {"up": np.uint64(_BASE), "down": np.uint64(pow(_BASE, -1, 1 << 64))}
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True  # space, and tab to carriage return
_powers: dict[str, np.ndarray] = {}


def _power_table(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the base ("up") or of its inverse ("down")."""
    if len(_powers.get(kind, ())) < n:
        steps = np.full(max(n, 1 << 20), _STEPS[kind], np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(texts: pa.Array, limit: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into blocks of whole rows with about ``limit`` bytes each.
    Yields the first row, the bytes and their bounds; a null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def byte_tokens(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word (run of bytes other than ASCII white space) starts and ends, and
    the bounds of the documents counted in words."""
    inside = ~_SPACES[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    tails = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit token for each word."""
    return run_hashes(prefix_sums(byte_tokens(data)), starts, ends)


def prefix_sums(tokens: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * _power_table("up", len(tokens)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of tokens[start:end] for each pair."""
    return mix((sums[ends] - sums[starts]) * _power_table("down", len(sums))[starts])


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of each run of ``length`` tokens, by start."""
    n = max(0, len(sums) - length)
    return mix((sums[length:] - sums[:n]) * _power_table("down", n))


def _sliding(values: np.ndarray, window: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``window`` neighbours, by start."""
    have = 1
    while have < window:
        step = min(have, window - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def whole_windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each start in the block: do ``length`` tokens from there lie in one document?"""
    n = int(bounds[-1])
    last = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    return cover(bounds[:-1], last, n)[:max(0, n - length + 1)]


def anchors(sums: np.ndarray, bounds: np.ndarray, gram: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Choose runs of ``gram`` tokens by which equal runs of ``length`` tokens can meet.

    Winnowing: every run of ``length`` tokens within a document keeps its smallest gram, or
    all that tie. Grams under a fixed bound are kept as well, wherever they stand. Returns
    positions, fingerprints, and which are under the bound.
    """
    n, width = int(bounds[-1]), length - gram + 1
    whole = whole_windows(bounds, length)
    if not whole.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    grams = gram_hashes(sums, gram) | np.uint64(1)
    least = np.where(whole, _sliding(grams, width, np.minimum), np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    best = _sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    small = (grams < np.uint64(2 * (1 << 64) // (width + 2))) & (best > 0)
    small &= cover(bounds[:-1], np.maximum(bounds[1:] - gram + 1, bounds[:-1]), n)[:len(grams)]
    at = np.flatnonzero(small | (best == grams))
    return at, grams[at], small[at]


def cover(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in some span [start, end)."""
    steps = np.bincount(starts, minlength=n + 1).astype(np.int64) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
