"""Word and shingle hashes of whole texts, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 20
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[32, *range(9, 14)]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, at least ``count`` of each."""
    if not _powers or len(_powers["up"]) < count:
        inverse = pow(int(_BASE), -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", np.uint64(inverse))):
            steps = np.full(max(count, _BLOCK + 1), base)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each white-space separated word of UTF-8 text.

    A word's hash is a polynomial of its bytes, read off running sums, so the
    cost per byte is a few array operations. Long texts go block by block; a
    word longer than a block is hashed in pieces.
    """
    up, down = powers(_BLOCK + 1)
    out, found, at = [], [], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        if end < len(data):
            cut = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end))
            end = cut if cut > at else end
        raw = np.frombuffer(data, np.uint8, end - at, at)
        inside = ~_IS_BLANK[raw]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * up[: len(raw)], out=sums[1:])
        found.append(starts + at)
        out.append(mix((sums[ends] - sums[starts]) * down[starts]))
        at = end
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(found), np.concatenate(out)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run, an empty one has none."""
    words = hashed_words((text or "").encode("utf-8", "surrogatepass"))[1]
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : len(words) - size + 1 + k]
    return mix(total)
