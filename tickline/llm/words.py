"""Hashed words of many texts at once, with numpy.

A word is a run of bytes without ASCII white space (space and 0x09 to 0x0D), so words are
the same whether a text is read as characters or as UTF-8 bytes. Each word becomes one
64-bit hash of its bytes; equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes hashed at once; a longer stretch is cut between two words.
PIECE = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finalizer of the SplitMix64 generator)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD1342543DE82EF95


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, as many as asked for so far."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.full(n, BASE, dtype=np.uint64)
            steps[0] = 1
            cls.up = np.cumprod(steps)
            steps[1:] = pow(BASE, -1, 1 << 64)
            cls.down = np.cumprod(steps)
        return cls.up, cls.down


def batches(texts: Sequence[str | None], limit: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, at most ``limit`` bytes at a time but at least one text,
    with the index of the first. A null text is empty."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if held and size + len(data) > limit:
            yield start, held
            start, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield start, held


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not IS_SPACE[data[end]]:
            window = IS_SPACE[data[end:end + 4096]]
            end += int(window.argmax()) if window.any() else len(window)
        yield at, end
        at = end


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words begin.

    The second array has one entry more than ``texts``: words of text ``i`` lie at
    ``first[i]:first[i + 1]``.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    hashes, begins = [], []
    for at, end in _pieces(data):
        part = data[at:end]
        word = np.concatenate(([False], ~IS_SPACE[part], [False]))
        starts = np.flatnonzero(word[1:] & ~word[:-1])
        ends = np.flatnonzero(word[:-1] & ~word[1:])
        up, down = _Powers.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[part] * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        begins.append(starts + at)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    first = np.concatenate(([0], np.searchsorted(np.concatenate(begins), ends_of_texts)))
    return np.concatenate(hashes), first


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; a run is named by its first word."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    n = len(words) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i:i + n]
    return mix(total)
