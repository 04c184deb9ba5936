"""Texts as numpy arrays of code points, for operators that scan every character.

Texts are joined with a line feed and processed in blocks of bounded size, so
memory depends on the block (or the longest single text), not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence, Sized
from functools import lru_cache

import numpy as np

BLOCK_CHARS = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, hence invertible modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def blocks(texts: Sequence[Sized], max_chars: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``max_chars`` characters, one text at least."""
    begin = size = 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text) > max_chars:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each followed by a line feed, and where each text starts."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.zeros(len(texts), dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts[:-1]], out=starts[1:])
    return codes, starts


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    return np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint32)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    return edge[::2], edge[1::2]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def _spread(values: np.ndarray) -> np.ndarray:
    return mixed(values.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=1)
def _spread_codes() -> np.ndarray:
    """What ``_spread`` makes of every code point."""
    return _spread(np.arange(0x110000))


_POWERS: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept for later calls."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            _POWERS[i] = np.full(max(n, BLOCK_CHARS * 2), base, dtype=np.uint64)
            _POWERS[i][0] = 1
            np.multiply.accumulate(_POWERS[i], out=_POWERS[i])
    return _POWERS


class RollingHash:
    """64-bit hashes of any slices of a sequence, from one pass over it.

    ``are_codes`` says that the values are code points, which are looked up instead of mixed.
    """

    def __init__(self, values: np.ndarray, are_codes: bool = False):
        powers, self._inverse = _powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        spread = _spread_codes()[values] if are_codes else _spread(values)
        np.cumsum(spread * powers[: len(values)], out=self._sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def without(self, starts: np.ndarray, ends: np.ndarray, dropped: np.ndarray) -> np.ndarray:
        """Hashes of the slices with the element at ``dropped`` left out."""
        head = self._sums[dropped] - self._sums[starts]
        tail = (self._sums[ends] - self._sums[dropped + 1]) * _BASE_INVERSE
        return mixed((head + tail) * self._inverse[starts] + (ends - starts - 1).astype(np.uint64))


class Words:
    """Words of several texts: ``starts`` and ``ends`` in ``codes``, 64-bit hashes, and the text each is in."""

    def __init__(self, codes: np.ndarray, text_starts: np.ndarray, inside: np.ndarray):
        self.starts, self.ends = runs(inside)
        self.hashes = RollingHash(codes, are_codes=True).slices(self.starts, self.ends)
        self.text = np.searchsorted(text_starts, self.starts, side="right") - 1
        self.first = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(np.append(self.first, len(self.starts)))
