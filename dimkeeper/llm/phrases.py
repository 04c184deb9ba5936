"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases, these into phrases of phrases, and so on up to one
name for the whole text.  Where to cut depends on a few neighbours only: each
name is labelled by the lowest bit in which it differs from the one before
(deterministic coin tossing), which after a few repeats leaves labels below six,
and phrases begin at labels greater than both neighbours.  A passage is therefore
cut alike wherever it stands, up to its edges, and gives the same phrase names.

The fingerprint keeps a fixed number of these names: the name space has
``LANES`` parts, and each keeps one byte of the smallest name that fell into it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from dimkeeper.llm.arrays import blocks, code_points, mixed

LANES = 128
#: Lowest level whose phrases count; they are some ten characters long.
LEVEL = 2
_BLOCK = 1 << 17  # characters, so that the arrays stay in the processor's cache
_PLACE = np.uint64(0x9E3779B97F4A7C15)
#: Factors of the names in a phrase by their place; labels below six leave fewer than 16 between two peaks.
_WEIGHTS = mixed(np.arange(1, 17, dtype=np.uint64) * _PLACE) | np.uint64(1)
_LOWEST = np.array([8] + [(i & -i).bit_length() - 1 for i in range(1, 256)], dtype=np.uint8)


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below six, different for neighbours; ``first`` marks where texts begin."""
    before = np.roll(names, 1)
    before[first] = ~names[first]
    differ = names ^ before
    lowest = differ & (~differ + np.uint64(1))
    labels = 2 * np.bitwise_count(lowest - np.uint64(1)) + ((names & lowest) > 0)
    for _ in range(3):
        before = np.roll(labels, 1)
        before[first] = ~labels[first]
        low = _LOWEST[labels ^ before]
        labels = 2 * low + (labels >> low & 1)
    return labels


def next_level(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of a sequence of names, and the text that each is in."""
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    if len(starts) < len(names):  # a run of one name becomes one name
        times = np.diff(starts, append=len(names))
        repeated = np.flatnonzero(times > 1)
        names, text = names[starts], text[starts]
        names[repeated] = mixed(names[repeated] + times[repeated].astype(np.uint64) * _PLACE)

    first = np.ones(len(names), dtype=bool)
    first[1:] = text[1:] != text[:-1]
    labels = _labels(names, first)
    cut = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1)) & ~np.roll(first, -1) | first
    starts = np.flatnonzero(cut)
    place = np.arange(len(names), dtype=np.int32)
    place -= np.maximum.accumulate(np.where(cut, place, 0))
    return mixed(np.add.reduceat(names * _WEIGHTS[place], starts)), text[starts]


def signatures(texts: Sequence[str], level: int = LEVEL) -> np.ndarray:
    """One row of ``LANES`` bytes per text; a byte is 0 if no name fell into its lane."""
    names, starts = code_points(texts)
    sizes = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    names = np.delete(names, starts + sizes).astype(np.uint64) + np.uint64(1)
    least = np.full(len(texts) * LANES, np.iinfo(np.uint64).max)
    depth = 0
    while len(names):
        names, text = next_level(names, text)
        depth += 1
        whole = np.bincount(text, minlength=len(texts))[text] == 1
        counted = slice(None) if depth >= level else whole
        lanes = text[counted].astype(np.int64) * LANES + (names[counted] >> np.uint64(57)).astype(np.int64)
        np.minimum.at(least, lanes, names[counted] << np.uint64(7))
        names, text = names[~whole], text[~whole]
    kept = (least >> np.uint64(7)) % np.uint64(255) + np.uint64(1)
    return np.where(least == np.iinfo(np.uint64).max, 0, kept).astype(np.uint8).reshape(-1, LANES)


def fingerprint(text: Column) -> Column:
    """A text's fingerprint in hexadecimal digits, two for each of the ``LANES``.

    Equal texts have equal fingerprints.  Null counts as empty, whose fingerprint
    is all zeros.  Whole texts are read, however long.
    """

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        return pd.Series([row.tobytes().hex() for i, j in blocks(texts, _BLOCK) for row in signatures(texts[i:j])], dtype=object)

    return of(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of phrases that two fingerprints have in common, from 0 to 1.

    It estimates common phrases by all phrases of either text.  Two empty texts
    are alike; null fingerprints have a null likeness.
    """

    @F.pandas_udf("double")
    def of(one: pd.Series, other: pd.Series) -> pd.Series:
        known = one.notna() & other.notna()
        a, b = (np.frombuffer(bytes.fromhex("".join(s[known])), dtype=np.uint8).reshape(-1, LANES) for s in (one, other))
        used = ((a > 0) | (b > 0)).sum(axis=1)
        same = ((a == b) & (a > 0)).sum(axis=1)
        found = pd.Series(np.nan, index=one.index, dtype=object)
        found[known] = np.where(used > 0, same / np.maximum(used, 1), 1.0)
        return found.where(known, None)

    return of(one, other)
