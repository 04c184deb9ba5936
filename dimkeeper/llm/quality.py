"""Text quality: supervised subword embeddings.

Words, pairs of words and character n-grams are hashed to learned vectors; a
document is the mean of its vectors and a softmax layer judges it.  The layer is
linear, so a trained model keeps one number per hashed feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from dimkeeper.llm.arrays import RollingHash, blocks, code_points, mixed, runs

TABLE_BITS = 18
GRAMS = (2, 4)
_REPEATED = np.uint64(0x5BD1E995)


def _features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every feature and the text it is in.

    A word equal to the one before gives the same pair for any word, and the
    number of words gives one feature per power of two.
    """
    codes, starts = code_points(texts)
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
    begin, end = runs((codes != 32) & ((codes < 9) | (codes > 13)))
    rolling = RollingHash(codes)
    words = rolling.slices(begin, end)
    of_word = text[begin]
    pairs = np.where(words[1:] == words[:-1], _REPEATED, words[1:] * np.uint64(31) + words[:-1])
    same = of_word[1:] == of_word[:-1]
    found, owners = [words, pairs[same]], [of_word, of_word[1:][same]]
    for n in GRAMS:
        at = np.arange(max(0, len(codes) - n))
        at = at[text[at] == text[at + n]]  # leaves the line feed after each text out
        found.append(rolling.slices(at, at + n))
        owners.append(text[at])
    sizes = np.bincount(of_word, minlength=len(texts))
    found.append((np.log2(sizes + 1).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B1))
    owners.append(np.arange(len(texts)))
    slots = mixed(np.concatenate(found)) & np.uint64((1 << TABLE_BITS) - 1)
    return slots.astype(np.int64), np.concatenate(owners)


@dataclass
class QualityModel:
    """``values``: what each feature adds to the log odds of label 1, before the mean."""

    values: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        slots, text = _features(texts)
        total = np.bincount(text, self.values[slots], len(texts))
        odds = total / np.bincount(text, minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(
    texts: Sequence[str], labels: Sequence[int], size: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 7
) -> QualityModel:
    """Trains by stochastic gradient descent on labelled texts (1: good).

    Both classes weigh the same.  With fewer than two classes the model gives
    every text the one label it knows.
    """
    labels, rng = np.asarray(labels), np.random.default_rng(seed)
    counts = np.bincount(labels, minlength=2) if len(labels) else np.zeros(2)
    if not counts.all():
        return QualityModel(np.zeros(1 << TABLE_BITS), 4.0 if counts[1] or not counts[0] else -4.0)
    bags = []
    for i, j in blocks(texts):
        slots, text = _features(texts[i:j])
        order = np.argsort(text, kind="stable")
        for own in np.split(slots[order], np.cumsum(np.bincount(text, minlength=j - i))[:-1]):
            different, times = np.unique(own, return_counts=True)
            bags.append((different.astype(np.int32), (times / len(own)).astype(np.float32)))
    vectors = rng.normal(0, 0.1, (1 << TABLE_BITS, size)).astype(np.float32)
    layer = rng.normal(0, 0.5, (size, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    share = len(labels) / (2 * counts)
    for epoch in range(epochs):
        for step, i in enumerate(rng.permutation(len(bags))):
            slots, weights = bags[i]
            mean = weights @ vectors[slots]
            odds = mean @ layer + bias
            p = np.exp(odds - odds.max())
            p /= p.sum()
            p[labels[i]] -= 1
            now = rate * (1 - (epoch + step / len(bags)) / epochs)
            p *= min(2.0, share[labels[i]]) * now
            back = layer @ p
            layer -= np.outer(mean, p)
            bias -= p
            # A feature's step doesn't shrink with the length of the text.
            vectors[slots] -= np.outer(np.sqrt(weights), back)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))
