"""Toxicity: a support vector machine over a gap-tolerant string kernel.

The kernel compares words by the short subsequences of characters that they
share, skipped characters weighing less, so an insult with inserted characters
or with blanks between its letters stays close to the plain one.  Nyström
landmarks make the kernel linear.  A document is as toxic as its worst word;
since labels are given for whole documents, the words to blame in toxic ones
are found while training.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from dimkeeper.llm.arrays import RollingHash, blocks, code_points, mixed, runs

#: Character subsequences have four characters over at most this many places.
SPAN = 6
DECAY = 0.6
TABLE_BITS = 20
_STEPS = [(a, b, c) for c in range(3, SPAN) for b in range(2, c) for a in range(1, b)]
_START = 1  # stands before each word


def _word_codes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with a mark before each word, and the text of each.

    Single characters with single blanks between them count as one word.
    """
    codes, starts = code_points([t.lower() for t in texts])
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    begin, end = runs(~space)
    single = end - begin == 1
    spelled = np.flatnonzero(single[:-1] & single[1:] & (begin[1:] - end[:-1] == 1) & (codes[end[:-1]] == 32))
    keep = np.ones(len(codes), dtype=bool)
    keep[end[spelled]] = False
    return np.where(space, 0, codes)[keep], text[keep]


@dataclass
class _Words:
    """Different words of some texts, as one array of codes, and where each text uses them."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    used: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "_Words":
        codes, text = _word_codes(texts)
        begin, end = runs(codes != 0)
        hashes = RollingHash(codes).slices(begin, end)
        different, first, used = np.unique(hashes, return_index=True, return_inverse=True)
        return cls(codes, begin[first], end[first], used, text[begin], different)

    def spelled(self, i: int) -> str:
        return "".join(map(chr, self.codes[self.starts[i] : self.ends[i]]))

    def parts(self, size: int) -> Iterator[tuple[slice, "_Words"]]:
        """The words in groups of ``size``, which bounds the memory of what follows."""
        for begin in range(0, len(self.starts), size):
            own = slice(begin, begin + size)
            yield own, replace(self, starts=self.starts[own], ends=self.ends[own])

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For every pattern of places: the words it fits in, table slots and weight.

        A word starts with a mark, which anchors its first characters.
        """
        sizes = self.ends - self.starts + 1
        begin = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(word)) - begin[word]
        letters = np.where(place == 0, _START, self.codes[self.starts[word] + np.maximum(place - 1, 0)]).astype(np.uint64)
        left = sizes[word] - place
        for a, b, c in _STEPS:
            at = np.flatnonzero(left > c)
            pair = (letters[at] << np.uint64(21)) | letters[at + a]
            slots = mixed(pair * np.uint64(0x9E3779B97F4A7C15) + ((letters[at + b] << np.uint64(21)) | letters[at + c]))
            yield word[at], (slots & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64), DECAY ** (c - 3)

    def norms(self) -> np.ndarray:
        """Root of the kernel of each word with itself, its subsequences taken as different."""
        sizes = self.ends - self.starts + 1
        own = sum(DECAY ** (2 * (c - 3)) * np.maximum(sizes - c, 0) for _, _, c in _STEPS)
        return np.sqrt(np.maximum(own, 1))

    def weighed(self, table: np.ndarray) -> np.ndarray:
        """Sum of the table's values over each word's subsequences, by the word's norm."""
        total = np.zeros(len(self.starts))
        for own, part in self.parts(1 << 15):
            for word, slots, weight in part.subsequences():
                total[own] += np.bincount(word, table[slots], len(part.starts)) * weight
        return total / self.norms()


class _Landmarks:
    """Words that all others are compared with."""

    def __init__(self, words: Sequence[str]):
        marks = _Words.of(words)
        parts = list(marks.subsequences())
        self.slots, row = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
        word = np.concatenate([p[0] for p in parts])
        weight = np.concatenate([np.full(len(p[0]), p[2]) for p in parts]) / marks.norms()[word]
        self.table = np.zeros((len(self.slots) + 1, len(marks.starts)), dtype=np.float32)
        np.add.at(self.table, (row, word), weight)
        self.own = self.kernel(marks)

    def kernel(self, words: _Words) -> np.ndarray:
        """The kernel of each word with each landmark."""
        total = np.zeros((len(words.starts), self.table.shape[1]), dtype=np.float32)
        row_of = np.full(1 << TABLE_BITS, len(self.slots), dtype=np.int32)
        row_of[self.slots] = np.arange(len(self.slots))
        for own, part in words.parts(1 << 11):
            for word, slots, weight in part.subsequences():
                rows = row_of[slots]
                known = np.flatnonzero(rows < len(self.slots))
                word, rows = word[known], rows[known]
                begin = np.flatnonzero(np.diff(word, prepend=-1))
                if len(begin):
                    total[own][word[begin]] += np.add.reduceat(self.table[rows], begin, axis=0) * np.float32(weight)
        return total / words.norms()[:, None].astype(np.float32)

    def weights(self, share: np.ndarray) -> np.ndarray:
        """The landmarks' weighted sum as one weight per subsequence slot."""
        found = np.zeros(1 << TABLE_BITS, dtype=np.float32)
        found[self.slots] = self.table[:-1] @ share
        return found


@dataclass
class ToxicityModel:
    """The trained machine: one weight per subsequence slot, and the scale of its scores."""

    weights: np.ndarray
    slope: float
    offset: float

    def word_margins(self, words: _Words) -> np.ndarray:
        return words.weighed(self.weights)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Probability that each text is toxic; texts without words get the lowest margin."""
        words = _Words.of(texts)
        worst = np.full(len(texts), -1.0)
        np.maximum.at(worst, words.text, self.word_margins(words)[words.used])
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _suspects(texts: Sequence[str], labels: np.ndarray) -> tuple[set[str], list[str], list[list[str]]]:
    """Words to blame at first, harmless words, and the other words of each toxic text.

    To blame are words that only toxic texts hold, mostly after different words;
    a word that copies of one text share follows the same word in all of them.  They
    must occur so often that none of all words would do so by chance.
    """
    contexts, held, harmless, of_toxic = defaultdict(set), Counter(), set(), []
    for text, toxic in zip(texts, labels):
        words = text.lower().split()
        if toxic:
            of_toxic.append(sorted(set(words)))
            held.update(of_toxic[-1])
            for before, word in zip(["", *words], words):
                contexts[word].add(before)
        else:
            harmless.update(words)
    share = min(0.9, np.mean(labels)) if len(labels) else 0.5
    chance = 1 + np.log(len(held) + len(harmless) + 1) / -np.log(max(share, 1e-9))
    blamed = {w for w, seen in contexts.items() if len(seen) >= max(chance, 0.6 * held[w]) and w not in harmless}
    return blamed, sorted(harmless), [[w for w in words if w not in harmless] for words in of_toxic]


def _fit_machine(words: list[str], labels: np.ndarray, landmarks: int, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Weights per slot and bias of a linear machine on Nyström features, by squared hinge loss."""
    sides = [rng.permutation(np.flatnonzero(labels == side))[: landmarks // 2] for side in (1, -1)]
    marks = _Landmarks([words[i] for i in np.concatenate(sides)])
    values, vectors = np.linalg.eigh(marks.own)
    large = values > 1e-3 * values[-1]
    root = vectors[:, large] / np.sqrt(values[large])
    own = _Words.of(words)
    features = np.hstack([(marks.kernel(own) @ root.astype(np.float32))[own.used], np.ones((len(words), 1), dtype=np.float32)])
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == -1).sum()))
    w = np.zeros(features.shape[1])
    for _ in range(25):  # Newton steps of the L2 machine
        active = labels * (features @ w) < 1
        weighed = features[active] * share[active, None].astype(np.float32)
        new = np.linalg.solve(features[active].T @ weighed + 1e-5 * np.eye(len(w)), weighed.T @ labels[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return marks.weights(root @ w[:-1]), float(w[-1])


def train(
    texts: Sequence[str], labels: Sequence[int], landmarks: int = 512, rounds: int = 3, harmless: int = 12_000, seed: int = 7
) -> ToxicityModel:
    """Trains on labelled texts, sentences or documents (1: toxic).

    After each round, toxic texts without a word to blame blame the one that the
    machine finds worst, and harmless words that it finds worst are added.
    Without both labels the model calls nothing toxic.
    """
    labels, rng = np.asarray(labels), np.random.default_rng(seed)
    known, clean, of_toxic = _suspects(texts, labels)
    if not clean or not any(of_toxic):
        return ToxicityModel(np.zeros(1 << TABLE_BITS, dtype=np.float32), 1.0, -10.0)
    known = known or {w for words in of_toxic for w in words}
    unexplained = [_Words.of(words) for words in of_toxic if words and not known.intersection(words)]
    every, blamed = _Words.of(clean), sorted(known)
    sample = rng.permutation(clean)[:harmless].tolist()
    for last in range(rounds - 1, -1, -1):
        sides = np.repeat([1, -1], [len(blamed), len(sample)])
        weights, bias = _fit_machine([*blamed, *sample], sides, landmarks, rng)
        if not last:
            break
        hard = np.argsort(-every.weighed(weights))[: harmless // 4]
        sample = sorted({*sample, *(every.spelled(i) for i in hard)})
        worst = set()
        for own in unexplained:
            margins = own.weighed(weights) + bias
            if margins.max() > 0:
                worst.add(own.spelled(int(margins.argmax())))
        blamed = sorted(known | worst)
    model = ToxicityModel(weights, 1.0, 0.0)
    model.slope, model.offset = _calibrated(np.array([model_margin(model, text) for text in texts]), labels)
    return model


def model_margin(model: ToxicityModel, text: str) -> float:
    words = _Words.of([text])
    return float(model.word_margins(words).max()) if len(words.starts) else -1.0


def _calibrated(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w += np.linalg.solve(hessian, x.T @ (labels - p) - 1e-3 * w)
    return float(w[0]), float(w[1])
