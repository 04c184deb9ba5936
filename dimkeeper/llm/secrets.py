"""Secrets in text: fixed patterns, and a linear-chain conditional random field.

The field tags tokens as the begin of a secret, inside one, or outside, from
their shape, the word and separator before them, and how full of digits the text
is.  It learns from spans that the patterns find, and so also finds secrets that
look alike but match no pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkeeper.llm.arrays import Words, blocks, code_points, lower_ascii

_KEYWORDS = ("password", "passwd", "secret", "token", "api_?key")
_ANY_CASE = "|".join(re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", word) for word in _KEYWORDS)
ASSIGNMENT = re.compile(rf"""({_ANY_CASE})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Kinds that the patterns find, in order.
CORE_KINDS = ("assign", "access", "hex")
TAGGED = "tagged"
_LIKELY = r"AKIA[A-Z0-9]{12}|[0-9a-f]{32}|(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]"

OUTSIDE, BEGIN, INSIDE = range(3)
_WORD_SLOTS = 1 << 12
#: Number of values of each feature: length, digits and their turns, case, word before, separators, digits of the text.
SIZES = (16, 8, 8, _WORD_SLOTS, 256, 8)
_BEFORE = 3
TRAINING_TEXTS = 1_500


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, rank of the kind and end of each match whose value is long enough."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


class _Tokens:
    """Runs of ASCII letters and digits in several texts, with one value per feature."""

    def __init__(self, texts: Sequence[str]):
        codes, starts = code_points(texts)
        lower = lower_ascii(codes)
        digit = (codes >= 48) & (codes <= 57)
        self.words = words = Words(lower, starts, digit | ((lower >= 97) & (lower <= 122)))
        self.text_starts = starts
        begin, end = words.starts, words.ends
        if not len(begin):
            self.features = np.zeros((0, len(SIZES)), dtype=np.int64)
            return
        share = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[np.column_stack([begin, end])], axis=1)[:, 0]
        size, digits, upper = end - begin, share(digit), share(codes != lower)
        letters = size - digits
        hexes = share(digit | ((codes >= 97) & (codes <= 102)))
        turns = share(digit != np.append(False, digit[:-1]))
        length = np.minimum(np.sqrt(size * 2).astype(np.int64), 15)
        mix = np.where(digits == 0, 0, np.where(digits == size, 3, 1 + (digits * 4 > size))) * 2 + (turns >= 4)
        case = np.where(upper == 0, 0, np.where(upper == letters, 2, 1)) * 2 + (hexes == size)
        first = words.first[words.text] == np.arange(len(begin))
        before = np.where(first, 0, np.append(0, words.hashes[:-1] & np.uint64(_WORD_SLOTS - 1)).astype(np.int64))
        kinds = np.zeros(128, dtype=np.int64)
        for kind, marks in enumerate(("\n", " ", "=", ":", "\"'", "+/_.-", "@", ",;()[]{}<>|!?*#$%&"), 1):
            kinds[[ord(c) for c in marks]] = kind
        near = lambda at: kinds[np.where(codes[at] < 128, codes[at], 0)]
        gap = np.where(first, 9, np.minimum(begin - np.append(0, end[:-1]), 3))
        left = near(np.maximum(begin - 1, 0)) * 16 + near(end)
        full = np.bincount(words.text, digits, len(texts)) / np.maximum(np.bincount(words.text, size, len(texts)), 1)
        self.joined = ~first & (gap == 1) & (near(np.maximum(begin - 1, 0)) == 6)
        self.features = np.column_stack([
            length, mix, case, before, left % 256, np.minimum((full * 20).astype(np.int64), 7)[words.text]
        ])


@dataclass
class SecretTagger:
    """Weights of the field: one table per feature with a column per tag, and the transitions."""

    tables: list[np.ndarray]
    moves: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(table[features[:, i]] for i, table in enumerate(self.tables))

    def tags(self, tokens: _Tokens) -> np.ndarray:
        """The best tag sequence of each text, by Viterbi.

        Where "outside" leads by more than transitions can ever make up for, it
        is certain; only the stretches between such tokens need decoding.
        """
        scores = self.emissions(tokens.features)
        found = np.zeros(len(scores), dtype=np.int8)
        if not len(scores):
            return found
        most = 2 * (self.moves.max() - self.moves.min())
        open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= most)
        text = tokens.words.text
        cut = np.flatnonzero((np.diff(open_) > 1) | (np.diff(text[open_]) > 0)) + 1
        for part in np.split(open_, cut) if len(open_) else ():
            a, b = part[0], part[-1] + 1
            inner_left = a > 0 and text[a - 1] == text[a]
            inner_right = b < len(text) and text[b] == text[b - 1]
            found[a:b] = self._viterbi(scores[a:b], inner_left, inner_right)
        return found

    def _viterbi(self, scores: np.ndarray, inner_left: bool, inner_right: bool) -> list[int]:
        best, back = scores[0] + (self.moves[OUTSIDE] if inner_left else 0), []
        for row in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tag = int((best + (self.moves[:, OUTSIDE] if inner_right else 0)).argmax())
        tags = [tag]
        for step in reversed(back):
            tag = int(step[tag])
            tags.append(tag)
        return tags[::-1]

    def spans(self, texts: Sequence[str]) -> list[list[tuple[int, int]]]:
        """Start and end of each tagged secret in each text."""
        tokens = _Tokens(texts)
        tags, found = self.tags(tokens), [[] for _ in texts]
        words = tokens.words
        for i in np.flatnonzero(tags != OUTSIDE):
            text, offset = words.text[i], tokens.text_starts[words.text[i]]
            start, end = int(words.starts[i] - offset), int(words.ends[i] - offset)
            if tags[i] == INSIDE and tokens.joined[i] and tags[i - 1] != OUTSIDE:
                found[text][-1] = (found[text][-1][0], end)
            else:
                found[text].append((start, end))
        return found


def _sequences(texts: Sequence[str], length: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of stretches of tokens, half of them with a secret where there are any."""
    features, tags = [], []
    for text in texts:
        tokens = _Tokens([text])
        words = tokens.words
        if len(words.starts) < length:
            continue
        own = np.zeros(len(words.starts), dtype=np.int64)
        for start, rank, end in pattern_spans(text):
            if rank == 0:
                start = ASSIGNMENT.match(text, start).start(2)
            a, b = np.searchsorted(words.starts, [start, end])
            own[a:b] = np.where(tokens.joined[a:b], INSIDE, BEGIN)
            own[a : a + 1] = BEGIN
        last = len(own) - length
        at = [int(rng.integers(last + 1)) for _ in range(2)]
        at += [min(last, max(0, int(i) - int(rng.integers(length)))) for i in np.flatnonzero(own == BEGIN)[:4]]
        for i in at:
            features.append(tokens.features[i : i + length].copy())
            features[-1][:, _BEFORE] *= rng.random() < 0.5  # else the word before would say it all
            tags.append(own[i : i + length])
    return np.array(features).reshape(-1, length, len(SIZES)), np.array(tags).reshape(-1, length)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def train(texts: Sequence[str], length: int = 24, epochs: int = 60, rate: float = 1.0, seed: int = 7) -> SecretTagger:
    """Fits the field by gradient ascent on the likelihood of the patterns' tags.

    Texts shorter than ``length`` tokens teach nothing; with nothing to learn
    from, every token is outside.
    """
    rng = np.random.default_rng(seed)
    features, tags = _sequences(texts, length, rng)
    tables = [np.zeros((size, 3)) for size in SIZES]
    tables[0][:, OUTSIDE] = 1.0 if len(features) else 50.0
    tagger, n = SecretTagger(tables, np.zeros((3, 3))), len(features)
    past = [np.full_like(t, 1e-2) for t in (*tables, tagger.moves)]
    for _ in range(epochs if n else 0):
        scores = sum(table[features[..., i]] for i, table in enumerate(tables))
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + tagger.moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(tagger.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        error = np.eye(3)[tags] - np.exp(ahead + behind - total[:, None, None])
        both = ahead[:, :-1, :, None] + tagger.moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
        seen = np.zeros((3, 3))
        np.add.at(seen, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        slopes = [
            np.column_stack([np.bincount(features[..., i].ravel(), error[..., k].ravel(), size) for k in range(3)])
            for i, size in enumerate(SIZES)
        ]
        slopes.append(seen - np.exp(both - total[:, None, None, None]).sum(axis=(0, 1)))
        for table, slope, squares in zip((*tables, tagger.moves), slopes, past):
            slope = slope / n - 1e-5 * table
            squares += slope**2
            table += rate * slope / np.sqrt(squares)
    return tagger


def learn_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_texts: int = TRAINING_TEXTS) -> SecretTagger:
    """Trains on up to ``max_texts`` texts that may hold secrets and as many of any kind, chosen by a hash."""
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("order")).where("text is not null")
    sides = (texts.where(F.col("text").rlike(_LIKELY)), texts)
    rows = [r for side in sides for r in side.orderBy("order", "text").limit(max_texts).collect()]
    return train([r.text for r in rows])


def find_secrets(docs: DataFrame, tagger: SecretTagger, id_col: str = "doc_id", text_col: str = "text", least_size: int = 8) -> DataFrame:
    """Secrets in every whole text.

    Returns the id column and ``spans``, an array of (start, rank, end, kind,
    text) in order; offsets count code points, ``end`` is exclusive.  Kind
    ``tagged`` is what the field finds where no pattern matches, if it has
    ``least_size`` characters.  Null and empty texts give an empty array;
    repeated and null ids give one row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kinds = (*CORE_KINDS, TAGGED)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for i, j in blocks(texts):
                spans = []
                for text, tagged in zip(texts[i:j], shared.value.spans(texts[i:j])):
                    own = pattern_spans(text)
                    own += [
                        (a, 3, b) for a, b in tagged
                        if b - a >= least_size and not any(start < b and a < end for start, _, end in own)
                    ]
                    spans.append([(a, rank, b, kinds[rank], text[a:b]) for a, rank, b in sorted(own)])
                yield pd.DataFrame({"id": batch["id"].iloc[i:j].to_numpy(), "spans": spans})

    chosen = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    spans = "array<struct<start:int,rank:int,end:int,kind:string,text:string>>"
    return chosen.mapInPandas(run, f"id {kind}, spans {spans}").withColumnRenamed("id", id_col)
