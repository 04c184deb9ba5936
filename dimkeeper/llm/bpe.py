"""Byte-level BPE encoding and decoding.

Text is split into pieces without a regular expression: every code point is
classed by a lookup table, and a small automaton over those classes says where
a piece starts.  The automaton's transitions are functions of its state, and
composing functions is associative, so prefixes are composed for many blocks of
text at once.  Pieces are then merged by rank, and merged pieces are cached.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.llm.arrays import RollingHash, code_points
from dimkeeper.llm.columns import with_column

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: States: what the piece that the last character belongs to can still take in.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, LEAD_SPACE, ONE_MORE, TWO_MORE = range(8)
#: Character classes.  LAST and LEAD are the last white space before a text
#: character, LEAD if it is a blank, which the next piece takes in.  SHORT and
#: LONG are apostrophes before a one-letter or two-letter English ending.
LETTER, NUMBER, OTHER, SPACE, LAST, LEAD, SHORT, LONG, END = range(9)

#: Pieces of more bytes are merged one by one with a heap.
LONG_PIECE = 64
NO_PART, NO_MERGE = -1, 1 << 40
_ID_BITS = 31

_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point, as the tokenizer library's edition of Unicode has it.

    Editions differ in thousands of letters, so the library itself picks the letters
    and numbers out of all code points, once per process."""
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single_bytes = {bytes([i]): i for i in range(256)}
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        picked = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        table[code_points([bytes(picked.encode_ordinary(every)).decode()])[0][:-1]] = kind
    table[_SPACES] = SPACE
    return table


def _next_state(kind: int, state: int) -> tuple[int, bool]:
    """The state after a character of this class, and whether it starts a piece."""
    if kind == LETTER:
        after = {TWO_MORE: ONE_MORE, ONE_MORE: CLOSED}.get(state, IN_LETTERS)
        return after, state not in (IN_LETTERS, LEAD_SPACE, ONE_MORE, TWO_MORE)
    if kind == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, LEAD_SPACE)
    if kind in (SHORT, LONG) and state not in (IN_OTHER, LEAD_SPACE):
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    if kind in (OTHER, SHORT, LONG):
        return IN_OTHER, state not in (IN_OTHER, LEAD_SPACE)
    if kind == SPACE:
        return IN_SPACE, state != IN_SPACE
    return (LEAD_SPACE if kind == LEAD else CLOSED), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transition functions closed under composition.

    Returns each function's results by state, the number of ``g after f`` by
    (f, g), and whether a class starts a piece, by (class, state).  The first
    functions are those of the classes, in order.
    """
    found = [tuple(_next_state(kind, s)[0] for s in range(8)) for kind in range(9)]
    number = {f: i for i, f in reversed(list(enumerate(found)))}
    for f in found:  # grows while it is read
        for g in found[:9]:
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(found)
                found.append(both)
    composed = np.array([[number[tuple(g[s] for s in f)] for g in found] for f in found], dtype=np.uint8)
    starts = np.array([[_next_state(kind, s)[1] for s in range(8)] for kind in range(9)])
    return np.array(found, dtype=np.uint8), composed, starts


def _states_before(kinds: np.ndarray, width: int = 256) -> np.ndarray:
    """The automaton's state before each character."""
    results, composed, _ = _automaton()
    rows = -(-len(kinds) // width)
    steps = np.full(rows * width, END, dtype=np.uint8)
    steps[: len(kinds)] = kinds
    steps = np.ascontiguousarray(steps.reshape(rows, width).T)
    for j in range(1, width):  # composes within all blocks at once
        steps[j] = composed[steps[j - 1], steps[j]]
    entry = np.empty(rows, dtype=np.uint8)
    state = CLOSED
    for block, last in enumerate(steps[-1].tolist()):
        entry[block] = state
        state = results[last, state]
    before = np.empty((width, rows), dtype=np.uint8)
    before[0] = entry
    before[1:] = results[steps[:-1], entry]
    return before.T.reshape(-1)[: len(kinds)]


def piece_starts(codes: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Positions at which pieces start; each text is followed by one character at ``text_ends``."""
    kinds = _classes()[codes]
    kinds[text_ends] = END
    after = np.append(kinds[1:], END).astype(np.uint8)
    last = (kinds == SPACE) & (after != SPACE) & (after != END)
    kinds[last] = np.where(codes[last] == 32, LEAD, LAST)
    quotes = np.flatnonzero(codes == 39)
    if len(quotes):
        padded = np.append(codes, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = one.astype(np.int64) << 32 | two
        kinds[quotes[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    starts = _automaton()[2][kinds, _states_before(kinds)]
    starts[text_ends] = True
    return np.flatnonzero(starts)


class BytePairEncoder:
    """Encodes pieces by the ranks of their merges and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], cached: int = 200_000):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._cached = cached
        self._cache: dict[str, tuple[int, ...]] = {}
        self._pairs, self._merged = _merges(ranks)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self._byte_pairs = self._rank_of(self._bytes[:, None], self._bytes[None, :])

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two neighbours make, ``NO_MERGE`` if none."""
        wanted = left << _ID_BITS | right
        at = np.searchsorted(self._pairs, wanted)
        return np.where(self._pairs[at] == wanted, self._merged[at], NO_MERGE)

    def merge(self, pieces: Sequence[bytes]) -> list[tuple[int, ...]]:
        """Ids of each piece: the pair of lowest rank merges first, the leftmost of equals."""
        ids = [(rank,) if (rank := self.ranks.get(piece)) is not None else () for piece in pieces]
        sizes = np.array([0 if found else len(piece) for found, piece in zip(ids, pieces)])
        for least, most in ((1, 12), (13, 24), (25, LONG_PIECE)):
            chosen = np.flatnonzero((sizes >= least) & (sizes <= most)).tolist()
            for i, found in zip(chosen, self._merge_short([pieces[i] for i in chosen], most)):
                ids[i] = found
        for i in np.flatnonzero(sizes > LONG_PIECE).tolist():
            ids[i] = self._merge_long(pieces[i])
        return ids

    def _merge_short(self, pieces: list[bytes], width: int) -> Iterator[tuple[int, ...]]:
        """Merges one pair of every piece at a time; each piece is a row of parts."""
        if not pieces:
            return iter(())
        sizes = np.array([len(piece) for piece in pieces])
        data = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), dtype=np.uint8).reshape(-1, width)
        columns = np.arange(width)
        parts = np.where(columns < sizes[:, None], self._bytes[data], NO_PART)
        ranks = np.full_like(parts, NO_MERGE)  # of each part with the next
        ranks[:, :-1] = np.where(columns[1:] < sizes[:, None], self._byte_pairs[data[:, :-1], data[:, 1:]], NO_MERGE)
        merged, rows = np.full_like(parts, NO_PART), np.arange(len(pieces))
        while len(rows):
            each = np.arange(len(rows))
            at = ranks.argmin(axis=1)
            low = ranks[each, at]
            going = low != NO_MERGE
            merged[rows[~going], :width] = parts[~going]
            rows, at, low, each = rows[going], at[going], low[going], each[: going.sum()]
            keep = columns[:width] != at[:, None] + 1  # the right one of the pair goes
            width -= 1
            parts, ranks = (table[going][keep].reshape(len(rows), width) for table in (parts, ranks))
            parts[each, at] = low
            after = np.where(at + 1 < width, parts[each, np.minimum(at + 1, width - 1)], NO_PART)
            ranks[each, at] = self._rank_of(low, after)
            inner = at > 0
            each, at, low = each[inner], at[inner], low[inner]
            ranks[each, at - 1] = self._rank_of(parts[each, at - 1], low)
        counts = (merged != NO_PART).sum(axis=1).tolist()
        return (tuple(row[:n]) for row, n in zip(merged.tolist(), counts))

    def _merge_long(self, data: bytes) -> tuple[int, ...]:
        """The same with a heap and linked parts, for pieces of any length."""
        n = len(data)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        get = self.ranks.get
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := get(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = ends[i]
            if not middle or middle >= n or ends[middle] != end:
                continue
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                if (r := get(data[i : ends[end]])) is not None:
                    heapq.heappush(heap, (r, i, ends[end]))
            if (left := before[i]) >= 0 and (r := get(data[left:end])) is not None:
                heapq.heappush(heap, (r, left, end))
        return tuple(self.ranks[data[i : ends[i]]] for i in range(n) if ends[i])

    def encode(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, and the offsets in code points at which its pieces start.

        Equal pieces of these texts are told by 64-bit hashes and looked up once."""
        codes, begins = code_points(texts)
        ends = np.append(begins[1:], len(codes)) - 1
        starts = piece_starts(codes, ends)
        cuts = np.append(starts, len(codes))
        _, example, which = np.unique(
            RollingHash(codes).slices(cuts[:-1], cuts[1:]), return_index=True, return_inverse=True
        )
        found = self._ids_of("\n".join(texts) + "\n", cuts[example].tolist(), cuts[example + 1].tolist())
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        table = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=sizes.sum())

        first, last = np.searchsorted(starts, begins), np.searchsorted(starts, ends)
        counts = sizes[which]
        counts[last] = 0  # the line feeds between texts
        until = np.cumsum(counts)
        ids = table[np.arange(until[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - until + counts, counts)]
        until = np.append(0, until)
        for begin, i, j in zip(begins, first, last):
            yield ids[until[i] : until[j]], starts[i:j] - begin

    def _ids_of(self, text: str, starts: list[int], ends: list[int]) -> list[tuple[int, ...]]:
        """Ids of different pieces of the text, kept for later texts."""
        pieces = [text[a:b] for a, b in zip(starts, ends)]
        if len(self._cache) > self._cached:
            self._cache.clear()
        new = [piece for piece in pieces if piece not in self._cache]
        self._cache.update(zip(new, self.merge([piece.encode("utf-8", "surrogatepass") for piece in new])))
        return [self._cache[piece] for piece in pieces]

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def _merges(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every two tokens that make a third, as sorted numbers, and the rank of that."""
    found = sorted(
        (left << _ID_BITS | right, rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
    )
    pairs, merged = np.array([*found, (np.iinfo(np.int64).max, NO_MERGE)], dtype=np.int64).T.copy()
    return pairs, merged


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> dict[bytes, int]:
    """Ranks by token, from a file of base64 tokens and ranks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _shared_encoder(spark: SparkSession, ranks: dict[bytes, int]):
    """Gives each Python worker one encoder per set of ranks, for encoding and decoding
    alike; the ranks are a file of fixed size."""
    shared = spark.sparkContext.broadcast(ranks)
    key = hashlib.sha256(repr(ranks).encode()).hexdigest()

    def encoder() -> BytePairEncoder:
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = BytePairEncoder(shared.value)
        return _ENCODERS[key]

    return encoder


#: The encoder that this Python process used last, with its cached pieces.
_ENCODERS: dict[str, BytePairEncoder] = {}


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", into: str = "ids") -> DataFrame:
    """Adds the token ids of every whole text, an array of int.

    Strings of special tokens are ordinary text.  Null texts are taken as empty
    and come back as such; empty texts have no ids.
    """
    encoder = _shared_encoder(docs.sparkSession, ranks)

    def encoded(texts: list[str]) -> pa.Array:
        ids = [found for found, _ in encoder().encode(texts)]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(ids))

    return with_column(docs.fillna("", [text_col]), text_col, into, "array<int>", encoded)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Adds the bytes that the ids stand for; null ids stand for none."""
    encoder = _shared_encoder(encoded.sparkSession, ranks)
    filled = encoded.withColumn(ids_col, F.coalesce(F.col(ids_col), F.array().cast("array<int>")))
    return with_column(filled, ids_col, into, "binary", lambda ids: pa.array(map(encoder().decode, ids), pa.binary()))
