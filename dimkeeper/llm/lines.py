"""Repeated lines across documents, up to a share of differing words.

Lines that differ by few words have something in common, so most lines are ruled
out first by what no other line has.

Two lines are one edit apart if leaving out one word from each, or from the
longer, gives the same words; such lines share their first or last half.  Short
lines that share a half with another line send the hashes of themselves and of all
variants with one word left out, equal hashes meet, and the pairs they name are
checked word by word.

Long lines may differ by more words.  An edit changes at most ``GRAM`` sequences of
``GRAM`` words, so a line with more sequences that no other line has is near to none.
What is left is compared by its rarest words: of lines that differ by k words, each has
all but k of its words in common with the other, so at least ``ALIKE`` of the
k + ``ALIKE`` rarest ones of both are the same.  A passage that many otherwise different
lines hold is thus no reason to compare them.  Such pairs are compared whole: first with
the earliest line of each word and length, which settles groups of near copies, then, if
those are too different, with all earlier ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from dimkeeper.llm.arrays import RollingHash, Words, blocks, code_points, mixed, runs
from dimkeeper.llm.filters import BitTable, bit_table, bits_for
from dimkeeper.llm.graph import stored

MIN_WORDS = 5
GRAM = 5
#: Words that two near lines must have in common among their rarest ones.
ALIKE = 6
#: Bits of a word's hash by which its occurrences are counted.
COUNT_BITS = 16
#: The length from which lines may differ by more than one word.
LONG = 25


def most_edits(n_words: int) -> int:
    """By how many words a line may differ from one of ``n_words``, the longer of the two."""
    return max(1, (n_words - 5) // 10)


#: The length of the shortest line that can be near to one of ``LONG`` words.
LEAST_LONG = LONG - most_edits(LONG)

#: Characters scanned at a time; few enough for the arrays to stay in the processor's cache.
SCANNED_CHARS = 1 << 17
#: Bits by which parts of lines are told apart: 12 for the bucket and 31 within it.
PART_BITS = 43
#: Parts packed at a time, about.
PACKED_PARTS = 1 << 20


class _Lines:
    """Lines of several texts that have enough words, with the hash of each one's words."""

    def __init__(self, texts: list[str], min_words: int):
        codes, text_starts = code_points(texts)
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        self.words = words = Words(codes, text_starts, ~space)
        starts, ends = runs(codes != 10)
        line_breaks = np.cumsum(codes == 10)
        self.text = np.searchsorted(text_starts, starts, side="right") - 1
        before = np.where(text_starts > 0, line_breaks[text_starts - 1], 0)
        self.number = line_breaks[starts] - before[self.text]
        self.first = np.searchsorted(words.starts, starts)
        self.last = np.searchsorted(words.starts, ends)
        long_enough = self.last - self.first >= min_words
        for name in ("text", "number", "first", "last"):
            setattr(self, name, getattr(self, name)[long_enough])
        self.rolling = RollingHash(words.hashes)
        self.hashes = self.rolling.slices(self.first, self.last)

    def short(self) -> np.ndarray:
        return np.flatnonzero(self.last - self.first < LONG)

    def halves(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the halves of which the lines ``at`` share one with any line one edit apart.

        For a pair whose shorter line has m words, that is the first or the last
        m // 2 words; a line can be the shorter one or the longer one.
        """
        first, last, found = self.first[at], self.last[at], []
        for shorter in (last - first, last - first - 1):
            half, salt = shorter // 2, shorter.astype(np.uint64) * np.uint64(2)
            found.append(mixed(self.rolling.slices(first, first + half) + salt))
            found.append(mixed(self.rolling.slices(last - half, last) + salt + np.uint64(1)))
        return np.array(found)

    def spelled(self, at: np.ndarray, joined: str) -> list[str]:
        """The words of the lines ``at``, cut from the joined texts."""
        starts, ends = self.words.starts, self.words.ends
        return [joined[starts[a] : ends[b - 1]] for a, b in zip(self.first[at], self.last[at])]

    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All sequences of ``GRAM`` words in long lines: the line, the place in it and the hash."""
        at = np.flatnonzero(self.last - self.first >= LEAST_LONG)
        sizes = self.last[at] - self.first[at] - GRAM + 1
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        line = np.repeat(at, sizes)
        begin = place + self.first[line]
        return line, place, self.rolling.slices(begin, begin + GRAM)

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """What a line has in common with any near one, by line and hash; copies count once."""
        once = np.zeros(len(self.hashes), dtype=bool)
        once[np.unique(self.hashes, return_index=True)[1]] = True
        short = np.flatnonzero(once & (self.last - self.first < LONG))
        halves = self.halves(short)
        line, _, gram = self.grams()
        line, gram = line[once[line]], gram[once[line]]
        return np.concatenate([np.tile(short, len(halves)), line]), np.concatenate([halves.ravel(), gram])

    def promising(self, shared: BitTable) -> np.ndarray:
        """Lines that can be near to another one, given the halves and sequences that several lines have."""
        short = self.short()
        found = short[shared.has(self.halves(short)).any(axis=0)]
        size = self.last - self.first
        long = np.flatnonzero(size >= LEAST_LONG)
        line, _, gram = self.grams()
        alone = np.bincount(line[~shared.has(gram)], minlength=len(size))[long]
        longest = (10 * size[long] - 5) // 9  # of the lines that can be near
        return np.union1d(found, long[alone <= GRAM * np.maximum(1, (longest - 5) // 10)])


def _scan(docs: DataFrame, min_words: int) -> DataFrame:
    """Every line that has enough words: where it is and its hash."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, rows = batch["text"].tolist(), batch["id"].to_numpy(), batch["row"].to_numpy()
            for i, j in blocks(texts, SCANNED_CHARS):
                lines = _Lines(texts[i:j], min_words)
                yield pd.DataFrame({
                    "id": ids[i:j][lines.text], "row": rows[i:j][lines.text], "line": lines.number,
                    "hash": lines.hashes.view(np.int64),
                })

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(run, f"id {kind}, row long, line int, hash long")


def _from_lines(
    frame: DataFrame, column: str, min_words: int, make: Callable[[_Lines, list[str]], Iterator[dict]], kind: str
) -> DataFrame:
    """Rows that ``make`` finds in the lines of blocks of texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch[column].tolist()
            for i, j in blocks(texts, SCANNED_CHARS):
                for found in make(_Lines(texts[i:j], min_words), texts[i:j]):
                    if len(found["hash"]):
                        yield pd.DataFrame(found)

    return frame.select(column).mapInPandas(run, kind)


def _packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Different parts of lines as sorted numbers by bucket, odd if several of these lines have the part."""
    lines = np.cumsum([0, *(line[-1] + 1 if len(line) else 0 for line, _ in parts)])
    line = np.concatenate([line + n for n, (line, _) in zip(lines, parts)]).astype(np.uint64)
    keys = np.sort(np.concatenate([part for _, part in parts]) << np.uint64(64 - PART_BITS) | line)
    part = keys >> np.uint64(64 - PART_BITS)
    first = np.flatnonzero(np.diff(part, prepend=~part[:1]))
    last = np.append(first[1:], len(part)) - 1
    part, several = part[first], keys[first] != keys[last]
    bucket = part >> np.uint64(31)
    begin = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]))
    numbers = (part << np.uint64(1) | several).astype(np.uint32).tobytes()
    ends = np.append(4 * begin, len(numbers)).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(numbers)])
    return pa.RecordBatch.from_arrays([pa.array(bucket[begin].astype(np.int32)), packed], ["bucket", "parts"])


def _shared_parts(docs: DataFrame, min_words: int) -> DataFrame:
    """The last ``PART_BITS`` bits of the hash of each ``part`` that several lines have, or copies of one line.

    A text has about as many parts as words, so they are sent as packed numbers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for i, j in blocks(texts, SCANNED_CHARS):
                held.append(_Lines(texts[i:j], min_words).parts())
                size += len(held[-1][0])
                if size >= PACKED_PARTS:
                    yield _packed(held)
                    held, size = [], 0
        if size:
            yield _packed(held)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for bucket, group in groupby(rows, itemgetter(0)):
            numbers = np.sort(np.frombuffer(b"".join(parts for _, parts in group), dtype=np.uint32))
            part = numbers >> np.uint32(1)
            again = np.append(False, part[1:] == part[:-1])
            found = np.unique(part[again | (numbers & np.uint32(1)).astype(bool)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found | bucket << 31)], ["part"])

    packed = docs.select("text").mapInArrow(pack, "bucket int, parts binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "part long")


def _shared(docs: DataFrame, min_words: int) -> Broadcast[BitTable]:
    """The table of ``_shared_parts``."""
    met = stored(_shared_parts(docs, min_words), "shared-parts")
    return docs.sparkSession.sparkContext.broadcast(bit_table(met, "part", bits_for(met.count())))


def _candidates(docs: DataFrame, known: DataFrame, min_words: int) -> DataFrame:
    """Lines that can be near to another one, once each.

    Columns: ``hash``, ``size``, ``words`` and where the line occurs ``first``.
    """

    shared = _shared(docs, min_words)

    def promising(lines: _Lines, texts: list[str]) -> Iterator[dict]:
        at = lines.promising(shared.value)
        at = at[np.unique(lines.hashes[at], return_index=True)[1]]
        words = lines.spelled(at, "\n".join(texts))
        yield {"hash": lines.hashes[at].view(np.int64), "size": (lines.last - lines.first)[at], "words": words}

    spelled = _from_lines(docs, "text", min_words, promising, "hash long, size int, words string")
    once = spelled.groupBy("hash").agg(F.first("size").alias("size"), F.first("words").alias("words"))
    once = stored(once, "promising-lines")
    # Among these, copies no longer count, nor does what they share with lines that are ruled out.
    among = _shared(once.select(F.col("words").alias("text")), min_words)

    def still(lines: _Lines, texts: list[str]) -> Iterator[dict]:
        yield {"hash": lines.hashes[lines.promising(among.value)].view(np.int64)}

    left = _from_lines(once, "words", min_words, still, "hash long").join(known.select("hash", "first"), "hash")
    return stored(once.join(left, "hash"), "line-candidates")


def _variants(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines with each word left out in turn."""

    def left_out(lines: _Lines, texts: list[str]) -> Iterator[dict]:
        sizes = lines.last - lines.first
        own = np.repeat(np.arange(len(sizes)), sizes)
        word = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + lines.first[own]
        left = lines.rolling.without(lines.first[own], lines.last[own], word)
        yield {"variant": left.view(np.int64), "dropped": word - lines.first[own], "hash": lines.hashes[own].view(np.int64)}

    return _from_lines(lines, "words", min_words, left_out, "variant long, dropped int, hash long")


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether one word replaced, added or left out turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


@F.pandas_udf(BooleanType())
def _confirmed(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([within_one_edit(x.split(), y.split()) for x, y in zip(a, b)], dtype=bool)


def _near_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """Short lines (``hash``) one edit away from a line that first occurs earlier."""
    lines = lines.where(F.col("size") < LONG)
    left_out = stored(_variants(lines, min_words), "line-variants")
    first = lines.select("hash", "first")
    same_place = left_out.groupBy("variant", "dropped").agg(F.min("hash").alias("a"), F.max("hash").alias("b"))
    meeting = left_out.join(same_place.where("a < b").select("variant", "dropped"), ["variant", "dropped"], "left_semi")
    dated = stored(meeting.join(first, "hash"), "line-meetings")
    earliest = dated.groupBy("variant", "dropped").agg(F.min(F.struct("first", "hash")).alias("e"))
    replaced = dated.join(earliest, ["variant", "dropped"]).select("hash", F.col("e.hash").alias("earlier"))
    added = left_out.join(lines.select(F.col("hash").alias("shorter")), F.col("variant") == F.col("shorter"))
    dates = lambda name: first.select(F.col("hash").alias(name), F.col("first").alias(f"{name}_first"))
    added = added.select(F.col("hash").alias("longer"), "shorter").distinct()
    added = added.join(dates("longer"), "longer").join(dates("shorter"), "shorter")
    is_later = F.col("longer_first") > F.col("shorter_first")
    added = added.select(
        F.when(is_later, F.col("longer")).otherwise(F.col("shorter")).alias("hash"),
        F.when(is_later, F.col("shorter")).otherwise(F.col("longer")).alias("earlier"),
    )
    pairs = replaced.union(added).where("hash != earlier").distinct()
    whole = lines.select("hash", "words")
    spelled = pairs.join(whole, "hash").join(
        whole.select(F.col("hash").alias("earlier"), F.col("words").alias("earlier_words")), "earlier"
    )
    return spelled.where(_confirmed("words", "earlier_words")).select("hash").distinct()


def within_edits(a: list[str], b: list[str], most: int) -> bool:
    """Whether ``most`` words replaced, added or left out turn ``a`` into ``b``.

    For each number of edits, ``reach`` holds how far into ``a`` they get by the
    shift between the two.
    """
    if (Counter(a) - Counter(b)).total() > most or (Counter(b) - Counter(a)).total() > most:
        return False
    shift = len(b) - len(a)
    reach = {0: 0}
    for edits in range(most + 1):
        for k, i in reach.items():
            while i < len(a) and i + k < len(b) and a[i] == b[i + k]:
                i += 1
            reach[k] = i
        if reach.get(shift, -1) >= len(a):
            return True
        room, found = most - edits - 1, {}
        for k, i in reach.items():
            for to, at in ((k, i + 1), (k - 1, i + 1), (k + 1, i)):
                if abs(shift - to) <= room and at <= len(a) and at + to <= len(b):
                    found[to] = max(found.get(to, 0), at)
        reach = found
    return False


@F.pandas_udf(BooleanType())
def _near(a: pd.Series, b: pd.Series) -> pd.Series:
    split = ((x.split(), y.split()) for x, y in zip(a, b))
    return pd.Series([within_edits(x, y, most_edits(max(len(x), len(y)))) for x, y in split], dtype=bool)


def _word_counts(lines: DataFrame) -> np.ndarray:
    """How often words occur in the lines, by the last ``COUNT_BITS`` bits of their hashes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            texts = batch["words"].tolist()
            for i, j in blocks(texts, SCANNED_CHARS):
                total += np.bincount(_slots(_Lines(texts[i:j], 1).words.hashes), minlength=len(total))
        slot = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slot, "n": total[slot]})

    found = lines.select("words").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[found["slot"]] = found["n"]
    return counts


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64)


def _near_long_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """Long lines (``hash``) within ``most_edits`` of a line that first occurs earlier."""
    lines = lines.where(F.col("size") >= LEAST_LONG)
    counts = lines.sparkSession.sparkContext.broadcast(_word_counts(lines))

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["words"].tolist()
            for i, j in blocks(texts, SCANNED_CHARS):
                found = _Lines(texts[i:j], min_words)
                word, size = found.words.hashes, found.last - found.first
                line = np.repeat(np.arange(len(size)), size)
                order = np.lexsort((word, counts.value[_slots(word)], line))
                place = np.arange(len(line)) - found.first[line]  # in the line's own order from the rarest word on
                order = order[place < (np.maximum(1, ((10 * size - 5) // 9 - 5) // 10) + ALIKE)[line]]
                line, word = line[order], word[order]
                begin = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(word, prepend=word[:1]) != 0))
                own = batch.iloc[i:j].drop(columns="words").iloc[found.text[line[begin]]]
                yield own.assign(word=word[begin].view(np.int64), times=np.diff(np.append(begin, len(word))))

    flat = lines.select("words", "hash", "size", "first.*")
    kinds = ", ".join(f"{c} {kind}" for c, kind in flat.dtypes if c != "words")
    sent = flat.mapInPandas(rarest, f"{kinds}, word long, times int")
    sent = stored(sent.select("word", "hash", "size", "times", F.struct("id", "row", "line").alias("first")), "long-lines")
    most = F.greatest(F.lit(1), F.floor((F.greatest("size", "earlier_size") - 5) / 10))
    fits = (F.col("first") > F.col("earlier_first")) & (F.abs(F.col("size") - F.col("earlier_size")) <= most)
    renamed = {name: f"earlier_{name}" for name in ("word", "hash", "size", "times", "first")}

    def confirmed(later: DataFrame, earlier: DataFrame) -> DataFrame:
        met = later.join(earlier.select(*renamed).withColumnsRenamed(renamed), (F.col("word") == F.col("earlier_word")) & fits)
        common = met.groupBy("hash", "earlier_hash").agg(F.sum(F.least("times", "earlier_times")).alias("common"))
        pairs = stored(common.where(F.col("common") >= ALIKE).select("hash", "earlier_hash"), "long-pairs")
        whole = lines.select("hash", "words")
        spelled = pairs.join(whole, "hash").join(whole.toDF("earlier_hash", "earlier_words"), "earlier_hash")
        return stored(spelled.where(_near("words", "earlier_words")).select("hash").distinct(), "near-long-lines")

    earliest = sent.groupBy("word", "size").agg(F.min(F.struct("first", "hash", "times")).alias("e")).select("word", "size", "e.*")
    near = confirmed(sent, earliest)
    return near.union(confirmed(sent.join(near, "hash", "left_anti"), sent))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Keeps the earliest of equal lines and of lines that differ by few words.

    Lines are ordered by id, then by place in the text; words are separated by
    white space.  A line goes if it occurred before, or if a line at most
    ``most_edits`` word edits away first occurs earlier.  Lines of fewer than ``min_words`` words and empty
    lines always stay.  Returns the input's columns with the text column
    rewritten, and ``dropped_lines``.  A null text stays null; rows equal in id
    and text are copies of one document and are treated alike; a null id comes
    first.
    """
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    chosen = docs.select(F.col(id_col).alias("id"), row.alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = stored(_scan(chosen, min_words), "lines")
    known = stored(
        lines.groupBy("hash").agg(F.min(F.struct("id", "row", "line")).alias("first"), F.count("*").alias("n")),
        "distinct-lines",
    )
    candidates = _candidates(chosen, known, min_words)
    near = _near_lines(candidates, min_words).union(_near_long_lines(candidates, min_words)).distinct()
    near = near.withColumn("near", F.lit(True))
    judged = known.join(near, "hash", "left").where("near or n > 1").select("hash", F.when(F.isnull("near"), F.col("first")).alias("kept"))
    gone = (
        lines.select("hash", "id", "row", "line").join(stored(judged, "repeated-lines"), "hash")
        .where(~F.struct("id", "row", "line").eqNullSafe(F.col("kept")))
        .groupBy("row").agg(F.collect_set("line").alias("_gone"))
    )
    marked = docs.withColumn("_row", row).join(gone.withColumnRenamed("row", "_row"), "_row", "left")
    kept = F.filter(F.split(text_col, "\n", -1), lambda line, i: ~F.array_contains("_gone", i))
    return marked.withColumns({
        text_col: F.when(F.isnull("_gone"), F.col(text_col)).otherwise(F.array_join(kept, "\n")),
        "dropped_lines": F.coalesce(F.size("_gone"), F.lit(0)),
    }).drop("_row", "_gone")
