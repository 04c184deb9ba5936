"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a column expression, so the text never leaves the JVM.  Each
pattern is written so that it cannot backtrack over a run of characters twice,
which keeps very long texts linear.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
SPAN_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,text:string,score:double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    digits = F.transform(
        F.split(F.reverse(number), ""), lambda d, i: d.cast("int") * (F.lit(1) + i % 2)
    )
    total = F.aggregate(digits, F.lit(0), lambda acc, v: acc + v - F.when(v > 9, 9).otherwise(0))
    return total % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number with country code and check digits leaves 1 modulo 97."""
    compact = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda acc, c: (acc * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97,
    )
    return rest == 1


def _octets_valid(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda part: part.cast("double") <= 255)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``score`` is that of a confirmed span without context; ``boost`` is added
    where a word of ``context`` stands shortly before it.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    boost: float = 0.3


#: Contact and payment data, reported whenever the checks confirm them.
CORE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.7, "mail|contact|kontakt|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _octets_valid, 0.6, "ip|host|server|address",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        lambda m: luhn_valid(_digits(m)), 0.6, "card|visa|karte|tarjeta|carte",
    ),
    Kind(
        "phone",
        r"\+[0-9](?:[ ().-]*+[0-9])++",
        lambda m: F.length(_digits(m)).between(9, 15), 0.6, "phone|tel|call|mobile|telefon",
    ),
)

#: Identifiers that need a checksum or a telling word nearby.
EXTRA_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?+)(?![A-Za-z0-9])",
        mod97_valid, 0.7, "iban|account|konto|cuenta|compte",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "ssn|social|security",
    ),
)


def _located(found: Column, gaps: Column) -> Column:
    """Start, end and text of each match, from the matches and the pieces between them."""
    begin = F.struct(F.lit(0).alias("at"), F.expr("array_repeat(struct(0 as start, 0 as end), 0)").alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + pair["gap"]
        end = start + pair["size"]
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    sizes = F.transform(found, lambda m, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("size")))
    return F.aggregate(sizes, begin, step, lambda acc: acc["spans"])


def _scored(kind: Kind, rank: int, min_score: float) -> Column:
    """The kind's confirmed spans, scored by the words shortly before them."""

    def span(at: Column, i: Column) -> Column:
        before = F.substring(
            F.col("_text"), F.greatest(at["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(at["start"], F.lit(CONTEXT_CHARS))
        )
        near = F.when(before.rlike(rf"(?i)\b(?:{kind.context})"), kind.boost).otherwise(0.0)
        return F.struct(
            at["start"].alias("start"),
            F.lit(rank).alias("rank"),
            at["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            F.get(F.col(f"_{kind.name}"), i).alias("text"),
            (F.lit(kind.score) + near).alias("score"),
        )

    spans = F.transform(F.col(f"_{kind.name}_at"), span)
    kept = F.filter(spans, lambda s: kind.valid(s["text"]) & (s["score"] >= min_score))
    return F.coalesce(kept, F.array().cast(SPAN_TYPE))


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    kinds: tuple[Kind, ...] = CORE_KINDS + EXTRA_KINDS,
    min_score: float = 0.5,
) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns the id column and ``spans``, an array of (start, rank, end, kind,
    text, score) in order of start; offsets count code points, ``end`` is
    exclusive, ``rank`` is the kind's place in ``kinds``.  A null or empty text
    gives an empty array; repeated ids and null ids give one row each.  Spans
    that fail their checksum or score below ``min_score`` are left out.
    """
    frame = docs.select(F.col(id_col).alias(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    for kind in kinds:
        frame = frame.withColumn(f"_{kind.name}", F.regexp_extract_all("_text", F.lit(kind.pattern), F.lit(0)))
    for kind in kinds:
        found = F.col(f"_{kind.name}")
        frame = frame.withColumn(
            f"_{kind.name}_at",
            F.when(F.size(found) > 0, _located(found, F.split("_text", kind.pattern, -1))),
        )
    parts = [_scored(kind, rank, min_score) for rank, kind in enumerate(kinds)]
    return frame.select(id_col, F.array_sort(F.flatten(F.array(*parts))).alias("spans"))
