"""Bit tables of bounded size that tell Python tasks which hashes can matter.

A table is built by aggregation, has at most ``MOST_BITS`` address bits, and lets
through every hash that was put in and a few others, which later joins discard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24
MOST_BITS = 28


def bits_for(n: int) -> int:
    """Address bits of a table in which ``n`` hashes take a sixteenth of the slots, or as few as the largest allows."""
    return min(MOST_BITS, max(BITS, (16 * n).bit_length()))


class BitTable:
    """Membership of 64-bit hashes, judged by their low bits."""

    def __init__(self, packed: np.ndarray):
        self._packed, self._mask = packed, np.uint64(8 * len(packed) - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes & self._mask).astype(np.int64)
        return (self._packed[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def bit_table(frame: DataFrame, hash_col: str, bits: int = BITS) -> BitTable:
    """The table of a column of hashes (long); 2 MB for 24 ``bits``, whatever the number of rows."""
    slot = F.col(hash_col).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = (
        frame.where(F.col(hash_col).isNotNull())
        .groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    packed = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for part, bits in parts:
        at = (part - 1) * len(bits)
        packed[at : at + len(bits)] = np.frombuffer(bytes(bits), dtype=np.uint8)
    return BitTable(packed)
