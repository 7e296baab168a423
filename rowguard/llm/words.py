"""Hashes of words, lines and windows, computed on whole texts at once.

The hash of a span is a polynomial over its values modulo 2**64. With running sums, every span of a
text costs the same, however long it is and however much spans overlap.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15 - 8  # odd, and 5 modulo 8, so that its powers take long to repeat
#: Bytes hashed at once; bounds the memory a very long text takes.
AT_ONCE = 2**20
BLANKS = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())


#: Least size of a table of powers, as its logarithm: short texts share one table, and every size stays cached.
SMALLEST_TABLE = 16


@functools.lru_cache(8)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of BASE and of its inverse."""
    return tuple(
        np.multiply.accumulate(np.array([1, *[base] * (2**bits - 1)], np.uint64))
        for base in (BASE, pow(BASE, -1, 2**64))
    )


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair; spans must ascend."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + AT_ONCE)))
        low, high = int(starts[first]), int(ends[last - 1])
        power, inverse = powers(max(SMALLEST_TABLE, int(high - low).bit_length()))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[low:high] * power[: high - low], out=total[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mixed((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
        first = last
    return out


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values."""
    starts = np.arange(max(0, len(values) - size + 1))
    return span_hashes(values, starts, starts + size)


class Alphabet:
    """Which bytes separate words, and which count as equal."""

    def __init__(self, separators: bytes, fold_case: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        if fold_case:
            self.values[65:91] = self.values[97:123]

    def word_bounds(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        flags = np.zeros(len(text) + 2, np.int8)
        flags[1:-1] = self.inside[np.frombuffer(text, np.uint8)]
        edges = np.flatnonzero(np.diff(flags))
        return edges[::2], edges[1::2]

    def word_hashes(self, text: bytes) -> np.ndarray:
        return self.hashes(text, *self.word_bounds(text))

    def hashes(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of text[start:end]; only the bytes of one run are widened at a time."""
        out, first = np.empty(len(starts), np.uint64), 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + AT_ONCE)))
            low, high = int(starts[first]), int(ends[last - 1])
            values = self.values[np.frombuffer(text, np.uint8, high - low, low)] if high > low else np.zeros(0, np.uint64)
            out[first:last] = span_hashes(values, starts[first:last] - low, ends[first:last] - low)
            first = last
        return out


def sliding(pick: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``size`` values, in log(size) passes."""
    if len(values) < size:
        return values[:0]
    span = 1
    while 2 * span <= size:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[: len(values) - size + span], values[size - span :]) if size > span else values


def chosen_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Indices of all values that are the least of some run of ``size`` values, ties included."""
    least = sliding(np.minimum, values, size)
    if not len(least):
        return np.zeros(0, int)
    edge = np.zeros(size - 1, np.uint64)
    return np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), size) == values)


def membership(keys: DataFrame, column: str, bits: int) -> Broadcast:
    """A filter that tells hashes surely absent from ``keys``: one bit per hash in a table of 2**bits bits.

    Its size is fixed, whatever the number of keys. A filter that fills up lets more through; what
    passes still has to meet its exact partner, so results never depend on it.
    """
    slot = F.shiftrightunsigned(column, 64 - bits)
    words = (
        keys.select(slot.alias("slot"))
        .selectExpr("cast(slot div 64 AS int) AS word", "shiftleft(1L, cast(slot % 64 AS int)) AS flag")
        .groupBy("word")
        .agg(F.bit_or("flag").alias("flags"))
        .toArrow()
    )  # at most 2**bits / 64 rows
    table = np.zeros(2**bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["flags"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def maybe_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not among the keys ``table`` was made from."""
    slot = hashes >> np.uint64(64 - (len(table) * 64).bit_length() + 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
