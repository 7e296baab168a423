"""Packing documents into training sequences of fixed length by cutting stock.

Each document is cut into full sequences and one remainder. The remainders are the orders of a
cutting-stock problem: which patterns of remainder lengths fill a sequence, and how often is each
used? Only the histogram of lengths enters the linear program, so its size does not depend on the
corpus. Column generation solves it: a knapsack over the current prices finds the pattern most
worth adding until none pays. Whole uses of each pattern are laid out as sequence numbers, and the
k-th remainder of a length takes that length's k-th slot.

Lengths are grouped in classes GRAIN apart and rounded up, which wastes at most GRAIN - 1 ids per
piece. Rows without text have only the end id and are packed like any other. Rows that repeat are
packed once each. An empty table gives no pieces.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowguard.llm.tables import stored, table
from rowguard.llm.tokens import encoder, tokenizer_file, widened

LENGTH = 1024
GRAIN = 4
#: The linear program stops once its value is proven to be this close to the optimum.
TOLERANCE = 2e-3
#: Prices swing widely from step to step; mixing in the best bound's prices needs far fewer steps.
STEADYING = (0.9, 0.5, 0.0)
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, part int, size_class int, part_rank long"
)


def _knapsack(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern: (value, uses of each size). Sizes may be used repeatedly."""
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fitting[room]:
            values = prices[:k] + best[room - sizes[:k]]
            i = int(values.argmax())
            if values[i] > best[room] + 1e-12:
                best[room], pick[room] = values[i], i
    uses, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            uses[pick[room]] += 1
            room -= sizes[pick[room]]
    return float(best[capacity]), uses


def _largest_first(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """A first basis: fill with the largest sizes open, use that until one of them is met, and so on.

    Each pattern meets one size and leaves it out of all later ones, so the columns are independent.
    """
    left, open_, columns = demand.astype(float), np.ones(len(sizes), bool), []
    while open_.any():
        room, column = capacity, np.zeros(len(sizes))
        for i in np.flatnonzero(open_)[::-1]:
            column[i], room = divmod(room, sizes[i])
        share = np.where(column > 0, left / np.maximum(column, 1), np.inf)
        met = int(share.argmin())
        left -= share[met] * column
        left[met], open_[met] = 0, False
        columns.append(column)
    return np.array(columns).T


def patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(uses of each size, repetitions) that together give every size exactly ``demand`` times or more.

    ``sizes`` ascend and fit ``capacity``. The fractional optimum is rounded down; what that leaves open, less
    than one use of each pattern, is filled largest first.
    """
    n = len(sizes)
    if not n:
        return []
    basis = _largest_first(sizes, demand, capacity)
    fair = sizes / capacity  # prices by length alone: no pattern is worth more than one sequence
    fewest = fair @ demand
    while True:
        uses = np.linalg.solve(basis, demand.astype(float))
        prices = np.linalg.solve(basis.T, np.ones(n))
        for weight in STEADYING:
            mixed = weight * fair + (1 - weight) * prices
            value, column = _knapsack(mixed, sizes, capacity)
            if mixed @ demand / value > fewest:
                fewest, fair = mixed @ demand / value, mixed / value
            if prices @ column > 1 + 1e-9:
                break
        if uses.sum() <= fewest * (1 + TOLERANCE) or prices @ column <= 1 + 1e-9:
            break
        direction = np.linalg.solve(basis, column)
        leaving = np.where(direction > 1e-9, uses / np.where(direction > 1e-9, direction, 1), np.inf)
        basis[:, int(leaving.argmin())] = column
    whole = np.floor(uses + 1e-6).astype(int).clip(0)
    plan = [(basis[:, i].astype(int), int(whole[i])) for i in np.flatnonzero(whole)]
    left = (demand - basis.astype(int) @ whole).clip(0)
    while left.any():
        room, column = capacity, np.zeros(n, int)
        for i in np.flatnonzero(left)[::-1]:
            column[i] = min(left[i], room // sizes[i])
            room -= column[i] * sizes[i]
        used = column > 0
        times = int((left[used] // column[used]).min())
        plan.append((column, times))
        left = left - times * column
    return plan


def slots(plan: list[tuple[np.ndarray, int]], sizes: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(size class, first rank, past the last rank, first sequence, uses per sequence), a row for each size in
    each pattern."""
    rows, sequence, rank = [], 0, np.zeros(len(sizes), int)
    for column, times in plan:
        for i in np.flatnonzero(column):
            rows.append((int(sizes[i]), int(rank[i]), int(rank[i] + column[i] * times), sequence, int(column[i])))
            rank[i] += column[i] * times
        sequence += times
    return rows


def cut(docs: DataFrame, path: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """The pieces of every document with their ids. (part, size_class, part_rank) numbers them without a shuffle."""

    def pieces(batches):
        words, part = encoder(path), TaskContext.get().partitionId()
        end = np.array([end_id], words.kind).tobytes()
        width = len(end)
        seen = np.zeros(-(-length // GRAIN) + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = words.ids(text or "") + end
                total = len(ids) // width
                for start in range(0, total, length):
                    size = min(length, total - start)
                    kind = -(-size // GRAIN)
                    rows.append((doc_id, start, size, total, ids[width * start : width * (start + size)], part, kind, seen[kind]))
                    seen[kind] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * 8
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64())
            names = ("doc_id", "start", "length", "doc_tokens", "ids", "part", "size_class", "part_rank")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def pack(docs: DataFrame, path: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Returns doc_id, start (the document's ids before the piece), length, doc_tokens, ids (little-endian unsigned
    32-bit integers), sequence_id and offset. Pieces of a sequence follow each other without gaps.
    """
    spark = docs.sparkSession
    pieces = stored(cut(docs, path, end_id, length), "token-pieces")
    counts = stored(pieces.groupBy("size_class", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = sorted(counts.groupBy("size_class").agg(F.sum("n")).collect())  # at most length / GRAIN rows
    sizes, demand = (np.array([r[i] for r in histogram], int) for i in (0, 1))
    layout = slots(patterns(sizes, demand, -(-length // GRAIN)), sizes)
    by_class = {k: np.array([r[1:] for r in rows]) for k, rows in groupby(sorted(layout), key=lambda r: r[0])}

    def place(batches):
        for batch in batches:
            kinds, ranks = (batch[c].to_numpy() for c in ("size_class", "class_rank"))
            sequence = np.zeros(len(kinds), np.int64)
            for kind in np.unique(kinds):
                first, _, start, uses = by_class[kind].T
                own = kinds == kind
                i = np.searchsorted(first, ranks[own], side="right") - 1
                sequence[own] = start[i] + (ranks[own] - first[i]) // uses[i]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "start", "length", "doc_tokens", "ids")), pa.array(sequence)],
                ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id"],
            )

    earlier = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(counts.select("size_class", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")), "piece-ranks")
    placed = (
        pieces.join(bases, ["size_class", "part"])
        .withColumn("class_rank", F.col("base") + F.col("part_rank"))
        .mapInArrow(place, "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long")
    )
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids")
    offset = F.sum("length").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    return widened(placed.withColumn("offset", offset), path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 byte-level ids, each document closed by id 0."""
    packed = pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
