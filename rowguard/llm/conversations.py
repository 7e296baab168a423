"""Prefix trie of conversations: each shared beginning once, with what sharing it saves.

Conversations that start with the same turns need those turns stored, or run through a model, only once. Every distinct
beginning is a node; its members are the conversations that start with it.

1. Each turn becomes an id of 128 bits from its role and text, and each conversation a list of ids.
2. The lists are dealt into shards by ranges of their order. A shard sorts its lists as padded matrices with numpy's
   lexsort, a few turns at a time. Column changes between neighbouring rows, accumulated with OR, give the turns that each
   row shares with the one before, and with them the first row of every node.
3. reduceat sums up all nodes of a depth at once. Counts are taken where a turn is new in the order of all rows, so they add up
   over shards.
4. Only nodes that go on in the next shard have several parts. These meet by a hash of their turns.

Turns stand in the order of their number, null first; turns with equal numbers in an order that depends on their content only.
Null roles and texts count as empty. Repeated rows are turns of their own. Rows without conv_id take no part. An empty table has no
nodes. A turn's text may have any length; only its length and ids are kept.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.llm.tables import stored

#: Turns that a shard holds on average.
SHARD_TURNS = 400_000
#: Turns compared at once; bounds the width of a matrix, whatever the longest conversation.
COLUMNS = 8
#: Fills up short rows and sorts before every id.
PADDING = -(2**63)
NODES = (
    "key binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends array<long>, ends_sha256 string"
)


def turn_lists(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) of each conversation; a turn is the struct (turn, a, b, size): its number, both halves of its id and
    the code points of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.greatest(F.xxhash64(role, text), F.lit(PADDING + 1)).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.length(text).cast("long").alias("size"),
    )
    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


class _Lists:
    """The id lists of a shard: two numbers a turn, all rows in one array."""

    def __init__(self, column: pa.ChunkedArray):
        lists = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
        self.flat = lists.flatten().to_numpy(zero_copy_only=False)
        numbers = lists.value_lengths().to_numpy(zero_copy_only=False)
        self.first, self.turns = np.cumsum(numbers) - numbers, numbers // 2

    def matrix(self, rows: np.ndarray, first: int) -> np.ndarray:
        """The ids of COLUMNS turns from ``first`` on, padded."""
        column = 2 * first + np.arange(2 * COLUMNS)
        inside = column < 2 * self.turns[rows, None]
        return np.where(inside, self.flat[np.where(inside, self.first[rows, None] + column, 0)], PADDING)


def in_order(lists: _Lists, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows by their turns, then by conv_id, and how many turns each shares with the one before."""
    order = np.argsort(conv, kind="stable")
    shared, group, tied, first = np.zeros(len(conv), np.int64), np.zeros(len(conv), np.int64), np.arange(len(conv)), 0
    while len(tied) > 1 and first < lists.turns[order[tied]].max():
        rows = order[tied]
        ids = lists.matrix(rows, first)
        by = np.lexsort((*ids.T[::-1], group[tied]))
        order[tied], ids = rows[by], ids[by]
        changed = np.logical_or.accumulate(ids[1:] != ids[:-1], axis=1)
        changed |= (group[tied][1:] != group[tied][:-1])[:, None]
        shared[tied[1:]] += (~changed[:, 1::2]).sum(axis=1)
        same = ~changed[:, -1]
        group[tied] = np.append(0, np.cumsum(~same))
        tied = tied[np.append(same, False) | np.append(False, same)]
        first += COLUMNS
    return order, np.minimum(shared, lists.turns[order])


def _common(one: np.ndarray, other: list[int] | None) -> int:
    """Turns that two neighbouring lists share; -1 if there is no neighbour."""
    if other is None:
        return -1
    n = min(len(one), len(other))
    differ = np.flatnonzero(one[:n] != np.array(other[:n], np.int64))
    return int(differ[0] if len(differ) else n) // 2


def _joined(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def shard_nodes(rows: pa.Table, beside: pa.Table) -> pa.Table:
    """The nodes of one shard, or their parts. Keys are set where a node goes on in a neighbouring shard."""
    lists, conv = _Lists(rows["ids"]), rows["conv_id"].to_numpy()
    sizes = pa.concat_arrays(rows["sizes"].chunks).flatten().to_numpy(zero_copy_only=False)
    order, shared = in_order(lists, conv)
    conv, turns, first = conv[order], lists.turns[order], lists.first[order]
    row = [lists.flat[first[i] : first[i] + 2 * turns[i]] for i in (0, -1)]
    shared[0] = _common(row[0], beside["before"][0].as_py())
    following = np.append(shared[1:], _common(row[1], beside["after"][0].as_py()))
    leaf = following < turns
    summed = np.append(0, np.cumsum(sizes))
    # Code points that a row shares with the one before, from its first turn on.
    kept = summed[first // 2 + np.maximum(shared, 0)] - summed[first // 2]
    at, out, digest = np.arange(len(conv)), [], [hashlib.blake2b(digest_size=16) for _ in row]
    above_first, above_conv, above_key = np.zeros(1, int), np.zeros(1, int), [None]
    for depth in range(int(turns.max()) + 1):
        at = at[turns[at] >= depth]
        new = shared[at] < depth
        keys = [None] * (int(new[1:].sum()) + 1)
        for end, goes_on in ((0, not new[0]), (-1, following[at[-1]] >= depth)):
            if goes_on:
                if depth:
                    digest[end].update(row[end][2 * depth - 2 : 2 * depth].tobytes())
                keys[end] = digest[end].digest()
        new[0] = True
        starts = np.flatnonzero(new)
        above = np.searchsorted(above_first, at[starts], side="right") - 1
        above_size = summed[first[at] // 2 + max(depth - 1, 0)] - summed[first[at] // 2]
        ending = turns[at] == depth
        n_ends = np.add.reduceat(ending.astype(np.int64), starts)
        ends = np.split(conv[at[ending]], np.cumsum(n_ends)[:-1])
        least = np.minimum.reduceat(conv[at], starts)
        out.append(
            pa.table({
                "key": pa.array(keys, pa.binary()),
                "parent": pa.array([above_key[i] if depth else None for i in above], pa.binary()),
                "conv_id": least,
                "depth": np.full(len(starts), depth),
                "parent_conv_id": pa.array(above_conv[above], mask=np.array([not depth or above_key[i] is not None for i in above])),
                "n_convs": np.diff(np.append(starts, len(at))),
                "n_children": np.add.reduceat(((turns[at] > depth) & (shared[at] <= depth)).astype(np.int64), starts),
                "n_leaves": np.add.reduceat(leaf[at].astype(np.int64), starts),
                "saved_tokens": np.add.reduceat(np.where(shared[at] >= depth, kept[at] - above_size, 0), starts),
                "ends": pa.array([e.tolist() if key is not None else None for e, key in zip(ends, keys, strict=True)], pa.list_(pa.int64())),
                "ends_sha256": pa.array([_joined(e) if key is None else None for e, key in zip(ends, keys, strict=True)], pa.string()),
            })
        )
        above_first, above_conv, above_key = at[starts], least, keys
    return pa.concat_tables(out)


def _end_hashes(parts: DataFrame) -> DataFrame:
    """(key, ends_sha256) of nodes in several parts. SHA-256 takes its input in order, so the ids of one node pass through
    one task, which holds a batch of them at a time."""

    def digest(batches):
        key, found = None, None
        for batch in batches:
            keys, ids = batch["key"].to_pylist(), batch["conv_id"].to_pylist()
            done = []
            for new, conv_id in zip(keys, ids, strict=True):
                if new != key:
                    if key is not None:
                        done.append((key, found.hexdigest()))
                    key, found = new, hashlib.sha256(str(conv_id).encode())
                else:
                    found.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "ends_sha256": pa.array([h for _, h in done], pa.string())})
        if key is not None:
            yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [found.hexdigest()]})

    ids = parts.select("key", F.explode("ends").alias("conv_id"))
    return ids.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_trie(lists: DataFrame) -> DataFrame:
    """Every node of the trie of ``lists`` (see ``turn_lists``; lists may be empty).

    conv_id: the smallest member. depth: turns in the shared beginning. parent_conv_id: the parent's conv_id, null for the root. n_convs:
    members. n_children and n_leaves: children, and nodes without children below or at the node. saved_tokens: code points that need not be stored
    again, over all nodes below and at this one. ends_sha256: of the ids of members that end here, ascending and joined by commas.
    """
    ids = F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"])))
    lists = stored(lists.select("conv_id", ids.alias("ids"), F.col("turns.size").alias("sizes")), "turn-lists")
    total = lists.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    dealt = lists.repartitionByRange(1 + total // SHARD_TURNS, "ids", "conv_id")
    shards = stored(dealt.withColumn("shard", F.spark_partition_id()), "trie-shards")
    row, along = F.struct("ids", "conv_id"), Window.orderBy("shard")  # one row for each shard
    beside = shards.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    beside = beside.select("shard", F.lag("last.ids").over(along).alias("before"), F.lead("first.ids").over(along).alias("after"))
    found = stored(shards.groupBy("shard").cogroup(beside.groupBy("shard")).applyInArrow(shard_nodes, NODES), "trie-parts")

    parts = found.where("key IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    met = parts.groupBy("key").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums)
    nothing = F.lit(hashlib.sha256().hexdigest())
    met = stored(met.join(_end_hashes(parts), "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)), "trie-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = found.where("key IS NULL").select("parent", *columns)
    nodes = nodes.union(met.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent", *columns))
    parents = met.select(F.col("key").alias("parent"), F.col("conv_id").alias("met_conv_id"))
    nodes = nodes.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "met_conv_id"))
    return nodes.select(*columns)
