"""Token ids of a corpus as a canonical Huffman-coded dataset, and back.

The dataset is a folder with two Parquet tables. ``codebook`` has one row per id that occurs
(token, bits). ``documents`` has one row per document in ascending doc_id order: its id count, its
coded bits, and a bit offset for every CHECKPOINT ids. Decoding may start at any checkpoint, so all
blocks of a batch are decoded side by side by table lookup. Spark's own writer commits the files, so
a lost executor costs a task, not the run.

Rows without text have only the end id. Rows without doc_id come first; rows that share a doc_id
follow each other in an order fixed by their text. An empty table gives an empty dataset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.tables import in_parts, keyed_texts, real_id, stored, table
from rowguard.llm.tokens import encoder, tokenizer_file
from rowguard.session import run_dir

#: No code is longer, so one lookup in a table of 2**LONGEST_CODE entries decodes an id.
LONGEST_CODE = 18
CHECKPOINT = 512
#: Ids coded or decoded at once; bounds the memory of a task.
AT_ONCE = 2**20


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of the optimal prefix code with no code above ``longest`` bits, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols do not fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = merged = np.asarray(counts, np.int64)[order]
    is_leaf = [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        is_leaf.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(is_leaf):
        chosen = int(flags[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Codebook:
    """Canonical codes: fully defined by each symbol's code length."""

    def __init__(self, tokens: np.ndarray, bits: np.ndarray):
        order = np.lexsort((tokens, bits))
        self.tokens, self.bits = np.asarray(tokens, np.int64)[order], np.asarray(bits, np.int64)[order]
        width = np.left_shift(1, LONGEST_CODE - self.bits)
        self.firsts = np.concatenate([[0], np.cumsum(width)])

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """(code, bits) by token id; codes are left-aligned in 32 bits."""
        size = int(self.tokens.max(initial=0)) + 1
        code, bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        code[self.tokens] = (self.firsts[:-1] << (32 - LONGEST_CODE)).astype(np.uint64)
        bits[self.tokens] = self.bits
        return code, bits

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """(token, bits) by the next LONGEST_CODE bits of the stream."""
        width = np.diff(self.firsts)
        return np.repeat(self.tokens, width).astype(np.uint32), np.repeat(self.bits, width)


def together(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of documents that hold about AT_ONCE ids each."""
    group = np.cumsum(sizes) // AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
    yield from (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)


def coded(texts: list[np.ndarray], code: np.ndarray, bits: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """(bit offsets of every CHECKPOINT-th id, coded ids) of each document; documents start on whole bytes."""
    sizes = np.array([len(x) for x in texts])
    for run in together(sizes):
        ids, n = np.concatenate(texts[run]), sizes[run]
        width = bits[ids]
        ends = np.cumsum(width)
        first = np.cumsum(n) - n
        begin = ends[first] - width[first]
        size = -(-(ends[first + n - 1] - begin) // 8)
        byte = np.cumsum(size) - size
        at = ends - width + np.repeat(8 * byte - begin, n)
        word = at >> 5
        shifted = (code[ids] << np.uint64(32)) >> (at & 31).astype(np.uint64)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(word[-1]) + 2, np.uint64)  # an id falls into one 32-bit word or two
        out[word[starts]] = np.bitwise_or.reduceat(shifted >> np.uint64(32), starts)
        out[word[starts] + 1] |= np.bitwise_or.reduceat(shifted & np.uint64(0xFFFFFFFF), starts)
        stream = out.astype(">u4").tobytes()
        for a, m, b, s in zip(first, n, byte, size, strict=True):
            yield (at[a : a + m : CHECKPOINT] - 8 * b).astype("<u4").tobytes(), stream[b : b + s]


def decoded(
    sizes: np.ndarray, checkpoints: list[bytes], streams: list[bytes], token: np.ndarray, bits: np.ndarray
) -> Iterator[np.ndarray]:
    """The ids of each document; one step decodes the next id of every block."""
    for run in together(sizes):
        n = sizes[run]
        raw = np.frombuffer(b"".join([*streams[run], bytes(4)]), np.uint8).astype(np.uint32)
        ahead = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        byte = np.cumsum([0, *map(len, streams[run])])[:-1]
        blocks = -(-n // CHECKPOINT)
        at = np.frombuffer(b"".join(checkpoints[run]), "<u4").astype(np.int64) + np.repeat(8 * byte, blocks)
        size = np.full(len(at), CHECKPOINT)
        size[np.cumsum(blocks) - 1] = n - CHECKPOINT * (blocks - 1)
        order = np.argsort(-size, kind="stable")  # blocks still open stay in front
        at, into = at[order], (np.cumsum(size) - size)[order]
        open_ = np.searchsorted(-size[order], -np.arange(1, int(size.max()) + 1), side="right")
        ids = np.empty(int(n.sum()), np.uint32)
        for k, m in enumerate(open_):
            here = at[:m]
            key = (ahead[here >> 3] >> (32 - LONGEST_CODE - (here & 7)).astype(np.uint32)) & (2**LONGEST_CODE - 1)
            ids[into[:m] + k] = token[key]
            at[:m] += bits[key]
        yield from np.split(ids, np.cumsum(n)[:-1])


def token_ids(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """(order_id, text_key, ids, counts) of each document, closed by ``end_id``.

    Each task ends with one more row, the only one with ``counts``: how often each id of the vocabulary occurs in it.
    """

    def tokenize(batches):
        words = encoder(path)
        end = np.array([end_id], words.kind).tobytes()
        total = np.zeros(words.vocabulary, np.int64)
        for part in in_parts(batches):
            ids = [words.ids(text) + end for text in part["text"].to_pylist()]
            total += np.bincount(np.frombuffer(b"".join(ids), words.kind), minlength=len(total))
            yield pa.RecordBatch.from_arrays(
                [part["order_id"], part["text_key"], pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], names
            )
        if total.any():
            yield pa.RecordBatch.from_pylist([{"counts": total.tobytes()}], pa.schema(zip(names, kinds, strict=True)))

    names, kinds = ["order_id", "text_key", "ids", "counts"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return keyed_texts(docs).mapInArrow(tokenize, "order_id long, text_key long, ids binary, counts binary")


def token_counts(ids: DataFrame) -> DataFrame:
    """(token, n) over the whole corpus, from the counts that each task of ``token_ids`` left."""

    def unpack(batches):
        for batch in batches:
            for counts in batch["counts"].to_pylist():
                total = np.frombuffer(counts, np.int64)
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"token": seen, "n": total[seen]})

    counts = ids.where("counts IS NOT NULL").select("counts")
    return counts.mapInArrow(unpack, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_corpus(docs: DataFrame, folder: str, path: str, end_id: int) -> None:
    """Code the ids of every document, each closed by ``end_id``, into a new dataset at ``folder``."""
    spark = docs.sparkSession
    ids = stored(token_ids(docs, path, end_id), "token-ids")
    counts = token_counts(ids).toArrow()  # at most one row per vocabulary entry
    book = Codebook(counts["token"].to_numpy(), code_lengths(counts["n"].to_numpy()))
    rows = pa.table({"token": book.tokens, "bits": book.bits})
    spark.createDataFrame(rows).coalesce(1).write.parquet(f"{folder}/codebook")
    shared = spark.sparkContext.broadcast(book.encoder())

    def encode(batches):
        code, bits = shared.value
        kind = encoder(path).kind
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [np.frombuffer(x, kind) for x in batch["ids"].to_pylist()]
            checkpoints, streams = zip(*coded(texts, code, bits), strict=True) if texts else ((), ())
            n = np.array([len(x) for x in texts], np.int64)
            yield pa.RecordBatch.from_pydict({
                "order_id": batch["order_id"],
                "text_key": batch["text_key"],
                "n_tokens": n,
                "checkpoints": pa.array(checkpoints, pa.binary()),
                "bits": pa.array(streams, pa.binary()),
                "part": np.full(len(n), part, np.int32),
                "part_start": first + np.cumsum(n) - n,
            })
            first += int(n.sum())

    columns = "order_id long, text_key long, n_tokens long, checkpoints binary, bits binary, part int, part_start long"
    # Sorted before they are coded: Spark samples what it deals out by range, and would code it twice.
    documents = ids.where("counts IS NULL").drop("counts")
    in_order = documents.repartitionByRange("order_id", "text_key").sortWithinPartitions("order_id", "text_key")
    in_order.mapInArrow(encode, columns).write.parquet(f"{folder}/documents")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document, decoded. ``start`` counts the ids of all documents
    before it; ``ids`` are little-endian unsigned 32-bit integers."""
    book = spark.read.parquet(f"{folder}/codebook").toArrow()
    shared = spark.sparkContext.broadcast(Codebook(book["token"].to_numpy(), book["bits"].to_numpy()).decoder())
    documents = spark.read.parquet(f"{folder}/documents")
    before, firsts = 0, {}
    for part, n in sorted(documents.groupBy("part").agg(F.sum("n_tokens")).collect()):  # a row per written file
        firsts[part], before = before, before + n

    def decode(batches):
        token, bits = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch["n_tokens"].to_numpy()
            ids = decoded(n, batch["checkpoints"].to_pylist(), batch["bits"].to_pylist(), token, bits)
            base = np.array([firsts[part] for part in batch["part"].to_pylist()])
            yield pa.RecordBatch.from_pydict({
                "order_id": batch["order_id"],
                "start": base + batch["part_start"].to_numpy(),
                "n_tokens": batch["n_tokens"],
                "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
            })

    rows = documents.mapInArrow(decode, "order_id long, start long, n_tokens long, ids binary")
    return rows.select(real_id(), "start", "n_tokens", "ids")


def coded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as coded ids, read them back, and describe each by position, size and checksum."""
    path = run_dir(spark, "coded-ids")
    write_corpus(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_corpus(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
