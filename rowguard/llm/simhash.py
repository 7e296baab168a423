"""Near-duplicate documents by SimHash, linked through deletion variants of their fingerprints.

Two 64-bit fingerprints that differ in at most DISTANCE = 4 bits, cut into three segments, have a segment
that differs in at most one bit. Leaving out one bit of a segment gives a variant, and two such segments share the variant that
leaves out the differing bit. So each distinct fingerprint is indexed under its 64 variants, and only fingerprints that meet
under an equal key are compared. Within a key, links that join what is joined already are dropped, so a large group of near copies
gives about as many links as it has members, not all pairs.

Equal fingerprints are one node from the start, whatever number of documents has them. Texts of fewer words than a shingle are one
shingle; texts without words, and rows without text, have fingerprint zero and link like any other. Rows without doc_id
take part but never name a component that has an id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.components import components
from rowguard.llm.tables import NO_ID, byte_rows, keyed_texts, real_id, stored, table, whole_rows

SHINGLE = 4
DISTANCE = 4
SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Shingles hashed at once; bounds the memory of a long text.
AT_ONCE = 2**16


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Each bit is the majority of that bit over the hashes of all shingles of ``text``."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), AT_ONCE):
        spans = zip(starts[i : i + AT_ONCE], ends[i : i + AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > len(starts)))


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(order_id, text_key, fingerprint) of every row."""

    def find(batches):
        for batch, rows in byte_rows(batches):
            found = np.array([fingerprint(text, shingle) for text in rows], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["order_id"], batch["text_key"], pa.array(found)], ["order_id", "text_key", "fingerprint"])

    return keyed_texts(docs).mapInArrow(find, "order_id long, text_key long, fingerprint long")


def _variants():
    """(segment and left-out bit, the rest of the segment): the 64 keys of a fingerprint."""
    keys = []
    for first, width in SEGMENTS:
        for bit in range(first, first + width):
            mask = ((1 << width) - 1) << first & ~(1 << bit)
            mask -= (mask >> 63) << 64  # as a signed long
            keys.append(F.struct(F.lit(bit).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("rest")))
    return F.explode(F.array(*keys))


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups in ``label`` that the links a-b connect; each group is named by its least member."""
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label[:] = label[label]


def links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(a, b): enough links between fingerprints at most ``distance`` bits apart to connect all that are connected."""
    if distance > 4:
        raise ValueError("three segments find fingerprints up to 4 bits apart")
    buckets = (
        distinct.select("fingerprint", _variants().alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where("size(members) > 1")
    )

    def compare(batches):
        for batch in batches:
            members = batch["members"]
            found = members.flatten().to_numpy().view(np.uint64)
            ends = np.repeat(np.cumsum(members.value_lengths().to_numpy()), members.value_lengths().to_numpy())
            values, node = np.unique(found, return_inverse=True)
            label, at, step = np.arange(len(values)), np.arange(len(found)), 1
            while len(at := at[at + step < ends[at]]):
                near = at[np.bitwise_count(found[at] ^ found[at + step]) <= distance]
                _joined(label, node[near], node[near + step])
                step += 1
            moved = np.flatnonzero(label != np.arange(len(values)))
            yield pa.RecordBatch.from_pydict({"a": values[moved].view(np.int64), "b": values[label[moved]].view(np.int64)})

    return buckets.select("members").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(order_id, text_key, fingerprint, component, component_id) of every row.

    ``component`` names the group by its least fingerprint, ``component_id`` by the least doc_id in it.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    real = F.when(F.col("order_id") != NO_ID, F.col("order_id"))
    nodes = prints.groupBy("fingerprint").agg(F.min(real).alias("least_id"))
    groups = components(links(nodes.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    labelled = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_print = labelled.join(least, "component").select("fingerprint", "component", "component_id")
    return prints.join(by_print, "fingerprint").select("order_id", "text_key", "fingerprint", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the smallest doc_id."""
    row = F.struct((F.col("order_id") == NO_ID).alias("unnamed"), "order_id", "text_key")
    kept = near_duplicates(docs, shingle, distance).groupBy("component").agg(F.min(row).alias("row")).select("row.order_id", "row.text_key")
    rows = whole_rows(docs).join(kept, ["order_id", "text_key"]).dropDuplicates(["order_id", "text_key"])
    return rows.select("rest.*", "text").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id among its near duplicates."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select(real_id(), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
