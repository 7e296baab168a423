"""Removal of byte strings that earlier documents hold, by sorting suffixes.

Every run of WINDOW bytes that also starts in a document with a smaller doc_id goes, and with it all bytes it covers. Equal runs stand side
by side once all suffixes are sorted. Most runs are unique or lie deep inside a copy, so few of them need sorting:

1. Each run has an anchor, the least hash among the shorter strings inside. Runs that follow each other under one anchor form a segment.
   Equal runs have equal anchors. Anchors that occur once in the corpus are left out.
2. Equal segments meet by their hash. All but those of the first document go as a whole.
3. What is left are anchors with different segments, at the ends of copied passages. Their suffixes are sorted in merge rounds. Two suffixes are
   compared by a binary search for their common length over hashes of prefixes, and equal neighbours are checked byte by byte.

Texts are compared as UTF-8 bytes, and runs never cross documents. They are judged on the input, not on what is left. Documents shorter
than a run keep everything; rows without text have no bytes. Rows with equal doc_id never count as earlier than each other, and those
without doc_id stand before all others. Very long texts are hashed in parts, so that they need little memory beside their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.repeats import ROW, spans_by_text
from rowguard.llm.tables import byte_rows, in_large_batches, keyed_texts, real_id, stored, table
from rowguard.llm.words import Alphabet, maybe_in, membership, mixed, powers, sliding

WINDOW = 50
#: Bytes of an anchor. Longer ones repeat less by chance, shorter ones are fewer.
ANCHOR = 20
#: Bits of the tables that tell tasks which anchors occur once, at most: 2**30 bits are 128 MB.
FILTER_BITS = 30
#: An anchor with more different segments is split: its runs are compared one by one, wherever they lie.
CROWDED = 2_000
#: Bytes hashed at once, of short texts or of part of a long one. Where that is cut, a segment ends early, which changes no result.
AT_ONCE = 2**16
#: Runs of a segment at most; only text that repeats within itself has longer ones, which are cut.
LONGEST = 256
#: A segment's place is its first run times PLACE plus its number of runs, which saves a column.
PLACE = 2**20
VALUES = Alphabet(b"").values


class Prefixes:
    """Polynomial hashes of all prefixes of a text, which give that of any string inside."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(max(16, len(data).bit_length()))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * power[: len(data)], out=self.total[1:])

    def each(self, size: int) -> np.ndarray:
        """The hashes of all strings of ``size`` bytes."""
        found = self.total[size:] - self.total[:-size]
        return mixed(found * self.inverse[: len(found)])

    def at(self, starts: np.ndarray, sizes) -> np.ndarray:
        return (self.total[starts + sizes] - self.total[starts]) * self.inverse[starts]


def parts_of(texts: list[bytes], window: int):
    """Lists of (text number, first byte, bytes), about AT_ONCE bytes each. Every run lies in one part."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for first in range(0, len(text) - window + 1, AT_ONCE):
            part = text if len(text) <= AT_ONCE else text[first : first + AT_ONCE + window - 1]
            held.append((i, first, part))
            size += len(part)
            if size >= AT_ONCE:
                yield held
                held, size = [], 0
    if held:
        yield held


def segments(texts: list[bytes], window: int, known: np.ndarray | None = None):
    """(anchors, text numbers, starts, n, hashes) of the segments whose anchors may be in the bit table ``known``; by default all,
    without hashes. ``n`` counts runs."""
    for parts in parts_of(texts, window):
        text, first = (np.array([p[k] for p in parts]) for k in (0, 1))
        length = np.array([len(p[2]) for p in parts])
        begin = np.cumsum(length) - length
        prefixes = Prefixes(np.frombuffer(b"".join([p[2] for p in parts]), np.uint8))
        least = sliding(np.minimum, prefixes.each(ANCHOR), window - ANCHOR + 1)
        new = np.append(True, least[1:] != least[:-1])
        new[begin] = True
        crossing = begin + length - window + 1  # from here on, runs would reach into the next part
        new[crossing[:-1]] = True
        starts = np.flatnonzero(new)
        part = np.searchsorted(begin, starts, side="right") - 1
        anchors, n = mixed(least[starts]), np.diff(np.append(starts, len(least)))  # mixed once more, as minima are small
        kept = starts < crossing[part]
        if known is not None:
            kept &= maybe_in(known, anchors)
        anchors, n, starts, part = anchors[kept], n[kept], starts[kept], part[kept]
        if n.max(initial=0) > LONGEST:
            pieces = -(-n // LONGEST)
            which = np.repeat(np.arange(len(n)), pieces)
            step = LONGEST * (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            anchors, n, starts, part = anchors[which], np.minimum(n[which] - step, LONGEST), starts[which] + step, part[which]
        hashes = None if known is None else mixed(prefixes.at(starts, n + window - 1) + n.astype(np.uint64))
        yield anchors, text[part], starts - begin[part] + first[part], n, hashes


def repeated_anchors(texts: DataFrame, window: int) -> Broadcast:
    """A bit table of the anchors that occur more than once.

    Tasks send their anchors sorted and cut into ranges, four bytes for each. A range holds about a million, whatever the corpus.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cut = max(2, (size // 16 >> 20).bit_length())
    bits = min(FILTER_BITS, max(20, (size // 4).bit_length()))

    def ranges(batches):
        for _, rows in byte_rows(batches):
            found = [part[0] for part in segments(rows, window)]
            if not found:
                continue
            anchors = np.sort(np.concatenate(found)) >> np.uint64(32 - cut)
            twice = np.append(False, anchors[1:] == anchors[:-1])
            anchors = anchors[~(twice & np.append(False, twice[:-1]))]  # two of each are enough
            ends = np.searchsorted(anchors, np.arange(1, 2**cut + 1, dtype=np.uint64) << np.uint64(32))
            parts = np.split(anchors.astype(np.uint32), ends[:-1])
            yield pa.RecordBatch.from_pydict({"range": np.arange(2**cut, dtype=np.int32), "anchors": [p.tobytes() for p in parts]})

    def meet(key, rows):
        anchors = np.sort(np.frombuffer(b"".join(rows["anchors"].to_pylist()), np.uint32))
        repeated = np.unique(anchors[1:][anchors[1:] == anchors[:-1]])
        slots = np.unique(((np.uint64(key[0].as_py()) << np.uint64(32)) | repeated) >> np.uint64(32 + cut - bits))
        words, first = np.unique(slots >> np.uint64(6), return_index=True)
        flags = np.bitwise_or.reduceat(np.uint64(1) << (slots & np.uint64(63)), first) if len(first) else slots
        return pa.table({"word": words.astype(np.int64), "flags": flags.view(np.int64)})

    found = texts.select("text").mapInArrow(ranges, "range int, anchors binary")
    words = stored(found.groupBy("range").applyInArrow(meet, "word long, flags long"), "repeated-anchors").toArrow()  # at most 2**bits / 64 rows
    flags = np.zeros(2**bits // 64, np.int64)
    flags[words["word"].to_numpy()] = words["flags"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(flags.view(np.uint64))


def occurrences(texts: DataFrame, window: int, known: Broadcast, with_text: bool) -> DataFrame:
    """The segments whose anchors may be in ``known``, with hash and place, or once a batch with their bytes."""
    names = ["anchor", "segment", "order_id"] + (["bytes"] if with_text else ["text_key", "place"])

    def find(batches):
        for batch, rows in byte_rows(batches):
            seen, order_id, text_key = set(), batch["order_id"].to_numpy(), batch["text_key"].to_numpy()
            for anchors, text, starts, n, hashes in segments(rows, window, known.value):
                columns = [anchors.view(np.int64), hashes.view(np.int64), order_id[text]]
                if with_text:
                    keys = zip(*(c.tolist() for c in columns), strict=True)
                    new = np.array([i for i, key in enumerate(keys) if not (key in seen or seen.add(key))], int)
                    places = zip(text[new].tolist(), starts[new].tolist(), n[new].tolist(), strict=True)
                    columns = [*(c[new] for c in columns), pa.array([rows[i][a : a + k + window - 1] for i, a, k in places], pa.binary())]
                else:
                    columns += [text_key[text], starts * PLACE + n]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    rest = "bytes binary" if with_text else "text_key long, place long"
    return texts.mapInArrow(in_large_batches(find), f"anchor long, segment long, order_id long, {rest}")


class Suffixes:
    """The runs of some texts as suffixes of one string, each cut off after ``window`` bytes."""

    def __init__(self, texts: list[bytes], window: int):
        self.data, self.window = np.frombuffer(b"".join(texts), np.uint8), window
        self.lengths = lengths = np.array([len(t) for t in texts])
        n = lengths - window + 1
        self.text = np.repeat(np.arange(len(texts)), n)
        self.offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        self.at = np.repeat(np.cumsum(lengths) - lengths, n) + self.offset
        self.prefixes = Prefixes(self.data)
        # The first bytes as one number decide most comparisons.
        self.head = np.zeros(max(0, len(self.data) - min(8, window) + 1), np.uint64)
        for i in range(min(8, window)):
            self.head = (self.head << np.uint64(8)) | self.data[i : i + len(self.head)]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes each pair of suffixes shares, by binary search over the hashes of their prefixes."""
        length, step = np.zeros(len(a), np.int64), 1 << (self.window.bit_length() - 1)
        while step:
            fits = np.flatnonzero(length + step <= self.window)
            x, y = (s[fits] + length[fits] for s in (a, b))
            length[fits] += step * (self.prefixes.at(x, step) == self.prefixes.at(y, step))
            step //= 2
        return length

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether each suffix ``a`` sorts before ``b``, or, where ``or_equal``, equals it."""
        x, y = self.head[a], self.head[b]
        smaller, tied = x < y, np.flatnonzero(x == y)
        a, b = a[tied], b[tied]
        length = self.common(a, b)
        same = length == self.window
        last = np.where(same, 0, length)
        smaller[tied] = np.where(same, or_equal[tied], self.data[a + last] < self.data[b + last])
        return smaller

    def ordered(self, group: np.ndarray) -> np.ndarray:
        """The numbers of all suffixes, by group and then in order. Runs of 1, 2, 4, ... suffixes of a group are merged, all at once:
        each suffix finds its rank in the other run by binary search."""
        order = np.argsort(group, kind="stable")
        first = np.flatnonzero(np.diff(group[order], prepend=-1))
        size = np.diff(np.append(first, len(group)))
        begin, size = np.repeat(first, size), np.repeat(size, size)
        place, width = np.arange(len(order)) - begin, 1
        open_ = np.flatnonzero(size > width)
        while len(open_):
            own = place[open_] // width
            low = np.minimum((own ^ 1) * width, size[open_])
            high = np.minimum(low + width, size[open_])
            other, second = low.copy(), own % 2 == 1
            while len(todo := np.flatnonzero(low < high)):
                middle = (low[todo] + high[todo]) // 2
                its = self.at[order[begin[open_[todo]] + middle]]
                smaller = self.before(its, self.at[order[open_[todo]]], second[todo])
                low[todo] = np.where(smaller, middle + 1, low[todo])
                high[todo] = np.where(smaller, high[todo], middle)
            pair = own // 2 * 2 * width
            target = begin[open_] + pair + place[open_] - own * width + low - other
            order[target] = order[open_]
            width *= 2
            open_ = open_[size[open_] > width]
        return order

    def equals(self, group: np.ndarray) -> np.ndarray:
        """A number for each suffix, the same for equal ones of a group."""
        order = self.ordered(group)
        a, b = self.at[order[1:]], self.at[order[:-1]]
        same = (group[order[1:]] == group[order[:-1]]) & (self.common(a, b) == self.window)
        byte = np.arange(self.window)
        for i in range(0, len(same), 2**16):
            pairs = i + np.flatnonzero(same[i : i + 2**16])
            if (self.data[a[pairs, None] + byte] != self.data[b[pairs, None] + byte]).any():
                return self.equals_without_hashes(group)
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(np.append(0, ~same))
        return number

    def equals_without_hashes(self, group: np.ndarray) -> np.ndarray:
        """As ``equals``, from the bytes themselves: for the case that two different strings share a hash."""
        data, numbers = self.data.tobytes(), {}
        keys = ((g, data[at : at + self.window]) for g, at in zip(group.tolist(), self.at.tolist(), strict=True))
        return np.array([numbers.setdefault(key, len(numbers)) for key in keys], np.int64)


def earlier_runs(batches, window: int):
    """For segments sorted by anchor: runs of a segment that a smaller document holds under the same anchor."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        suffixes = Suffixes(rows["bytes"].to_pylist(), window)
        anchor, order_id = rows["anchor"].to_numpy(), rows["order_id"].to_numpy()
        # Equal runs have their anchor at the same distance, so only those need comparing.
        hashes = mixed(suffixes.prefixes.each(ANCHOR)).view(np.int64)
        found = np.flatnonzero(hashes == np.repeat(anchor, suffixes.lengths)[: len(hashes)])
        distance = found[np.searchsorted(found, suffixes.at)] - suffixes.at
        number = suffixes.equals(np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0)[suffixes.text] * window + distance)
        own = order_id[suffixes.text]
        least = np.full(number.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, number, own)
        gone = np.flatnonzero(least[number] < own)
        new = np.flatnonzero(np.append(True, (np.diff(gone) > 1) | (np.diff(suffixes.text[gone]) > 0)))[: len(gone)]
        text, n = suffixes.text[gone[new]], np.diff(np.append(new, len(gone)))
        columns = {"offset": suffixes.offset[gone[new]].astype(np.int32), "n_gone": n.astype(np.int32)}
        return pa.RecordBatch.from_pydict({"anchor": anchor[text], "segment": rows["segment"].to_numpy()[text], **columns})

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        anchor = rows["anchor"].to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # its segments may go on in the next batch
        if last:
            yield solve(rows.slice(0, last))
        held = rows.slice(last)
    if held is not None and len(held):
        yield solve(held)


def crowded_runs(parts: DataFrame, window: int) -> DataFrame:
    """As ``earlier_runs``, for anchors with very many segments: every run meets its equals by its own bytes."""
    runs = parts.select("anchor", "segment", "order_id", "bytes", F.explode(F.expr(f"sequence(0, length(bytes) - {window})")).alias("offset"))
    runs = runs.select("anchor", "segment", "order_id", "offset", F.expr(f"substring(bytes, offset + 1, {window})").alias("run"))
    least = stored(runs.groupBy("run").agg(F.min("order_id").alias("least"), F.max("order_id").alias("most")).where("least < most").drop("most"), "crowded-runs")
    return runs.join(least, "run").where("least < order_id").select("anchor", "segment", "offset", F.lit(1).alias("n_gone"))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(order_id, text_key, start, length) of byte spans made up of runs that documents with smaller ids hold."""
    texts, key = keyed_texts(docs), ["anchor", "segment"]
    found = stored(occurrences(texts, window, repeated_anchors(texts, window), False), "segments")
    first = stored(found.groupBy(*key).agg(F.min("order_id").alias("source"), F.max("order_id").alias("last")), "first-segments")
    # Only where the first documents of an anchor's segments differ can one hold runs of another.
    branching = first.groupBy("anchor").agg(F.count("*").alias("segments"), F.min("source").alias("least"), F.max("source").alias("most"))
    branching = stored(branching.where("least < most").select("anchor", "segments"), "branching-anchors")
    parts = occurrences(texts, window, membership(branching, "anchor", 28), True)
    parts = parts.groupBy(*key).agg(F.min(F.struct("order_id", "bytes")).alias("least")).select(*key, "least.*")
    parts = stored(parts.join(branching, "anchor"), "branching-segments")
    rest = parts.where(f"segments <= {CROWDED}").select(*key, "order_id", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    runs = rest.mapInArrow(lambda batches: earlier_runs(batches, window), "anchor long, segment long, offset int, n_gone int")
    runs = runs.union(crowded_runs(parts.where(f"segments > {CROWDED}"), window))
    runs = runs.groupBy(*key).agg(F.collect_list(F.struct("offset", F.col("n_gone").alias("n"))).alias("runs"))
    gone = stored(first.join(runs, key, "left").where("source < last OR runs IS NOT NULL").drop("last"), "repeated-segments")
    whole = F.array(F.struct(F.lit(0).alias("offset"), (F.col("place") % PLACE).cast("int").alias("n")))
    met = found.join(gone, key).select(*ROW, "place", F.explode(F.when(F.col("order_id") > F.col("source"), whole).otherwise(F.col("runs"))).alias("run"))
    start = (F.shiftright("place", PLACE.bit_length() - 1) + F.col("run.offset")).cast("int")
    return met.select(*ROW, start.alias("start"), (F.col("run.n") + window - 1).alias("length"))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): the bytes left of each document. ``kept`` is binary, since a span may begin or
    end inside a character."""

    def keep(batches):
        for batch, rows in byte_rows(batches):
            kept, counts = [], []
            for text, starts, lengths in zip(rows, batch["starts"].to_pylist(), batch["lengths"].to_pylist(), strict=True):
                if not starts:
                    kept.append(text)
                    counts.append((len(text), 0, 0))
                    continue
                by = np.argsort(starts)
                starts, ends = np.array(starts)[by], np.maximum.accumulate(np.add(starts, lengths)[by])
                new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
                starts, ends = starts[new], ends[np.append(new[1:], len(ends)) - 1]
                left = zip(np.append(0, ends).tolist(), np.append(starts, len(text)).tolist(), strict=True)
                kept.append(b"".join([text[a:b] for a, b in left]))
                counts.append((len(text), int((ends - starts).sum()), len(new)))
            n_bytes, n_removed, n_spans = np.array(counts, np.int64).reshape(-1, 3).T
            columns = {"order_id": batch["order_id"], "kept": pa.array(kept, pa.binary()), "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans}
            yield pa.RecordBatch.from_pydict(columns)

    # Stored before texts are shuffled, so that the two never take up disk together.
    spans = stored(spans_by_text(repeated_spans(docs, window)), "repeated-spans")
    marked = keyed_texts(docs).join(spans, ROW, "left")
    rows = marked.mapInArrow(keep, "order_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return rows.select(real_id(), "kept", "n_bytes", "n_removed", "n_spans")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes from earlier ones are gone, as counts and a checksum."""
    left = without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
