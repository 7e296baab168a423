"""Removal of lines that the corpus has already seen in the same company.

Single lines repeat by chance and in lists, so three consecutive lines are compared at a time. Windows
overlap: each line is in up to three. Where a window occurs again, all its lines go, and covered positions of
neighbouring windows merge. The first occurrence stays (smallest doc_id, then furthest up).

Lines are compared exactly. A document of fewer than three lines is one window by itself, so it goes where an earlier document
is the same as a whole. Windows of blank lines only are ignored, rows without text count as one blank line, and rows equal in doc_id
and text have the same coordinates, so neither is a repeat of the other.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowguard.llm.repeats import WINDOWS, covered, later_occurrences, paths, window_rows, with_spans
from rowguard.llm.tables import byte_rows, in_large_batches, keyed_texts, stored, table, whole_rows, with_rest
from rowguard.llm.words import Alphabet, mixed, window_hashes

WINDOW = 3


def line_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every run of ``window`` lines, or all lines of a shorter document, with a hash and its first line's number."""

    def find(batches):
        lines = Alphabet(b"\n")
        for batch, rows in byte_rows(batches):
            for order_id, text_key, text in zip(batch["order_id"].to_pylist(), batch["text_key"].to_pylist(), rows, strict=True):
                breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
                starts, ends = np.append(0, breaks + 1), np.append(breaks, len(text))
                size = min(window, len(starts))
                hashes = lines.hashes(text, starts, ends)
                filled = np.append(0, np.cumsum(ends > starts))
                at = np.flatnonzero(filled[size:] > filled[:-size])
                first, second = window_hashes(hashes, size), window_hashes(mixed(hashes), size)
                yield window_rows(order_id, text_key, at, first[at], second[at])

    return texts.mapInArrow(in_large_batches(find), WINDOWS)


def without_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row with all its columns, less the repeated lines of ``text``, and with n_lines and n_removed."""

    def keep(batches):
        for batch, rows in byte_rows(batches):
            kept, n_lines, n_removed = [], [], []
            for text, starts, lengths in zip(rows, batch["starts"].to_pylist(), batch["lengths"].to_pylist(), strict=True):
                found = text.split(b"\n")
                if starts and len(found) < window:
                    starts, lengths = [0], [len(found)]
                gone = covered(len(found), starts, lengths)
                kept.append(b"\n".join(compress(found, ~gone)) if starts else text)
                n_lines.append(len(found))
                n_removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_pydict({
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_lines": pa.array(n_lines, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "rest": batch["rest"],
            })

    spans = paths(later_occurrences(stored(line_windows(keyed_texts(docs), window), "line-windows")), window)
    rows = whole_rows(docs)
    left = with_spans(rows, spans).mapInArrow(keep, with_rest("text string, n_lines long, n_removed long", rows))
    return left.select("rest.*", "text", "n_lines", "n_removed")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines seen earlier in the same company, with how many went."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
