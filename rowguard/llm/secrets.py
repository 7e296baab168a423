"""Secrets in texts: fixed patterns, and literals assigned to sensitive names.

Patterns find what looks like a secret or is introduced by an obvious word. Code and configuration also hide
secrets behind other names. So texts are read as source or configuration (``rowguard.llm.assignments``), constants are
followed to where they are used, and a literal is reported by how sensitive the names are that it reaches.

Offsets count code points, ends are exclusive. Overlong lines and texts are scanned whole. Rows without text have no spans.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.assignments import WORTH_READING, assigned_literals
from rowguard.llm.tables import table

ASSIGNED = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
PATTERNS = {
    "assign": ASSIGNED,
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
SHORTEST_ASSIGNED = 6
#: Texts without a match hold no span of any kind.
CANDIDATE = rf"AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}|{WORTH_READING}"


def fixed_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, order of its kind, end, kind) for each match of PATTERNS, sorted."""
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text):
            if kind != "assign" or len(m[1]) >= SHORTEST_ASSIGNED:
                found.append((m.start(), order, m.end(), kind))
    return sorted(found)


def secret_spans(text: str) -> tuple[list[tuple], list[tuple]]:
    """(fixed spans, all spans): literals are added unless one fixed span covers them whole."""
    fixed = fixed_spans(text)
    added = {
        (start, len(PATTERNS), end, "literal")
        for start, end in assigned_literals(text)
        if not any(a <= start and end <= b for a, _, b, _ in fixed)
    }
    return fixed, sorted([*fixed, *added])


def secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, fixed, spans) of every row; both are arrays of ``kind:start:end`` by start."""

    def scan(batches):
        for batch in batches:
            texts = batch["text"]
            candidates = pc.match_substring_regex(texts, CANDIDATE).fill_null(False).to_pylist()
            fixed, spans = [], []
            for i, candidate in enumerate(candidates):
                found = secret_spans(texts[i].as_py()) if candidate else ((), ())
                for rows, out in zip(found, (fixed, spans), strict=True):
                    out.append([f"{kind}:{start}:{end}" for start, _, end, kind in rows])
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fixed, kind), pa.array(spans, kind)], ["doc_id", "fixed", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fixed array<string>, spans array<string>")


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of secret in every document, and where all of them are."""

    def count(kind):
        return F.size(F.filter("fixed", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return secrets(table(spark, folder, "documents")).select(
        "doc_id", *map(count, PATTERNS), F.sha2(F.array_join("fixed", ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans")
    )
