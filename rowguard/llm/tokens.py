"""Token ids of whole texts, through a tokenizer file of the ``tokenizers`` library.

A tokenizer never merges across the blank between two words, so ids are looked up word by
word and each distinct word is encoded once per worker. That is about ten times faster than
encoding whole texts and gives the same ids.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A single blank between two non-blank characters: the only place where texts are cut.
CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
BLANK_RUN = re.compile(r"\s\s")
#: Words kept per worker (about 200 bytes each) before the older half is forgotten.
CACHED_WORDS = 500_000
#: Words that every normalizer and word splitter here leaves in one piece, but for lower case.
PLAIN_WORD = re.compile("[A-Za-zß-öø-ÿÀ-ÖØ-Þ]+")
#: Marks after such a word, or after a digit, are encoded apart from it. Those of special tokens are not among them.
MARKS = "!#$%&*+,./:;=?@)]}"
MARKED = re.compile("[0-9A-Za-zß-öø-ÿÀ-ÖØ-Þ]")
#: Longer pieces are encoded each time, so that the cache's size stays bounded.
LONGEST_CACHED = 100


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Pieces(dict):
    """The ids of ``prefix`` + piece as bytes."""

    def __init__(self, tokenizer, prefix: str, kind: str, marks: _Pieces | None = None):
        self.tokenizer, self.model, self.prefix, self.kind = tokenizer, tokenizer.model, prefix, kind
        self.marks = self if marks is None else marks
        self.id_bytes = [i.to_bytes(np.dtype(kind).itemsize, "little") for i in range(tokenizer.get_vocab_size())]
        self.letters, self.older = _byte_letters(), {}
        normalizer = tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("Ab") == "ab"
        self.lead = tokenizer.pre_tokenizer.pre_tokenize_str(f"{prefix}ab")[0][0].removesuffix("ab")

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            if piece.isascii() and piece.isalpha():
                ids = self.merged(piece)
            elif len(word := piece.rstrip(MARKS)) < len(piece) and MARKED.match(word[-1:]):
                ids = self[word] + self.marks[piece[len(word) :]]
            elif PLAIN_WORD.fullmatch(piece):
                ids = self.merged(piece)
            else:
                ids = self.encoded(self.prefix + piece)
        if len(piece) <= LONGEST_CACHED:
            self[piece] = ids
        return ids

    def merged(self, word: str) -> bytes:
        """As ``encoded``, but straight from the model, which is three times as fast."""
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.id_bytes[token.id] for token in self.model.tokenize(self.lead + word)])

    def encoded(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, self.kind).tobytes()

    def age(self) -> None:
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()


class Encoder:
    """Encodes texts with one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.vocabulary = tokenizer.get_vocab_size()
        #: Little-endian, as narrow as the vocabulary allows: ids are most of what is stored and shuffled.
        self.kind = "<u2" if self.vocabulary <= 2**16 else "<u4"
        self.plain = _Pieces(tokenizer, "", self.kind)
        self.spaced = _Pieces(tokenizer, " ", self.kind, self.plain)

    def ids(self, text: str) -> bytes:
        """All ids of ``text`` as an array of ``kind``, in bytes."""
        self.spaced.age()
        self.plain.age()
        if BLANK_RUN.search(text):
            return b"".join(map(self.plain.__getitem__, CUT.split(text)))
        spaced, plain, lines = self.spaced.__getitem__, self.plain.__getitem__, []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(plain(first) + b"".join(map(spaced, rest)))
        return plain("\n").join(lines)


@functools.cache
def encoder(path: str) -> Encoder:
    """The worker process's encoder for ``path``, kept with its words for later tasks."""
    return Encoder(path)


def widened(df: DataFrame, path: str) -> DataFrame:
    """``df`` with its column ``ids``, an array of the encoder's kind, as unsigned 32-bit integers."""

    def widen(batches):
        kind = encoder(path).kind
        for batch in batches:
            wide = [np.frombuffer(x, kind).astype("<u4").tobytes() for x in batch["ids"].to_pylist()]
            i = batch.schema.get_field_index("ids")
            yield batch.set_column(i, "ids", pa.array(wide, pa.binary()))

    return df.mapInArrow(widen, df.schema)
