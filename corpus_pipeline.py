"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those it keeps, with the columns of the
documents table; the last returns packed pieces. Every stage's result is written to the shared folder before the next
starts, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.contamination import contamination, is_contaminated
from rowguard.llm.lines import without_repeated_lines
from rowguard.llm.packing import pack
from rowguard.llm.simhash import without_near_duplicates
from rowguard.llm.tables import stored, table
from rowguard.llm.tokens import tokenizer_file
from rowguard.llm.toxicity import learned_scores


def set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the text also in the struct ``row``, where their names cannot meet an operator's own."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))


def put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that were ``set_apart``."""
    return rows.select(*((F.col("text") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half, learned from the labels table."""
    return put_back(learned_scores(set_apart(docs), table(spark, folder, "labels")).where("score < 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one has in the same company."""
    left = put_back(without_repeated_lines(set_apart(docs)), docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated by benchmark passages."""
    return put_back(contamination(set_apart(docs), table(spark, folder, "benchmark")).where(~is_contaminated()), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 1024 ids, with the ids."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
