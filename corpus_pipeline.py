"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before kept,
and returns the next table. All but the last keep the columns of ``documents``.

Odd rows, in every stage: a NULL text counts as empty, and documents with empty texts stay. Rows
without an id stay as they are until they are packed. Rows repeated under one id are judged alike;
near-duplicate removal leaves the document of one id in each group. Other columns are carried
along whatever their names. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import line_dedup, minhash_dedup, mixing, packing, queries, toxicity
from turnstile.sources.workspace import materialize

#: Tokens of the mixture, as a part of those of the cleaned documents.
MIXTURE_SHARE = 1.0


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.drop_toxic(docs, queries.read(spark, folder, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that repeat an earlier line go, and documents of little else."""
    return line_dedup.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return minhash_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Short sources are repeated and long ones cut back until their weights are met."""
    placed = docs.select("doc_id", "text", "lang", "source", queries.source_domain(F.col("source")).alias("domain"))
    return mixing.repeat_documents(docs, mixing.mix_sources(placed, queries.MIXTURE, MIXTURE_SHARE))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of 1024 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate documents", without_near_duplicates),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
