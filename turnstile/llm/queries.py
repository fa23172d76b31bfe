"""The corpus operators applied to whole tables of a folder, with production parameters.

Each function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    collocations, importance, licences, line_dedup, minhash_dedup, mixing, packing, page_text, personal_data,
    sentence_pieces, toxicity, vector_dedup,
)

#: Weights of the corpus tree (domain, language, source); what is not named weighs 1.
MIXTURE = {
    "crawl": 1.0, "community": 2.0, "curated": 2.0,
    "crawl/en": 3.0, "community/en": 3.0, "curated/en": 3.0,
}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_domain(source: Column) -> Column:
    """The domain of a source: src0 is the open crawl, src1 to src9 are community sites."""
    return F.when(source == "src0", "crawl").when(source.rlike("^src[1-9]$"), "community").otherwise("curated")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    cleaned = line_dedup.without_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return minhash_dedup.near_duplicates(read(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mixture of half the corpus's tokens."""
    docs = read(spark, folder, "documents").withColumn("domain", source_domain(F.col("source")))
    return mixing.mix_sources(docs, MIXTURE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file())


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the offending sentences."""
    return toxicity.toxicity_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return vector_dedup.near_vectors(read(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(read(spark, folder, "pages"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every document."""
    return personal_data.personal_data_digest(read(spark, folder, "documents"))


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that each document's notices name."""
    return licences.licence_report(read(spark, folder, "documents"))


def phrases_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases of two or three words that stand together most tightly."""
    return collocations.collocations(read(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    return importance.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids as sentence pieces, and of the text decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(read(spark, folder, "documents"), model_file, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
