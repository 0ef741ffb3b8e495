"""Prepare a document table for training a language model.

Documents pass five stages: bad ones go, one of each group of near duplicates stays,
those that hold benchmark passages go, secrets are masked, and the text becomes piece
ids. Every stage works on what the one before it wrote, so a lost executor or a stopped
run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import decontamination, near_duplicates, piece_encoding, piece_model, quality, secrets
from hourcast.session import scratch_path
from hourcast.sources.tables import table_path


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality, as learnt from the labelled ones among them."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return quality.keep_good(documents, quality.fit(documents, labels))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(spark, documents)


def drop_benchmark_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    return decontamination.drop_contaminated(documents, spark.read.parquet(table_path(folder, "benchmark")))


def mask_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the text and bring the character count up to date."""
    masked = secrets.mask_secrets(documents)
    if "n_chars" not in documents.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def encode_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace the text by its SentencePiece ids."""
    return piece_encoding.encode(documents, piece_model.load())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("pieces", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written and read again."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
