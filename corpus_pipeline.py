"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, input folder) and works on all documents that the one
before it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadroi.llm import near_duplicates, packing, quality_classifier, quality_rules, secrets
from leadroi.llm.storage import shared_folder


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier trained on this corpus takes for poor."""
    return quality_classifier.keep_good(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 0.8 alike or more."""
    return near_duplicates.keep_first(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in all texts."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise all texts and pack them into sequences of 4096 tokens, with their ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{out}/{i}")
        docs = spark.read.schema(result.schema).parquet(f"{out}/{i}")
    return docs
