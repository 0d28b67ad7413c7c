"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps; the last returns where every piece of a document lies. Between stages
the documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.llm import common, dedup, near_duplicates, packing, quality, secrets
from tidelog.sources.tables import load


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on `labels`, accepts."""
    return quality.accepted(docs, load(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.first_of_each_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("secret scan", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = common.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = common.materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
