"""Cleaning a document corpus for training: from raw documents to packed token sequences.

Each stage takes the documents its predecessor kept, is written as Parquet to
the shared work folder and read back, so a lost executor or a restart never
goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinfold.llm import packing, quality_rules, repeated_text, simhash, toxicity
from kinfold.llm.byte_bpe import default_vocabulary
from kinfold.llm.tables import corpus_table, documents
from kinfold.session import new_work_path


def _small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers a thousand at a time, for the rest of the session.

    Documents are long rows, and several workers of an executor hold a batch at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def toxicity_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the table ``labels``."""
    _small_batches(spark)
    return toxicity.drop_toxic(docs, corpus_table(spark, sf_dir, "labels"))


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive, incompressible and very short documents."""
    _small_batches(spark)
    return quality_rules.drop_low_quality(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    _small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def repeated_text_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out long strings that occur more than once."""
    _small_batches(spark)
    return repeated_text.drop_repeated_text(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences."""
    _small_batches(spark)
    return packing.pack_documents(docs, default_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", toxicity_stage),
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated text", repeated_text_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = new_work_path(spark, f"corpus-{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
