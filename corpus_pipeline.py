"""Prepares a document corpus for training, stage by stage.

Each stage reads what its predecessor kept, as Parquet in the session's shared
folder, and returns the documents it keeps with all their columns; the last one
returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.llm import jobs
from vigil.llm.contamination import drop_contaminated
from vigil.llm.exact_copies import drop_exact_copies
from vigil.llm.near_copies import drop_near_copies
from vigil.llm.toxicity import drop_toxic
from vigil.llm.trie_bpe import encode_documents
from vigil.session import work_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the table ``labels``."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each class of near copies."""
    return drop_near_copies(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a benchmark item holds a twentieth or more."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left."""
    return encode_documents(docs, jobs.vocabulary_file())


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark", benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
