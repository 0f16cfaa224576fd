"""One function of ``(spark, tables_dir)`` for each corpus job, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.contamination import judge_documents
from vigil.llm.exact_copies import mark_exact_copies
from vigil.llm.labelled import fold
from vigil.llm.main_text import extract_main_text
from vigil.llm.near_copies import near_copy_classes
from vigil.llm.personal_data import find_personal_data, summarise_spans
from vigil.llm.quality import learn_quality, score_quality
from vigil.llm.repeated_lines import drop_repeated_lines
from vigil.llm.shards import read_shards, shard_of, write_shards
from vigil.llm.token_files import read_token_files, write_token_files
from vigil.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from vigil.llm.trie_bpe import digest_round_trip
from vigil.session import work_dir

#: Id that ends each document in the token files.
END_ID = 2
#: Shards of the training corpus.
SHARDS = 16


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the row of its group of equal texts that stays."""
    return mark_exact_copies(read_table(spark, tables_dir, "documents"))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the lines dropped as repeated and the digest of what stays."""
    cleaned = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how much of it a benchmark item holds verbatim."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judge_documents(documents, read_table(spark, tables_dir, "benchmark"), keep_text=False)
    return judged.drop("matches")


def token_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, digests of its token ids and of the text they decode to."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return digest_round_trip(documents, vocabulary_file())


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its place and checksum in the corpus's token files."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), vocabulary_file(), END_ID, folder)
    return read_token_files(spark, folder)


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its class of near copies."""
    return near_copy_classes(read_table(spark, tables_dir, "documents"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its quality learned from two thirds of the labels; the rest is held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(3) == 1
    model = learn_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Learn toxicity from four fifths of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(fold(5) != 0)
    return learn_toxicity(read_table(spark, tables_dir, "documents"), labels)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its toxicity; a fifth of the labels is held out."""
    model = toxicity_model(spark, tables_dir)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, model, keep_text=False)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the places of personal data in it."""
    return summarise_spans(find_personal_data(read_table(spark, tables_dir, "documents")))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each web page, its main text."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its size and place in the written shards, and the shard it has once there is one more."""
    folder = work_dir(spark, "shards")
    write_shards(read_table(spark, tables_dir, "documents"), SHARDS, folder)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, folder, "doc_id bigint, text string").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )
