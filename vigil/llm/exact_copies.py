"""Marks or drops exact copies of whole texts, whatever the size of a group of copies.

Copies are combined three times, comparing whole texts each time: inside a
task, in salted parts of a group, and over the parts.  The salt of a row comes
from its id, so a text that fills a third of all rows is spread over ``SALTS``
parts, and each task sends one row for each part at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SALTS = 64

#: Highest for the row that stays: most code points, then the smallest id.
#: One number, since Spark combines numbers in place but not structs.
_RANK = """cast(n_points as decimal(38, 0)) * 18446744073709551616
    - cast(coalesce(doc_id, 9223372036854775807) as decimal(38, 0))"""


def _keyed(documents: DataFrame, *more: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    squeezed = F.translate(text, WHITE_SPACE, "")
    rows = documents.select("doc_id", *more, F.char_length(text).alias("n_points"), squeezed.alias("squeezed"))
    return rows.select(
        "*",
        F.sha2("squeezed", 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
        F.expr(_RANK).alias("rank"),
    )


def _parts(documents: DataFrame) -> DataFrame:
    """The group each salted part belongs to: the row that stays and the number of rows."""
    parts = (
        _keyed(documents)
        .groupBy("text_sha256", "salt", "squeezed")
        .agg(F.max("rank").alias("rank"), F.max_by("doc_id", "rank").alias("doc_id"), F.count("*").alias("n"))
    )
    group = Window.partitionBy("text_sha256")
    same = F.min("squeezed").over(group) == F.col("squeezed")
    return parts.select(
        "text_sha256",
        "salt",
        F.max_by("doc_id", "rank").over(group).alias("keep_id"),
        F.max("rank").over(group).alias("best"),
        F.when(same, F.sum("n").over(group))
        .otherwise(F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("bigint"))
        .alias("group_size"),
    )


def mark_exact_copies(documents: DataFrame) -> DataFrame:
    """Tell for each document which row of its group of equal texts stays.

    Texts are equal if they agree after deleting ASCII white space; null counts
    as empty, and all empty texts are one group.  Of a group the row with the
    most code points stays, then the one with the smallest ``doc_id`` (null
    last).  Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.  Rows that repeat both the id
    and the text are one document and are marked alike.  Other columns of the
    input are ignored.
    """
    rows = _keyed(documents).drop("squeezed", "n_points")
    marked = rows.join(_parts(documents), ["text_sha256", "salt"])
    return marked.select(
        "doc_id", "keep_id", "group_size", (F.col("rank") == F.col("best")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """Keep one row of each group of equal texts, with all its columns.

    The row is the one that :func:`mark_exact_copies` marks; of rows that repeat
    its id and text, one stays.
    """
    rows = _keyed(documents, F.struct("*").alias("document")).drop("squeezed", "n_points", "doc_id")
    best = rows.join(_parts(documents), ["text_sha256", "salt"]).where("rank = best")
    repeats = Window.partitionBy("text_sha256", "salt").orderBy("rank")
    return best.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("document.*")
