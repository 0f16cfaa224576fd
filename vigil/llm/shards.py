"""Deals documents out to shards by jump consistent hashing.

The shard follows from a document's id and the number of shards alone, without
a table of places.  One more shard takes only its fair share of rows, and no row
moves between the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows in one file of a shard, about.
FILE_ROWS = 100_000
#: Groups of a shard's rows that are counted ahead of writing.
GROUPS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each unsigned 64-bit key (Lamping and Veach, 2014)."""
    keys = keys.astype(np.uint64)
    chosen = np.zeros(len(keys), dtype=np.int64)
    active = np.arange(len(keys))
    following = np.zeros(len(keys), dtype=np.int64)
    while len(active):
        chosen[active] = following
        keys = keys * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((keys >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        following = ((chosen[active] + 1) * step).astype(np.int64)
        stays = following < shards
        active, keys, following = active[stays], keys[stays], following[stays]
    return chosen


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard of a row, from the column that names it; null is a name like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def write_shards(documents: DataFrame, shards: int, folder: str, file_rows: int = FILE_ROWS) -> None:
    """Write all ``documents`` to the new ``folder``, a subfolder ``shard=N`` for each shard.

    Every row is written with all its columns and its ``slot``, a number that
    counts the rows of its shard from 0 without gaps in the order of the files'
    rows.  Rows that share a ``doc_id``, null included, go to the same shard.
    Columns of the input named ``shard`` or ``slot`` are replaced.  A large shard
    has several files of about ``file_rows`` rows, each written by a task of its
    own.  No documents give an empty folder.
    """
    group = F.pmod(F.xxhash64(F.lit("group"), "doc_id"), F.lit(GROUPS))
    counts = (
        documents.select("doc_id")
        .select(shard_of("doc_id", shards).alias("shard"), group.alias("group"))
        .groupBy("shard", "group").count()
    )
    most = counts.groupBy("shard").agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0] or 0
    files = min(GROUPS, -(-most // file_rows)) or 1
    part = F.floor(F.col("group") * files / GROUPS)
    parts = counts.groupBy("shard", part.alias("part")).agg(F.sum("count").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file at most, so at most GROUPS for each shard.
    starts = F.broadcast(parts.select(
        (F.col("shard") * files + F.col("part")).cast("int").alias("_file"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"),
    ))
    own = documents.drop("shard", "slot")
    placed = own.withColumns({"shard": shard_of("doc_id", shards), "_group": group}).withColumn(
        "_file", (F.col("shard") * files + F.floor(F.col("_group") * files / GROUPS)).cast("int")
    )
    dealt = placed.repartitionById(shards * files, "_file").withColumn(
        "_row", F.row_number().over(Window.partitionBy("_file").orderBy("doc_id"))
    )
    slot = (F.col("_start") + F.col("_row") - 1).alias("slot")
    dealt.join(starts, "_file").select(*own.columns, slot, "shard").write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of the shards in ``folder`` that have the columns of ``schema``, with ``slot`` and ``shard``."""
    return spark.read.schema(f"{schema}, slot bigint, shard int").parquet(folder)
