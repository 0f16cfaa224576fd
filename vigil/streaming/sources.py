"""Streaming reads of table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.schemas import TABLE_SCHEMAS


#: Bytes of part files that one batch takes.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Rows of the table ``folder/name.parquet``, one file or a folder of part files, as a stream.

    New part files are picked up in arrival order.  Each batch opens the state
    of its query and may read a registry, whatever it holds, so a batch takes
    files by their size: a backlog of many small ones costs no more than a few
    large ones.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxBytesPerTrigger", bytes_per_batch)
    # The pattern matches the table's own name only; Spark lists a single file as well as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
