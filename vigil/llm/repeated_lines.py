"""Removes lines that many documents repeat, batch by batch.

The digests of lines seen so far are kept as sorted runs on levels, as a
log-structured store keeps them: a batch adds one run to the lowest level, and
a level that is full is merged into one run of the next.  A line stays if a
merge anti-join finds no run entry against it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_POINTS = 20
MIN_DOCUMENTS = 3
BATCHES = 4


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _digest(line: Column) -> Column:
    """Digest of a line's key, or null if the key is too short to count as repeated.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.char_length(stripped) >= MIN_POINTS, F.md5(F.translate(stripped, UPPER, LOWER)))


def _line_digests(documents: DataFrame) -> DataFrame:
    """``(doc_id, line)`` for each distinct long line of each document."""
    digests = F.array_distinct(F.array_compact(F.transform(_lines(F.col("text")), _digest)))
    return documents.select("doc_id", F.explode(digests).alias("line"))


class LineRuns:
    """Sorted runs of ``(line, n_documents, last_doc)`` on levels, stored in the session's shared folder."""

    def __init__(self, spark: SparkSession, fan_out: int = 2):
        self.spark = spark
        self.fan_out = fan_out
        self.folder = work_dir(spark, "line-runs")
        self.written = 0
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        rows.sortWithinPartitions("line").write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, runs)
        return rows.groupBy("line").agg(
            F.sum("n_documents").alias("n_documents"), F.max("last_doc").alias("last_doc")
        )

    def add(self, documents: DataFrame) -> DataFrame:
        """Add a batch as a run of its own and return its long lines.

        A document may not be in two batches.
        """
        path = f"{self.folder}/lines-{self.written}"
        # Rows that repeat an id count as one document.
        lines = _line_digests(documents).distinct()
        lines.write.parquet(path)
        lines = self.spark.read.schema(lines.schema).parquet(path)
        run = lines.groupBy("line").agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("last_doc"))
        self.levels[0].append(self._write(run))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fan_out:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._merge(runs)))
            runs.clear()
        return lines

    def surviving(self, lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Those of the long lines of a batch that no later document repeats often enough."""
        runs = [run for level in self.levels for run in level]
        merged = runs[0] if len(runs) == 1 else self._merge(runs)
        frequent = merged.where(F.col("n_documents") >= min_documents).alias("run")
        repeated = F.expr("own.line = run.line and coalesce(own.doc_id < run.last_doc, run.last_doc is not null)")
        return lines.alias("own").join(frequent, repeated, "left_anti")


def drop_repeated_lines(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Drop the lines that at least three documents hold, but for the last document's.

    Lines end at ``\\n``; null or empty text is one empty line.  Lines are the
    same if they agree without ASCII white space at their ends and with A-Z
    lower-cased; only lines of at least 20 code points then are dropped.  The
    document with the largest ``doc_id`` keeps all its copies of a line; a null
    id counts as the smallest.  Returns one row per input row: ``doc_id``,
    ``n_lines`` before dropping, ``n_dropped`` and ``text``, the other lines.
    Rows that repeat an id count as one document; other columns are ignored.
    """
    own = documents.select("doc_id", "text")
    store = LineRuns(documents.sparkSession)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    long_lines = [store.add(own.where(part == batch)) for batch in range(batches)]
    kept = store.surviving(reduce(DataFrame.union, long_lines)).groupBy("doc_id").agg(F.collect_set("line").alias("kept_lines"))
    kept = kept.withColumnRenamed("doc_id", "holder")
    joined = own.join(kept, F.expr("doc_id <=> holder"), "left").select(
        "doc_id", _lines(F.col("text")).alias("lines"), "kept_lines"
    )
    lines = joined.select("doc_id", "lines", F.transform("lines", _digest).alias("digests"), "kept_lines")
    none = F.array().cast("array<string>")
    dropped = F.array_except(F.array_compact("digests"), F.coalesce("kept_lines", none))
    stays = F.filter(
        F.arrays_zip("lines", "digests"),
        lambda x: x.digests.isNull() | ~F.array_contains("dropped", x.digests),
    )
    return (
        lines.select("doc_id", "lines", "digests", dropped.alias("dropped"))
        .select("doc_id", F.size("lines").cast("bigint").alias("n_lines"), stays.lines.alias("stays"))
        .select(
            "doc_id",
            "n_lines",
            (F.col("n_lines") - F.size("stays")).alias("n_dropped"),
            F.array_join("stays", "\n").alias("text"),
        )
    )
