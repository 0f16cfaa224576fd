"""The identifier alert index as stored files, brought up to date bucket by bucket.

Entries lie in buckets by a hash of the identifier, each under the version that
wrote it last: ``entries/version=V/bucket=B``.  A refresh writes only the buckets
with changed entries, under a new version, and then a list of which version of
each bucket counts.  Readers use the newest whole list, so they never see half a
refresh, and a failed one leaves nothing behind that is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY_SCHEMA = (
    "id_type string, id_value string, person_id bigint, related boolean, method string, event_date date, "
    "source_system string, source_record_id string"
)
PAIR = ["id_type", "id_value"]
BUCKETS = 64


def _write(entries: DataFrame, root: str, version: int, buckets: int) -> None:
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(buckets)).cast("int")
    entries.select("*", bucket.alias("bucket")).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
        f"{root}/entries/version={version}"
    )


def _write_versions(spark: SparkSession, root: str, version: int, versions: dict[int, int]) -> None:
    spark.createDataFrame(sorted(versions.items()), "bucket int, version int").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/versions/list={version}"
    )


def _versions(spark: SparkSession, root: str) -> tuple[int, dict[int, int]]:
    """The newest list's number, and the version that counts for each bucket."""
    lists = spark.read.schema("bucket int, version int, list int").parquet(f"{root}/versions")
    newest = lists.agg(F.max("list")).first()[0]
    return newest, {row.bucket: row.version for row in lists.where(F.col("list") == newest).collect()}


def write_alert_index(index: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Store an ``identifier_alert_index`` under the new folder ``root``."""
    _write(index, root, 1, buckets)
    _write_versions(index.sparkSession, root, 1, dict.fromkeys(range(buckets), 1))


def _read(spark: SparkSession, root: str, versions: dict[int, int]) -> DataFrame:
    by_version: dict[int, list[int]] = {}
    for bucket, version in versions.items():
        by_version.setdefault(version, []).append(bucket)
    counts = [(F.col("version") == version) & F.col("bucket").isin(own) for version, own in by_version.items()]
    entries = spark.read.schema(f"{ENTRY_SCHEMA}, version int, bucket int").parquet(f"{root}/entries")
    return entries.where(reduce(lambda one, other: one | other, counts, F.lit(False)))


def read_alert_index(spark: SparkSession, root: str) -> DataFrame:
    """The entries that count; files of replaced buckets are not read."""
    return _read(spark, root, _versions(spark, root)[1]).drop("version", "bucket")


def refresh_alert_index(spark: SparkSession, root: str, changes: DataFrame) -> list[int]:
    """Put ``changes`` in place of the entries for the same identifiers; returns the buckets written.

    ``changes`` should be stored rows, as they are read twice.  Buckets without
    changed entries stay as they are, and no changes write nothing.
    """
    newest, versions = _versions(spark, root)
    buckets = len(versions)
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(buckets)).cast("int")
    touched = sorted(row[0] for row in changes.select(bucket).distinct().collect())
    if touched:
        old = _read(spark, root, {b: versions[b] for b in touched}).drop("version", "bucket")
        changes = changes.select(*old.columns)
        _write(old.join(changes, PAIR, "left_anti").unionByName(changes), root, newest + 1, buckets)
        _write_versions(spark, root, newest + 1, versions | dict.fromkeys(touched, newest + 1))
    return touched
