"""Read the linkage tables read-only from the upstream relational database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.tables import Linkage


@dataclass(frozen=True)
class JdbcTable:
    """Where one linkage table lives and how to split its read."""

    table: str
    partition_column: str | None = None
    num_partitions: int = 64


# Upstream table per linkage relation, split on its leading key.
DEFAULT_TABLES = {
    "records": JdbcTable("link_records", "record_id"),
    "people": JdbcTable("people", "person_id"),
    "facilities": JdbcTable("facilities", None, 1),
    "source_records": JdbcTable("source_records", "record_id"),
    "record_labels": JdbcTable("record_labels", "record_id"),
    "label_kinds": JdbcTable("label_kinds", None, 1),
}


def scan_jdbc(
    spark: SparkSession,
    url: str,
    spec: JdbcTable,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """One table in parallel range partitions over its key.

    The key's bounds come from one pushed-down ``min``/``max`` query; the
    database then serves ``num_partitions`` range scans, and Spark pushes
    filters and selected columns into each.
    """
    props = {"fetchsize": "10000", "sessionInitStatement": "SET TRANSACTION READ ONLY"}
    props.update(properties or {})
    if not spec.partition_column or spec.num_partitions <= 1:
        return spark.read.jdbc(url, spec.table, properties=props)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({spec.partition_column}) AS lo, MAX({spec.partition_column}) AS hi "
        f"FROM {spec.table}) bounds",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, spec.table, properties=props)
    return spark.read.jdbc(
        url,
        spec.table,
        column=spec.partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=spec.num_partitions,
        properties=props,
    )


def scan_linkage_jdbc(
    spark: SparkSession,
    url: str,
    tables: dict[str, JdbcTable] | None = None,
    properties: dict[str, str] | None = None,
) -> Linkage:
    """The six linkage tables as DataFrames read over JDBC."""
    specs = {**DEFAULT_TABLES, **(tables or {})}
    return Linkage(**{name: scan_jdbc(spark, url, spec, properties) for name, spec in specs.items()})
