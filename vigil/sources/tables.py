"""Read the Parquet tables of a folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vigil.schemas import TABLE_SCHEMAS
from vigil.sources.registry import Registry


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` read with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Linkage:
    """The six linked-record tables the export reads."""

    records: DataFrame
    people: DataFrame
    facilities: DataFrame
    source_records: DataFrame
    record_labels: DataFrame
    label_kinds: DataFrame


def read_linkage(spark: SparkSession, folder: str) -> Linkage:
    return Linkage(
        records=read_table(spark, folder, "link_records"),
        people=read_table(spark, folder, "people"),
        facilities=read_table(spark, folder, "facilities"),
        source_records=read_table(spark, folder, "source_records"),
        record_labels=read_table(spark, folder, "record_labels"),
        label_kinds=read_table(spark, folder, "label_kinds"),
    )


def read_registry(spark: SparkSession, folder: str) -> Registry:
    """The registry as it stands: the tables ``reg_identifiers`` and ``reg_events``."""
    return Registry(
        identifiers=read_table(spark, folder, "reg_identifiers"), events=read_table(spark, folder, "reg_events")
    )
