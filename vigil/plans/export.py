"""The export job: linked records to one interchange result file."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from vigil.operators.export import CanaryRow, ExportParams, export_alerts, select_cohort
from vigil.sources.result_files import read_result_parquet, write_result_parquet
from vigil.sources.tables import Linkage


@contextmanager
def shared_cohort(linkage: Linkage, params: ExportParams) -> Iterator[tuple[Linkage, DataFrame]]:
    """The cohort, and the source and label rows of its records, computed once.

    Six branches of the export read the cohort; without this each would
    rescan the linkage records and reshuffle the people table.  The source
    and label rows are cut to cohort records (an exact subset for every
    branch) and kept alongside.  Everything is released on exit.

    Repeated source and label rows are collapsed here.  The export keeps
    one row per person and method and pairs it with distinct identifiers,
    so repeats cannot change its result, while a record with k repeated
    source rows and m repeated labels would otherwise reach the evidence
    joins as k * m rows.  ``distinct`` combines repeats within each task
    before its shuffle, so even one heavily repeated record stays cheap.
    """
    level = StorageLevel.MEMORY_AND_DISK
    cohort = select_cohort(linkage.records, linkage.people, params.cohort).persist(level)
    records = cohort.select("record_id")
    sources = linkage.source_records.join(records, "record_id", "left_semi").distinct().persist(level)
    labels = linkage.record_labels.join(records, "record_id", "left_semi").distinct().persist(level)
    try:
        yield replace(linkage, source_records=sources, record_labels=labels), cohort
    finally:
        for df in (labels, sources, cohort):
            df.unpersist()


def export_to_file(
    spark: SparkSession,
    linkage: Linkage,
    path: str,
    params: ExportParams = ExportParams(),
    canaries: list[CanaryRow] | None = None,
    as_of: date | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Write the export's rows at ``path`` and read them back.

    They form one result file, or a set of files written in parallel.
    """
    with shared_cohort(linkage, params) as (cut, cohort):
        write_result_parquet(export_alerts(cut, params, canaries, as_of, cohort), path, single_file)
    return read_result_parquet(spark, path)
