"""A fresh registry from today's linkage records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.export import ExportParams
from vigil.operators.insight import compare_indexes
from vigil.operators.lookup import identifier_alert_index
from vigil.plans.export import export_to_file
from vigil.plans.load import load_results
from vigil.sources.registry import Registry, empty_registry, read_loads, write_registry
from vigil.sources.result_files import scan_result_files
from vigil.sources.tables import Linkage


def rebuild_registry(
    spark: SparkSession, linkage: Linkage, today: Registry, root: str, load_time: datetime,
    params: ExportParams = ExportParams(),
) -> DataFrame:
    """Export the evidence, load it into an empty registry at ``root``, and compare the answers with today's.

    Below the new folder ``root`` are the exported file, the ``registry`` and the
    ``conflicts`` between exported persons who share an identifier.  Today's
    registry is only read, so it can be replaced once the comparison is approved.
    """
    export_to_file(spark, linkage, f"{root}/export", params)
    outcome = load_results(scan_result_files(spark, f"{root}/export"), empty_registry(spark), load_time)
    try:
        outcome.raise_for_failure()
        write_registry(outcome.persons, outcome.identifiers, outcome.events, f"{root}/registry", "rebuild", load_time)
        outcome.conflicts.write.parquet(f"{root}/conflicts")
    finally:
        outcome.release()
    fresh = read_loads(spark, f"{root}/registry")
    return compare_indexes(
        identifier_alert_index(today.identifiers, today.events), identifier_alert_index(fresh.identifiers, fresh.events)
    )
