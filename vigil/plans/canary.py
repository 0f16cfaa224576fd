"""End-to-end canary check: export, load into an empty registry, look up.

Canary rows are fixed alert rows appended to every export.  Finding them
again through the loader and the lookup proves the three flows agree on
formats and rules.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.export import CanaryRow, ExportParams
from vigil.operators.lookup import LOOKUP_PREFIX, answer_requests
from vigil.plans.export import export_to_file
from vigil.plans.load import load_results
from vigil.schemas import REQUEST_IDENTIFIERS, VIOLENCE
from vigil.sources.registry import empty_registry, read_loads, write_registry
from vigil.sources.result_files import scan_result_files
from vigil.sources.tables import Linkage


def canary_roundtrip(
    spark: SparkSession,
    linkage: Linkage,
    canaries: list[CanaryRow],
    as_of: date,
    work: str,
    params: ExportParams = ExportParams(),
) -> DataFrame:
    """One lookup answer per canary identifier, after a full export and load."""
    export_path = f"{work}/export"
    export_to_file(spark, linkage, export_path, params, canaries, as_of)
    rows = scan_result_files(spark, export_path)
    load_time = datetime(as_of.year, as_of.month, as_of.day, tzinfo=timezone.utc)
    outcome = load_results(rows, empty_registry(spark), load_time)
    outcome.raise_for_failure()
    registry_root = f"{work}/registry"
    write_registry(outcome.persons, outcome.identifiers, outcome.events, registry_root, "canary", load_time)
    registry = read_loads(spark, registry_root)
    requests = spark.createDataFrame(
        [(i, load_time, c.id_type, c.id_value) for i, c in enumerate(canaries, start=1)],
        "request_id bigint, requested_at timestamp, id_type string, id_value string",
    ).select(
        "request_id", "requested_at",
        F.lit(LOOKUP_PREFIX + VIOLENCE).alias("endpoint"), F.lit(VIOLENCE).alias("event_type"),
        F.lit(True).alias("parsed"),
        F.array(F.struct("id_type", "id_value")).cast(f"array<{REQUEST_IDENTIFIERS.simpleString()}>").alias("identifiers"),
        "id_value",
    )
    answers = answer_requests(requests.drop("id_value"), registry.identifiers, registry.events)
    return requests.select("request_id", "id_value").join(answers, "request_id").select(
        "id_value", "related", "method", "event_date", "source_system", "source_record_id"
    )
