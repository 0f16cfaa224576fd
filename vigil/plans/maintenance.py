"""Registry maintenance jobs that write a new registry and report counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.registry_ops import erase_persons
from vigil.sources.registry import EVENT_COLUMNS, IDENTIFIER_COLUMNS, Registry


def _counts(registry: Registry) -> dict[str, int]:
    return {
        "persons": registry.person_ids().count(),
        "identifiers": registry.identifiers.count(),
        "events": registry.events.count(),
    }


def erase_persons_to(spark: SparkSession, registry: Registry, person_ids: DataFrame, target: str) -> DataFrame:
    """Write the registry without the given persons to ``target``; report per table.

    The reduced registry is a new location, so readers of the old one are
    never disturbed and the erasure can be checked before switching over.
    """
    reduced = erase_persons(registry, person_ids)
    reduced.identifiers.write.mode("errorifexists").parquet(f"{target}/identifiers")
    reduced.events.write.mode("errorifexists").parquet(f"{target}/events")
    after = Registry(
        identifiers=spark.read.parquet(f"{target}/identifiers").select(*IDENTIFIER_COLUMNS),
        events=spark.read.parquet(f"{target}/events").select(*EVENT_COLUMNS),
    )
    before_n, after_n = _counts(registry), _counts(after)
    rows = [(t, before_n[t], before_n[t] - after_n[t], after_n[t]) for t in ("persons", "identifiers", "events")]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"
    )
