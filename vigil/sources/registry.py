"""The registry of persons, identifiers and events.

A registry is two append-only relations, identifiers and events; registered
persons are those appearing in either.  Loads append their deltas under
``<root>/<part>/load_id=<id>``, so a retried load overwrites only its own
partition and the registry only grows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar
from urllib.parse import quote

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vigil.schemas import TABLE_SCHEMAS

T = TypeVar("T")

IDENTIFIER_COLUMNS = ("person_id", "id_type", "id_value", "created_at")
EVENT_COLUMNS = (
    "person_id", "event_type", "method", "event_date", "source_system",
    "source_record_id", "raises_alert", "created_at",
)
PERSON_COLUMNS = ("person_id", "created_at")

# Delta files as a load writes them: registry columns, the file's batch_seq
# and the load partition.
DELTA_SCHEMAS = {
    "persons": "person_id bigint, created_at timestamp, batch_seq int, load_id string",
    "identifiers": "person_id bigint, id_type string, id_value string, created_at timestamp, "
                   "batch_seq int, load_id string",
    "events": "person_id bigint, event_type string, method string, event_date date, source_system string, "
              "source_record_id string, raises_alert boolean, created_at timestamp, batch_seq int, load_id string",
}


@dataclass(frozen=True)
class Registry:
    identifiers: DataFrame
    events: DataFrame

    def person_ids(self) -> DataFrame:
        """Distinct registered person ids."""
        return (
            self.identifiers.select("person_id")
            .unionByName(self.events.select("person_id"))
            .distinct()
        )

    def union(self, other: "Registry") -> "Registry":
        return Registry(
            identifiers=self.identifiers.select(*IDENTIFIER_COLUMNS).unionByName(
                other.identifiers.select(*IDENTIFIER_COLUMNS)
            ),
            events=self.events.select(*EVENT_COLUMNS).unionByName(
                other.events.select(*EVENT_COLUMNS)
            ),
        )


def empty_registry(spark: SparkSession) -> Registry:
    return Registry(
        identifiers=spark.createDataFrame([], TABLE_SCHEMAS["reg_identifiers"]),
        events=spark.createDataFrame([], TABLE_SCHEMAS["reg_events"]),
    )


def _read_part(
    spark: SparkSession, root: str, part: str, columns, without: str | None = None
) -> DataFrame | None:
    try:
        rows = spark.read.schema(DELTA_SCHEMAS[part]).parquet(f"{root.rstrip('/')}/{part}")
        return (rows.filter(F.col("load_id") != without) if without else rows).select(*columns)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_loads(spark: SparkSession, root: str, without: str | None = None) -> Registry:
    """Every load appended under ``root``, but for the load id ``without``; an absent root is an empty registry."""
    empty = empty_registry(spark)
    identifiers = _read_part(spark, root, "identifiers", IDENTIFIER_COLUMNS, without)
    events = _read_part(spark, root, "events", EVENT_COLUMNS, without)
    return Registry(
        identifiers=identifiers if identifiers is not None else empty.identifiers,
        events=events if events is not None else empty.events,
    )


def read_load_persons(spark: SparkSession, root: str) -> DataFrame | None:
    return _read_part(spark, root, "persons", PERSON_COLUMNS)


def registry_growth(base: Registry, added: Registry, added_persons: DataFrame) -> DataFrame:
    """Rows of each registry part before a load, added by it, and after, in one pass over both.

    A person counts as registered before if any row of ``base`` names it.
    """
    def tagged(registry: Registry, old: bool) -> DataFrame:
        parts = (("identifiers", registry.identifiers), ("events", registry.events))
        both = [df.select(F.lit(name).alias("table_name"), "person_id", F.lit(old).alias("old")) for name, df in parts]
        return both[0].unionByName(both[1])

    rows = tagged(base, True).unionByName(tagged(added, False))
    per_person = rows.groupBy("person_id", "table_name").agg(
        F.count_if("old").alias("before"), F.count("*").alias("after"), F.max("old").alias("old")
    )
    persons = per_person.groupBy("person_id").agg(F.max("old").cast("long").alias("before")).select(
        F.lit("persons").alias("table_name"), "before", F.lit(1).cast("long").alias("after"), F.lit(0).cast("long").alias("added")
    )
    parts = per_person.select("table_name", "before", "after", (F.col("after") - F.col("before")).alias("added"))
    delta = added_persons.select(
        F.lit("persons").alias("table_name"), *(F.lit(n).cast("long").alias(name) for name, n in
                                                (("before", 0), ("after", 0), ("added", 1)))
    )
    none = rows.sparkSession.createDataFrame(
        [(name, 0, 0, 0) for name in ("persons", "identifiers", "events")],
        "table_name string, before bigint, after bigint, added bigint",
    )
    return persons.unionByName(parts).unionByName(delta).unionByName(none).groupBy("table_name").agg(
        F.sum("before").alias("rows_before"), F.sum("added").alias("rows_added"), F.sum("after").alias("rows_after")
    )


def write_registry(
    new_persons: DataFrame,
    new_identifiers: DataFrame,
    new_events: DataFrame,
    root: str,
    load_id: str,
    load_time: datetime | None = None,
) -> None:
    """Append one load's deltas under ``load_id``; a rerun replaces that load only.

    A ``batch_seq`` column, when present, is kept so each row still names
    the file that brought it.

    The deltas are checked first (keys present, one owner per identifier),
    then persons and identifiers are written and events last, so a reader
    never sees an event whose person is missing.
    """
    stamp = (F.lit(load_time) if load_time is not None else F.col("created_at")).cast("timestamp")

    def shaped(df: DataFrame, columns) -> DataFrame:
        extra = [c for c in ("batch_seq",) if c in df.columns]
        return df.select(*columns[:-1], stamp.alias("created_at"), *extra)

    persons = shaped(new_persons, PERSON_COLUMNS)
    # The checks and the writes read the same deltas: compute them once.
    # Persisted blocks lost with an executor are recomputed from the plan.
    identifiers = shaped(new_identifiers, IDENTIFIER_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    events = shaped(new_events, EVENT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _validate_deltas(identifiers, events)

        def write(part: str, df: DataFrame) -> None:
            # The load's own folder is overwritten, so an empty delta replaces old rows too.
            df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{part}/load_id={quote(load_id)}")

        _together(lambda: write("persons", persons), lambda: write("identifiers", identifiers))
        write("events", events)
    finally:
        identifiers.unpersist()
        events.unpersist()


def _together(*steps: Callable[[], T]) -> list[T]:
    """Results of steps that run at the same time, since a small load mostly waits for its jobs to start."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(inheritable_thread_target(step)) for step in steps]]


def _validate_deltas(identifiers: DataFrame, events: DataFrame) -> None:
    """Fail before writing when a delta breaks a registry rule.

    One pass per delta: identifier rows are grouped by pair (a partial
    aggregation, so a repeated pair costs one row per task before the
    shuffle) and both checks are read from the groups.
    """
    bad_key = (
        F.col("person_id").isNull() | F.col("id_type").isNull()
        | F.col("id_value").isNull() | (F.col("id_value") == "")
    )
    checked_ids = (
        identifiers.groupBy("id_type", "id_value")
        .agg(F.count("*").alias("n"), F.count_if(bad_key).alias("bad"))
        .agg(F.sum("bad").alias("bad"), F.count_if(F.col("n") > 1).alias("shared"))
    )
    checked_events = events.select(
        F.count_if(
            F.col("person_id").isNull() | F.col("event_type").isNull()
            | F.col("method").isNull() | F.col("event_date").isNull()
            | F.col("raises_alert").isNull()
            | (F.col("source_system").isNull() != F.col("source_record_id").isNull())
        ).alias("bad")
    )
    ids, wrong_events = _together(checked_ids.first, checked_events.first)
    problems = []
    if ids["bad"]:
        problems.append("identifier rows with a missing key")
    if ids["shared"]:
        problems.append("identifier pairs with two owners")
    if wrong_events["bad"]:
        problems.append("event rows with a missing column or half a provenance")
    if problems:
        raise ValueError("registry load rejected: " + "; ".join(problems))
