"""Insert-if-absent of staged rows into an append-only registry, in one pass.

All files of a load are processed together.  ``batch_seq`` stands in for
"the registry as left by the earlier files": a person, identifier or
sourced event belongs to the earliest file that brings it, and conflicts in
a file are judged against owners from earlier files or from the same file.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.sizing import bounded_broadcast
from vigil.operators.keys import touching
from vigil.sources.registry import Registry

EVENT_VALUE_COLUMNS = (
    "person_id", "event_type", "method", "event_date", "source_system",
    "source_record_id", "raises_alert",
)
EVENT_KEY = ("person_id", "event_type", "method", "source_system", "source_record_id")


def new_persons(loaded: DataFrame, registry: Registry, load_time: datetime) -> DataFrame:
    """Distinct persons of the loaded rows not registered, with their first file."""
    first = loaded.groupBy("person_id").agg(F.min("batch_seq").alias("batch_seq"))
    known = (
        touching(registry.identifiers.select("person_id"), ["person_id"], first)
        .unionByName(touching(registry.events.select("person_id"), ["person_id"], first))
        .distinct()
    )
    return first.join(known, "person_id", "left_anti").select(
        "person_id", "batch_seq", F.lit(load_time).cast("timestamp").alias("created_at")
    )


def _with_value(loaded: DataFrame) -> DataFrame:
    return loaded.filter(F.col("id_value") != "")


def registered_owners(registry: Registry, among: DataFrame | None = None) -> DataFrame:
    """One owner per registered ``(id_type, id_value)``, or per pair of ``among`` only."""
    identifiers = registry.identifiers
    if among is not None:
        identifiers = touching(identifiers, ["id_type", "id_value"], among)
    return identifiers.groupBy("id_type", "id_value").agg(F.min("person_id").alias("owner_id"))


def new_identifiers(loaded: DataFrame, registry: Registry, load_time: datetime) -> DataFrame:
    """Pairs never registered; the owner is the earliest file's lowest person id."""
    first = _with_value(loaded).groupBy("id_type", "id_value").agg(
        F.min(F.struct("batch_seq", "person_id")).alias("_first")
    )
    pair = ["id_type", "id_value"]
    known = touching(registry.identifiers.select(*pair), pair, first).distinct()
    return first.join(known, pair, "left_anti").select(
        F.col("_first.person_id").alias("person_id"),
        "id_type",
        "id_value",
        F.col("_first.batch_seq").alias("batch_seq"),
        F.lit(load_time).cast("timestamp").alias("created_at"),
    )


def _conflict_rows(loaded: DataFrame, registry: Registry, identifiers: DataFrame) -> DataFrame:
    """Loaded rows against the pair's owner; ``owner_batch_seq`` is NULL for registered owners."""
    mine = _with_value(loaded)
    owners = registered_owners(registry, mine).withColumn("owner_batch_seq", F.lit(None).cast("int")).unionByName(
        identifiers.select(
            "id_type", "id_value", F.col("person_id").alias("owner_id"),
            F.col("batch_seq").cast("int").alias("owner_batch_seq"),
        )
    )
    return (
        mine.join(owners, ["id_type", "id_value"])
        .filter(F.col("owner_id") != F.col("person_id"))
        .select(
            "batch_seq", "file_name", "id_type", "id_value",
            F.col("person_id").alias("new_person_id"),
            F.col("owner_id").alias("existing_person_id"),
            "owner_batch_seq",
        )
    )


def identifier_conflicts(loaded: DataFrame, registry: Registry, identifiers: DataFrame) -> DataFrame:
    """Loaded rows whose identifier belongs to another person, repeats kept."""
    return _conflict_rows(loaded, registry, identifiers).drop("owner_batch_seq")


def conflict_report(loaded: DataFrame, registry: Registry, identifiers: DataFrame, files: DataFrame) -> DataFrame:
    """Each distinct conflict of a load, with the file on each side and its row count.

    ``owner_file_name`` is the file of this load that brought the owner's
    pair, or NULL when the owner was registered before the load.  ``files``
    lists ``(batch_seq, file_name)`` of the load, one row per file.
    """
    names = files.select(
        F.col("batch_seq").cast("int").alias("owner_batch_seq"), F.col("file_name").alias("owner_file_name")
    )
    keys = ("batch_seq", "file_name", "id_type", "id_value", "new_person_id", "existing_person_id", "owner_batch_seq")
    counted = _conflict_rows(loaded, registry, identifiers).groupBy(*keys).agg(F.count("*").alias("rows"))
    return counted.join(bounded_broadcast(names), "owner_batch_seq", "left").select(
        *keys[:-1], "owner_batch_seq", "owner_file_name", "rows"
    )


def conflict_sample(conflicts: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` conflicts per file, the first in ascending order of all columns."""
    order = Window.partitionBy("batch_seq").orderBy(
        "id_type", "id_value", "new_person_id", "existing_person_id"
    )
    return conflicts.withColumn("_rank", F.row_number().over(order)).filter(
        F.col("_rank") <= n
    ).drop("_rank")


def new_events(loaded: DataFrame, registry: Registry, load_time: datetime) -> DataFrame:
    """Unsourced events always; a sourced event only when its key is new.

    Among new sourced candidates the earliest file wins, then the latest
    date, then a true flag.
    """
    distinct = loaded.select("batch_seq", *EVENT_VALUE_COLUMNS).distinct()
    sourced = F.col("source_system").isNotNull() & F.col("source_record_id").isNotNull()
    unsourced_rows = distinct.filter(~sourced)
    candidates = distinct.filter(sourced)
    known = touching(registry.events.filter(sourced).select(*EVENT_KEY), EVENT_KEY, candidates).distinct()
    order = Window.partitionBy(*EVENT_KEY).orderBy(
        F.col("batch_seq").asc(), F.col("event_date").desc(), F.col("raises_alert").desc()
    )
    sourced_rows = (
        candidates
        .join(known, list(EVENT_KEY), "left_anti")
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
    return unsourced_rows.unionByName(sourced_rows).select(
        *EVENT_VALUE_COLUMNS, "batch_seq", F.lit(load_time).cast("timestamp").alias("created_at")
    )


def load_summary(
    counted: DataFrame,
    staged: DataFrame,
    persons: DataFrame,
    identifiers: DataFrame,
    events: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Per loaded file and in total: rows counted and staged, rows inserted.

    ``counted`` are the raw rows with a person (whatever their identifier
    type), ``staged`` the loadable ones; ``files`` lists the loaded files as
    ``(batch_seq, file_name)``.  Each input contributes tagged rows to one
    aggregation by ``batch_seq``.
    """
    tagged = (
        counted.select("batch_seq", F.lit(0).alias("_kind"))
        .unionByName(staged.select("batch_seq", F.lit(1).alias("_kind")))
        .unionByName(persons.select("batch_seq", F.lit(2).alias("_kind")))
        .unionByName(identifiers.select("batch_seq", F.lit(3).alias("_kind")))
        .unionByName(events.select("batch_seq", F.lit(4).alias("_kind")))
    )
    names = ("rows_counted", "rows_staged", "persons_inserted", "identifiers_inserted", "events_inserted")
    per_file = tagged.groupBy("batch_seq").agg(
        *[F.count_if(F.col("_kind") == i).alias(name) for i, name in enumerate(names)]
    )
    rows = files.select("batch_seq", "file_name").join(per_file, "batch_seq", "left").select(
        F.col("batch_seq").cast("int"), "file_name",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names],
    )
    total = rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]).select(
        F.lit(None).cast("int").alias("batch_seq"), F.lit(None).cast("string").alias("file_name"), *names
    )
    return rows.unionByName(total)
