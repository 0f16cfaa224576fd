"""Registry maintenance: derived persons, legacy upgrades, erasure, rule audit."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.schemas import METHODS, NO_METHOD, SOURCE_SYSTEMS
from vigil.sources.registry import EVENT_COLUMNS, IDENTIFIER_COLUMNS, Registry


def registry_persons(registry: Registry) -> DataFrame:
    """Registered persons with their first stamp and row counts per table."""
    tagged = registry.identifiers.select(
        "person_id", "created_at", F.lit(1).alias("_i"), F.lit(0).alias("_e")
    ).unionByName(
        registry.events.select("person_id", "created_at", F.lit(0).alias("_i"), F.lit(1).alias("_e"))
    )
    return tagged.groupBy("person_id").agg(
        F.min("created_at").alias("created_at"),
        F.sum("_i").cast("bigint").alias("n_identifiers"),
        F.sum("_e").cast("bigint").alias("n_events"),
    )


def upgrade_legacy_events(events: DataFrame) -> DataFrame:
    """Legacy rows get method ``n_a`` and a false alert flag."""
    return events.select(
        "person_id", "event_type",
        F.coalesce(F.col("method"), F.lit(NO_METHOD)).alias("method"),
        "event_date", "source_system", "source_record_id",
        F.coalesce(F.col("raises_alert"), F.lit(False)).alias("raises_alert"),
        "created_at",
    )


def dedupe_registry_events(events: DataFrame) -> DataFrame:
    """Collapse repeated unsourced events to one row with the earliest stamp."""
    unsourced = F.col("source_system").isNull() & F.col("source_record_id").isNull()
    collapsed = events.filter(unsourced).groupBy(
        "person_id", "event_type", "method", "event_date", "raises_alert"
    ).agg(F.min("created_at").alias("created_at")).select(
        "person_id", "event_type", "method", "event_date",
        F.lit(None).cast("string").alias("source_system"),
        F.lit(None).cast("string").alias("source_record_id"),
        "raises_alert", "created_at",
    )
    return events.filter(~unsourced).select(*EVENT_COLUMNS).unionByName(collapsed)


def erase_persons(registry: Registry, person_ids: DataFrame) -> Registry:
    """The registry without any identifier or event of the given persons."""
    ids = person_ids.select("person_id").distinct()
    return Registry(
        identifiers=registry.identifiers.join(ids, "person_id", "left_anti").select(*IDENTIFIER_COLUMNS),
        events=registry.events.join(ids, "person_id", "left_anti").select(*EVENT_COLUMNS),
    )


def _violations(
    table: DataFrame, name: str, rules: dict[str, Column], unique: str, key: list[str], keyed: Column | None = None
) -> DataFrame:
    """Rows that break each rule, and rows that share their key, in one scan of the table.

    ``rules`` maps a rule to what breaks it.  ``keyed`` tells by the key which
    rows must be unique; without it all must.
    """
    groups = table.groupBy(*key).agg(F.count("*").alias("_rows"), *[F.count_if(broken).alias(r) for r, broken in rules.items()])
    repeated = F.col("_rows") > 1
    totals = groups.agg(
        *[F.sum(r).alias(r) for r in rules],
        F.sum(F.when(repeated if keyed is None else repeated & keyed, F.col("_rows"))).alias(unique),
    )
    counts = [
        F.struct(F.lit(r).alias("rule"), F.lit(name).alias("table_name"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations"))
        for r in (*rules, unique)
    ]
    return totals.select(F.inline(F.array(*counts)))


def _any_null(*columns: str) -> Column:
    return reduce(or_, [F.col(c).isNull() for c in columns])


def audit_constraints(
    identifiers: DataFrame,
    events: DataFrame,
    metrics: DataFrame,
    names: tuple[str, str, str] = ("reg_identifiers", "reg_events", "endpoint_metrics"),
) -> DataFrame:
    """Violations per declared rule of the registry and the counters; 0 when clean.

    ``names`` label the three tables in the output.  Each table is read once.
    """
    c = F.col
    event_rules = {
        "events_not_null": _any_null("person_id", "event_type", "method", "event_date", "raises_alert"),
        "events_method_enum": c("method").isNotNull() & ~c("method").isin(*METHODS),
        "events_source_enum": c("source_system").isNotNull() & ~c("source_system").isin(*SOURCE_SYSTEMS),
        "events_provenance_paired": c("source_system").isNull() != c("source_record_id").isNull(),
    }
    identifier_rules = {"identifiers_not_null": _any_null("person_id", "id_type", "id_value")}
    metric_key = ["endpoint", "event_type", "method", "day"]
    metric_rules = {"metrics_not_null": _any_null(*metric_key, "calls", "positives", "updated_at")}
    return (
        _violations(identifiers, names[0], identifier_rules, "identifiers_unique", ["id_type", "id_value"])
        .unionByName(_violations(
            events, names[1], event_rules, "events_key_unique",
            ["person_id", "event_type", "method", "source_system", "source_record_id"],
            c("source_system").isNotNull() & c("source_record_id").isNotNull(),
        ))
        .unionByName(_violations(metrics, names[2], metric_rules, "metrics_key_unique", metric_key))
    )
