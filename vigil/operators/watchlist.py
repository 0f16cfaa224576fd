"""Watchlist checks: give each sheet row an alert status from the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import must_long
from vigil.schemas import METHODS
from vigil.sources.registry import Registry


def person_key(id_text: Column) -> Column:
    """The sheet's person id as a 64-bit integer; empty is NULL, junk fails."""
    return must_long(F.when(id_text != "", id_text), "watchlist person id")


def match_watchlist(watchlist: DataFrame, registry: Registry) -> DataFrame:
    """Every sheet row with each event of its registered person (or one empty row)."""
    keyed = watchlist.select("row_id", person_key(F.col("id_pessoa")).alias("person_key"))
    found = registry.person_ids().select(F.col("person_id").alias("person_key"), F.lit(True).alias("_found"))
    events = registry.events.select(
        F.col("person_id").alias("person_key"), "method", "raises_alert", F.lit(True).alias("_event")
    )
    return (
        keyed.join(found, "person_key", "left")
        .join(events, "person_key", "left")
        .select(
            "row_id", "person_key",
            F.coalesce(F.col("_found"), F.lit(False)).alias("person_found"),
            "method", "raises_alert", F.coalesce(F.col("_event"), F.lit(False)).alias("_has_event"),
        )
    )


def _enum_sorted(methods: Column) -> Column:
    order = F.array(*[F.lit(m) for m in METHODS])

    def position(m: Column) -> Column:
        p = F.array_position(order, m).cast("int")
        return F.when(p > 0, p).otherwise(F.lit(len(METHODS) + 1))

    sorted_ = F.array_sort(
        methods,
        lambda a, b: F.when(position(a) != position(b), position(a) - position(b))
        .when(a < b, -1).when(a > b, 1).otherwise(0),
    )
    return F.when(F.size(methods) > 0, sorted_)


def _summarise(df: DataFrame, key: str) -> DataFrame:
    flag = F.col("raises_alert")
    return df.groupBy(key).agg(
        F.count_if(F.col("_has_event")).alias("n_events"),
        F.bool_or(flag).alias("in_alert"),
        _enum_sorted(F.collect_set(F.when(flag, F.col("method")))).alias("methods_with_alert"),
        _enum_sorted(F.collect_set(F.when(~flag, F.col("method")))).alias("methods_without_alert"),
    )


def watchlist_alert_summary(matched: DataFrame) -> DataFrame:
    """Per sheet row: event count, any alert, distinct methods with and without."""
    return _summarise(matched, "row_id")


def person_alert_summary(events: DataFrame) -> DataFrame:
    """The same summary per registered person, computed before meeting the sheet.

    Aggregating events per person first keeps the join with the sheet one
    row per person, however many events a person has.
    """
    return _summarise(
        events.select("person_id", "method", "raises_alert", F.lit(True).alias("_has_event")), "person_id"
    )


def _status(blank: Column, found: Column, n_events: Column, in_alert: Column) -> Column:
    return (
        F.when(blank, "blank_id")
        .when(~found, "not_found")
        .when(F.coalesce(n_events, F.lit(0)) == 0, "no_event")
        .when(F.coalesce(in_alert, F.lit(False)), "alert")
        .otherwise("no_alert")
    )


def watchlist_status(matched: DataFrame, summary: DataFrame) -> DataFrame:
    rows = matched.groupBy("row_id").agg(
        F.first("person_key").alias("person_key"), F.bool_or("person_found").alias("person_found")
    )
    joined = rows.join(summary, "row_id", "left")
    return joined.select(
        "row_id",
        _status(F.col("person_key").isNull(), F.col("person_found"), F.col("n_events"), F.col("in_alert")).alias("status"),
    )


def sheet_statuses(watchlist: DataFrame, registry: Registry) -> DataFrame:
    """Each sheet row with its person's summary and status, in no particular order.

    Events are summarised per person first (combined within each task
    before the shuffle), so a person with very many events reaches the
    join with the sheet as one row.
    """
    keyed = watchlist.withColumn("person_key", person_key(F.col("id_pessoa")))
    found = registry.person_ids().select(F.col("person_id").alias("person_key"), F.lit(True).alias("_found"))
    per_person = person_alert_summary(registry.events).withColumnRenamed("person_id", "person_key")
    joined = keyed.join(found, "person_key", "left").join(per_person, "person_key", "left")
    status = _status(
        F.col("person_key").isNull(), F.coalesce(F.col("_found"), F.lit(False)),
        F.col("n_events"), F.col("in_alert"),
    )
    return joined.select(
        "row_id", "nome", "nome_encontrado", "id_pessoa",
        F.coalesce(F.col("n_events"), F.lit(0)).alias("n_events"), "in_alert",
        "methods_with_alert", "methods_without_alert", status.alias("status"),
    )


def verify_watchlist(watchlist: DataFrame, registry: Registry) -> DataFrame:
    """Status report per sheet row, ordered by numeric row id with blanks last."""
    return sheet_statuses(watchlist, registry).select(
        "row_id", "nome", "nome_encontrado", "id_pessoa", "in_alert",
        "methods_with_alert", "methods_without_alert", "status",
    ).orderBy(F.col("row_id").try_cast("bigint").asc_nulls_last(), F.col("row_id").asc_nulls_last())
