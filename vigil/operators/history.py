"""Answers from the registry as it stood at an earlier moment.

A registry only grows, and each of its rows says when it was registered.  So a
person's best alert changes at few moments; :func:`alert_history` lists them, and
a question about any moment is a join with the stretch of time around it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.lookup import answer_columns, eligible_alerts, method_rank, request_pairs
from vigil.schemas import VIOLENCE
from vigil.sources.registry import Registry

ALERT_FIELDS = ("method", "event_date", "source_system", "source_record_id")


def _last_first(text: Column) -> Column:
    """A text that sorts in the opposite order; null stays null."""
    return F.concat(F.translate(F.hex(F.encode(text, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("~"))


def _standing() -> Column:
    """Greatest for the event that ``best_alert`` prefers, with the event's own fields behind."""
    return F.struct(
        (-method_rank(F.col("method"))).alias("rank"), F.col("event_date").alias("date"),
        F.col("source_record_id").alias("record"), _last_first(F.col("source_system")).alias("system"), *ALERT_FIELDS,
    )


def alert_history(events: DataFrame, event_type: str = VIOLENCE) -> DataFrame:
    """Per person, which alert was the best from when (``since``) until when (``until``, null: still).

    ``first_since`` is when the person's first alert was registered.  Events that
    were registered together are reduced to the best one before a person's
    history is put in order.
    """
    steps = eligible_alerts(events, event_type).groupBy("person_id", "created_at").agg(F.max(_standing()).alias("best"))
    person = Window.partitionBy("person_id")
    so_far = F.max("best").over(person.orderBy("created_at"))
    running = steps.select("person_id", "created_at", so_far.alias("best"))
    before = F.lag("best").over(person.orderBy("created_at"))
    changes = running.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("best")))
    return changes.select(
        "person_id", F.col("created_at").alias("since"),
        F.lead("created_at").over(person.orderBy("created_at")).alias("until"),
        F.min("created_at").over(person).alias("first_since"),
        *(F.col(f"best.{name}").alias(name) for name in ALERT_FIELDS),
    )


def _matches(parsed: DataFrame, identifiers: DataFrame, event_types, max_ids: int) -> DataFrame:
    """One row per request: ``matches`` lists its persons, each with the moment from which it matched."""
    known = identifiers.where("id_value != ''").groupBy("id_type", "id_value", "person_id").agg(
        F.min("created_at").alias("known_at")
    )
    persons = (
        request_pairs(parsed, event_types, max_ids)
        .join(known, ["id_type", "id_value"], "left")
        .groupBy("request_id", "requested_at", "endpoint", "event_type", "valid", "person_id")
        .agg(F.min("known_at").alias("known_at"))
    )
    match = F.when(F.col("person_id").isNotNull(), F.struct("known_at", "person_id"))
    return persons.groupBy("request_id").agg(
        *(F.first(name).alias(name) for name in ("requested_at", "endpoint", "event_type", "valid")),
        F.array_sort(F.collect_list(match)).alias("matches"),
    )


def answers_as_of(
    parsed: DataFrame, registry: Registry, history: DataFrame, event_type: str = VIOLENCE, max_ids: int = 10
) -> DataFrame:
    """The answers of ``answer_requests``, each from the registry as it stood when the request came.

    ``history`` is :func:`alert_history` of the registry's events, stored before
    if many requests ask for the same person.
    """
    then = F.filter("matches", lambda match: match["known_at"] <= F.col("requested_at"))
    asked = _matches(parsed, registry.identifiers, (event_type,), max_ids).withColumn(
        "person_ids", F.transform(then, lambda match: match["person_id"])
    )
    # Requests without a single person get a key that no person has, so they spread evenly.
    single = F.col("valid") & (F.size("person_ids") == 1)
    asked = asked.withColumn("_person", F.when(single, F.col("person_ids")[0]).otherwise(-1 - F.col("request_id")))
    alerts = history.select(
        F.col("person_id").alias("_person"), "since", "until", F.col("method").alias("a_method"),
        F.col("event_date").alias("a_date"), F.col("source_system").alias("a_system"),
        F.col("source_record_id").alias("a_record"),
    )
    at = F.col("requested_at")
    during = (at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until")))
    joined = asked.join(alerts, (asked["_person"] == alerts["_person"]) & during & single, "left")
    return answer_columns(joined, F.col("since").isNotNull())


def late_alerts(
    answers: DataFrame, parsed: DataFrame, registry: Registry, history: DataFrame,
    within: timedelta = timedelta(days=30), event_type: str = VIOLENCE, max_ids: int = 10,
) -> DataFrame:
    """Requests that were answered negative and would have been positive at a later moment, at most ``within`` after.

    ``answers`` are those of :func:`answers_as_of`.  A request turns positive once
    one of its persons is known and has an alert, unless another person has come
    to match it by then.
    """
    negative = answers.where("status = 'negative'").select("request_id")
    asked = _matches(parsed, registry.identifiers, (event_type,), max_ids).join(negative, "request_id", "left_semi")
    first, second = F.get("matches", F.lit(0)), F.get("matches", F.lit(1))
    asked = asked.where(F.size("matches") > 0).select(
        "request_id", "requested_at", first["person_id"].alias("person_id"), first["known_at"].alias("known_at"),
        second["known_at"].alias("conflict_at"),
    )
    alert_at = F.greatest("known_at", "first_since")
    found = asked.join(history, "person_id").withColumn("alert_at", alert_at).where(
        (F.col("alert_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("alert_at") < F.col("until")))
        & (F.col("conflict_at").isNull() | (F.col("alert_at") < F.col("conflict_at")))
        & (F.col("alert_at") <= F.col("requested_at") + F.lit(within))
    )
    return found.select("request_id", "requested_at", "alert_at", "method", "event_date")
