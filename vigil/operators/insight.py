"""What the registry, the evidence and the request log say about each other."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.clients import client_digest
from vigil.operators.lookup import eligible_alerts, resolve_identifiers, validate_requests
from vigil.schemas import CLASSIFIER, NOTIFICATION, SEMANTIC

ANSWER_FIELDS = ("status", "method", "event_date", "source_system", "source_record_id")


def facility_rollout(
    cohort: DataFrame, facilities: DataFrame, evidence: DataFrame, identifiers: DataFrame, codes: tuple[int, ...]
) -> DataFrame:
    """Per facility code, the exportable persons seen there and those the export would gain by listing it.

    Exportable persons have evidence and an identifier.  Each person is
    reduced to one row per code before anything is counted.
    """
    coded = facilities.filter(F.col("facility_code").isNotNull()).select("facility_id", "facility_code").distinct()
    seen = (
        cohort.join(coded, "facility_id").select("person_id", "facility_code").distinct()
        .join(evidence.select("person_id"), "person_id", "left_semi")
        .join(identifiers.select("person_id"), "person_id", "left_semi")
    )
    listed = F.col("facility_code").isin(*codes)
    exported = seen.filter(listed).select("person_id", F.lit(True).alias("exported")).distinct()
    counts = seen.join(exported, "person_id", "left").groupBy("facility_code").agg(
        F.count("*").alias("persons"), F.count_if(F.col("exported").isNull()).alias("added_persons")
    )
    return coded.select("facility_code").distinct().join(counts, "facility_code", "left").select(
        "facility_code", listed.alias("listed"),
        *(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("persons", "added_persons")),
    )


def model_lead_time(evidence: DataFrame) -> DataFrame:
    """For either violence model, how its first finding of a person compares with the first notification."""
    models = (SEMANTIC, CLASSIFIER)

    def first(method: str) -> Column:
        return F.min(F.when(F.col("method") == method, F.col("event_date")))

    persons = evidence.groupBy("person_id").agg(
        first(NOTIFICATION).alias("notified_at"), *(first(model).alias(model) for model in models)
    )

    def figures(model: str) -> Column:
        lead = F.datediff("notified_at", model)  # null unless both dates are there
        return F.struct(
            F.lit(model).alias("method"),
            F.count(model).alias("persons"),
            F.count(lead).alias("notified"),
            F.count_if(lead > 0).alias("earlier"),
            F.median(lead).alias("median_lead_days"),
            F.count("notified_at").alias("all_notified"),
        )

    return persons.agg(F.array(*map(figures, models)).alias("models")).select(F.inline("models"))


def reconcile_registry(assembled: DataFrame, events: DataFrame, since: date) -> DataFrame:
    """Per person and method, whether the registry's latest alert agrees with today's evidence.

    ``since`` is the day the evidence starts; older alerts have nothing to be compared with.
    """
    keys = ["person_id", "method"]
    upstream = assembled.groupBy(*keys).agg(F.max("event_date").alias("upstream_date"))
    alerts = eligible_alerts(events).filter(F.col("event_date") >= F.lit(since))
    registry = alerts.groupBy(*keys).agg(F.max("event_date").alias("registry_date"))
    ours, theirs = F.col("registry_date"), F.col("upstream_date")
    status = (
        F.when(ours.isNull(), "missing").when(theirs.isNull(), "unsupported")
        .when(ours == theirs, "same").when(ours < theirs, "outdated").otherwise("ahead")
    )
    return upstream.join(registry, keys, "full").select(*keys, "upstream_date", "registry_date", status.alias("status"))


def person_access(requests: DataFrame, parsed: DataFrame, identifiers: DataFrame, events: DataFrame) -> DataFrame:
    """Per registered person and API client, the lookups that matched the person and the alerts disclosed.

    ``requests`` are the authorised lookups, once each, and ``parsed`` their
    parsed bodies.  Clients appear as digests, since their keys are credentials.
    """
    valid = validate_requests(parsed).filter("valid")
    matched = resolve_identifiers(valid, identifiers).select(
        "request_id", (F.size("person_ids") == 1).alias("single"), F.explode("person_ids").alias("person_id")
    )
    lookups = matched.join(requests.select("request_id", "received_at", client_digest().alias("client")), "request_id")
    # One row per person and client before the registry's alerts are met.
    counts = lookups.groupBy("person_id", "client").agg(
        F.count("*").alias("lookups"), F.count_if("single").alias("answered"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
    )
    alerted = eligible_alerts(events).select("person_id", F.lit(True).alias("alerted")).distinct()
    disclosed = F.when(F.col("alerted"), F.col("answered")).otherwise(F.lit(0).cast("bigint"))
    return counts.join(alerted, "person_id", "left").select(
        "person_id", "client", "lookups", disclosed.alias("disclosed"), "first_at", "last_at"
    )


def changed_answers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Requests whose answer differs between two runs of the same lookups."""
    old, new = before.alias("old"), after.alias("new")
    same = F.lit(True)
    for field in ANSWER_FIELDS:
        same = same & F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}"))
    shown = [
        F.col(f"{side}.{field}").alias(f"{field}_{suffix}")
        for field in ("status", "method", "event_date") for side, suffix in (("old", "before"), ("new", "after"))
    ]
    joined = old.join(new, F.col("old.request_id") == F.col("new.request_id"))
    return joined.filter(~same).select("old.request_id", "old.requested_at", *shown)


def compare_indexes(today: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per identifier of either alert index, its entry in ``fresh`` and what clients would learn differently.

    Another person behind an identifier is no change, as clients never see it.
    """
    pair, shown = ["id_type", "id_value"], ["method", "event_date", "source_system", "source_record_id"]
    old = today.select(*pair, F.struct(*shown).alias("_old"))
    new = fresh.select(*pair, "person_id", *shown, F.struct(*shown).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
        .when(F.col("_old").eqNullSafe(F.col("_new")), "same").otherwise("changed")
    )
    return old.join(new, pair, "full").select(*pair, "person_id", *shown, change.alias("change"))
