"""Jobs that follow persons, clients and answers over time, each a function of ``(spark, tables_dir)``.

They read the same folder of tables as ``vigil.jobs`` and share its settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.jobs import EXPORT_PARAMS, LOAD_TIME, service_policy
from vigil.operators import care, clients, export, history, identity
from vigil.operators.lookup import answer_requests, identifier_alert_index, index_changes, parse_lookup_rows
from vigil.plans.export import shared_cohort
from vigil.plans.load import load_results
from vigil.plans.lookup import authorised
from vigil.plans.rebuild import rebuild_registry
from vigil.session import work_dir
from vigil.sources.alert_index import read_alert_index, refresh_alert_index, write_alert_index
from vigil.sources.registry import Registry
from vigil.sources.tables import read_linkage, read_registry, read_table


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back: computed once, and safe from lost executors."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookups_of(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The authorised lookups of the request log, once each, and their parsed bodies."""
    requests = authorised(read_table(spark, tables_dir, "api_requests"), service_policy())
    return requests, parse_lookup_rows(requests)


def duplicate_person_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids that share identifiers, by the registry or the waiting result files, grouped for settlement."""
    registry = read_registry(spark, tables_dir)
    holdings = identity.known_holdings(read_table(spark, tables_dir, "result_rows"), registry.identifiers)
    return identity.duplicate_person_groups(holdings, registry.events)


def _past_answers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, Registry, DataFrame, DataFrame]:
    root = work_dir(spark, "past-answers")
    registry = read_registry(spark, tables_dir)
    requests, parsed = lookups_of(spark, tables_dir)
    parsed = _stored(parsed, f"{root}/requests")
    past = _stored(history.alert_history(registry.events), f"{root}/alerts")
    return requests, parsed, registry, past, history.answers_as_of(parsed, registry, past)


def answers_at_request_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each lookup was answered when it came, and whether today's registry would answer otherwise."""
    _, parsed, registry, _, then = _past_answers(spark, tables_dir)
    fields = ("status", "method", "event_date", "source_system", "source_record_id")
    now = answer_requests(parsed, registry.identifiers, registry.events).select(
        "request_id", F.struct(*fields).alias("_now")
    )
    return then.join(now, "request_id").withColumn("differs", ~F.struct(*fields).eqNullSafe(F.col("_now"))).drop("_now")


def late_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups answered negative whose person got an alert within 30 days afterwards."""
    requests, parsed, registry, past, answers = _past_answers(spark, tables_dir)
    found = history.late_alerts(answers, parsed, registry, past)
    named = requests.select("request_id", clients.client_digest().alias("client"))
    return found.join(named, "request_id").select(
        "request_id", "client", "requested_at", "alert_at", "method", "event_date"
    )


def client_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each API client's lookups in sessions, with the number of persons each session went through."""
    matched = clients.matched_lookups(*lookups_of(spark, tables_dir), read_registry(spark, tables_dir))
    return clients.client_sessions(_stored(matched, work_dir(spark, "sessions") + "/lookups"))


def client_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons looked up per API client and day, week or month, from stored daily summaries without ids."""
    matched = clients.matched_lookups(*lookups_of(spark, tables_dir), read_registry(spark, tables_dir))
    summaries = _stored(clients.daily_reach(matched), work_dir(spark, "reach") + "/days")
    return clients.client_reach(summaries)


def care_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of care that many persons went through before their first violence notification."""
    with shared_cohort(read_linkage(spark, tables_dir), EXPORT_PARAMS) as (link, cohort):
        notifications = export.notification_evidence(cohort, link.source_records)
        notified = notifications.select("person_id").distinct().count()
        contacts = care.care_before_notification(cohort, link.source_records, notifications)
        return care.care_paths(contacts, notified)


def overmerged_persons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linkage persons who are really several people, and alerts that would disclose somebody else's evidence."""
    path = work_dir(spark, "overmerged") + "/groups"
    with shared_cohort(read_linkage(spark, tables_dir), EXPORT_PARAMS) as (link, cohort):
        evidence = export.evidence_records(cohort, link.source_records, link.record_labels, link.label_kinds)
        alerted = export.assemble_alerts(link, EXPORT_PARAMS, cohort).select("person_id")
        return _stored(identity.overmerged_persons(cohort, link.source_records, evidence, alerted), path)


def rebuild_registry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A registry built anew from the linkage records, compared with today's for each identifier."""
    root = work_dir(spark, "rebuilt")
    return rebuild_registry(
        spark, read_linkage(spark, tables_dir), read_registry(spark, tables_dir), root, LOAD_TIME, EXPORT_PARAMS
    )


def refresh_alert_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries of the stored identifier alert index that a load of the waiting files changes, once put in place."""
    root = work_dir(spark, "alert-index")
    registry = read_registry(spark, tables_dir)
    write_alert_index(identifier_alert_index(registry.identifiers, registry.events), f"{root}/index")
    outcome = load_results(read_table(spark, tables_dir, "result_rows"), registry, LOAD_TIME)
    index = read_alert_index(spark, f"{root}/index")
    changes = _stored(index_changes(index, registry, outcome.identifiers, outcome.events), f"{root}/changes")
    outcome.release()
    refresh_alert_index(spark, f"{root}/index", changes)
    return changes
