"""Jobs over a folder of tables, one per query, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet file per table (``link_records.parquet``,
``result_rows.parquet``, ``reg_events.parquet`` ...).  Jobs that write
(exports, loads, counters, streams) write under a fresh folder inside the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
The defaults below are the deployment's settings: report start, alert
facility codes, canary rows.  API keys and the signing secret are never
stored here; :func:`service_policy` takes them from the environment.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import export as ex
from vigil.operators import insight, lookup, metrics, registry_ops, request_auth, staging, watchlist
from vigil.operators.export import CanaryRow, ExportParams
from vigil.operators.loading import conflict_sample, identifier_conflicts
from vigil.plans.canary import canary_roundtrip
from vigil.plans.export import export_to_file, shared_cohort
from vigil.plans.load import load_results
from vigil.plans.lookup import authorised, lookup_batch, lookup_from_index
from vigil.plans.reports import CounterStore, merge_once, positivity_report, refreshed_counters
from vigil.schemas import CLASSIFIER, PRIMARY_CARE_SYSTEM, SEMANTIC
from vigil.session import work_dir
from vigil.sources.registry import DELTA_SCHEMAS, Registry, read_load_persons, read_loads, registry_growth, write_registry
from vigil.sources.tables import read_linkage, read_registry, read_table

# Stamp given to rows a load inserts, and to counters a merge touches.
LOAD_TIME = datetime(2026, 7, 15, tzinfo=timezone.utc)
MERGE_TIME = datetime(2026, 7, 15, tzinfo=timezone.utc)
EXPORT_AS_OF = date(2026, 7, 1)
EXPORT_PARAMS = ExportParams()
# Canary rows appended to every export: one model hit without provenance and
# one primary-care hit with provenance, on reserved person ids.
CANARIES = [
    CanaryRow(person_id=999000000001, id_value="00000000191", method=CLASSIFIER),
    CanaryRow(person_id=999000000002, id_value="00000000272", method=SEMANTIC,
              source_system=PRIMARY_CARE_SYSTEM, source_record_id=654321),
]


def service_policy() -> request_auth.AuthPolicy:
    """Authentication rules of the API that recorded the request log.

    ``VIGIL_API_KEYS`` holds the accepted keys, separated by commas, and
    ``VIGIL_SIGNING_SECRET`` the secret that requests are signed with.
    """
    return request_auth.AuthPolicy(
        api_keys=tuple(os.environ["VIGIL_API_KEYS"].split(",")),
        secret=os.environ["VIGIL_SIGNING_SECRET"],
        tolerance_seconds=300,
        check_origin=True,
        allowed_origins=("https://painel.example.org",),
        require_hmac=True,
    )


def _cohort(spark, tables_dir):
    link = read_linkage(spark, tables_dir)
    return link, ex.select_cohort(link.records, link.people, EXPORT_PARAMS.cohort)


# Export ---------------------------------------------------------------------

def select_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linkage records of women aged 18 or more, recorded since 2025-01-01."""
    return _cohort(spark, tables_dir)[1]


def facility_visitors_job(spark, tables_dir):
    """Cohort persons with a record at one of the alert facilities."""
    link, cohort = _cohort(spark, tables_dir)
    return ex.facility_visitors(cohort, link.facilities, EXPORT_PARAMS.facility_codes)


def notification_evidence_job(spark, tables_dir):
    """One violence event per violence notification of a cohort record."""
    link, cohort = _cohort(spark, tables_dir)
    return ex.notification_evidence(cohort, link.source_records)


def semantic_evidence_job(spark, tables_dir):
    """Explicit semantic-model hits on primary-care cohort records."""
    link, cohort = _cohort(spark, tables_dir)
    return ex.semantic_evidence(cohort, link.source_records, link.record_labels, link.label_kinds)


def classifier_evidence_job(spark, tables_dir):
    """Probable-violence classifier hits on cohort records, without provenance."""
    link, cohort = _cohort(spark, tables_dir)
    return ex.classifier_evidence(cohort, link.record_labels, link.label_kinds)


def _evidence(spark, tables_dir):
    link, cohort = _cohort(spark, tables_dir)
    return link, cohort, ex.union_evidence(
        ex.notification_evidence(cohort, link.source_records),
        ex.semantic_evidence(cohort, link.source_records, link.record_labels, link.label_kinds),
        ex.classifier_evidence(cohort, link.record_labels, link.label_kinds),
    )


def union_evidence_job(spark, tables_dir):
    """All three evidence branches as one multiset."""
    return _evidence(spark, tables_dir)[2]


def latest_evidence_job(spark, tables_dir):
    """The latest evidence row per person and method."""
    return ex.latest_evidence(_evidence(spark, tables_dir)[2])


def extract_cpf_job(spark, tables_dir):
    """Cohort persons' taxpayer numbers from primary care, trimmed."""
    link, cohort = _cohort(spark, tables_dir)
    return ex.extract_cpf(cohort, link.source_records)


def coalesce_cns_job(spark, tables_dir):
    """Cohort persons' health-card numbers, first present source per record."""
    link, cohort = _cohort(spark, tables_dir)
    return ex.coalesce_cns(cohort, link.source_records)


def union_identifiers_job(spark, tables_dir):
    """Taxpayer and health-card numbers in one long relation."""
    link, cohort = _cohort(spark, tables_dir)
    return ex.union_identifiers(ex.extract_cpf(cohort, link.source_records), ex.coalesce_cns(cohort, link.source_records))


def assemble_results_job(spark, tables_dir):
    """Latest evidence paired with identifiers, for facility visitors."""
    path = work_dir(spark, "assembled") + "/results"
    with shared_cohort(read_linkage(spark, tables_dir), EXPORT_PARAMS) as (link, cohort):
        ex.assemble_alerts(link, EXPORT_PARAMS, cohort).write.parquet(path)
    return spark.read.parquet(path)


def export_alerts_job(spark, tables_dir):
    """The alert export with canaries, written as one result file and read back."""
    path = work_dir(spark, "export") + "/results"
    return export_to_file(spark, read_linkage(spark, tables_dir), path, EXPORT_PARAMS, CANARIES, EXPORT_AS_OF)


def write_result_parquet_job(spark, tables_dir):
    """The export written by many tasks as a set of interchange files, read back unchanged."""
    path = work_dir(spark, "export-set") + "/results"
    linkage = read_linkage(spark, tables_dir)
    return export_to_file(spark, linkage, path, EXPORT_PARAMS, CANARIES, EXPORT_AS_OF, single_file=False)


def canary_roundtrip_job(spark, tables_dir):
    """Export with canaries, load into an empty registry, look the canaries up."""
    work = work_dir(spark, "canary")
    return canary_roundtrip(spark, read_linkage(spark, tables_dir), CANARIES, EXPORT_AS_OF, work, EXPORT_PARAMS)


# Staging --------------------------------------------------------------------

def _rows(spark, tables_dir):
    return read_table(spark, tables_dir, "result_rows")


def filter_loadable_rows_job(spark, tables_dir):
    """Result rows with a person and identifier type exactly cpf or cns."""
    return staging.filter_loadable_rows(_rows(spark, tables_dir))


def normalize_identifiers_job(spark, tables_dir):
    """Identifier values normalised: digits only for cpf and cns."""
    return staging.normalize_identifiers(_rows(spark, tables_dir))


def normalize_event_dates_job(spark, tables_dir):
    """Event date text read as a date, or marked invalid."""
    return staging.normalize_event_dates(_rows(spark, tables_dir))


def null_junk_strings_job(spark, tables_dir):
    """Provenance text stripped, placeholders turned to NULL."""
    return staging.null_junk_strings(_rows(spark, tables_dir))


def normalize_source_system_job(spark, tables_dir):
    """Source-system names cleaned and kept only when allowed."""
    return staging.normalize_source_system(_rows(spark, tables_dir))


def normalize_provenance_job(spark, tables_dir):
    """Provenance kept only as a complete pair."""
    return staging.normalize_provenance(_rows(spark, tables_dir))


def stage_results_job(spark, tables_dir):
    """Typed staged rows with their reject reasons."""
    return staging.stage_results(_rows(spark, tables_dir))


# Loading --------------------------------------------------------------------

def _load(spark, tables_dir, mode="stop"):
    return load_results(_rows(spark, tables_dir), read_registry(spark, tables_dir), LOAD_TIME, mode)


def new_persons_job(spark, tables_dir):
    """Persons of the loaded files not yet registered."""
    return _load(spark, tables_dir).persons


def new_identifiers_job(spark, tables_dir):
    """Identifier pairs first seen in the loaded files, with their first owner."""
    return _load(spark, tables_dir).identifiers


def identifier_conflicts_job(spark, tables_dir):
    """Loaded rows whose identifier belongs to another person."""
    return _load(spark, tables_dir).conflicts


def conflict_sample_job(spark, tables_dir):
    """Up to five conflicts per loaded file."""
    return _load(spark, tables_dir).conflict_sample


def load_conflict_report_job(spark, tables_dir):
    """Distinct identifier conflicts of the load, naming the file on each side."""
    return _load(spark, tables_dir).conflict_report()


def new_events_job(spark, tables_dir):
    """Events the load inserts."""
    return _load(spark, tables_dir).events


def load_summary_job(spark, tables_dir):
    """Per-file and total counts of a load, without writing it."""
    return _load(spark, tables_dir).summary()


def _write_load(spark, tables_dir, mode):
    """Write a load's deltas and, beside them, its failure, conflicts, a sample of these, and the summary returned."""
    registry = read_registry(spark, tables_dir)
    outcome = load_results(_rows(spark, tables_dir), registry, LOAD_TIME, mode)
    root = work_dir(spark, f"load-{mode}")
    write_registry(outcome.persons, outcome.identifiers, outcome.events, root, "load-0001", LOAD_TIME)
    persons = spark.read.schema(DELTA_SCHEMAS["persons"]).parquet(f"{root}/persons")
    identifiers = spark.read.schema(DELTA_SCHEMAS["identifiers"]).parquet(f"{root}/identifiers")
    events = spark.read.schema(DELTA_SCHEMAS["events"]).parquet(f"{root}/events")
    if outcome.quarantine is not None:
        outcome.quarantine.write.parquet(f"{root}/quarantine")
    if outcome.failure_conflicts is not None:
        outcome.failure_conflicts.write.parquet(f"{root}/failure_conflicts")
    outcome.failure_report().write.parquet(f"{root}/failure")
    # Conflicts against the identifiers as written, not a recomputed delta.
    identifier_conflicts(outcome.loaded_rows, registry, identifiers).write.parquet(f"{root}/conflicts")
    conflict_sample(spark.read.parquet(f"{root}/conflicts")).write.parquet(f"{root}/conflict_sample")
    outcome.summary(persons, identifiers, events).write.parquet(f"{root}/summary")
    outcome.release()
    return spark.read.parquet(f"{root}/summary")


def load_results_job(spark, tables_dir):
    """Load result files in path order; a bad file stops the load."""
    return _write_load(spark, tables_dir, "stop")


def load_results_strict_job(spark, tables_dir):
    """Load in strict mode: an identifier conflict fails its file."""
    return _write_load(spark, tables_dir, "strict")


def load_results_quarantine_job(spark, tables_dir):
    """Load with bad files quarantined and every other file loaded."""
    return _write_load(spark, tables_dir, "quarantine")


def load_quarantine_job(spark, tables_dir):
    """Rows of the files a quarantine load sets aside, each with its reject reason."""
    return _load(spark, tables_dir, "quarantine").quarantine


def write_registry_job(spark, tables_dir):
    """Append one load under a load id and count the registry before and after."""
    base = read_registry(spark, tables_dir)
    outcome = load_results(_rows(spark, tables_dir), base, LOAD_TIME)
    root = work_dir(spark, "registry")
    write_registry(outcome.persons, outcome.identifiers, outcome.events, root, "load-0001", LOAD_TIME)
    outcome.release()
    return registry_growth(base, read_loads(spark, root), read_load_persons(spark, root))


# Lookup ---------------------------------------------------------------------

def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "api_requests")


def flag_stale_requests_job(spark, tables_dir):
    """Timestamp headers in seconds and whether each request is stale."""
    return request_auth.flag_stale_requests(_log(spark, tables_dir), service_policy().tolerance_seconds)


def sign_requests_job(spark, tables_dir):
    """Expected HMAC signature of each logged request and whether it matches."""
    return request_auth.sign_requests(_log(spark, tables_dir), service_policy().secret)


def audit_request_auth_job(spark, tables_dir):
    """The authentication verdict of each logged request."""
    return request_auth.audit_request_auth(_log(spark, tables_dir), service_policy())


def parse_requests_job(spark, tables_dir):
    """Lookup request bodies parsed into normalised identifier lists."""
    return lookup.parse_requests(_log(spark, tables_dir)).select(
        "request_id", "endpoint", "event_type", "parsed", "identifiers"
    )


def validate_requests_job(spark, tables_dir):
    """Whether each parsed lookup request is valid, and why not."""
    return lookup.validate_requests(lookup.parse_requests(_log(spark, tables_dir))).select(
        "request_id", "valid", "reason"
    )


def _valid(spark, tables_dir):
    return lookup.validate_requests(lookup.parse_requests(_log(spark, tables_dir))).filter("valid")


def resolve_identifiers_job(spark, tables_dir):
    """Registered persons matching each valid request's identifiers."""
    return lookup.resolve_identifiers(_valid(spark, tables_dir), read_table(spark, tables_dir, "reg_identifiers"))


def classify_resolution_job(spark, tables_dir):
    """Each resolved request as none, one or many persons."""
    return lookup.classify_resolution(resolve_identifiers_job(spark, tables_dir))


def eligible_alerts_job(spark, tables_dir):
    """Registry events able to raise a violence alert."""
    return lookup.eligible_alerts(read_table(spark, tables_dir, "reg_events"))


def best_alert_job(spark, tables_dir):
    """Each person's single best violence alert."""
    return lookup.best_alert(lookup.eligible_alerts(read_table(spark, tables_dir, "reg_events")))


def lookup_batch_job(spark, tables_dir):
    """Answers to every authorised lookup request; also writes the day's counters."""
    answers = lookup_batch(_log(spark, tables_dir), read_registry(spark, tables_dir), service_policy())
    root = work_dir(spark, "lookup")
    answers.write.parquet(f"{root}/answers")
    written = spark.read.parquet(f"{root}/answers")
    metrics.lookup_daily_metrics(written).write.parquet(f"{root}/daily_metrics")
    return written


def _answers(spark, tables_dir):
    return lookup_batch(_log(spark, tables_dir), read_registry(spark, tables_dir), service_policy())


def shape_responses_job(spark, tables_dir):
    """HTTP status and JSON body of each lookup answer."""
    return lookup.shape_responses(_answers(spark, tables_dir))


def identifier_alert_index_job(spark, tables_dir):
    """Every registered identifier with its person's best alert."""
    return lookup.identifier_alert_index(
        read_table(spark, tables_dir, "reg_identifiers"), read_table(spark, tables_dir, "reg_events")
    )


def lookup_from_index_job(spark, tables_dir):
    """Answers to every authorised lookup request, read from a stored identifier alert index."""
    registry = read_registry(spark, tables_dir)
    root = work_dir(spark, "index")
    lookup.identifier_alert_index(registry.identifiers, registry.events).write.parquet(f"{root}/index")
    return lookup_from_index(_log(spark, tables_dir), spark.read.parquet(f"{root}/index"), service_policy())


# Counters and reports -------------------------------------------------------

def _stored_metrics(spark, tables_dir):
    return read_table(spark, tables_dir, "endpoint_metrics")


def lookup_daily_metrics_job(spark, tables_dir):
    """Daily calls and positives from the answered request log."""
    return metrics.lookup_daily_metrics(_answers(spark, tables_dir))


def upgrade_legacy_metrics_job(spark, tables_dir):
    """Stored counters moved to the four-column key."""
    return metrics.upgrade_legacy_metrics(_stored_metrics(spark, tables_dir))


def merge_daily_metrics_job(spark, tables_dir):
    """Stored counters with the answered log's counts added, written and read back."""
    stored = CounterStore.starting_from(metrics.upgrade_legacy_metrics(_stored_metrics(spark, tables_dir)))
    delta = metrics.lookup_daily_metrics(_answers(spark, tables_dir))
    merged = merge_once(stored, delta, f"log until {MERGE_TIME:%Y-%m-%d}", MERGE_TIME)
    return merged.write(work_dir(spark, "counters")).counters


def positivity_overall_job(spark, tables_dir):
    """Overall violence lookup positivity since the report start."""
    return metrics.positivity_overall(_stored_metrics(spark, tables_dir))


def method_distribution_job(spark, tables_dir):
    """Calls and positives per identification method with their shares."""
    return metrics.method_distribution(_stored_metrics(spark, tables_dir))


def positivity_monthly_job(spark, tables_dir):
    """Monthly violence lookup positivity."""
    return metrics.positivity_monthly(_stored_metrics(spark, tables_dir))


def positivity_levels_job(spark, tables_dir):
    """Violence lookup positivity by endpoint, method and month, with every total."""
    return metrics.positivity_levels(_stored_metrics(spark, tables_dir))


def lookup_positivity_report_job(spark, tables_dir):
    """The three reports over counters refreshed with the answered log."""
    root = work_dir(spark, "reports")
    counters = refreshed_counters(_stored_metrics(spark, tables_dir), _answers(spark, tables_dir), MERGE_TIME)
    counters.write.parquet(f"{root}/daily_metrics")
    report = positivity_report(spark.read.parquet(f"{root}/daily_metrics"))
    report.overall.write.parquet(f"{root}/overall")
    report.by_method.write.parquet(f"{root}/by_method")
    report.monthly.write.parquet(f"{root}/monthly")
    return spark.read.parquet(f"{root}/monthly").orderBy("month")


# Registry maintenance -------------------------------------------------------

def registry_persons_job(spark, tables_dir):
    """Registered persons with first stamp and row counts."""
    return registry_ops.registry_persons(read_registry(spark, tables_dir))


def dedupe_registry_events_job(spark, tables_dir):
    """Registry events with reload repeats of unsourced events collapsed."""
    return registry_ops.dedupe_registry_events(read_table(spark, tables_dir, "reg_events"))


def upgrade_legacy_events_job(spark, tables_dir):
    """Registry events with legacy defaults filled in."""
    return registry_ops.upgrade_legacy_events(read_table(spark, tables_dir, "reg_events"))


def audit_constraints_job(spark, tables_dir):
    """Violations of each declared registry and counter rule."""
    return registry_ops.audit_constraints(
        read_table(spark, tables_dir, "reg_identifiers"),
        read_table(spark, tables_dir, "reg_events"),
        _stored_metrics(spark, tables_dir),
    )


# Watchlist ------------------------------------------------------------------

def _sheet(spark, tables_dir):
    return read_table(spark, tables_dir, "watchlist")


def match_watchlist_job(spark, tables_dir):
    """Every sheet row with each event of its registered person."""
    return watchlist.match_watchlist(_sheet(spark, tables_dir), read_registry(spark, tables_dir)).drop("_has_event")


def watchlist_alert_summary_job(spark, tables_dir):
    """Per sheet row: events, any alert, methods with and without alert.

    Summarised per person before meeting the sheet; ``watchlist_alert_summary``
    over ``match_watchlist`` gives the same rows.
    """
    return watchlist.sheet_statuses(_sheet(spark, tables_dir), read_registry(spark, tables_dir)).select(
        "row_id", "n_events", "in_alert", "methods_with_alert", "methods_without_alert"
    )


def watchlist_status_job(spark, tables_dir):
    """Per sheet row, the first matching of the five statuses."""
    return watchlist.sheet_statuses(_sheet(spark, tables_dir), read_registry(spark, tables_dir)).select(
        "row_id", "status"
    )


def verify_watchlist_job(spark, tables_dir):
    """The watchlist status report in row order."""
    return watchlist.verify_watchlist(_sheet(spark, tables_dir), read_registry(spark, tables_dir))



# Streams --------------------------------------------------------------------

def _registry_loader(spark, tables_dir):
    return lambda: read_registry(spark, tables_dir)


def stream_request_audit_job(spark, tables_dir):
    """The request log audited as a stream; one verdict per request id."""
    from vigil.streaming.request_audit import run_request_audit
    from vigil.streaming.sources import stream_table

    return run_request_audit(
        spark, stream_table(spark, tables_dir, "api_requests"), work_dir(spark, "stream-audit"), service_policy()
    )


def stream_lookup_job(spark, tables_dir):
    """Lookup requests answered as a stream against the registry as it stands."""
    from vigil.streaming.lookup import run_lookup
    from vigil.streaming.sources import stream_table

    return run_lookup(
        spark, stream_table(spark, tables_dir, "api_requests"), _registry_loader(spark, tables_dir),
        work_dir(spark, "stream-lookup"), service_policy(),
    )


def stream_daily_metrics_job(spark, tables_dir):
    """Running daily counters fed by the streamed lookup answers."""
    from vigil.streaming.lookup import run_daily_metrics, run_lookup
    from vigil.streaming.sources import stream_table

    root = work_dir(spark, "stream-metrics")
    run_lookup(
        spark, stream_table(spark, tables_dir, "api_requests"), _registry_loader(spark, tables_dir),
        root, service_policy(),
    )
    return run_daily_metrics(spark, root)


# Comparisons ----------------------------------------------------------------

def facility_rollout_job(spark, tables_dir):
    """Per facility code, persons with evidence seen there and the export's gain from listing it."""
    path = work_dir(spark, "rollout") + "/facilities"
    with shared_cohort(read_linkage(spark, tables_dir), EXPORT_PARAMS) as (link, cohort):
        evidence = ex.union_evidence(
            ex.notification_evidence(cohort, link.source_records),
            ex.semantic_evidence(cohort, link.source_records, link.record_labels, link.label_kinds),
            ex.classifier_evidence(cohort, link.record_labels, link.label_kinds),
        )
        identifiers = ex.union_identifiers(
            ex.extract_cpf(cohort, link.source_records), ex.coalesce_cns(cohort, link.source_records)
        )
        insight.facility_rollout(
            cohort, link.facilities, evidence, identifiers, EXPORT_PARAMS.facility_codes
        ).write.parquet(path)
    return spark.read.parquet(path)


def model_lead_time_job(spark, tables_dir):
    """How many days each violence model is ahead of official notifications."""
    return insight.model_lead_time(union_evidence_job(spark, tables_dir))


def reconcile_registry_job(spark, tables_dir):
    """Registry alerts that are missing, out of date or no longer supported by the evidence."""
    events = read_table(spark, tables_dir, "reg_events")
    return insight.reconcile_registry(assemble_results_job(spark, tables_dir), events, EXPORT_PARAMS.cohort.since)


def person_access_report_job(spark, tables_dir):
    """Which API clients looked each registered person up, and how often an alert was disclosed."""
    requests = authorised(_log(spark, tables_dir), service_policy())
    registry = read_registry(spark, tables_dir)
    return insight.person_access(
        requests, lookup.parse_lookup_rows(requests), registry.identifiers, registry.events
    )


def lookup_changes_job(spark, tables_dir):
    """Logged lookups whose answer the waiting result files would change; the registry stays as it is."""
    registry = read_registry(spark, tables_dir)
    outcome = load_results(_rows(spark, tables_dir), registry, LOAD_TIME)
    loaded = Registry(
        identifiers=registry.identifiers.unionByName(outcome.identifiers.select(*registry.identifiers.columns)),
        events=registry.events.unionByName(outcome.events.select(*registry.events.columns)),
    )
    log = _log(spark, tables_dir)
    path = work_dir(spark, "lookup-changes") + "/requests"
    before, after = (lookup_batch(log, state, service_policy()) for state in (registry, loaded))
    insight.changed_answers(before, after).write.parquet(path)
    outcome.release()
    return spark.read.parquet(path)
