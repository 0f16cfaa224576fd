"""Each job against reference SQL written independently for DuckDB."""

import pytest

from compare import assert_same_multiset, duck, duck_rows, spark_rows
from vigil import jobs
from vigil.operators import (
    export_sql, insight_sql, loading_sql, lookup_sql, metrics_sql, registry_ops_sql, request_auth_sql,
    staging_sql, watchlist_sql,
)

CASES = {
    "select_cohort": (jobs.select_cohort_job, export_sql.COHORT_RECORDS),
    "facility_visitors": (jobs.facility_visitors_job, export_sql.FACILITY_VISITORS),
    "notification_evidence": (jobs.notification_evidence_job, export_sql.NOTIFICATION_EVENTS),
    "semantic_evidence": (jobs.semantic_evidence_job, export_sql.SEMANTIC_EVENTS),
    "classifier_evidence": (jobs.classifier_evidence_job, export_sql.CLASSIFIER_EVENTS),
    "union_evidence": (jobs.union_evidence_job, export_sql.ALL_EVIDENCE),
    "latest_evidence": (jobs.latest_evidence_job, export_sql.LATEST_EVIDENCE),
    "extract_cpf": (jobs.extract_cpf_job, export_sql.TAXPAYER_NUMBERS),
    "coalesce_cns": (jobs.coalesce_cns_job, export_sql.HEALTH_CARD_NUMBERS),
    "union_identifiers": (jobs.union_identifiers_job, export_sql.ALL_IDENTIFIERS),
    "assemble_results": (jobs.assemble_results_job, export_sql.ASSEMBLED_RESULTS),
    "filter_loadable_rows": (jobs.filter_loadable_rows_job, staging_sql.LOADABLE_ROWS),
    "normalize_identifiers": (jobs.normalize_identifiers_job, staging_sql.NORMALISED_IDENTIFIERS),
    "normalize_event_dates": (jobs.normalize_event_dates_job, staging_sql.NORMALISED_EVENT_DATES),
    "null_junk_strings": (jobs.null_junk_strings_job, staging_sql.CLEANED_PROVENANCE_TEXT),
    "normalize_source_system": (jobs.normalize_source_system_job, staging_sql.CLEANED_SOURCE_SYSTEMS),
    "normalize_provenance": (jobs.normalize_provenance_job, staging_sql.PAIRED_PROVENANCE),
    "stage_results": (jobs.stage_results_job, staging_sql.STAGED_ROWS),
    "new_persons": (jobs.new_persons_job, loading_sql.NEW_PERSONS),
    "new_identifiers": (jobs.new_identifiers_job, loading_sql.NEW_IDENTIFIER_PAIRS),
    "identifier_conflicts": (jobs.identifier_conflicts_job, loading_sql.IDENTIFIER_CONFLICT_ROWS),
    "conflict_sample": (jobs.conflict_sample_job, loading_sql.CONFLICT_SAMPLE_ROWS),
    "load_conflict_report": (jobs.load_conflict_report_job, loading_sql.CONFLICT_REPORT_ROWS),
    "new_events": (jobs.new_events_job, loading_sql.NEW_EVENT_ROWS),
    "load_summary": (jobs.load_summary_job, loading_sql.LOAD_SUMMARY_ROWS),
    "load_results": (jobs.load_results_job, loading_sql.LOAD_SUMMARY_ROWS),
    "parse_requests": (jobs.parse_requests_job, lookup_sql.PARSED_REQUESTS),
    "validate_requests": (jobs.validate_requests_job, lookup_sql.VALIDATED_REQUESTS),
    "resolve_identifiers": (jobs.resolve_identifiers_job, lookup_sql.RESOLVED_REQUESTS),
    "classify_resolution": (jobs.classify_resolution_job, lookup_sql.RESOLUTION_CLASSES),
    "eligible_alerts": (jobs.eligible_alerts_job, lookup_sql.ELIGIBLE_ALERTS),
    "best_alert": (jobs.best_alert_job, lookup_sql.BEST_ALERTS),
    "identifier_alert_index": (jobs.identifier_alert_index_job, lookup_sql.IDENTIFIER_ALERTS),
    "upgrade_legacy_metrics": (jobs.upgrade_legacy_metrics_job, metrics_sql.UPGRADED_COUNTERS),
    "positivity_overall": (jobs.positivity_overall_job, metrics_sql.OVERALL_POSITIVITY),
    "positivity_monthly": (jobs.positivity_monthly_job, metrics_sql.MONTHLY_POSITIVITY),
    "positivity_levels": (jobs.positivity_levels_job, metrics_sql.POSITIVITY_BY_LEVEL),
    "method_distribution": (jobs.method_distribution_job, metrics_sql.METHOD_SHARES),
    "registry_persons": (jobs.registry_persons_job, registry_ops_sql.REGISTERED_PERSONS),
    "upgrade_legacy_events": (jobs.upgrade_legacy_events_job, registry_ops_sql.UPGRADED_EVENTS),
    "dedupe_registry_events": (jobs.dedupe_registry_events_job, registry_ops_sql.DEDUPLICATED_EVENTS),
    "audit_constraints": (jobs.audit_constraints_job, registry_ops_sql.RULE_VIOLATIONS),
    "match_watchlist": (jobs.match_watchlist_job, watchlist_sql.MATCHED_ROWS),
    "watchlist_alert_summary": (jobs.watchlist_alert_summary_job, watchlist_sql.ALERT_SUMMARY),
    "watchlist_status": (jobs.watchlist_status_job, watchlist_sql.STATUSES),
    "verify_watchlist": (jobs.verify_watchlist_job, watchlist_sql.STATUS_REPORT),
    "flag_stale_requests": (jobs.flag_stale_requests_job, request_auth_sql.STALE_FLAGS),
    "facility_rollout": (jobs.facility_rollout_job, insight_sql.FACILITY_GAINS),
    "model_lead_time": (jobs.model_lead_time_job, insight_sql.LEAD_TIMES),
    "reconcile_registry": (jobs.reconcile_registry_job, insight_sql.ALERT_DIFFERENCES),
}

ORDERED = {"verify_watchlist", "positivity_monthly"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = data_root / scale
    job, sql = CASES[name]
    df = job(spark, str(folder))
    got = spark_rows(df, df.columns)
    want = duck_rows(duck(folder), sql, df.columns)
    if name in ORDERED:
        assert got == want, f"{name} order differs"
    else:
        assert_same_multiset(got, want, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_file_is_assembled_rows_plus_canaries(spark, data_root, scale):
    folder = data_root / scale
    df = jobs.export_alerts_job(spark, str(folder))
    cols = df.columns
    got = spark_rows(df, cols)
    renamed = (
        "SELECT person_id AS id_pessoa, event_type AS tipo_evento, method AS metodo_identificacao, "
        "event_date AS data_identificacao, id_type AS tipo_identificador, id_value AS valor_identificador, "
        "source_system AS banco_origem_identificacao, source_record_id AS id_registro_identificacao, "
        f"raises_alert AS gera_alerta FROM ({export_sql.ASSEMBLED_RESULTS})"
    )
    want = duck_rows(duck(folder), renamed, cols)
    for c in jobs.CANARIES:
        want.append((c.person_id, "violencia", c.method, jobs.EXPORT_AS_OF.isoformat(), "cpf", c.id_value,
                     c.source_system, c.source_record_id, True))
    assert_same_multiset(got, want, "export")
    keys = [(r[0], r[2], r[4], r[5]) for r in got]
    assert len(keys) == len(set(keys))


LOAD_CASES = ["new_persons", "new_identifiers", "identifier_conflicts", "conflict_sample", "load_conflict_report",
              "new_events", "load_summary", "stage_results"]


@pytest.mark.parametrize("name", LOAD_CASES)
def test_multi_file_load_matches_reference_sql(spark, data_root, name):
    folder = data_root / "sf0.1"
    job, sql = CASES[name]
    df = job(spark, str(folder))
    assert_same_multiset(spark_rows(df, df.columns), duck_rows(duck(folder), sql, df.columns), name)
