"""Reference SQL (DuckDB) for registry maintenance and the rule audit."""

REGISTERED_PERSONS = """
SELECT person_id, min(created_at) AS created_at, sum(i) AS n_identifiers, sum(e) AS n_events FROM (
    SELECT person_id, created_at, 1 AS i, 0 AS e FROM reg_identifiers
    UNION ALL
    SELECT person_id, created_at, 0 AS i, 1 AS e FROM reg_events
) GROUP BY person_id"""

UPGRADED_EVENTS = """
SELECT person_id, event_type, coalesce(method, 'n_a') AS method, event_date, source_system, source_record_id,
       coalesce(raises_alert, FALSE) AS raises_alert, created_at
FROM reg_events"""

DEDUPLICATED_EVENTS = """
SELECT person_id, event_type, method, event_date, source_system, source_record_id, raises_alert, created_at
FROM reg_events WHERE source_system IS NOT NULL OR source_record_id IS NOT NULL
UNION ALL
SELECT person_id, event_type, method, event_date, NULL, NULL, raises_alert, min(created_at)
FROM reg_events WHERE source_system IS NULL AND source_record_id IS NULL
GROUP BY person_id, event_type, method, event_date, raises_alert"""

RULE_VIOLATIONS = """
SELECT 'identifiers_not_null' AS rule, 'reg_identifiers' AS table_name,
       count(*) FILTER (WHERE person_id IS NULL OR id_type IS NULL OR id_value IS NULL) AS violations
FROM reg_identifiers
UNION ALL
SELECT 'identifiers_unique', 'reg_identifiers', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM reg_identifiers GROUP BY id_type, id_value HAVING count(*) > 1)
UNION ALL
SELECT 'events_not_null', 'reg_events', count(*) FILTER (WHERE person_id IS NULL OR event_type IS NULL
       OR method IS NULL OR event_date IS NULL OR raises_alert IS NULL) FROM reg_events
UNION ALL
SELECT 'events_method_enum', 'reg_events', count(*) FILTER (WHERE method IS NOT NULL AND method NOT IN
       ('n_a', 'modelo_semantica_explicita', 'modelo_classificacao_provavel', 'notificacao_sinan')) FROM reg_events
UNION ALL
SELECT 'events_source_enum', 'reg_events', count(*) FILTER (WHERE source_system IS NOT NULL AND source_system NOT IN
       ('e-SUS APS', 'Sinan - Violências')) FROM reg_events
UNION ALL
SELECT 'events_provenance_paired', 'reg_events',
       count(*) FILTER (WHERE (source_system IS NULL) <> (source_record_id IS NULL)) FROM reg_events
UNION ALL
SELECT 'events_key_unique', 'reg_events', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM reg_events WHERE source_system IS NOT NULL AND source_record_id IS NOT NULL
    GROUP BY person_id, event_type, method, source_system, source_record_id HAVING count(*) > 1)
UNION ALL
SELECT 'metrics_not_null', 'endpoint_metrics', count(*) FILTER (WHERE endpoint IS NULL OR event_type IS NULL
       OR method IS NULL OR day IS NULL OR calls IS NULL OR positives IS NULL OR updated_at IS NULL)
FROM endpoint_metrics
UNION ALL
SELECT 'metrics_key_unique', 'endpoint_metrics', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM endpoint_metrics GROUP BY endpoint, event_type, method, day HAVING count(*) > 1)"""
