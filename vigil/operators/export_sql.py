"""Reference SQL (DuckDB) for the export operators, over tables registered by name.

Written from the rules each operator states, as an independent check of
the DataFrame plans; tests compare the two.
"""

# Cohort: women aged 18 or more, recorded on or after 2025-01-01 UTC.
COHORT_CTE = """
cohort AS (
    SELECT r.record_id, r.person_id, r.facility_id,
           CAST(r.recorded_at AT TIME ZONE 'UTC' AS DATE) AS event_date
    FROM link_records r
    WHERE r.recorded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND r.age >= 18
      AND r.person_id IN (SELECT person_id FROM people WHERE sex = 'F')
)"""

COHORT_RECORDS = f"WITH {COHORT_CTE} SELECT * FROM cohort"

VISITORS_CTE = """
visitors AS (
    SELECT DISTINCT c.person_id
    FROM cohort c JOIN facilities f ON f.facility_id = c.facility_id
    WHERE f.facility_code IN (22187, 28665, 9384324)
)"""

FACILITY_VISITORS = f"WITH {COHORT_CTE}, {VISITORS_CTE} SELECT * FROM visitors"

NOTIFICATION_CTE = """
notification AS (
    SELECT c.person_id, 'violencia' AS event_type, 'notificacao_sinan' AS method, c.event_date,
           'Sinan - Violências' AS source_system, CAST(s.notification_no AS BIGINT) AS source_record_id
    FROM cohort c JOIN source_records s ON s.record_id = c.record_id AND s.source = 'sinan_viol'
)"""

SEMANTIC_CTE = """
semantic AS (
    SELECT c.person_id, 'violencia' AS event_type, 'modelo_semantica_explicita' AS method, c.event_date,
           'e-SUS APS' AS source_system, s.visit_id AS source_record_id
    FROM cohort c
    JOIN source_records s ON s.record_id = c.record_id AND s.source = 'esus_aps'
    JOIN record_labels rl ON rl.record_id = c.record_id
    JOIN label_kinds k ON k.label_id = rl.label_id
    WHERE k.method_type = 'Padrão semântico' AND k.violence_type IS NOT NULL
)"""

CLASSIFIER_CTE = """
classifier AS (
    SELECT c.person_id, 'violencia' AS event_type, 'modelo_classificacao_provavel' AS method, c.event_date,
           CAST(NULL AS VARCHAR) AS source_system, CAST(NULL AS BIGINT) AS source_record_id
    FROM cohort c
    JOIN record_labels rl ON rl.record_id = c.record_id
    JOIN label_kinds k ON k.label_id = rl.label_id
    WHERE k.method_type = 'Classificação' AND k.violence_type IS NOT NULL
)"""

NOTIFICATION_EVENTS = f"WITH {COHORT_CTE}, {NOTIFICATION_CTE} SELECT * FROM notification"
SEMANTIC_EVENTS = f"WITH {COHORT_CTE}, {SEMANTIC_CTE} SELECT * FROM semantic"
CLASSIFIER_EVENTS = f"WITH {COHORT_CTE}, {CLASSIFIER_CTE} SELECT * FROM classifier"

EVIDENCE_CTES = f"""{COHORT_CTE}, {NOTIFICATION_CTE}, {SEMANTIC_CTE}, {CLASSIFIER_CTE},
evidence AS (
    SELECT * FROM notification UNION ALL SELECT * FROM semantic UNION ALL SELECT * FROM classifier
)"""

ALL_EVIDENCE = f"WITH {EVIDENCE_CTES} SELECT * FROM evidence"

LATEST_CTE = """
latest AS (
    SELECT person_id, event_type, method, event_date, source_system, source_record_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY person_id, method
            ORDER BY event_date DESC, source_record_id DESC NULLS LAST) AS rn
        FROM evidence
    ) WHERE rn = 1
)"""

LATEST_EVIDENCE = f"WITH {EVIDENCE_CTES}, {LATEST_CTE} SELECT * FROM latest"

CPF_CTE = """
cpf AS (
    SELECT DISTINCT c.person_id, 'cpf' AS id_type, trim(s.cpf, ' ') AS id_value
    FROM cohort c JOIN source_records s ON s.record_id = c.record_id AND s.source = 'esus_aps'
    WHERE s.cpf IS NOT NULL AND trim(s.cpf, ' ') <> ''
)"""

CNS_CTE = """
first_card AS (
    SELECT c.record_id, c.person_id,
           coalesce(
               max(CASE WHEN s.source = 'esus_aps' THEN s.cns END),
               max(CASE WHEN s.source = 'sinan_viol' THEN s.cns END),
               max(CASE WHEN s.source = 'sinan_iexo' THEN s.cns END),
               max(CASE WHEN s.source = 'sim' THEN s.cns END),
               max(CASE WHEN s.source = 'sih' THEN s.cns END)) AS cns
    FROM cohort c JOIN source_records s ON s.record_id = c.record_id
    GROUP BY c.record_id, c.person_id
),
cns AS (
    SELECT DISTINCT person_id, 'cns' AS id_type, trim(cns, ' ') AS id_value
    FROM first_card WHERE cns IS NOT NULL AND trim(cns, ' ') <> ''
)"""

TAXPAYER_NUMBERS = f"WITH {COHORT_CTE}, {CPF_CTE} SELECT * FROM cpf"
HEALTH_CARD_NUMBERS = f"WITH {COHORT_CTE}, {CNS_CTE} SELECT * FROM cns"

IDENTIFIERS_CTE = """
identifiers AS (SELECT * FROM cpf UNION SELECT * FROM cns)"""

ALL_IDENTIFIERS = f"WITH {COHORT_CTE}, {CPF_CTE}, {CNS_CTE}, {IDENTIFIERS_CTE} SELECT * FROM identifiers"

ASSEMBLED_CTE = """
assembled AS (
    SELECT DISTINCT l.person_id, l.event_type, l.method, l.event_date, i.id_type, i.id_value,
           l.source_system, l.source_record_id, TRUE AS raises_alert
    FROM latest l
    JOIN identifiers i ON i.person_id = l.person_id
    JOIN visitors v ON v.person_id = l.person_id
)"""

ASSEMBLED_RESULTS = (
    f"WITH {EVIDENCE_CTES}, {LATEST_CTE}, {CPF_CTE}, {CNS_CTE}, {IDENTIFIERS_CTE}, {VISITORS_CTE}, "
    f"{ASSEMBLED_CTE} SELECT * FROM assembled"
)
