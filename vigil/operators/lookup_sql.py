"""Reference SQL (DuckDB) for request parsing, resolution and alert choice."""

from vigil.operators.staging_sql import strip

PARSED_CTE = """
lookups AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM api_requests
        WHERE method = 'POST' AND starts_with(path, '/api/v1/relacao/')
    ) WHERE rn = 1
),
docs AS (
    SELECT request_id, path, CASE WHEN json_valid(try(decode(body))) THEN try(decode(body)) END AS doc
    FROM lookups
),
parsed AS (
    SELECT request_id, path AS endpoint, substr(path, 17) AS event_type,
           coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.identificadores') = 'ARRAY'
                    AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.identificadores[*]'), lambda e:
                        coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.tipo') = 'VARCHAR'
                                 AND json_type(e, '$.valor') = 'VARCHAR', FALSE))), TRUE), FALSE) AS parsed,
           json_extract(doc, '$.identificadores[*]') AS items
    FROM docs
),
requests AS (
    SELECT request_id, endpoint, event_type, parsed,
           CASE WHEN parsed THEN list_transform(items, lambda e: {
               'id_type': json_extract_string(e, '$.tipo'),
               'id_value': CASE WHEN json_extract_string(e, '$.tipo') IN ('cpf', 'cns')
                                THEN regexp_replace(json_extract_string(e, '$.valor'), '\\P{Nd}', '', 'g')
                                ELSE """ + strip("json_extract_string(e, '$.valor')") + """ END}) END AS identifiers
    FROM parsed
),
validated AS (
    SELECT request_id, event_type, identifiers,
           CASE WHEN event_type <> 'violencia' THEN 'event_type'
                WHEN NOT parsed THEN 'body'
                WHEN len(identifiers) < 1 OR len(identifiers) > 10 THEN 'count' END AS reason
    FROM requests
)"""

PARSED_REQUESTS = f"WITH {PARSED_CTE} SELECT * FROM requests"
VALIDATED_REQUESTS = f"WITH {PARSED_CTE} SELECT request_id, reason IS NULL AS valid, reason FROM validated"

RESOLVED_CTE = """
pairs AS (
    SELECT DISTINCT request_id, p.id_type, p.id_value
    FROM (SELECT request_id, unnest(identifiers) AS p FROM validated WHERE reason IS NULL)
    WHERE p.id_value <> ''
),
resolved AS (
    SELECT v.request_id,
           coalesce((SELECT list_sort(list(DISTINCT r.person_id)) FROM pairs q
                     JOIN reg_identifiers r ON r.id_type = q.id_type AND r.id_value = q.id_value
                     WHERE q.request_id = v.request_id), []) AS person_ids
    FROM validated v WHERE v.reason IS NULL
)"""

RESOLVED_REQUESTS = f"WITH {PARSED_CTE}, {RESOLVED_CTE} SELECT * FROM resolved"
RESOLUTION_CLASSES = f"""WITH {PARSED_CTE}, {RESOLVED_CTE}
SELECT request_id,
       CASE len(person_ids) WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS resolution,
       CASE WHEN len(person_ids) = 1 THEN person_ids[1] END AS person_id,
       CASE WHEN len(person_ids) > 1 THEN person_ids END AS conflict_ids
FROM resolved"""

ELIGIBLE_CTE = """
eligible AS (
    SELECT * FROM reg_events
    WHERE event_type = 'violencia' AND raises_alert AND method IS NOT NULL AND method <> 'n_a'
)"""

BEST_CTE = """
best AS (
    SELECT person_id, event_type, method, event_date, source_system, source_record_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY person_id
            ORDER BY CASE method WHEN 'notificacao_sinan' THEN 0 WHEN 'modelo_semantica_explicita' THEN 1 ELSE 2 END,
                     event_date DESC, source_record_id DESC NULLS LAST, source_system ASC NULLS LAST) AS rn
        FROM eligible
    ) WHERE rn = 1
)"""

ELIGIBLE_ALERTS = f"WITH {ELIGIBLE_CTE} SELECT * FROM eligible"
BEST_ALERTS = f"WITH {ELIGIBLE_CTE}, {BEST_CTE} SELECT * FROM best"

IDENTIFIER_ALERTS = f"""WITH {ELIGIBLE_CTE}, {BEST_CTE}
SELECT i.id_type, i.id_value, i.person_id, b.method IS NOT NULL AS related,
       b.method, b.event_date, b.source_system, b.source_record_id
FROM (SELECT DISTINCT id_type, id_value, person_id FROM reg_identifiers WHERE id_value <> '') i
LEFT JOIN best b ON b.person_id = i.person_id"""
