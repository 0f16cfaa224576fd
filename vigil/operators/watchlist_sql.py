"""Reference SQL (DuckDB) for the watchlist checks."""

_METHOD_ORDER = (
    "list_position(['n_a', 'modelo_semantica_explicita', 'modelo_classificacao_provavel', 'notificacao_sinan'], m)"
)

MATCH_CTE = """
registered AS (SELECT person_id FROM reg_identifiers UNION SELECT person_id FROM reg_events),
sheet AS (
    SELECT row_id, nome, nome_encontrado, id_pessoa,
           CAST(CASE WHEN trim(id_pessoa) = '' THEN NULL ELSE id_pessoa END AS BIGINT) AS person_key
    FROM watchlist
),
matched AS (
    SELECT s.row_id, s.person_key, s.person_key IN (SELECT person_id FROM registered) AS person_found,
           e.method, e.raises_alert, e.person_id IS NOT NULL AS has_event
    FROM sheet s LEFT JOIN reg_events e ON e.person_id = s.person_key
)"""

SUMMARY_CTE = f"""
summary AS (
    SELECT row_id, count(*) FILTER (WHERE has_event) AS n_events, bool_or(raises_alert) AS in_alert,
           nullif(list_sort(list(DISTINCT method) FILTER (WHERE raises_alert AND method IS NOT NULL)), []) AS w,
           nullif(list_sort(list(DISTINCT method) FILTER (WHERE NOT raises_alert AND method IS NOT NULL)), []) AS wo
    FROM matched GROUP BY row_id
),
summary_sorted AS (
    SELECT row_id, n_events, in_alert,
           list_sort(list_transform(w, lambda m: [coalesce({_METHOD_ORDER}, 99)::VARCHAR, m]))
               .list_transform(lambda p: p[2]) AS methods_with_alert,
           list_sort(list_transform(wo, lambda m: [coalesce({_METHOD_ORDER}, 99)::VARCHAR, m]))
               .list_transform(lambda p: p[2]) AS methods_without_alert
    FROM summary
)"""

MATCHED_ROWS = f"WITH {MATCH_CTE} SELECT row_id, person_key, coalesce(person_found, FALSE) AS person_found, method, raises_alert FROM matched"
ALERT_SUMMARY = f"WITH {MATCH_CTE}, {SUMMARY_CTE} SELECT * FROM summary_sorted"

STATUS_CTE = """
status AS (
    SELECT s.row_id,
           CASE WHEN s.person_key IS NULL THEN 'blank_id'
                WHEN NOT coalesce(s.person_key IN (SELECT person_id FROM registered), FALSE) THEN 'not_found'
                WHEN m.n_events = 0 THEN 'no_event'
                WHEN m.in_alert THEN 'alert'
                ELSE 'no_alert' END AS status
    FROM sheet s JOIN summary_sorted m ON m.row_id = s.row_id
)"""

STATUSES = f"WITH {MATCH_CTE}, {SUMMARY_CTE}, {STATUS_CTE} SELECT * FROM status"

STATUS_REPORT = f"""WITH {MATCH_CTE}, {SUMMARY_CTE}, {STATUS_CTE}
SELECT s.row_id, s.nome, s.nome_encontrado, s.id_pessoa, m.in_alert, m.methods_with_alert,
       m.methods_without_alert, st.status
FROM sheet s JOIN summary_sorted m ON m.row_id = s.row_id JOIN status st ON st.row_id = s.row_id
ORDER BY TRY_CAST(s.row_id AS BIGINT) ASC NULLS LAST, s.row_id"""
