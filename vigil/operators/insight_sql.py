"""Reference SQL (DuckDB) for the comparisons of registry, evidence and facilities."""

from vigil.operators.export_sql import (
    ASSEMBLED_CTE, CNS_CTE, CPF_CTE, EVIDENCE_CTES, IDENTIFIERS_CTE, LATEST_CTE, VISITORS_CTE,
)
from vigil.operators.lookup_sql import ELIGIBLE_CTE

FACILITY_GAINS = f"""WITH {EVIDENCE_CTES}, {CPF_CTE}, {CNS_CTE}, {IDENTIFIERS_CTE}, {VISITORS_CTE},
exportable AS (SELECT person_id FROM evidence INTERSECT SELECT person_id FROM identifiers)
SELECT f.facility_code, f.facility_code IN (22187, 28665, 9384324) AS listed,
       count(DISTINCT e.person_id) AS persons,
       count(DISTINCT CASE WHEN e.person_id NOT IN (SELECT person_id FROM visitors) THEN e.person_id END) AS added_persons
FROM facilities f
LEFT JOIN cohort c ON c.facility_id = f.facility_id
LEFT JOIN exportable e ON e.person_id = c.person_id
WHERE f.facility_code IS NOT NULL
GROUP BY f.facility_code"""

LEAD_TIMES = f"""WITH {EVIDENCE_CTES},
firsts AS (SELECT person_id, method, min(event_date) AS day FROM evidence GROUP BY person_id, method),
notices AS (SELECT * FROM firsts WHERE method = 'notificacao_sinan')
SELECT m.method, count(f.person_id) AS persons, count(n.person_id) AS notified,
       count(CASE WHEN f.day < n.day THEN 1 END) AS earlier,
       median(n.day - f.day) AS median_lead_days,
       (SELECT count(*) FROM notices) AS all_notified
FROM (VALUES ('modelo_semantica_explicita'), ('modelo_classificacao_provavel')) m(method)
LEFT JOIN firsts f ON f.method = m.method
LEFT JOIN notices n ON n.person_id = f.person_id
GROUP BY m.method"""

ALERT_DIFFERENCES = f"""WITH {EVIDENCE_CTES}, {LATEST_CTE}, {CPF_CTE}, {CNS_CTE}, {IDENTIFIERS_CTE}, {VISITORS_CTE},
{ASSEMBLED_CTE}, {ELIGIBLE_CTE},
days AS (
    SELECT person_id, method, event_date AS upstream, NULL AS registry FROM assembled
    UNION ALL
    SELECT person_id, method, NULL, event_date FROM eligible WHERE event_date >= DATE '2025-01-01'
),
pairs AS (
    SELECT person_id, method, max(upstream) AS upstream_date, max(registry) AS registry_date
    FROM days GROUP BY person_id, method
)
SELECT *, CASE WHEN registry_date IS NULL THEN 'missing' WHEN upstream_date IS NULL THEN 'unsupported'
               WHEN upstream_date = registry_date THEN 'same'
               WHEN upstream_date > registry_date THEN 'outdated' ELSE 'ahead' END AS status
FROM pairs"""
