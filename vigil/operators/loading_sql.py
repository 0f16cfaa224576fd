"""Reference SQL (DuckDB) for a non-strict load of result_rows into the registry.

Files load in ascending file_name order; a file with a rejected row stops
the load, so only files before the first such file are loaded.
"""

from vigil.operators.staging_sql import STAGED_CTE

LOAD_TIME = "TIMESTAMPTZ '2026-07-15 00:00:00+00'"

LOADED_CTES = f"""{STAGED_CTE},
cutoff AS (
    SELECT coalesce(min(batch_seq), 2147483647) AS first_bad FROM staged WHERE reject_reason IS NOT NULL
),
loaded AS (SELECT * FROM staged WHERE batch_seq < (SELECT first_bad FROM cutoff)),
registered AS (SELECT person_id FROM reg_identifiers UNION SELECT person_id FROM reg_events),
first_owner AS (
    SELECT person_id, id_type, id_value, batch_seq FROM (
        SELECT person_id, id_type, id_value, batch_seq,
               row_number() OVER (PARTITION BY id_type, id_value ORDER BY batch_seq, person_id) AS rn
        FROM loaded WHERE id_value <> ''
    ) WHERE rn = 1
),
new_ids AS (
    SELECT f.person_id, f.id_type, f.id_value, f.batch_seq, {LOAD_TIME} AS created_at
    FROM first_owner f
    WHERE NOT EXISTS (SELECT 1 FROM reg_identifiers r WHERE r.id_type = f.id_type AND r.id_value = f.id_value)
),
new_people AS (
    SELECT person_id, min(batch_seq) AS batch_seq, {LOAD_TIME} AS created_at
    FROM loaded WHERE person_id NOT IN (SELECT person_id FROM registered)
    GROUP BY person_id
),
owners AS (
    SELECT id_type, id_value, min(person_id) AS owner FROM reg_identifiers GROUP BY id_type, id_value
    UNION ALL
    SELECT id_type, id_value, person_id FROM new_ids
),
conflicts AS (
    SELECT l.batch_seq, l.file_name, l.id_type, l.id_value, l.person_id AS new_person_id, o.owner AS existing_person_id
    FROM loaded l JOIN owners o ON o.id_type = l.id_type AND o.id_value = l.id_value
    WHERE l.id_value <> '' AND o.owner <> l.person_id
),
distinct_events AS (
    SELECT DISTINCT batch_seq, person_id, event_type, method, event_date, source_system, source_record_id, raises_alert
    FROM loaded
),
sourced AS (
    SELECT * FROM (
        SELECT d.*, row_number() OVER (
            PARTITION BY person_id, event_type, method, source_system, source_record_id
            ORDER BY batch_seq, event_date DESC, raises_alert DESC) AS rn
        FROM distinct_events d
        WHERE d.source_system IS NOT NULL AND d.source_record_id IS NOT NULL
          AND NOT EXISTS (
              SELECT 1 FROM reg_events e
              WHERE e.person_id = d.person_id AND e.event_type = d.event_type AND e.method = d.method
                AND e.source_system = d.source_system AND e.source_record_id = d.source_record_id)
    ) WHERE rn = 1
),
new_evts AS (
    SELECT person_id, event_type, method, event_date, source_system, source_record_id, raises_alert,
           batch_seq, {LOAD_TIME} AS created_at
    FROM distinct_events WHERE source_system IS NULL AND source_record_id IS NULL
    UNION ALL
    SELECT person_id, event_type, method, event_date, source_system, source_record_id, raises_alert,
           batch_seq, {LOAD_TIME} AS created_at
    FROM sourced
)"""

NEW_PERSONS = f"WITH {LOADED_CTES} SELECT * FROM new_people"
NEW_IDENTIFIER_PAIRS = f"WITH {LOADED_CTES} SELECT * FROM new_ids"
IDENTIFIER_CONFLICT_ROWS = f"WITH {LOADED_CTES} SELECT * FROM conflicts"
CONFLICT_SAMPLE_ROWS = f"""WITH {LOADED_CTES}
SELECT batch_seq, file_name, id_type, id_value, new_person_id, existing_person_id FROM (
    SELECT *, row_number() OVER (
        PARTITION BY batch_seq ORDER BY id_type, id_value, new_person_id, existing_person_id) AS rn
    FROM conflicts
) WHERE rn <= 5"""
NEW_EVENT_ROWS = f"WITH {LOADED_CTES} SELECT * FROM new_evts"

LOAD_SUMMARY_ROWS = f"""WITH {LOADED_CTES},
loaded_files AS (SELECT batch_seq, file_name FROM files WHERE batch_seq < (SELECT first_bad FROM cutoff)),
per_file AS (
    SELECT lf.batch_seq, lf.file_name,
        (SELECT count(*) FROM result_rows r WHERE r.file_name = lf.file_name AND r.id_pessoa IS NOT NULL) AS rows_counted,
        (SELECT count(*) FROM loaded l WHERE l.batch_seq = lf.batch_seq) AS rows_staged,
        (SELECT count(*) FROM new_people p WHERE p.batch_seq = lf.batch_seq) AS persons_inserted,
        (SELECT count(*) FROM new_ids i WHERE i.batch_seq = lf.batch_seq) AS identifiers_inserted,
        (SELECT count(*) FROM new_evts e WHERE e.batch_seq = lf.batch_seq) AS events_inserted
    FROM loaded_files lf
)
SELECT * FROM per_file
UNION ALL
SELECT NULL, NULL, coalesce(sum(rows_counted), 0), coalesce(sum(rows_staged), 0), coalesce(sum(persons_inserted), 0),
       coalesce(sum(identifiers_inserted), 0), coalesce(sum(events_inserted), 0)
FROM per_file"""

# Distinct conflicts with the file that brought the owner's pair in this load
# (NULL when the owner was registered before it) and the number of rows.
CONFLICT_REPORT_ROWS = f"""WITH {LOADED_CTES}
SELECT c.batch_seq, c.file_name, c.id_type, c.id_value, c.new_person_id, c.existing_person_id,
       n.batch_seq AS owner_batch_seq, f.file_name AS owner_file_name, count(*) AS rows
FROM conflicts c
LEFT JOIN new_ids n ON n.id_type = c.id_type AND n.id_value = c.id_value AND n.person_id = c.existing_person_id
LEFT JOIN files f ON f.batch_seq = n.batch_seq
GROUP BY ALL"""
