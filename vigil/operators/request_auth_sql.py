"""Reference SQL (DuckDB) for timestamp normalisation of the request log."""

from vigil.operators.staging_sql import strip

_TS = f"""CASE WHEN regexp_full_match({strip('timestamp_header')}, '[+-]?[0-9]+')
               THEN TRY_CAST({strip('timestamp_header')} AS BIGINT) END"""

STALE_FLAGS = f"""
WITH once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM api_requests) WHERE rn = 1
),
ts AS (
    SELECT request_id, {_TS} AS raw_ts, CAST(floor(epoch(received_at)) AS BIGINT) AS now_seconds FROM once
),
norm AS (
    SELECT request_id, CASE WHEN raw_ts >= 1000000000000 THEN raw_ts // 1000 ELSE raw_ts END AS ts_seconds,
           now_seconds FROM ts
)
SELECT request_id, ts_seconds, now_seconds, abs(now_seconds - ts_seconds) AS gap_seconds,
       abs(now_seconds - ts_seconds) > 300 AS stale
FROM norm"""
