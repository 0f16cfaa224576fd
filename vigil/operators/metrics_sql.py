"""Reference SQL (DuckDB) for the counter upgrades and positivity reports.

Percentages are rounded half away from zero in whole hundredths with
integer arithmetic: floor((20000 * n + d) / (2 * d)) / 100.
"""


def pct(n: str, d: str) -> str:
    return (f"CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL ELSE "
            f"CAST(CAST(({n}) * 20000 + ({d}) AS HUGEINT) // CAST(2 * ({d}) AS HUGEINT) AS DECIMAL(38,0)) / 100 END")


UPGRADED_COUNTERS = """
SELECT endpoint, event_type, coalesce(method, 'n_a') AS method, day,
       sum(calls) AS calls, sum(positives) AS positives, max(updated_at) AS updated_at
FROM endpoint_metrics GROUP BY ALL"""

_SINCE = "event_type = 'violencia' AND day >= DATE '2026-03-09'"

OVERALL_POSITIVITY = f"""
SELECT sum(calls) AS total_calls, sum(positives) AS total_positives,
       {pct('sum(positives)', 'sum(calls)')} AS positivity_pct,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days
FROM endpoint_metrics WHERE {_SINCE}"""

MONTHLY_POSITIVITY = f"""
SELECT strftime(day, '%Y-%m') AS month, sum(calls) AS total_calls, sum(positives) AS positives,
       {pct('sum(positives)', 'sum(calls)')} AS positivity_pct
FROM endpoint_metrics WHERE {_SINCE} GROUP BY 1 ORDER BY 1"""

METHOD_SHARES = f"""
WITH per AS (
    SELECT method, sum(calls) AS calls, sum(positives) AS positives
    FROM endpoint_metrics WHERE {_SINCE} GROUP BY method
)
SELECT method, calls, positives,
       {pct('calls', '(SELECT sum(calls) FROM per)')} AS pct_of_calls,
       {pct('positives', '(SELECT sum(positives) FROM per)')} AS pct_of_positives
FROM per ORDER BY calls DESC"""


POSITIVITY_BY_LEVEL = f"""
WITH counters AS (
    SELECT endpoint, coalesce(method, 'n_a') AS method, strftime(day, '%Y-%m') AS month, calls, positives
    FROM endpoint_metrics WHERE {_SINCE}
)
SELECT CASE grouping(endpoint, method, month)
           WHEN 0 THEN 'endpoint+method+month' WHEN 1 THEN 'endpoint+method' WHEN 2 THEN 'endpoint+month'
           WHEN 3 THEN 'endpoint' WHEN 4 THEN 'method+month' WHEN 5 THEN 'method' WHEN 6 THEN 'month' ELSE 'all'
       END AS level,
       endpoint, method, month, sum(calls) AS calls, sum(positives) AS positives,
       {pct('sum(positives)', 'sum(calls)')} AS positivity_pct
FROM counters GROUP BY CUBE (endpoint, method, month)"""
