"""DuckDB SQL equivalents of the request log reports."""

from dealflow.sources.deal_files_sql import PARSED_DEAL_LINES_SQL

_REQUESTS = """
SELECT DISTINCT *, CASE WHEN json_valid(response) AND regexp_matches(response, '^\\s*[{]') THEN response END
    AS content
FROM publish_log
"""

RUN_SUMMARIES_SQL = f"""
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, line_id ORDER BY sent_at DESC, request_id DESC) = 1 AS decides,
        row_number() OVER (PARTITION BY run_id ORDER BY duration_ms NULLS LAST) AS place,
        count(duration_ms) OVER (PARTITION BY run_id) AS n
    FROM ({_REQUESTS})
)
SELECT run_id, count(*) AS requests, count(*) FILTER (attempt > 1) AS renewals,
    count(DISTINCT line_id) AS lines_sent, count(*) FILTER (decides AND http_status = 200) AS loaded,
    lines_sent - loaded AS failed, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    max(duration_ms) FILTER (place = ceil(n / 2)) AS median_ms,
    max(duration_ms) FILTER (place = ceil(95 * n / 100)) AS p95_ms
FROM ranked GROUP BY run_id
"""

FAILURE_REASONS_SQL = f"""
SELECT http_status, CASE WHEN json_type(content, '$.error') = 'VARCHAR' THEN content ->> '$.error' END AS reason,
    count(*) AS requests, count(DISTINCT line_id) AS lines_hit,
    count(DISTINCT line_id) FILTER (line_id NOT IN (SELECT line_id FROM publish_log WHERE http_status = 200))
        AS lines_never_loaded,
    min(sent_at) AS first_at, max(sent_at) AS last_at
FROM ({_REQUESTS}) WHERE http_status IS DISTINCT FROM 200 GROUP BY 1, 2
"""

DEAL_LINKS_SQL = f"""
SELECT request_id, line_id, file_name,
    CASE WHEN json_type(content, '$.data.id') LIKE '%BIGINT' THEN try_cast(content ->> '$.data.id' AS BIGINT) END
        AS deal_id,
    (row_number() OVER (PARTITION BY line_id ORDER BY sent_at, request_id))::INT AS copy_no,
    (count(*) OVER (PARTITION BY line_id))::INT AS copies
FROM ({_REQUESTS}) LEFT JOIN deal_lines USING (line_id) WHERE http_status IN (200, 201)
"""

FILE_COVERAGE_SQL = f"""
SELECT file_name, count(DISTINCT line_id) AS deals, count(DISTINCT line_id) FILTER (http_status = 200) AS loaded,
    count(DISTINCT line_id) FILTER (request_id IS NOT NULL) - loaded AS failed, deals - loaded - failed AS never_sent,
    count(*) FILTER (http_status IN (200, 201)) - count(DISTINCT line_id) FILTER (http_status IN (200, 201)) AS surplus
FROM ({PARSED_DEAL_LINES_SQL}) LEFT JOIN ({_REQUESTS}) USING (line_id) WHERE well_formed GROUP BY file_name
"""

OUTAGES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(http_status = 429 OR http_status >= 500, true) AS unserved,
        row_number() OVER sent AS place, lead(sent_at) OVER sent AS next_sent_at
    FROM ({_REQUESTS}) WINDOW sent AS (PARTITION BY run_id ORDER BY sent_at, request_id)
), stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY run_id ORDER BY place) AS stretch FROM marked WHERE unserved
)
SELECT run_id, first(request_id ORDER BY place) AS first_request_id, min(sent_at) AS started_at,
    count(*) AS requests, count(*) - count(http_status) AS timeouts,
    last(next_sent_at ORDER BY place) AS recovered_at
FROM stretches GROUP BY run_id, stretch HAVING count(*) >= 5
"""

PEAK_RATES_SQL = f"""
WITH loads AS (
    SELECT *, count(*) OVER (ORDER BY epoch_us(sent_at) RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW) AS rate
    FROM ({_REQUESTS})
)
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_on, count(*) AS requests,
    count(*) FILTER (http_status = 429) AS throttled, max(rate) AS peak_requests,
    first(sent_at ORDER BY rate DESC, sent_at) AS peak_at
FROM loads GROUP BY 1
"""
