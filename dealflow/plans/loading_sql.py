"""DuckDB SQL for the expected outcomes of loads into the CRM sandbox."""

from dealflow.crm.sandbox_sql import VALIDATING_STATUS_SQL
from dealflow.sources.deal_files_sql import PARSED_DEAL_LINES_SQL

FAIL_FAST_LOAD_SQL = f"""
WITH states AS (
    SELECT line_id, file_name,
        min(line_id) FILTER (NOT well_formed AND NOT blank) OVER (PARTITION BY file_name) AS stop,
        CASE WHEN line_id = stop THEN 'malformed' WHEN line_id > stop THEN 'not_reached' WHEN blank THEN 'blank'
            WHEN {VALIDATING_STATUS_SQL} = 200 THEN 'loaded' ELSE 'failed' END AS state,
        state IN ('loaded', 'failed') AS sent
    FROM ({PARSED_DEAL_LINES_SQL})
)
SELECT line_id, file_name, state,
    CASE WHEN sent THEN row_number() OVER (PARTITION BY file_name, sent ORDER BY line_id) END AS send_no
FROM states
"""

RESUMED_LOAD_SQL = f"""
SELECT line_id, title, status, value,
    (SELECT count(DISTINCT request_id) FROM publish_log r WHERE r.line_id = l.line_id) AS earlier_requests,
    {VALIDATING_STATUS_SQL} AS http_status, http_status = 200 AS ok
FROM ({PARSED_DEAL_LINES_SQL}) l
WHERE well_formed AND line_id NOT IN (SELECT line_id FROM publish_log WHERE publish_log.http_status = 200)
"""
