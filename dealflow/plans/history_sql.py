"""DuckDB SQL equivalents of the history reconstruction plans."""

from dealflow.plans.marts_sql import DEAL_STATUS_SQL
from dealflow.sources.deal_files_sql import PARSED_DEAL_LINES_SQL

_UPDATE_WINDOW = "(PARTITION BY order_id ORDER BY updated_at, update_id)"

STATUS_PERIODS_SQL = f"""
WITH starts AS (
    FROM (SELECT DISTINCT *, if(is_deleted, 'gone', json_array(status)::VARCHAR) AS state FROM order_updates)
    QUALIFY state IS DISTINCT FROM lag(state) OVER {_UPDATE_WINDOW}
)
SELECT order_id, (row_number() OVER {_UPDATE_WINDOW})::INT AS period_no, status, {DEAL_STATUS_SQL} AS deal_status,
    updated_at AS valid_from, valid_to
FROM (SELECT *, lead(updated_at) OVER {_UPDATE_WINDOW} AS valid_to FROM starts) WHERE NOT is_deleted
"""

END_OF_DAY_COUNTS_SQL = f"""
WITH dated AS (SELECT *, make_timestamp(epoch_us(updated_at))::DATE AS updated_on FROM order_updates),
calendar AS (
    SELECT unnest(generate_series(min(updated_on), max(updated_on), INTERVAL 1 DAY))::DATE AS book_date FROM dated
), standing AS (
    SELECT book_date, if(is_deleted, 'gone', {DEAL_STATUS_SQL}) AS state
    FROM calendar JOIN dated ON updated_on <= book_date
    QUALIFY row_number() OVER (PARTITION BY book_date, order_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT book_date, count(*) FILTER (state = 'open') AS open_deals, count(*) FILTER (state = 'won') AS won_deals,
    count(*) FILTER (state = 'deleted') AS deleted_deals, count(*) FILTER (state IS NULL) AS unmapped_deals
FROM standing GROUP BY book_date
"""

EXPORT_DIFFERENCES_SQL = f"""
WITH dates AS (
    SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date
    FROM (SELECT DISTINCT export_date FROM deal_lines) QUALIFY previous_date IS NOT NULL
)
SELECT d.export_date, previous_date, title, status, value,
    count(*) FILTER (l.export_date = previous_date) AS lines_before,
    count(*) FILTER (l.export_date = d.export_date) AS lines_now
FROM dates d JOIN ({PARSED_DEAL_LINES_SQL}) l ON l.export_date IN (d.export_date, previous_date)
WHERE well_formed GROUP BY ALL HAVING lines_before <> lines_now
"""
