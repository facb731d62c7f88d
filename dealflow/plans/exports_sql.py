"""DuckDB reference queries for the exports."""

from dealflow.plans.marts_sql import DEALS_SQL

NUMBERED_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY order_id NULLS LAST, title NULLS LAST, status NULLS LAST, value NULLS LAST)
    AS record_no, title, status, value::INT AS value
FROM ({DEALS_SQL})
"""

PAYLOADS_SQL = f"""
SELECT order_id, json_object('title', title, 'status', status, 'value', value)::VARCHAR AS payload
FROM ({DEALS_SQL})
"""

COMMA_PIECES_SQL = """
SELECT line_id, len(parts)::INT AS pieces, pieces = 3 AS accepted, if(accepted, parts[1], NULL) AS title,
    if(accepted, parts[2], NULL) AS status, if(accepted, parts[3], NULL) AS value
FROM (SELECT line_id, string_split(line, ',') AS parts FROM deal_lines)
"""
