"""DuckDB SQL for parsing deal export lines."""

CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

PARSED_DEAL_LINES_SQL = f"""
WITH split AS (
    SELECT *, regexp_full_match(line, '{CSV_FIELD},{CSV_FIELD},{CSV_FIELD}') AS is_record,
        [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
         FOR field IN [regexp_extract(line, '^{CSV_FIELD},{CSV_FIELD},{CSV_FIELD}$', 1),
                       regexp_extract(line, '^{CSV_FIELD},{CSV_FIELD},{CSV_FIELD}$', 2),
                       regexp_extract(line, '^{CSV_FIELD},{CSV_FIELD},{CSV_FIELD}$', 3)]] AS fields
    FROM deal_lines
)
SELECT line_id, file_name, export_date, fields[1] AS title, fields[2] AS status,
    CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS INT) END AS value,
    is_record AND (fields[3] IS NULL OR value IS NOT NULL) AS well_formed,
    regexp_full_match(line, ' *') AS blank
FROM split
"""
