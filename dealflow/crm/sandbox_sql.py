"""DuckDB SQL expressions that reproduce the sandbox responses from a deal's columns."""

VALIDATING_STATUS_SQL = (
    "CASE WHEN title IS NULL OR value < 0 THEN 400 WHEN value = 0 THEN 201 ELSE 200 END"
)

VALIDATING_RESPONSE_SQL = """CASE WHEN title IS NULL THEN '{"success":false,"error":"title is required"}'
    WHEN value < 0 THEN '{"success":false,"error":"value must not be negative"}' ELSE '{"success":true}' END"""
