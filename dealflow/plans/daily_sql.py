"""DuckDB reference query for the stages of a daily sync run from staging tables."""

from dealflow.plans.marts_sql import DEAL_MART_SQL
from dealflow.plans.quality_sql import CHECK_REPORT_SQL

SYNC_STAGES_SQL = f"""
WITH run AS (
    SELECT (SELECT count(*) FROM ({CHECK_REPORT_SQL}) WHERE NOT passed) AS failed,
        (SELECT count(*) FROM ({DEAL_MART_SQL})) AS deals
)
SELECT 'customers_mart' AS stage, 'done' AS state, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'orders_mart', 'done', count(*) FROM stg_orders
UNION ALL SELECT 'deal_mart', 'done', deals FROM run
UNION ALL SELECT 'checks', if(failed > 0, 'failed', 'done'), failed FROM run
UNION ALL SELECT unnest(['export', 'publish']), if(failed > 0, 'skipped', 'done'), if(failed > 0, 0, deals)
FROM run
"""
