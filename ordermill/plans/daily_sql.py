"""Reference SQL for the ``daily`` job."""

from ordermill.plans.quality_sql import data_test_ctes
from ordermill.plans.shared_sql import APPENDED_ORDERS_CTES

DAILY_RUN_STATUS = f"""
WITH {APPENDED_ORDERS_CTES}, {data_test_ctes("loaded_orders")},
suspect AS (SELECT * FROM loaded_orders QUALIFY order_id IS NULL OR count(*) OVER (PARTITION BY order_id) > 1)
SELECT 'load' AS stage, 1 AS position, 'ok' AS status, count(*) AS measure FROM appended
UNION ALL SELECT 'validate', 2, if(count(*) > 0, 'warned', 'ok'), count(*) FROM suspect
UNION ALL SELECT 'transform', 3, 'ok', count(*) FROM fct_sales
UNION ALL SELECT 'test', 4, if(count(*) > 0, 'failed', 'ok'), count(*) FROM outcomes WHERE failures > 0
"""
