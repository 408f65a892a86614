"""Reference SQL for the expected output of the ``serving`` job."""

from ordermill.plans.marts_sql import MART_STATS_SQL
from ordermill.plans.shared_sql import FACT_CTE

SERVE_MARTS = f"""
WITH {FACT_CTE}
SELECT mart AS requested, 'served' AS status, row_count, total AS total_revenue
FROM ({MART_STATS_SQL}) WHERE mart <> 'mart_customer_ltv'
UNION ALL SELECT 'monthly_revenue_month', 'missing', NULL, NULL
"""
