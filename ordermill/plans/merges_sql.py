"""Reference SQL for the expected output of the ``merges`` jobs, written as full recomputations."""

from ordermill.plans.shared_sql import (
    APPENDED_ORDERS_CTES,
    ORDER_COLUMNS,
    PENDING_ORDERS_CTE,
    TOTAL_AMOUNT,
    fact_sql,
)

DAILY_MART_REFRESH = f"""
WITH {APPENDED_ORDERS_CTES}, fact AS ({fact_sql("loaded_orders")})
SELECT order_date, segment, {TOTAL_AMOUNT}::DOUBLE AS revenue,
       EXISTS (SELECT 1 FROM appended a WHERE a.order_date IS NOT DISTINCT FROM fact.order_date) AS refreshed
FROM fact GROUP BY order_date, segment
"""

CUSTOMER_LTV_MERGE = f"""
WITH {APPENDED_ORDERS_CTES},
marked AS (
    SELECT {ORDER_COLUMNS}, false AS is_new FROM incremental_orders
    UNION ALL SELECT {ORDER_COLUMNS}, true FROM appended)
SELECT customer_id, {TOTAL_AMOUNT}::DOUBLE AS lifetime_value, count(*) AS total_orders, max(order_date) AS last_order_date,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change
FROM marked GROUP BY customer_id
"""

FCT_SALES_UPSERT = f"""
WITH {PENDING_ORDERS_CTE},
winners AS (
    SELECT * FROM pending
    QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1),
merged AS (
    SELECT {ORDER_COLUMNS}, 'kept' AS change FROM incremental_orders ANTI JOIN winners USING (order_id)
    UNION ALL
    SELECT {ORDER_COLUMNS}, if(order_id IN (SELECT order_id FROM incremental_orders), 'updated', 'inserted')
    FROM winners)
{fact_sql("merged", carried="change")}
"""
