"""Reference SQL for the ``fact`` jobs."""

from ordermill.plans.shared_sql import FACT_CTE, ORDER_COLUMNS, TOTAL_AMOUNT

STG_CUSTOMERS = (
    "SELECT * EXCLUDE (country) RENAME (name AS customer_name) FROM customers"
)

STG_PRODUCTS = "SELECT * EXCLUDE (price) FROM products"

STG_ORDERS = f"SELECT {ORDER_COLUMNS} FROM incremental_orders"

FCT_SALES_FULL_REFRESH = f"WITH {FACT_CTE} SELECT * FROM fact"

SALES_ENRICHED = f"WITH {FACT_CTE} SELECT *, if(quantity <> 0, amount / quantity, NULL) AS computed_unit_price FROM fact"

WATERMARK_MISSED_ORDERS = f"""
WITH loaded AS (SELECT *, created_at::DATE AS load_day FROM incremental_orders),
marks AS (
    SELECT load_day,
           max(max(order_id)) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_id
    FROM loaded GROUP BY load_day),
judged AS (
    SELECT *, prior_max_id IS NOT NULL AND (order_id > prior_max_id) IS NOT TRUE AS missed
    FROM loaded JOIN marks USING (load_day))
SELECT load_day, prior_max_id, count(*) AS loaded_rows, count(*) FILTER (missed) AS missed_rows,
       coalesce({TOTAL_AMOUNT} FILTER (missed), 0)::DOUBLE AS missed_revenue
FROM judged GROUP BY ALL
"""
