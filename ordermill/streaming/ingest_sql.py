"""Reference SQL for the expected contents of the ``ingest`` tables once all input has been processed."""

from ordermill.plans.shared_sql import APPENDED_ORDERS_CTES, fact_sql

STREAM_FACT_APPEND = f"""
WITH {APPENDED_ORDERS_CTES}
SELECT file_name, * EXCLUDE (file_name) FROM ({fact_sql("appended", carried="file_name")})
"""

STREAM_ORDER_DEDUP = """
SELECT order_id, file_name, line_no, customer_id, product_id, quantity, amount, order_date,
       count(*) OVER (PARTITION BY order_id) AS deliveries
FROM daily_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) = 1
"""
