"""Reference SQL for the results of the ``monitors`` streams after all input has been processed."""

STREAM_QUALITY_MONITOR = """
WITH checked AS (
    SELECT *, count(order_id) OVER (PARTITION BY file_name, order_id) AS copies,
           EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = d.customer_id) AS has_customer,
           EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id) AS has_product
    FROM daily_orders d)
SELECT file_name, count(*) AS total_rows, count(*) - count(order_id) AS null_order_ids,
       count(*) FILTER (list_count([customer_id, product_id, quantity, amount]) < 4) AS incomplete_rows,
       count(DISTINCT order_id) FILTER (copies > 1) AS duplicate_ids,
       count(customer_id) FILTER (NOT has_customer) AS unknown_customers,
       count(product_id) FILTER (NOT has_product) AS unknown_products, max(order_date) AS latest_order_date,
       null_order_ids + incomplete_rows + duplicate_ids + unknown_customers + unknown_products = 0 AS passed
FROM checked GROUP BY file_name
"""

STREAM_CHAT_SESSIONS = """
WITH gaps AS (
    SELECT *, asked_at > lag(asked_at) OVER (PARTITION BY session_id ORDER BY asked_at) + INTERVAL 30 MINUTE AS starts
    FROM ask_requests),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY session_id ORDER BY asked_at) AS visit FROM gaps)
SELECT session_id, min(asked_at) AS first_asked_at, max(asked_at) AS last_asked_at, count(*) AS requests,
       count(*) FILTER (analyst_status = 'error') AS failed_requests
FROM numbered GROUP BY session_id, visit
"""
