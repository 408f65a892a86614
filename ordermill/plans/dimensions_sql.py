"""Reference SQL for the ``dimensions`` jobs."""

from ordermill.plans.shared_sql import TOTAL_AMOUNT

_ORDERS_AS_OF_CTE = """
dated AS (
    SELECT o.*, export_date
    FROM incremental_orders o
    ASOF LEFT JOIN (SELECT DISTINCT export_date FROM customer_exports) ON created_at::DATE >= export_date)"""

CUSTOMER_HISTORY = """
WITH exports AS (
    SELECT export_date, row_number() OVER by_date AS number, lead(export_date) OVER by_date AS next_date
    FROM customer_exports GROUP BY export_date WINDOW by_date AS (ORDER BY export_date)),
listed AS (
    SELECT * FROM customer_exports JOIN exports USING (export_date) WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, export_date ORDER BY name NULLS LAST, segment NULLS LAST, country NULLS LAST) = 1),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY customer_id, name, segment, country ORDER BY number) AS run
    FROM listed)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY min(number)))::INTEGER AS version,
       name, segment, country, min(export_date) AS valid_from, last(next_date ORDER BY number) AS valid_to
FROM runs GROUP BY customer_id, name, segment, country, run
"""

FCT_SALES_AS_LOADED = f"""
WITH {_ORDERS_AS_OF_CTE}
SELECT order_id, order_date, customer_id, amount, export_date, name AS customer_name, segment, country
FROM dated LEFT JOIN customer_exports USING (export_date, customer_id)
"""

SEGMENT_RESTATEMENT = f"""
WITH {_ORDERS_AS_OF_CTE},
at_load AS (SELECT export_date, customer_id, min(segment) AS loaded_segment FROM customer_exports GROUP BY ALL),
today AS (SELECT customer_id, min(segment) AS current_segment FROM customers GROUP BY ALL)
SELECT loaded_segment, current_segment, count(*) AS order_rows, {TOTAL_AMOUNT}::DOUBLE AS revenue
FROM dated LEFT JOIN at_load USING (export_date, customer_id) LEFT JOIN today USING (customer_id)
GROUP BY ALL
"""
