"""Reference SQL for the results of the ``totals`` streams after all input has been processed."""

from ordermill.plans.shared_sql import FACT_CTE, MONTH, TOTAL_AMOUNT

STREAM_MONTHLY_REVENUE = f"""
WITH {FACT_CTE}
SELECT {MONTH} AS month, segment, count(*) AS fact_rows, {TOTAL_AMOUNT}::DOUBLE AS revenue FROM fact GROUP BY ALL
"""

STREAM_HOURLY_ORDERS = f"""
WITH marks AS (
    SELECT file_name,
           max(max(created_at)) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM daily_orders GROUP BY file_name),
judged AS (
    SELECT *, created_at < seen - INTERVAL 48 HOUR AS late
    FROM daily_orders JOIN marks USING (file_name) WHERE created_at IS NOT NULL)
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS order_rows, count(*) FILTER (late) AS late_rows,
       coalesce({TOTAL_AMOUNT}, 0)::DOUBLE AS revenue, coalesce({TOTAL_AMOUNT} FILTER (late), 0)::DOUBLE AS late_revenue
FROM judged GROUP BY ALL
"""

STREAM_CUSTOMER_LTV = f"""
WITH counted AS (
    SELECT * FROM daily_orders
    QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT customer_id, count(*) AS total_orders, round({TOTAL_AMOUNT}, 2)::DOUBLE AS lifetime_value FROM counted GROUP BY ALL
"""
