"""Reference SQL for the expected output of the exact (non-approximate) ``revenue`` reports."""

from ordermill.plans.shared_sql import FACT_CTE, MONTH, TOTAL_AMOUNT, percent

SEGMENT_MONTH_GROWTH = f"""
WITH {FACT_CTE},
months AS (
    SELECT segment, {MONTH} AS month, round({TOTAL_AMOUNT}, 2) AS total
    FROM fact WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, sum(total) OVER (PARTITION BY month) AS whole, lag(month) OVER own AS previous_month,
           lag(total) OVER own AS previous
    FROM months WINDOW own AS (PARTITION BY segment ORDER BY month))
SELECT segment, month, total::DOUBLE AS revenue, {percent("total", "whole")} AS share, previous_month,
       (total - previous)::DOUBLE AS absolute_change, {percent("total - previous", "previous")} AS percent_change
FROM compared
"""

REVENUE_CHANGE_DRIVERS = f"""
WITH {FACT_CTE},
aged AS (SELECT *, dense_rank() OVER (ORDER BY {MONTH} DESC) AS age FROM fact WHERE order_date IS NOT NULL),
compared AS (
    SELECT segment, product_name, round(coalesce({TOTAL_AMOUNT} FILTER (age = 2), 0), 2) AS previous,
           round(coalesce({TOTAL_AMOUNT} FILTER (age = 1), 0), 2) AS latest
    FROM aged WHERE age <= 2 AND (SELECT max(age) FROM aged) >= 2 GROUP BY ALL)
SELECT segment, product_name, previous::DOUBLE AS previous_revenue, latest::DOUBLE AS current_revenue,
       (latest - previous)::DOUBLE AS absolute_change,
       {percent("latest - previous", "sum(previous) OVER ()")} AS contribution_points
FROM compared
"""

DAILY_REVENUE_ANOMALIES = f"""
WITH {FACT_CTE},
sold AS (
    SELECT category, order_date AS day, round({TOTAL_AMOUNT}, 2) AS total FROM fact WHERE order_date IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT category,
           unnest(generate_series((SELECT min(day) FROM sold), (SELECT max(day) FROM sold), INTERVAL 1 DAY)) AS day
    FROM (SELECT DISTINCT category FROM sold)),
filled AS (
    SELECT c.category, c.day::DATE AS day, coalesce(total, 0) AS total
    FROM calendar c LEFT JOIN sold s ON s.day = c.day AND s.category IS NOT DISTINCT FROM c.category),
compared AS (
    SELECT *, sum(total) OVER weeks_before AS four FROM filled
    WINDOW weeks_before AS (PARTITION BY category, weekday(day) ORDER BY day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER weeks_before = 4)
SELECT category, day, total::DOUBLE AS revenue, four::DOUBLE / 4 AS expected_revenue
FROM compared WHERE four > 0 AND total * 5 < four
"""

REVENUE_CUBE = f"""
WITH {FACT_CTE}
SELECT grouping(month, segment, category)::INTEGER AS level, month, segment, category, count(*) AS fact_rows,
       count(DISTINCT customer_id) AS buyers, sum(quantity)::BIGINT AS units_sold, {TOTAL_AMOUNT}::DOUBLE AS revenue
FROM (SELECT *, {MONTH} AS month FROM fact)
GROUP BY CUBE (month, segment, category) HAVING count(*) > 0
"""

REFUND_RATES = f"""
WITH {FACT_CTE}
SELECT {MONTH} AS month, category, coalesce({TOTAL_AMOUNT} FILTER (amount > 0), 0)::DOUBLE AS gross_revenue,
       coalesce(-{TOTAL_AMOUNT} FILTER (amount < 0), 0)::DOUBLE AS refunded,
       {percent("refunded", "gross_revenue")} AS refund_rate
FROM fact GROUP BY 1, 2
"""

LATE_ORDER_RESTATEMENT = f"""
WITH loads AS (
    SELECT {MONTH} AS order_month, strftime(created_at, '%Y-%m') AS load_month,
           date_diff('month', order_date, created_at::DATE)::INTEGER AS months_late,
           count(*) AS order_rows, coalesce({TOTAL_AMOUNT}, 0) AS added
    FROM incremental_orders WHERE order_date IS NOT NULL GROUP BY ALL),
running AS (
    SELECT *, sum(added) OVER (PARTITION BY order_month ORDER BY load_month) AS reported,
           sum(added) OVER (PARTITION BY order_month) AS final
    FROM loads)
SELECT order_month, load_month, months_late, order_rows, added::DOUBLE AS added_revenue,
       reported::DOUBLE AS reported_revenue, {percent("reported", "final")} AS reported_percent
FROM running
"""
