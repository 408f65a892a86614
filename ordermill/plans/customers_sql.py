"""Reference SQL for the exact (non-approximate) ``customers`` reports."""

from ordermill.plans.shared_sql import FACT_CTE, TOTAL_AMOUNT, percent

_DATED_ORDERS_CTE = "dated AS (SELECT * FROM incremental_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"

TOP_CUSTOMERS_PER_SEGMENT = f"""
WITH {FACT_CTE}
SELECT segment, customer_id, {TOTAL_AMOUNT}::DOUBLE AS lifetime_value, count(*) AS total_orders,
       (rank() OVER (PARTITION BY segment ORDER BY round({TOTAL_AMOUNT}, 2) DESC))::INTEGER AS value_rank,
       {percent(TOTAL_AMOUNT, f"sum({TOTAL_AMOUNT}) OVER (PARTITION BY segment)")} AS segment_share
FROM fact WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY segment, customer_id
QUALIFY value_rank <= 20
"""

CUSTOMER_RFM_SCORES = f"""
WITH {_DATED_ORDERS_CTE},
profiles AS (
    SELECT customer_id, ((SELECT max(order_date) FROM dated) - max(order_date))::INTEGER AS recency_days,
           count(*) AS total_orders, round(coalesce({TOTAL_AMOUNT}, 0), 2)::DOUBLE AS lifetime_value, count(*) OVER () AS n
    FROM dated GROUP BY customer_id)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // n)::INTEGER AS value_score
FROM profiles
"""

COHORT_LTV_CURVE = f"""
WITH {_DATED_ORDERS_CTE},
placed AS (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort FROM dated),
calendar AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort, (SELECT max(order_date) FROM dated)))) AS age
    FROM placed GROUP BY cohort),
active AS (
    SELECT cohort, date_diff('month', cohort, order_date) AS age, count(DISTINCT customer_id) AS n, {TOTAL_AMOUNT} AS total
    FROM placed GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, age::INTEGER AS month_offset, cohort_size,
       coalesce(n, 0) AS active_customers, 100 * active_customers / cohort_size AS retention,
       coalesce(total, 0)::DOUBLE AS revenue,
       (sum(coalesce(total, 0)) OVER (PARTITION BY cohort ORDER BY age))::DOUBLE / cohort_size
           AS cumulative_value_per_customer
FROM calendar LEFT JOIN active USING (cohort, age)
"""

SALES_FUNNEL = """
WITH seen AS (SELECT ts::DATE AS day, user_id, event_type, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
viewed AS (SELECT day, user_id, min(ts) AS view_at FROM seen WHERE event_type = 'view' GROUP BY ALL),
clicked AS (
    SELECT day, user_id, min(ts) AS click_at FROM seen JOIN viewed USING (day, user_id)
    WHERE event_type = 'click' AND ts > view_at GROUP BY ALL),
bought AS (
    SELECT day, user_id, min(ts) AS purchase_at FROM seen JOIN clicked USING (day, user_id)
    WHERE event_type = 'purchase' AND ts > click_at GROUP BY ALL)
SELECT day, count(*) AS viewers, count(click_at) AS clickers, count(purchase_at) AS buyers,
       100 * buyers / viewers AS conversion
FROM viewed LEFT JOIN clicked USING (day, user_id) LEFT JOIN bought USING (day, user_id) GROUP BY day
"""
