"""Reference SQL for the expected output of the ``marts`` jobs."""

from ordermill.plans.shared_sql import (
    APPENDED_ORDERS_CTES,
    FACT_CTE,
    MART_ROWS_SQL,
    MONTH,
    TOTAL_AMOUNT,
    fact_sql,
)

_REVENUE_RANK = f"rank() OVER (ORDER BY round({TOTAL_AMOUNT}, 2) DESC NULLS LAST)"

MART_GRAINS = {
    "monthly_revenue": MONTH,
    "revenue_by_segment": "segment",
    "revenue_by_segment_month": "order_date, segment",
    "top_products": "product_name",
    "top_products_month": "order_date, product_name",
    "mart_customer_ltv": "customer_id, customer_name, segment",
}

MART_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, count(*) AS row_count, sum(total)::DOUBLE AS total
    FROM (SELECT {TOTAL_AMOUNT} AS total FROM fact GROUP BY {grain})"""
    for name, grain in MART_GRAINS.items()
)

MONTHLY_REVENUE = f"WITH {FACT_CTE} SELECT {MONTH} AS month, {TOTAL_AMOUNT}::DOUBLE AS revenue FROM fact GROUP BY ALL"

REVENUE_BY_SEGMENT = f"WITH {FACT_CTE} SELECT segment, {TOTAL_AMOUNT}::DOUBLE AS revenue FROM fact GROUP BY ALL"

REVENUE_BY_SEGMENT_BY_DAY = f"WITH {FACT_CTE} SELECT order_date, segment, {TOTAL_AMOUNT}::DOUBLE AS revenue FROM fact GROUP BY ALL"

TOP_PRODUCTS = f"""
WITH {FACT_CTE}
SELECT product_name, sum(quantity)::BIGINT AS units_sold, {TOTAL_AMOUNT}::DOUBLE AS revenue,
       ({_REVENUE_RANK})::INTEGER AS revenue_rank
FROM fact GROUP BY product_name
"""

TOP_PRODUCTS_BY_DAY = f"""
WITH {FACT_CTE}
SELECT order_date, product_name, sum(quantity)::BIGINT AS units_sold, {TOTAL_AMOUNT}::DOUBLE AS revenue,
       {_REVENUE_RANK} AS revenue_rank
FROM fact GROUP BY order_date, product_name
"""

CUSTOMER_LTV = f"""
WITH {FACT_CTE}
SELECT customer_id, customer_name, segment, {TOTAL_AMOUNT}::DOUBLE AS lifetime_value, count(*) AS total_orders
FROM fact GROUP BY ALL
"""

MART_REFRESH_PREVIEW = f"""
WITH {FACT_CTE}
SELECT mart, (row_number() OVER best_first)::INTEGER AS position, group_key, units_sold, revenue
FROM ({MART_ROWS_SQL})
WINDOW best_first AS (PARTITION BY mart ORDER BY round(revenue, 2) DESC NULLS LAST, group_key NULLS LAST)
QUALIFY position <= 5
"""

_MODEL_STATS_SQL = f"""
SELECT 'fct_sales' AS model, 'table' AS kind, count(*) AS row_count, {TOTAL_AMOUNT}::DOUBLE AS total_amount FROM fact
UNION ALL SELECT 'int_sales_enriched', 'view', count(*), {TOTAL_AMOUNT}::DOUBLE FROM fact
UNION ALL SELECT 'stg_orders', 'view', count(*), {TOTAL_AMOUNT}::DOUBLE FROM loaded_orders
UNION ALL SELECT 'stg_customers', 'view', count(*), NULL FROM customers
UNION ALL SELECT 'stg_products', 'view', count(*), NULL FROM products
UNION ALL SELECT mart, 'table', row_count, total FROM ({MART_STATS_SQL})
"""

WAREHOUSE_MODEL_BUILD = f"WITH loaded_orders AS (SELECT * FROM incremental_orders), {FACT_CTE} {_MODEL_STATS_SQL}"

WAREHOUSE_MODEL_UPDATE = f"WITH {APPENDED_ORDERS_CTES}, fact AS ({fact_sql('loaded_orders')}) {_MODEL_STATS_SQL}"
