"""Reference SQL for the expected output of the ``products`` reports."""

from ordermill.plans.shared_sql import FACT_CTE, MONTH, TOTAL_AMOUNT, percent

TOP_PRODUCTS_PER_MONTH = f"""
WITH {FACT_CTE},
sold AS (
    SELECT {MONTH} AS month, product_name, sum(quantity)::BIGINT AS units_sold, {TOTAL_AMOUNT} AS total
    FROM fact WHERE order_date IS NOT NULL GROUP BY ALL HAVING total IS NOT NULL)
SELECT month, product_name, units_sold, total::DOUBLE AS revenue,
       {percent("total", "sum(total) OVER (PARTITION BY month)")} AS share,
       (rank() OVER (PARTITION BY month ORDER BY round(total, 2) DESC))::INTEGER AS revenue_rank
FROM sold QUALIFY revenue_rank <= 10
"""

PRODUCT_ABC_CLASSES = f"""
WITH {FACT_CTE},
earning AS (SELECT product_name, round({TOTAL_AMOUNT}, 2) AS total FROM fact GROUP BY ALL HAVING total > 0),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(total) OVER best_first AS so_far, sum(total) OVER () AS whole
    FROM earning WINDOW best_first AS (ORDER BY total DESC, product_name NULLS LAST))
SELECT product_name, total::DOUBLE AS revenue, place::INTEGER AS position,
       {percent("so_far", "whole")} AS cumulative_share,
       CASE WHEN (so_far - total) * 100 < whole * 80 THEN 'A' WHEN (so_far - total) * 100 < whole * 95 THEN 'B'
       ELSE 'C' END AS abc_class
FROM ranked
"""

PRICE_REALISATION = f"""
WITH sold AS (
    SELECT product_id, {MONTH} AS month, sum(quantity)::BIGINT AS units_sold, {TOTAL_AMOUNT}::DOUBLE AS revenue
    FROM incremental_orders
    WHERE quantity > 0 AND amount IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT sold.*, revenue / units_sold AS paid_unit_price, list_price,
       if(list_price > 0, 100 * paid_unit_price / list_price, NULL) AS realisation
FROM sold LEFT JOIN (SELECT product_id, max(price) AS list_price FROM products GROUP BY ALL) USING (product_id)
"""

AMOUNT_OUTLIERS = """
SELECT order_id, order_date, product_id, quantity, amount, list_price, amount / quantity / list_price AS price_ratio
FROM incremental_orders JOIN (SELECT product_id, max(price) AS list_price FROM products GROUP BY ALL) USING (product_id)
WHERE list_price > 0 AND quantity <> 0
  AND amount::DECIMAL(24, 6) * sign(quantity) >= list_price::DECIMAL(24, 6) * abs(quantity) * 10
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers FROM incremental_orders
    WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY customer_id, product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, a.buyers * b.buyers AS by_chance, count(*) AS common_buyers
    FROM bought a JOIN bought b USING (customer_id) WHERE a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY common_buyers DESC, other_product_id))::INTEGER AS position,
       other_product_id, common_buyers,
       common_buyers * (SELECT count(DISTINCT customer_id) FROM bought) / by_chance AS lift
FROM pairs QUALIFY position <= 5
"""

ITERATIVE_LOW_MONTHS = f"""
WITH RECURSIVE passes AS (
    SELECT product_id, {MONTH} AS month, round({TOTAL_AMOUNT}, 2) AS total, 0 AS pass, NULL::DOUBLE AS baseline, false AS low
    FROM incremental_orders
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT product_id, month, total, pass + 1, mean, is_low
    FROM (
        SELECT *, (sum(total) OVER own)::DOUBLE / count(*) OVER own AS mean,
               total * count(*) OVER own * 5 < sum(total) OVER own * 4 AS is_low
        FROM passes WHERE NOT low WINDOW own AS (PARTITION BY product_id))
    QUALIFY bool_or(is_low) OVER (PARTITION BY product_id))
SELECT product_id, month, total::DOUBLE AS revenue, pass AS flagged_round, baseline FROM passes WHERE low
"""
