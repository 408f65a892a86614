"""Reference SQL for the expected output of the ``quality`` jobs."""

from ordermill.plans.shared_sql import TOTAL_AMOUNT, fact_sql, trim_sql

_NOT_NULL_COLUMNS = {
    "stg_customers": ("customer_id", "customer_name"),
    "stg_products": ("product_id", "product_name"),
    "stg_orders": ("order_id", "customer_id", "product_id", "amount"),
    "fct_sales": ("order_id", "amount", "quantity"),
}
_FOREIGN_KEY_TABLES = {"customer_id": "customers", "product_id": "products"}


def _failing_rows_sql() -> dict[tuple[str, str, str], str]:
    """Map each (model, column, test) to a FROM-clause fragment that selects its failing rows."""
    sql_by_test = {}
    for model, columns in _NOT_NULL_COLUMNS.items():
        key = columns[0]
        sql_by_test[model, key, "unique"] = (
            f"(FROM {model} QUALIFY count({key}) OVER (PARTITION BY {key}) > 1)"
        )
        sql_by_test |= {
            (model, column, "not_null"): f"{model} WHERE {column} IS NULL"
            for column in columns
        }
    for key, parent_table in _FOREIGN_KEY_TABLES.items():
        orphans_sql = (
            f"stg_orders ANTI JOIN {parent_table} USING ({key}) WHERE {key} IS NOT NULL"
        )
        sql_by_test["stg_orders", key, "relationships"] = orphans_sql
    return sql_by_test


def data_test_ctes(orders_table: str) -> str:
    """Build the ``fct_sales``, ``outcomes`` and ``offenders`` CTEs, reading stored orders from ``orders_table``."""
    count_queries, value_queries = [], []
    for (model, column, test), rows_sql in _failing_rows_sql().items():
        select_prefix = (
            f"SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test"
        )
        count_arg = f"DISTINCT {column}" if test == "unique" else "*"
        count_queries.append(
            f"{select_prefix}, count({count_arg}) AS failures FROM {rows_sql}"
        )
        value_queries.append(
            f"{select_prefix}, {column}::VARCHAR AS value, count(*) AS row_count FROM {rows_sql} GROUP BY {column}"
        )
    return f"""
    stg_customers AS (SELECT customer_id, name AS customer_name FROM customers),
    stg_products AS (SELECT * FROM products),
    stg_orders AS (SELECT * FROM {orders_table}),
    fct_sales AS ({fact_sql(orders_table)}),
    outcomes AS ({" UNION ALL ".join(count_queries)}),
    offenders AS ({" UNION ALL ".join(value_queries)})"""


DATA_TEST_REPORT = f"WITH {data_test_ctes('incremental_orders')} SELECT *, failures = 0 AS passed FROM outcomes"

DATA_TEST_FAILURES = (
    f"WITH {data_test_ctes('incremental_orders')} SELECT * FROM offenders"
)

DUPLICATE_ORDERS = "SELECT order_id, count(*) AS row_count FROM incremental_orders GROUP BY ALL HAVING row_count >= 2"

ORDER_QUALITY_CHECKS = f"""
SELECT count(*) AS total_rows, count(*) - count(order_id) AS null_order_ids,
       (SELECT count(*) FROM ({DUPLICATE_ORDERS})) AS duplicate_ids, max(order_date) AS latest_order_date
FROM incremental_orders
"""

ORPHAN_ORDERS = """
SELECT order_id, customer_id, product_id, amount, order_date,
       customer_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) AS unknown_customer,
       product_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id) AS unknown_product
FROM incremental_orders o WHERE unknown_customer OR unknown_product
"""

LOAD_QUALITY_TREND = """
WITH flagged AS (
    SELECT created_at::DATE AS load_day, order_id IS NULL AS no_id,
           customer_id IS NULL OR product_id IS NULL OR quantity IS NULL OR amount IS NULL AS incomplete,
           customer_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) AS no_customer,
           product_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id) AS no_product
    FROM incremental_orders o)
SELECT load_day, count(*) AS total_rows, count(*) FILTER (no_id) AS null_order_ids,
       count(*) FILTER (incomplete) AS incomplete_rows, count(*) FILTER (no_customer) AS unknown_customers,
       count(*) FILTER (no_product) AS unknown_products,
       count(*) FILTER (no_id OR incomplete OR no_customer OR no_product) AS faulty_rows,
       100 * faulty_rows / total_rows AS faulty_percent
FROM flagged GROUP BY load_day
"""

_CUSTOMER_COPIES = "(SELECT greatest(count(*), 1) FROM customers c WHERE c.customer_id = o.customer_id)"

DIMENSION_FANOUT = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, {key} AS id, listings, count(created_at) AS order_rows,
           (coalesce(sum(amount::DECIMAL(24, 6) * {fanout_factor}::INTEGER), 0) * (listings - 1))::DOUBLE AS surplus_revenue
    FROM (SELECT {key}, count({key}) AS listings FROM {dimension} GROUP BY ALL HAVING listings > 1)
    LEFT JOIN incremental_orders o USING ({key}) GROUP BY {key}, listings"""
    for (key, dimension), fanout_factor in zip(
        _FOREIGN_KEY_TABLES.items(), ("1", _CUSTOMER_COPIES), strict=True
    )
)

ORDER_ID_VARIANTS = f"""
SELECT lower({trim_sql("order_id")}) AS plain_id, count(DISTINCT order_id) AS spellings, count(*) AS row_count
FROM (SELECT order_id FROM incremental_orders UNION ALL SELECT order_id FROM daily_orders)
GROUP BY ALL HAVING spellings > 1
"""

_VERSIONS = (
    "list_sort(list(DISTINCT (customer_id, product_id, quantity, amount, order_date)))"
)

SNAPSHOT_RECONCILIATION = f"""
WITH exported AS (
    SELECT order_id::VARCHAR AS order_id, count(*) AS n, {TOTAL_AMOUNT}::DOUBLE AS total, {_VERSIONS} AS versions
    FROM order_snapshot WHERE order_id IS NOT NULL GROUP BY 1),
stored AS (
    SELECT order_id, count(*) AS n, {TOTAL_AMOUNT}::DOUBLE AS total, {_VERSIONS} AS versions
    FROM incremental_orders GROUP BY 1)
SELECT order_id,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN e.versions IS NOT DISTINCT FROM s.versions THEN 'equal'
       ELSE 'different' END AS status,
       e.n AS snapshot_rows, coalesce(s.n, 0) AS stored_rows, e.total AS snapshot_amount, s.total AS stored_amount
FROM exported e LEFT JOIN stored s USING (order_id)
"""
