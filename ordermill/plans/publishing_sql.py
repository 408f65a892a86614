"""Reference SQL for the expected output of the ``publishing`` jobs."""

QUARANTINE_AND_PUBLISH = """
WITH kept_customers AS (
    SELECT DISTINCT ON (customer_id) * FROM customers
    WHERE customer_id IS NOT NULL AND name IS NOT NULL ORDER BY name, segment),
kept_products AS (
    SELECT DISTINCT ON (product_id) * FROM products
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL ORDER BY product_name, category),
checked AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL OR amount IS NULL
            THEN 'null_value'
        WHEN name IS NULL THEN 'unknown_customer' WHEN product_name IS NULL THEN 'unknown_product' END AS fault
    FROM incremental_orders LEFT JOIN kept_customers USING (customer_id) LEFT JOIN kept_products USING (product_id)),
judged AS (
    SELECT *, fault IS NULL AND 1 = row_number() OVER (
        PARTITION BY order_id, fault ORDER BY created_at, customer_id, product_id, quantity, amount, order_date) AS kept
    FROM checked)
SELECT order_id, customer_id, product_id, quantity, amount, order_date,
       if(kept, 'published', coalesce(fault, 'duplicate')) AS status, if(kept, name, NULL) AS customer_name,
       if(kept, segment, NULL) AS segment, if(kept, product_name, NULL) AS product_name,
       if(kept, category, NULL) AS category
FROM judged
"""
