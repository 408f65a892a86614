"""Reference SQL for the expected output of the ``loading`` jobs."""

from ordermill.plans.shared_sql import (
    APPENDED_ORDERS_CTES,
    ORDER_COLUMNS,
    PARSED_FILES_CTES,
)

INCREMENTAL_LOAD = (
    f"WITH {APPENDED_ORDERS_CTES} SELECT file_name, {ORDER_COLUMNS} FROM appended"
)

INDEXED_LOAD = INCREMENTAL_LOAD

LOAD_AUDIT = f"""
WITH {APPENDED_ORDERS_CTES},
files AS (
    SELECT file_name, count(*) AS rows_read, count(a.line_no) AS rows_inserted
    FROM pending LEFT JOIN appended a USING (file_name, line_no) GROUP BY file_name),
sized AS (
    SELECT *, (SELECT count(*) FROM incremental_orders) + sum(rows_inserted) OVER (ORDER BY file_name) AS size
    FROM files)
SELECT file_name, rows_read, rows_inserted, (size - rows_inserted)::BIGINT AS rows_before, size::BIGINT AS rows_after,
       if(rows_inserted = 0, 'already_loaded_or_duplicate_data', NULL) AS reason
FROM sized
"""

REDELIVERY_CONFLICTS = f"""
WITH {APPENDED_ORDERS_CTES}
SELECT file_name, line_no, order_id, amount,
       (SELECT min(file_name) FROM appended a WHERE a.order_id = d.order_id) AS kept_file,
       (SELECT max(amount) FROM loaded_orders k WHERE k.order_id = d.order_id) AS kept_amount
FROM pending d ANTI JOIN appended USING (file_name, line_no)
WHERE NOT EXISTS (
    SELECT 1 FROM loaded_orders k
    WHERE k.order_id = d.order_id AND (k.customer_id, k.product_id, k.quantity, k.amount, k.order_date)
        IS NOT DISTINCT FROM (d.customer_id, d.product_id, d.quantity, d.amount, d.order_date))
"""

PENDING_ORDER_FILES = """
WITH files AS (
    SELECT file_name, count(*) AS line_count, CASE
        WHEN NOT suffix(file_name, '.csv') THEN 'ignored'
        WHEN file_name IN (SELECT file_name FROM processed_files) THEN 'processed'
        ELSE 'pending' END AS status
    FROM order_file_lines GROUP BY file_name)
SELECT file_name, status,
       if(status = 'pending', row_number() OVER (PARTITION BY status ORDER BY file_name), NULL) AS load_position,
       line_count
FROM files
"""

ORDER_FILE_PARSE = (
    f"WITH {PARSED_FILES_CTES} SELECT file_name, {ORDER_COLUMNS} FROM records"
)

ORDER_FILE_REJECTS = f"WITH {PARSED_FILES_CTES} SELECT * FROM faults"

ORDER_FILE_LAYOUTS = f"""
WITH {PARSED_FILES_CTES},
files AS (SELECT file_name, count_if(line_no > 1 AND content <> '') AS records FROM cleaned GROUP BY ALL)
SELECT [coalesce(name, '') FOR name IN names] AS columns, whole AS is_complete, count(*) AS files,
       sum(records)::BIGINT AS records, min(file_name) AS first_file, max(file_name) AS last_file
FROM headers JOIN files USING (file_name) GROUP BY 1, 2
"""

UNSTORED_ORDERS = """
SELECT file_name, line_no, order_id, customer_id, product_id, quantity, amount, order_date
FROM daily_orders SEMI JOIN processed_files USING (file_name) ANTI JOIN incremental_orders USING (order_id)
WHERE order_id IS NOT NULL
"""
