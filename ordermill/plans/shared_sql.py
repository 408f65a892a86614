"""SQL expressions and CTEs shared by the reference queries."""

ORDER_COLUMNS = (
    "order_id, customer_id, product_id, unit_price, quantity, amount, order_date"
)
MONTH = "strftime(order_date, '%Y-%m')"
# Sum as decimal so the result is exact and independent of row order.
TOTAL_AMOUNT = "sum(amount::DECIMAL(30, 6))"


def percent(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} = 0 THEN 0 ELSE 100 * ({numerator})::DOUBLE / ({denominator})::DOUBLE END"


def trim_sql(expr: str) -> str:
    whitespace_pattern = r"[\s\v\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def fact_sql(
    orders_table: str, customers_table: str = "customers", carried: str = ""
) -> str:
    return f"""
    SELECT order_id, order_date, o.customer_id, o.product_id, quantity, amount,
           name AS customer_name, segment, product_name, category, {carried}
    FROM {orders_table} o
    LEFT JOIN {customers_table} c ON c.customer_id = o.customer_id
    LEFT JOIN products p ON p.product_id = o.product_id"""


def new_orders_sql(source_table: str, target_table: str) -> str:
    """Build a query for the source rows whose order id is in neither the target table nor an earlier file."""
    return f"""
    SELECT * FROM {source_table} d
    WHERE NOT EXISTS (SELECT 1 FROM {target_table} s WHERE s.order_id = d.order_id)
      AND NOT EXISTS (SELECT 1 FROM {source_table} e WHERE e.order_id = d.order_id AND e.file_name < d.file_name)"""


FACT_CTE = f"fact AS ({fact_sql('incremental_orders')})"

MONTHLY_REVENUE_CTES = f"{FACT_CTE}, months AS (SELECT {MONTH} AS month, {TOTAL_AMOUNT} AS revenue FROM fact GROUP BY 1)"

MART_ROWS_SQL = f"""
SELECT 'top_products' AS mart, product_name AS group_key, sum(quantity)::BIGINT AS units_sold,
       {TOTAL_AMOUNT}::DOUBLE AS revenue
FROM fact GROUP BY 2
UNION ALL SELECT 'revenue_by_segment', segment, NULL, {TOTAL_AMOUNT}::DOUBLE FROM fact GROUP BY 2
UNION ALL SELECT 'monthly_revenue', {MONTH}, NULL, {TOTAL_AMOUNT}::DOUBLE FROM fact GROUP BY 2"""

PENDING_ORDERS_CTE = "pending AS (SELECT * FROM daily_orders ANTI JOIN processed_files USING (file_name))"

APPENDED_ORDERS_CTES = f"""
{PENDING_ORDERS_CTE},
appended AS (
    SELECT * REPLACE (amount / nullif(quantity, 0) AS unit_price)
    FROM ({new_orders_sql("pending", "incremental_orders")})),
loaded_orders AS (SELECT {ORDER_COLUMNS} FROM incremental_orders UNION ALL SELECT {ORDER_COLUMNS} FROM appended)"""

# Defines ``faults`` (malformed lines) and ``records`` (typed records from files with no malformed lines).
PARSED_FILES_CTES = r"""
cleaned AS (
    SELECT *, regexp_replace(if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line), '\r$', '') AS content
    FROM order_file_lines WHERE suffix(file_name, '.csv')),
split AS (
    SELECT *, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(',' || content, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM cleaned),
headers AS (
    SELECT file_name, line_no, line, fields AS names,
           list_has_all(fields, ['order_id', 'customer_id', 'product_id', 'quantity', 'amount', 'order_date']) AS whole
    FROM split WHERE line_no = 1),
texts AS (
    SELECT file_name, s.line_no, s.line, len(fields) > len(names) AS surplus,
           fields[list_position(names, 'order_id')] AS order_id,
           fields[list_position(names, 'order_date')] AS day,
           [fields[list_position(names, n)] FOR n IN ['customer_id', 'product_id', 'quantity', 'amount']] AS numbers
    FROM split s JOIN headers USING (file_name) WHERE whole AND s.line_no > 1 AND content <> ''),
rounded AS (
    SELECT *, [if(abs(d - trunc(d)) = 0.5 AND trunc(d) % 2 = 0, trunc(d), round(d))
               FOR d IN [try_cast(n AS DECIMAL(38, 12)) FOR n IN numbers]] AS wholes
    FROM texts),
typed AS (
    SELECT *, try_cast(wholes[1] AS BIGINT) AS customer_id, try_cast(wholes[2] AS BIGINT) AS product_id,
           try_cast(wholes[3] AS INTEGER) AS quantity, try_cast(numbers[4] AS DOUBLE) AS amount,
           amount / nullif(try_cast(numbers[3] AS DOUBLE), 0) AS unit_price,
           if(regexp_full_match(day, '\d{4}-\d\d-\d\d'), try_cast(day AS DATE), NULL) AS order_date
    FROM rounded),
judged AS (
    SELECT *, CASE
        WHEN surplus THEN 'surplus_fields'
        WHEN len([n FOR n IN numbers IF NOT regexp_full_match(n, '-?\d+(\.\d+)?')]) > 0
          OR list_count(numbers) > list_count([customer_id, product_id, quantity, amount]) THEN 'bad_number'
        WHEN day IS NOT NULL AND order_date IS NULL THEN 'bad_date' END AS reason
    FROM typed),
faults AS (
    SELECT file_name, line_no, reason, line FROM judged WHERE reason IS NOT NULL
    UNION ALL SELECT file_name, line_no, 'missing_column', line FROM headers WHERE NOT whole),
records AS (SELECT * FROM typed ANTI JOIN faults USING (file_name))"""
