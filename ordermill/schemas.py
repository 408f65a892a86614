"""Explicit schemas for the source tables. Schema inference is never used for external data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def table(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them to its types. Missing columns and invalid casts raise an error."""
    return df.select(schema.names).to(schema)


CUSTOMERS = table(customer_id=BIGINT, name=TEXT, segment=TEXT, country=TEXT)
CUSTOMER_EXPORTS = table(table(export_date=DATE), CUSTOMERS)
PRODUCTS = table(product_id=BIGINT, product_name=TEXT, category=TEXT, price=DOUBLE)

ORDER = table(
    order_id=TEXT,
    customer_id=BIGINT,
    product_id=BIGINT,
    unit_price=DOUBLE,
    quantity=INT,
    amount=DOUBLE,
    order_date=DATE,
)
# In the order table, created_at is the load time; in a delivery, it is the time the order was placed.
# A pre-existing order table may lack file_name, and a pre-existing ledger may lack the row counts. These default to null.
STORED_ORDERS = table(ORDER, created_at=TIMESTAMP, file_name=TEXT)
DELIVERIES = table(table(file_name=TEXT, line_no=BIGINT), ORDER, created_at=TIMESTAMP)
ORDER_FILE_LINES = table(file_name=TEXT, line_no=BIGINT, line=TEXT)
LEDGER = table(file_name=TEXT, rows_read=BIGINT, rows_inserted=BIGINT)
ORDER_SNAPSHOT = table(
    order_id=BIGINT,
    customer_id=BIGINT,
    product_id=BIGINT,
    quantity=INT,
    amount=DOUBLE,
    order_date=DATE,
)

SALES_FACT = table(
    order_id=TEXT,
    order_date=DATE,
    customer_id=BIGINT,
    product_id=BIGINT,
    quantity=INT,
    amount=DOUBLE,
    customer_name=TEXT,
    segment=TEXT,
    product_name=TEXT,
    category=TEXT,
)

ASK_REQUESTS = table(
    request_id=BIGINT,
    session_id=TEXT,
    asked_at=TIMESTAMP,
    question=TEXT,
    planner_reply=TEXT,
    analyst_status=TEXT,
    analyst_reply=TEXT,
)
SITE_EVENTS = table(ts=TIMESTAMP, user_id=BIGINT, event_type=TEXT)

SOURCE_TABLES = {
    "ask_requests": ASK_REQUESTS,
    "customer_exports": CUSTOMER_EXPORTS,
    "customers": CUSTOMERS,
    "daily_orders": DELIVERIES,
    "events": SITE_EVENTS,
    "incremental_orders": STORED_ORDERS,
    "order_file_lines": ORDER_FILE_LINES,
    "order_snapshot": ORDER_SNAPSHOT,
    "processed_files": LEDGER,
    "products": PRODUCTS,
}
