"""Explicit schemas and keys for the warehouse tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Monetary values use decimals so that sums do not depend on partitioning.
PRICE = DecimalType(12, 2)
SALE = DecimalType(18, 2)
REVENUE = DecimalType(28, 2)

# Unique keys for an order line. ORDER_KEY is for sources that send one line per order.
LINE_KEY = ("order_id", "product_id")
ORDER_KEY = ("order_id",)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


CUSTOMER_SCHEMA = columns(customer_id=LONG, customer_name=TEXT, gender=TEXT)

PRODUCT_SCHEMA = columns(
    product_id=LONG,
    product_name=TEXT,
    product_price=PRICE,
    supplier_id=LONG,
    supplier_name=TEXT,
    store_id=LONG,
    store_name=TEXT,
)

TRANSACTION_SCHEMA = columns(
    order_id=LONG,
    order_date=DATE,
    product_id=LONG,
    quantity=INT,
    customer_id=LONG,
    time_id=TEXT,
)

FACT_SCHEMA = columns(
    order_id=LONG,
    order_date=DATE,
    product_id=LONG,
    customer_id=LONG,
    customer_name=TEXT,
    gender=TEXT,
    quantity=INT,
    product_name=TEXT,
    product_price=PRICE,
    supplier_id=LONG,
    supplier_name=TEXT,
    store_id=LONG,
    store_name=TEXT,
    total_sale=SALE,
)

FEED_SCHEMA = concat_schemas(
    columns(arrival_no=LONG, received_at=TIMESTAMP), TRANSACTION_SCHEMA
)
ACCEPTED_FEED_SCHEMA = StructType(
    [field for field in FEED_SCHEMA if field.name != "time_id"]
)
CUSTOMER_UPDATE_SCHEMA = concat_schemas(
    columns(update_no=LONG, received_at=TIMESTAMP), CUSTOMER_SCHEMA
)
PRODUCT_UPDATE_SCHEMA = concat_schemas(
    columns(update_no=LONG, received_at=TIMESTAMP), PRODUCT_SCHEMA
)

CSV_LINE_SCHEMA = columns(line_id=LONG, file_name=TEXT, line_no=INT, line=TEXT)
REJECTED_LINE_SCHEMA = concat_schemas(
    columns(source_table=TEXT), CSV_LINE_SCHEMA, columns(reason=TEXT)
)

# Staged transactions include their source line and file for lineage.
STAGED_TRANSACTION_SCHEMA = concat_schemas(
    TRANSACTION_SCHEMA, columns(line_id=LONG, file_name=TEXT)
)

UNMATCHED_SCHEMA = columns(
    order_id=LONG,
    product_id=LONG,
    arrival_no=LONG,
    order_date=DATE,
    quantity=INT,
    customer_id=LONG,
    reason=TEXT,
)

# Sales whose amount overflows the fact table's decimal type.
OVERSIZED_SCHEMA = columns(
    order_id=LONG,
    product_id=LONG,
    order_date=DATE,
    quantity=INT,
    customer_id=LONG,
    product_price=PRICE,
    amount=REVENUE,
    reason=TEXT,
)
