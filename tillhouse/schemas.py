"""Table names and schemas for the source system and the warehouse.

The source enforces no keys or constraints, so every column is nullable and rows may be duplicated. Dates are
stored as raw strings. Monetary amounts are decimals, so that sums do not depend on row order.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


PRODUCT_SCHEMA = StructType(
    _fields(
        product_id=LongType(), product_name=StringType(), product_category=StringType()
    )
)
PURCHASE_SCHEMA = StructType(
    _fields(
        purchase_id=LongType(),
        purchase_date=StringType(),
        user_id=LongType(),
        product_id=LongType(),
        unit_price=AMOUNT_TYPE,
        quantity=IntegerType(),
        total_revenue=AMOUNT_TYPE,
    )
)
SALE_SCHEMA = StructType(PURCHASE_SCHEMA.fields + PRODUCT_SCHEMA.fields[1:])
CATEGORY_MART_SCHEMA = StructType(
    _fields(product_category=StringType(), total_revenue_category=TOTAL_TYPE)
)
CHANGE_SCHEMA = StructType(
    _fields(change_id=LongType(), changed_at=TimestampType(), change_kind=StringType())
    + PURCHASE_SCHEMA.fields
)
CSV_LINE_SCHEMA = StructType(_fields(file_name=StringType(), csv_text=StringType()))
RUN_REQUEST_SCHEMA = StructType(
    _fields(request_id=LongType(), requested_at=TimestampType(), run_date=StringType())
)

PRODUCT_COLUMNS = PRODUCT_SCHEMA.fieldNames()
PURCHASE_COLUMNS = PURCHASE_SCHEMA.fieldNames()
SALE_COLUMNS = SALE_SCHEMA.fieldNames()

# Source tables and feeds.
PRODUCTS = "products"
PURCHASES = "purchases"
PURCHASE_CHANGES = "purchase_changes"
PRODUCTS_CSV = "products_csv"
PURCHASES_CSV = "purchases_csv"
RUN_REQUESTS = "run_requests"

# Warehouse tables.
STAGED_PRODUCTS = "stg_products"
STAGED_PURCHASES = "stg_purchases"
STAGED_SALES = "stg_join_purchases_with_products"
HISTORY = "products_sales"
ARCHIVE = "products_sales_archive"
CATEGORY_MART = "agg_sales_category"

STAGING_TABLES = (STAGED_PURCHASES, STAGED_PRODUCTS, STAGED_SALES)

TABLE_SCHEMAS = {
    PRODUCTS: PRODUCT_SCHEMA,
    PURCHASES: PURCHASE_SCHEMA,
    PURCHASE_CHANGES: CHANGE_SCHEMA,
    PRODUCTS_CSV: CSV_LINE_SCHEMA,
    PURCHASES_CSV: CSV_LINE_SCHEMA,
    RUN_REQUESTS: RUN_REQUEST_SCHEMA,
    STAGED_PRODUCTS: PRODUCT_SCHEMA,
    STAGED_PURCHASES: PURCHASE_SCHEMA,
    STAGED_SALES: SALE_SCHEMA,
    HISTORY: SALE_SCHEMA,
}

# Metadata columns used internally by the loaders. They follow the business columns in stored tables.
LOAD_DAY = "load_day"
LOAD_BATCH = "load_batch"
LOAD_CHANGE_ID = "load_change_id"
METADATA_COLUMNS = (LOAD_DAY, LOAD_BATCH, LOAD_CHANGE_ID)
