"""Explicit schemas for the source tables and the star schema. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
GRAND_TOTAL = DecimalType(30, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS = build_schema(
    order_id=ID,
    order_date=TEXT,
    product_id=ID,
    customer_id=ID,
    customer_name=TEXT,
    gender=TEXT,
    quantity=INT,
)
MASTER_DATA = build_schema(
    product_id=ID,
    product_name=TEXT,
    product_price=TEXT,
    supplier_id=ID,
    supplier_name=TEXT,
    store_id=ID,
    store_name=TEXT,
)
MASTER_UPDATES = build_schema(
    build_schema(update_id=ID, received_at=TIMESTAMP), MASTER_DATA
)
TRANSACTION_FEED = build_schema(
    message_id=ID,
    received_at=TIMESTAMP,
    ordered_at=TIMESTAMP,
    order_id=ID,
    product_id=ID,
    customer_id=ID,
    customer_name=TEXT,
    gender=TEXT,
    quantity=INT,
)
EXPORT_LINES = build_schema(
    line_id=ID, source_name=TEXT, file_name=TEXT, line_text=TEXT
)

SOURCES = {
    "sales_transactions": TRANSACTIONS,
    "master_data": MASTER_DATA,
    "master_updates": MASTER_UPDATES,
    "transaction_feed": TRANSACTION_FEED,
    "export_lines": EXPORT_LINES,
}

# The first column of each warehouse table is its primary key.
DIMENSIONS = {
    "date_dimension": build_schema(date_id=ID, order_date=DATE),
    "order_dimension": build_schema(order_id=ID),
    "customer_dimension": build_schema(customer_id=ID, customer_name=TEXT, gender=TEXT),
    "product_dimension": build_schema(
        product_id=ID, product_name=TEXT, product_price=MONEY
    ),
    "store_dimension": build_schema(store_id=ID, store_name=TEXT),
    "supplier_dimension": build_schema(supplier_id=ID, supplier_name=TEXT),
}
SALES_FACT = build_schema(
    transaction_id=ID,
    date_id=ID,
    order_id=ID,
    customer_id=ID,
    product_id=ID,
    store_id=ID,
    supplier_id=ID,
    sale=MONEY,
)
STAR_TABLES = {**DIMENSIONS, "sales_fact": SALES_FACT}

# A later snapshot of the source transactions, with corrections applied and purged rows removed.
LATER_TRANSACTIONS_TABLE = "sales_transactions_later"

TABLES = {
    **SOURCES,
    **STAR_TABLES,
    LATER_TRANSACTIONS_TABLE: TRANSACTIONS,
    "transaction_deliveries": build_schema(
        TRANSACTIONS, delivery_no=INT, arrived_at=TIMESTAMP
    ),
    "recent_sales": build_schema(
        product_id=ID, store_id=ID, order_date=DATE, sale=MONEY
    ),
}

# Output schema of the date dimension: the stored columns plus calendar attributes.
CALENDAR = build_schema(
    DIMENSIONS["date_dimension"],
    dates=TEXT,
    year=INT,
    month=INT,
    day=INT,
    day_of_week=TEXT,
    day_of_month=INT,
    day_of_year=INT,
)

# Maximum length, in characters, of each text column in the warehouse.
MAX_TEXT_LENGTHS = {
    "customer_name": 255,
    "gender": 10,
    "product_name": 255,
    "store_name": 255,
    "supplier_name": 255,
    "dates": 10,
    "day_of_week": 10,
}

# The source system's column names, in schema order. They are used in its database tables and in
# the header rows of its exports.
SOURCE_SYSTEM_COLUMNS = {
    "sales_transactions": (
        "Order ID",
        "Order Date",
        "ProductID",
        "CustomerID",
        "CustomerName",
        "Gender",
        "Quantity Ordered",
    ),
    "master_data": (
        "productID",
        "productName",
        "productPrice",
        "supplierID",
        "supplierName",
        "storeID",
        "storeName",
    ),
}


def key_column(table: str) -> str:
    """Return the name of the primary key column of ``table``."""
    return TABLES[table].names[0]
