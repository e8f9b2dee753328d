"""Declared schemas of the inputs.

``event_ts`` and ``unit_price`` are deliberately strings: POS terminals write them in several
formats, and a batch that happens to be clean must not change their type. Non-nullable fields
are required in every delivered line.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# A CDC event as sent by the POS terminal.
FEED_EVENT = (
    StructType()
    .add("order_id", StringType(), nullable=False)
    .add("store_id", StringType())
    .add("customer_id", StringType())
    .add("event_seq", LongType(), nullable=False)
    .add("event_ts", StringType())
    .add("op", StringType(), nullable=False)
    .add("order_status", StringType())
)

ORDER_EVENTS = StructType(list(FEED_EVENT)).add(
    "ingested_at", TimestampNTZType(), nullable=False
)

ORDER_ITEMS = (
    StructType()
    .add("order_item_id", StringType(), nullable=False)
    .add("order_id", StringType(), nullable=False)
    .add("product_id", StringType())
    .add("quantity", LongType())
    .add("unit_price", StringType())
    .add("discount_amount", DecimalType(12, 2))
)

PRODUCTS = (
    StructType()
    .add("product_id", StringType(), nullable=False)
    .add("product_name", StringType())
    .add("category", StringType())
    .add("base_price", DecimalType(12, 2))
    .add("is_active", BooleanType())
)

STORES = (
    StructType()
    .add("store_id", StringType(), nullable=False)
    .add("store_name", StringType())
    .add("state", StringType())
    .add("tenant_id", StringType())
)

LANDING_FILES = (
    StructType()
    .add("file_name", StringType(), nullable=False)
    .add("feed", StringType(), nullable=False)
    .add("received_at", TimestampNTZType(), nullable=False)
    .add("body", StringType(), nullable=False)
)

SOURCES = {
    "order_events": ORDER_EVENTS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "stores": STORES,
}

# The expected unique key of each source.
SOURCE_KEYS = {
    "order_events": ("order_id", "event_seq"),
    "order_items": ("order_item_id",),
    "products": ("product_id",),
    "stores": ("store_id",),
}

# The schema of each feed's delivered files.
FEEDS = {"order_events": FEED_EVENT, "order_items": ORDER_ITEMS, "products": PRODUCTS}
