"""One row per product, so that a catalog lookup can never multiply order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct

UNCATEGORIZED = "Uncategorized"
PRODUCT_DETAILS = ("product_name", "category", "base_price", "is_active")


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Settle repeated listings: the least category, active first, then the least name and price.

    Nulls come last in each of these.
    """
    criteria = [
        col("category"),
        ~col("is_active"),
        col("product_name"),
        col("base_price"),
    ]
    nulls_last = [
        struct(value.isNull().alias("is_null"), value.alias("value"))
        for value in criteria
    ]

    def preferred(column: str, criteria_needed: int) -> Column:
        # A column depends only on the criteria up to its own, so unused ones are never read.
        return min_by(column, struct(*nulls_last[:criteria_needed])).alias(column)

    return products.groupBy("product_id").agg(
        preferred("product_name", 3),
        preferred("category", 1),
        preferred("base_price", 4),
        preferred("is_active", 2),
    )


def with_delivery(products: DataFrame) -> DataFrame:
    """Listings with the ``delivery`` that orders them: arrival, file name and line. Undelivered ones sort first."""
    stamps = {
        "ingested_at": "timestamp_ntz",
        "file_name": "string",
        "line_no": "bigint",
    }
    is_delivered = "file_name" in products.columns
    delivery = (
        (col(name) if is_delivered else lit(None)).cast(kind).alias(name)
        for name, kind in stamps.items()
    )
    return products.select(
        "product_id", *PRODUCT_DETAILS, struct(*delivery).alias("delivery")
    )


def latest_listing() -> Column:
    """An aggregate that picks, of the rows of :func:`with_delivery`, the details and delivery of the last one."""
    return max_by(struct(*PRODUCT_DETAILS, "delivery"), "delivery")
