"""Audits of the order lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, xxhash64

from orderflow.functions.money import CURRENCY_SYMBOL, parse_money
from orderflow.operators.lines import LINE_KEY, merge_duplicates, parse_lines
from orderflow.operators.relational import aggregate_by_label, lookup_join
from orderflow.session import materialize


def dirty_value_profile(items: DataFrame) -> DataFrame:
    """Return the count and share of raw rows affected by each data quality issue."""
    raw_price = col("unit_price")
    price = col("price")
    quantity = col("quantity")
    issues = {
        "currency_symbol": raw_price.contains(CURRENCY_SYMBOL),
        "null_discount": col("discount_amount").isNull(),
        "zero_quantity": quantity == 0,
        "null_quantity": quantity.isNull(),
        "zero_price": price == 0,
        "negative_price": price < 0,
        "null_price": raw_price.isNull(),
        "unreadable_price": raw_price.isNotNull() & price.isNull(),
    }
    counts = {
        name: {
            "row_count": count_if(condition),
            "share": try_divide(count_if(condition), count("*")),
        }
        for name, condition in issues.items()
    }
    return aggregate_by_label(
        items.withColumn("price", parse_money(raw_price)), "issue", counts
    )


def is_malformed_price() -> Column:
    """Return whether a raw line's price fails to parse. A null price is not malformed."""
    return col("unit_price").isNotNull() & parse_money(col("unit_price")).isNull()


def malformed_prices(items: DataFrame) -> DataFrame:
    """Return each unparseable price string with its row count and lowest line id."""
    return (
        items.filter(is_malformed_price())
        .groupBy(col("unit_price").alias("raw_price"))
        .agg(
            count("*").alias("row_count"), F.min("order_item_id").alias("first_item_id")
        )
    )


def duplicate_groups(items: DataFrame) -> DataFrame:
    """Map each line id dropped by deduplication to the id that is retained."""
    parsed = parse_lines(items).select(
        "order_item_id", *LINE_KEY, xxhash64(*LINE_KEY).alias("digest")
    )
    # Duplicates are rare, so counting hashes is a cheap prefilter. A hash collision only adds an extra candidate.
    duplicate_hashes = materialize(
        parsed.groupBy("digest").count().filter(col("count") > 1).drop("count"),
        "twin-digests",
    )
    candidates = materialize(
        lookup_join(parsed, duplicate_hashes, "digest", "left_semi").distinct(),
        "twin-lines",
    )
    groups = candidates.groupBy(*LINE_KEY).agg(
        F.min("order_item_id").alias("kept_item_id"), count("*").alias("group_size")
    )
    return (
        lookup_join(candidates, groups, LINE_KEY, nulls_match=True)
        .filter(col("order_item_id") != col("kept_item_id"))
        .select(
            col("order_item_id").alias("dropped_item_id"),
            "kept_item_id",
            *LINE_KEY,
            "group_size"
        )
    )


def repeated_products(lines: DataFrame) -> DataFrame:
    """Return products that appear on multiple clean lines of an order, flagging the columns that differ."""

    def has_multiple_values(name: str) -> Column:
        return (count(name) > 0) & (
            (count(name) < count("*")) | (F.min(name) != F.max(name))
        )

    return (
        lines.groupBy("order_id", "product_id")
        .agg(
            count("*").alias("line_count"),
            has_multiple_values("quantity").alias("quantity_differs"),
            has_multiple_values("unit_price").alias("price_differs"),
            has_multiple_values("discount_amount").alias("discount_differs"),
        )
        .filter(col("line_count") > 1)
    )


def price_outliers(items: DataFrame, factor: int = 3, min_lines: int = 5) -> DataFrame:
    """Return clean lines whose positive price is more than ``factor`` times above or below the product median.

    The exact lower median is computed from counts per price, so the cost for a high-volume product
    scales with its number of distinct prices rather than its number of lines.
    """
    price = col("unit_price")
    median = col("median_price")
    eligible_lines = parse_lines(items).filter(
        col("product_id").isNotNull() & (price > 0)
    )
    product_window = Window.partitionBy("product_id")
    medians = (
        merge_duplicates(eligible_lines)
        .groupBy("product_id", "unit_price")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(product_window.orderBy(price)),
                "total": F.sum("count").over(product_window),
            }
        )
        .filter((col("total") >= min_lines) & (2 * col("up_to") >= col("total")))
        .groupBy("product_id")
        .agg(F.min(price).alias("median_price"))
    )
    outliers = lookup_join(eligible_lines, medians, "product_id").filter(
        (price > factor * median) | (median > factor * price)
    )
    return merge_duplicates(outliers, ["median_price"]).select(
        "order_item_id", "order_id", "product_id", "unit_price", "median_price"
    )
