"""Cleaning, deduplicating and pricing order lines. Lines that fail quality checks are flagged, never dropped."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from orderflow.functions.money import PRICE_TYPE, net_revenue, parse_money
from orderflow.operators.catalog import UNCATEGORIZED, deduplicate_products
from orderflow.operators.relational import any_true, lookup_join, union_all
from orderflow.operators.skew import (
    split_and_repartition,
    skew_join_parts,
    salt_join_sides,
    split_hot_keys,
)

# Deduplication key: lines with the same cleaned values in these columns are duplicates.
LINE_KEY = ("order_id", "product_id", "quantity", "unit_price", "discount_amount")
CATALOG_COLUMNS = ("category", "is_active", "is_orphan_product")
VALUE_FLAGS = ("has_zero_qty", "has_zero_price", "has_negative_price")

# The published columns. The model also passes ``is_discount_imputed`` and ``product_name`` to the fact table.
LINE_COLUMNS = (
    "order_item_id",
    *LINE_KEY,
    *CATALOG_COLUMNS,
    *VALUE_FLAGS,
    "net_revenue",
)
LINE_MODEL_COLUMNS = (*LINE_COLUMNS, "is_discount_imputed", "product_name")
PARSED_COLUMNS = ("order_item_id", *LINE_KEY, "is_discount_imputed")


def parse_lines(items: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Parse raw unit prices and impute missing discounts as zero, flagging the imputed rows."""
    return items.withColumns(
        {
            "unit_price": parse_money(col("unit_price")),
            "discount_amount": coalesce("discount_amount", lit(0)).cast(PRICE_TYPE),
            "is_discount_imputed": col("discount_amount").isNull(),
        }
    ).select(*PARSED_COLUMNS, *carried)


def line_revenue() -> Column:
    """Return the net revenue expression for a parsed line."""
    return net_revenue(col("quantity"), col("unit_price"), col("discount_amount"))


def merge_duplicates(parsed: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Deduplicate lines, keeping the lowest ``order_item_id``, then add quality flags and net revenue.

    Using ``min`` allows partial aggregation before the shuffle and keeps the same row in batch and
    incremental runs. ``carried`` lists pass-through columns, which must be equal across duplicates.
    """
    min_id = F.min("order_item_id")
    min_id_with_discount = F.min(
        when(~col("is_discount_imputed"), col("order_item_id"))
    )
    deduplicated = parsed.groupBy(*LINE_KEY, *carried).agg(
        min_id.alias("order_item_id"),
        (~min_id.eqNullSafe(min_id_with_discount)).alias("is_discount_imputed"),
    )
    return with_flags_and_revenue(deduplicated)


def priced_lines(
    items: DataFrame, per_order: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return cleaned lines without the catalog columns, which revenue calculations do not need.

    Duplicates never span orders, so one shuffle by order serves both deduplication and downstream
    per-order aggregations. ``per_order`` is an optional transform that processes each order
    independently. It reuses that shuffle even when some orders are hot keys.
    """
    parts = (
        merge_duplicates(parse_lines(part))
        for part in split_and_repartition(items, "order_id")
    )
    return union_all(map(per_order, parts) if per_order else parts)


def priced_lines_for_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return :func:`priced_lines` for the given orders, including all order columns.

    The join runs first to avoid parsing and deduplicating the lines of other orders.
    """
    order_columns = [name for name in orders.columns if name != "order_id"]
    parts = skew_join_parts(items, orders, "order_id", colocate=True)
    return union_all(
        merge_duplicates(parse_lines(part, order_columns), order_columns)
        for part in parts
    )


def with_catalog(
    lines: DataFrame, catalog: DataFrame, *extra_columns: str
) -> DataFrame:
    """Enrich lines with ``category``, ``is_active`` and ``extra_columns`` from a catalog with one row per product.

    Lines with no matching product are kept as uncategorized orphans with a null ``is_active``.
    """
    return _fill_orphan_defaults(
        lookup_join(
            lines.drop(*CATALOG_COLUMNS),
            _build_catalog_lookup(catalog, *extra_columns),
            "product_id",
            "left",
        )
    )


def clean_lines(priced: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the line model from priced lines and a catalog with one row per product."""
    return with_flags_and_revenue(with_catalog(priced, catalog, "product_name")).select(
        *LINE_MODEL_COLUMNS
    )


def merge_clean_lines(
    parsed: DataFrame, catalog: DataFrame, existing: Sequence[DataFrame] = ()
) -> DataFrame:
    """Build the line model from parsed lines and the ``existing`` stored lines that some of them duplicate.

    Duplicates never span products, so one shuffle by product serves both deduplication and the
    catalog join, regardless of catalog size. Orders that are hot keys are deduplicated first, which
    also collapses any large burst of duplicates.
    """
    regular, *hot = split_hot_keys(parsed, "order_id")
    lines = union_all(
        part.select(*PARSED_COLUMNS)
        for part in (regular, *map(merge_duplicates, hot), *existing)
    )
    lines, lookup = salt_join_sides(
        lines,
        _build_catalog_lookup(catalog, "product_name"),
        "product_id",
        LINE_KEY,
        probed=parsed,
    )
    enriched = merge_duplicates(lines, ["_salt"]).join(
        lookup, ["product_id", "_salt"], "left"
    )
    return _fill_orphan_defaults(enriched).select(*LINE_MODEL_COLUMNS)


def clean_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Build the line model from raw order items and raw products."""
    return merge_clean_lines(parse_lines(items), deduplicate_products(products))


def is_flagged() -> Column:
    """Return whether a cleaned line has at least one quality flag set."""
    return any_true(col(flag) for flag in ("is_orphan_product", *VALUE_FLAGS))


def flagged_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return cleaned lines with a quality flag. Duplicates have equal flags, so filtering precedes deduplication."""
    flagged = with_catalog(
        with_flags_and_revenue(parse_lines(items)), deduplicate_products(products)
    ).filter(is_flagged())
    return merge_duplicates(flagged, CATALOG_COLUMNS).select(*LINE_COLUMNS)


def aggregate_order_amounts(lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Compute line count and net revenue per order. Aggregating before a join avoids skew from very large orders."""
    return lines.groupBy("order_id", *carried).agg(
        count("*").alias("line_count"), F.sum("net_revenue").alias("net_revenue")
    )


def with_flags_and_revenue(parsed: DataFrame) -> DataFrame:
    """Add the value flags and net revenue, which depend only on the line's own columns."""
    return parsed.withColumns(
        {
            "has_zero_qty": col("quantity") == 0,
            "has_zero_price": col("unit_price") == 0,
            "has_negative_price": col("unit_price") < 0,
            "net_revenue": line_revenue(),
        }
    )


def _build_catalog_lookup(catalog: DataFrame, *extra_columns: str) -> DataFrame:
    return catalog.select(
        "product_id",
        "category",
        "is_active",
        *extra_columns,
        lit(False).alias("is_orphan_product"),
    )


def _fill_orphan_defaults(enriched: DataFrame) -> DataFrame:
    return enriched.fillna({"category": UNCATEGORIZED, "is_orphan_product": True})
