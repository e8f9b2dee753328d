"""Exact mining of frequent product pairs without enumerating every pair in bulk orders.

Typical baskets are small, so their pairs are enumerated directly. A bulk order with thousands of products has
millions of pairs, nearly all of which occur nowhere else. Each product therefore *defers* its largest
bulk baskets, always fewer than its minimum support count. A frequent pair must then still co-occur in
a non-deferred basket, and only pairs that co-occur often enough there are verified against the deferred
baskets. This is the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins
in Data Cleaning"; it has no false negatives and its counts are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from orderflow.operators.orders import COMPLETED
from orderflow.operators.relational import lookup_join, union_all
from orderflow.operators.skew import skew_join_parts
from orderflow.session import materialize

# Larger baskets are treated as bulk baskets. This also roughly bounds the length of collected product arrays.
MAX_SMALL_BASKET_SIZE = 32

# Struct fields for each product in a pair. The first two define the sort order, least frequent first.
_PRODUCT_STATS_COLUMNS = (
    "basket_count",
    "product_id",
    "needed",
    "set_aside",
    "aside_from",
)
_PAIR_COLUMNS = ("first", "second")


@dataclass(frozen=True)
class ProductPairs:
    """Frequent pairs, with the less frequent product as ``first`` and the other as ``second``.

    ``counts`` holds each pair's ``basket_count``; ``occurrences`` has one row per pair and ``order_id``.
    """

    counts: DataFrame
    occurrences: DataFrame


def basket_members(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per distinct product in each completed order."""
    order_products = items.select("order_id", "product_id").filter(
        col("product_id").isNotNull()
    )
    completed_orders = orders.filter(col("current_status") == COMPLETED).select(
        "order_id"
    )
    basket_items = union_all(
        part.distinct()
        for part in skew_join_parts(
            order_products, completed_orders, "order_id", colocate=True
        )
    )
    return materialize(basket_items, "basket-members")


def count_baskets_per_product(basket_items: DataFrame) -> DataFrame:
    """Count the baskets that contain each product."""
    return basket_items.groupBy("product_id").agg(count("*").alias("basket_count"))


def product_pairs(
    basket_items: DataFrame,
    min_count: Column,
    max_small_size: int = MAX_SMALL_BASKET_SIZE,
) -> ProductPairs:
    """Find the pairs whose co-occurrence count meets the minimum support count of both products.

    ``min_count`` is the per-product threshold and may reference the product's ``basket_count``.
    """
    basket_sizes = basket_items.groupBy("order_id").agg(count("*").alias("bulk_size"))
    bulk_baskets = materialize(
        basket_sizes.filter(col("bulk_size") > max_small_size), "bulk-baskets"
    )
    all_bulk_items = lookup_join(basket_items, bulk_baskets, "order_id")
    products = (
        count_baskets_per_product(basket_items)
        .withColumn("needed", min_count)
        .filter(col("basket_count") >= col("needed"))
    )
    products = materialize(
        _with_deferred_baskets(products, all_bulk_items), "basket-products"
    )

    is_deferred = (col("bulk_size") >= col("aside_from")).eqNullSafe(True)
    small_items = lookup_join(
        lookup_join(basket_items, bulk_baskets, "order_id", "left_anti"),
        products,
        "product_id",
    )
    bulk_items = materialize(
        lookup_join(all_bulk_items, products, "product_id"), "bulk-members"
    )
    enumerated_pairs = _explode_pairs(
        _build_small_basket_tiles(small_items).unionByName(
            _build_bulk_basket_tiles(bulk_items.filter(~is_deferred), max_small_size)
        )
    )

    candidates = materialize(_find_candidate_pairs(enumerated_pairs), "pair-candidates")
    deferred_occurrences = _find_deferred_occurrences(
        candidates, bulk_items.filter(is_deferred), bulk_items
    )
    counts = (
        candidates.unionByName(
            deferred_occurrences.withColumn("count", lit(1)), allowMissingColumns=True
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("basket_count"), F.max("needed").alias("needed"))
        .filter(col("basket_count") >= col("needed"))
    )
    counts = materialize(counts.drop("needed"), "product-pairs")
    all_occurrences = enumerated_pairs.select(
        "order_id", *(col(f"{side}.product_id").alias(side) for side in _PAIR_COLUMNS)
    ).unionByName(deferred_occurrences)
    return ProductPairs(
        counts, lookup_join(all_occurrences, counts, _PAIR_COLUMNS, "left_semi")
    )


def _with_deferred_baskets(products: DataFrame, bulk_items: DataFrame) -> DataFrame:
    """Add each product's deferred basket count (``set_aside``) and smallest deferred basket size (``aside_from``).

    A product defers at most two thirds of its minimum support count. A pair must reach the remaining third
    to become a candidate, so verification costs at most twice as much as enumeration.
    """
    largest_first = Window.partitionBy("product_id").orderBy(desc("bulk_size"))
    counts_by_size = bulk_items.groupBy("product_id", "bulk_size").count()
    deferred_stats = (
        counts_by_size.withColumn("as_large", F.sum("count").over(largest_first))
        .join(products, "product_id")
        .filter(3 * col("as_large") <= 2 * col("needed"))
        .groupBy("product_id")
        .agg(
            F.max("as_large").alias("set_aside"), F.min("bulk_size").alias("aside_from")
        )
    )
    return products.join(deferred_stats, "product_id", "left").fillna(0, ["set_aside"])


def _build_small_basket_tiles(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("order_id").agg(
        collect_list(struct(*_PRODUCT_STATS_COLUMNS)).alias("firsts")
    )
    return baskets.filter(size("firsts") > 1).withColumn("seconds", col("firsts"))


def _build_bulk_basket_tiles(basket_items: DataFrame, width: int) -> DataFrame:
    """Hash each bulk basket's non-deferred items into chunks, then rebalance its chunk pairs across tasks."""
    chunk_id = pmod(xxhash64("product_id"), ceil(col("bulk_size") / width))
    chunks = basket_items.groupBy("order_id", chunk_id).agg(
        collect_list(struct(*_PRODUCT_STATS_COLUMNS)).alias("products")
    )
    left_chunks, right_chunks = (
        chunks.select("order_id", col("products").alias(name))
        for name in ("firsts", "seconds")
    )
    return left_chunks.join(right_chunks, "order_id").hint("rebalance")


def _explode_pairs(tiles: DataFrame) -> DataFrame:
    first, second = col("first"), col("second")
    return (
        tiles.select("order_id", explode("firsts").alias("first"), "seconds")
        .select("order_id", "first", explode("seconds").alias("second"))
        .filter((first < second) & (first.basket_count >= second.needed))
    )


def _find_candidate_pairs(enumerated_pairs: DataFrame) -> DataFrame:
    """Return the pairs that could reach the minimum support count once deferred baskets are included.

    The product with the lower ``aside_from`` threshold is the pair's ``anchor``: its deferred
    baskets include every shared basket in which the pair was not enumerated.
    """
    first, second = col("first"), col("second")
    anchor = when(
        least(first.aside_from, second.aside_from) == first.aside_from, first
    ).otherwise(second)
    pair_stats = enumerated_pairs.select(
        first.product_id.alias("first"),
        second.product_id.alias("second"),
        greatest(first.needed, second.needed).alias("needed"),
        (anchor.product_id == first.product_id).alias("first_holds"),
        anchor.set_aside.alias("set_aside"),
    )
    return (
        pair_stats.groupBy(*pair_stats.columns)
        .count()
        .filter(col("count") + col("set_aside") >= col("needed"))
    )


def _find_deferred_occurrences(
    candidates: DataFrame, deferred_items: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Find occurrences of each candidate pair in its anchor product's deferred baskets."""
    anchor_id = when(col("first_holds"), col("first")).otherwise(col("second"))
    other_id = when(col("first_holds"), col("second")).otherwise(col("first"))
    # Salt the join key to limit skew: a best seller has many candidates and many baskets.
    num_salts = ceil(col("set_aside") / MAX_SMALL_BASKET_SIZE)
    salted_baskets = deferred_items.select(
        "product_id", pmod(xxhash64("order_id"), num_salts).alias("part"), "order_id"
    )
    salted_candidates = candidates.filter(col("set_aside") > 0).withColumns(
        {"product_id": anchor_id, "parts": num_salts}
    )
    salted_candidates = salted_candidates.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    probes = lookup_join(
        salted_candidates, salted_baskets, ["product_id", "part"]
    ).withColumn("product_id", other_id)
    return lookup_join(
        probes, bulk_items, ["order_id", "product_id"], "left_semi"
    ).select("order_id", *_PAIR_COLUMNS)
