"""Frequent itemset mining over order baskets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count,
    count_distinct,
    element_at,
    lit,
    sort_array,
    try_divide,
)

from orderflow.baskets.pairs import product_pairs
from orderflow.operators.relational import lookup_join, union_with_labels, union_all
from orderflow.session import materialize


def frequent_sets(
    basket_items: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` products that meet both ``min_baskets`` and ``min_support``.

    Uses Apriori pruning: an itemset is a candidate only if all its subsets are frequent, and only
    candidates are counted. Items are ordered by ascending frequency, so a best seller, which co-occurs with
    nearly everything, comes last and does not inflate the candidate count. ``FPGrowth`` is not used because it
    cannot limit itemset size: a bulk order placed five times has too many frequent subsets to enumerate.
    """
    total_baskets = basket_items.agg(count_distinct("order_id")).first()[0]
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    pairs = product_pairs(basket_items, lit(min_count))

    pair_itemset = array("first", "second").alias("products")
    levels = [pairs.counts.select(pair_itemset, "basket_count")]
    occurrences = pairs.occurrences.select("order_id", pair_itemset)
    for size in range(3, max_size + 1):
        candidates = materialize(candidate_sets(levels[-1], size), "candidate-sets")
        if candidates.isEmpty():
            break
        occurrences = materialize(
            _occurrences(candidates, occurrences, size), "set-occurrences"
        )
        counts = occurrences.groupBy("products").agg(count("*").alias("basket_count"))
        levels.append(
            materialize(
                counts.filter(col("basket_count") >= min_count), "frequent-sets"
            )
        )

    return union_all(levels).select(
        sort_array("products").alias("product_ids"),
        F.size("products").cast("bigint").alias("set_size"),
        "basket_count",
        try_divide("basket_count", lit(total_baskets)).alias("support"),
    )


def candidate_sets(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of ``size`` products whose subsets of ``size - 1`` are all in ``frequent_itemsets``."""
    prefixes = frequent_itemsets.select(
        _drop_product_at(size - 2).alias("stem"),
        element_at("products", -1).alias("last"),
    )
    prefix_matches = prefixes.join(prefixes.toDF("stem", "added"), "stem").filter(
        "last != added"
    )
    candidates = prefix_matches.select(
        concat("stem", array("last", "added")).alias("products")
    )
    for index in range(size - 2):
        subsets = frequent_itemsets.select(col("products").alias("subset"))
        candidates = candidates.join(
            subsets, _drop_product_at(index) == col("subset"), "left_semi"
        )
    return candidates


def _occurrences(
    candidates: DataFrame, subset_occurrences: DataFrame, size: int
) -> DataFrame:
    """Find the baskets containing each candidate by joining occurrences of its ``size - 1`` prefix and suffix."""
    subsets_by_role = {
        "opens": _drop_product_at(size - 1),
        "closes": _drop_product_at(0),
    }
    subsets = union_with_labels(
        {
            role: candidates.select(subset.alias("products"))
            for role, subset in subsets_by_role.items()
        },
        "role",
    ).distinct()
    matched_occurrences = materialize(
        lookup_join(subset_occurrences, subsets, "products"), "useful-occurrences"
    )
    prefixes = matched_occurrences.filter("role = 'opens'").select(
        "order_id", _drop_product_at(0).alias("middle"), "products"
    )
    suffixes = matched_occurrences.filter("role = 'closes'").select(
        "order_id",
        _drop_product_at(size - 2).alias("middle"),
        element_at("products", -1).alias("last"),
    )
    extended = lookup_join(prefixes, suffixes, ["order_id", "middle"])
    extended = extended.select(
        "order_id", array_append("products", col("last")).alias("products")
    )
    return lookup_join(extended, candidates, "products", "left_semi")


def _drop_product_at(place: int) -> Column:
    return concat(
        F.slice("products", 1, place),
        F.slice("products", place + 2, F.size("products")),
    )
