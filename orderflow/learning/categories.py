"""Product category suggestions based on name tokens and price buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from orderflow.operators.catalog import UNCATEGORIZED
from orderflow.operators.skew import salted_lookup_join


def suggest_categories(catalog: DataFrame, folds: int = 5) -> DataFrame:
    """Predict a ``suggested_category`` for each product in a catalog with one row per product.

    Each feature votes for its most frequent category, weighted by its class purity, so "chai"
    outweighs a brand that spans many categories. Products are hashed into ``folds`` and predicted
    out of fold: a product's own label never affects its suggestion, so a mismatch indicates
    that the label may be wrong.
    """
    products = catalog.withColumns(
        {
            "is_labelled": (col("category") != UNCATEGORIZED).eqNullSafe(True),
            "fold": pmod(xxhash64("product_id"), lit(folds)),
        }
    )
    features = products.withColumn("clue", explode(_extract_features()))
    suggestions = (
        salted_lookup_join(
            features,
            _compute_out_of_fold_votes(features.filter("is_labelled"), folds),
            ["clue", "fold"],
            "product_id",
            "inner",
        )
        .groupBy("product_id", "vote")
        .agg(F.sum("strength").alias("strength"))
        .groupBy("product_id")
        .agg(F.max(struct("strength", "vote"))["vote"].alias("suggested_category"))
    )
    return products.select("product_id", "category", "is_labelled").join(
        suggestions, "product_id", "left"
    )


def _extract_features() -> Column:
    """Return the name tokens, a log-scale price bucket, and an empty bias feature that votes for the majority class."""
    tokens = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    price_bucket = concat(lit("$"), floor(2 * log2("base_price")).cast("string"))
    return array_compact(array_union(tokens, array(price_bucket, lit(""))))


def _compute_out_of_fold_votes(labelled_features: DataFrame, folds: int) -> DataFrame:
    """Compute the ``vote`` and ``strength`` for each fold and feature, using only the other folds."""
    other_folds = array_remove(
        lit(list(range(folds))).cast("array<bigint>"), col("fold")
    )
    category_counts = (
        labelled_features.groupBy("clue", "category", "fold")
        .count()
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "clue", "category")
        .agg(F.sum("count").alias("count"))
    )
    purity = F.max("count") / (F.sum("count") + 1)
    # Decimal sums are order-independent, which keeps near-ties deterministic.
    return category_counts.groupBy("fold", "clue").agg(
        F.max(struct("count", "category"))["category"].alias("vote"),
        (purity * purity).cast("decimal(8,7)").alias("strength"),
    )
