"""Predict which orders will be refunded, voided or deleted."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    log2,
    rint,
    when,
    zeroifnull,
)

from orderflow.functions.timestamps import date_literal
from orderflow.operators.lines import aggregate_order_amounts
from orderflow.operators.orders import COMPLETED, REVERSED_STATUSES
from orderflow.operators.skew import salted_lookup_join
from orderflow.session import materialize

# Smoothing per target-encoded column: the number of orders at which a group's own rate gets 50% weight.
_TARGET_ENCODING_SMOOTHING = {"store_id": 30, "customer_id": 10, "hour": 200}


def reversal_risk(orders: DataFrame, lines: DataFrame, cutoff: date) -> DataFrame:
    """Score settled orders created on or after ``cutoff`` with a model trained on earlier orders.

    The model is a logistic regression on order size and the target-encoded store, customer and hour
    of day. A scored order's ``is_reversed`` is returned for evaluation only and never affects the scores.
    """
    examples = materialize(_build_examples(orders, lines, cutoff), "reversal-examples")
    n_labelled, n_reversals = examples.agg(
        count("label"), zeroifnull(F.sum("label"))
    ).first()
    base_rate = (n_reversals + 1) / (n_labelled + 2)

    encoded = examples
    for group_col, smoothing in _TARGET_ENCODING_SMOOTHING.items():
        encoded = _with_target_encoding(
            encoded, examples, group_col, smoothing, base_rate
        )
    features = _feature_columns()
    model = _fit_model(encoded.filter(col("label").isNotNull()), features)

    log_odds = model.intercept + sum(
        float(weight) * value for weight, value in zip(model.coefficients, features)
    )
    risk = F.round(1 / (1 + exp(-log_odds)), 6)
    return encoded.filter(col("label").isNull()).select(
        "order_id", "is_reversed", risk.alias("risk")
    )


def _build_examples(orders: DataFrame, lines: DataFrame, cutoff: date) -> DataFrame:
    """Build one example per settled order. Only orders created before the cutoff have a ``label``."""
    status = col("current_status")
    is_reversed = status.isin(*REVERSED_STATUSES)
    is_before_cutoff = col("create_ts").cast("date") < date_literal(cutoff)
    settled_orders = orders.filter(
        col("create_month").isNotNull() & status.isin(COMPLETED, *REVERSED_STATUSES)
    ).select(
        "order_id",
        "store_id",
        "customer_id",
        hour("create_ts").alias("hour"),
        is_reversed.alias("is_reversed"),
        when(is_before_cutoff, is_reversed.cast("int")).alias("label"),
    )
    return settled_orders.join(aggregate_order_amounts(lines), "order_id", "left")


def _with_target_encoding(
    df: DataFrame, examples: DataFrame, group_col: str, smoothing: int, base_rate: float
) -> DataFrame:
    """Add ``<group_col>_record``: the log ratio of the smoothed leave-one-out reversal rate to the base rate."""
    labelled = examples.filter(col("label").isNotNull())
    group_stats = labelled.groupBy(group_col).agg(
        count("*").alias("orders"), F.sum("label").alias("reversals")
    )
    n_other_orders = zeroifnull("orders") - col("label").isNotNull().cast("int")
    n_other_reversals = zeroifnull("reversals") - zeroifnull("label")
    smoothed_rate = (n_other_reversals + smoothing * base_rate) / (
        n_other_orders + smoothing
    )
    encoding = when(col(group_col).isNull(), 0.0).otherwise(
        log(smoothed_rate / base_rate)
    )
    with_totals = salted_lookup_join(
        df, group_stats, [group_col], "order_id", "left", probed=examples
    )
    return with_totals.withColumn(f"{group_col}_record", encoding).drop(
        "orders", "reversals"
    )


def _feature_columns() -> list[Column]:
    """Return the regression features, discretized to bound the number of distinct feature vectors."""

    def discretize(value: Column, step: float, low: float, high: float) -> Column:
        return rint(least(greatest(value, lit(low)), lit(high)) / step) * step

    return [
        *(
            discretize(col(f"{group_col}_record"), 0.2, -2.0, 2.0)
            for group_col in _TARGET_ENCODING_SMOOTHING
        ),
        col("customer_id").isNull().cast("double"),
        discretize(col("line_count"), 1.0, 0.0, 10.0),
        discretize(log2("net_revenue"), 2.0, 0.0, 12.0),
    ]


def _fit_model(training: DataFrame, features: list[Column]) -> LogisticRegressionModel:
    """Fit on distinct examples weighted by count, so orders are scanned once regardless of solver iterations."""
    examples = training.select("label", array(*features).alias("features"))
    # One all-zero example per class keeps the fit defined when the training set is empty or has a single class.
    labels = training.sparkSession.range(2, numPartitions=1)
    pseudo_examples = labels.select(col("id").cast("int"), lit([0.0] * len(features)))
    weighted_examples = materialize(
        examples.union(pseudo_examples).groupBy("label", "features").count(),
        "reversal-cases",
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-7)
    return regression.fit(
        weighted_examples.sort("features", "label").withColumn(
            "features", array_to_vector("features")
        )
    )
