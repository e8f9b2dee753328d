"""Checks of built models against their rules and against the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from orderflow.functions.money import parse_money, sum_or_zero
from orderflow.functions.timestamps import month_literal, truncate_to_month
from orderflow.operators.orders import (
    COMPLETED,
    CREATE_OP,
    DELETE_OP,
    DELETED,
    parse_events,
)
from orderflow.operators.relational import aggregate_by_label
from orderflow.operators.skew import reduce_by_key
from orderflow.sources.raw import RawTables


class QualityError(RuntimeError):
    """A check that guards publishing has failed; nothing was published."""


def check_deletes(orders: DataFrame) -> DataFrame:
    """One row that says whether every order whose latest event is a delete has status ``deleted``."""
    status = col("current_status")
    return (
        orders.filter(col("latest_op") == DELETE_OP)
        .agg(
            count("*").alias("deleted_orders"),
            count_if(~status.eqNullSafe(DELETED)).alias("violations"),
            count_if(status == COMPLETED).alias("counted_as_completed"),
        )
        .withColumn("passed", col("violations") == 0)
    )


def require_valid_orders(orders: DataFrame) -> None:
    """Fail unless the table has one row per order and no deleted order has a live status."""
    misread = (col("latest_op") == DELETE_OP) & ~col("current_status").eqNullSafe(
        DELETED
    )
    per_order = orders.groupBy("order_id").agg(
        count("*").alias("rows"), bool_or(misread).alias("is_misread")
    )
    repeated, live = per_order.agg(
        count_if(col("rows") > 1), count_if("is_misread")
    ).first()
    if repeated or live:
        raise QualityError(
            f"{repeated} orders have several rows, and {live} deleted orders have a live status"
        )


def require_no_deleted_revenue(fact: DataFrame, orders: DataFrame) -> None:
    """Fail if the fact counts a line as completed although the latest event of its order is a delete."""
    deleted = orders.filter(col("latest_op") == DELETE_OP).select("order_id")
    completed = (
        fact.filter(col("current_status") == COMPLETED).select("order_id").distinct()
    )
    if leaked := completed.join(deleted, "order_id").count():
        raise QualityError(f"{leaked} deleted orders count as completed")


def with_missing_discount_flags(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``lacked_discount`` from each fact row's raw line, and ``is_unflagged`` where the fact hides it."""
    lacked = items.select(
        "order_item_id", col("discount_amount").isNull().alias("lacked_discount")
    )
    # A reused id can stand for several lines; it lacked a discount only if all of them did.
    all_lacked = bool_and("lacked_discount").alias("lacked_discount")
    raw = reduce_by_key(
        lacked,
        "order_item_id",
        lambda part: part.groupBy("order_item_id").agg(all_lacked),
    )
    # Two well compressed columns look small enough to broadcast, which would put every raw line into every task.
    return fact.join(raw.hint("merge"), "order_item_id", "left").withColumn(
        "is_unflagged",
        col("lacked_discount") & ~col("is_discount_imputed").eqNullSafe(True),
    )


def imputed_discounts(counted: DataFrame, items: DataFrame) -> DataFrame:
    """Per store, the counted lines and revenue that rest on the default discount, and those not flagged as such."""
    return (
        with_missing_discount_flags(counted, items)
        .groupBy("store_id")
        .agg(
            count("*").alias("line_count"),
            count_if("lacked_discount").alias("imputed_lines"),
            sum_or_zero(when(col("lacked_discount"), col("net_revenue"))).alias(
                "imputed_revenue"
            ),
            count_if("is_unflagged").alias("unflagged_lines"),
        )
    )


def reconcile_counts(
    raw: RawTables, orders: DataFrame, lines: DataFrame, month: date
) -> DataFrame:
    """Five counts from the models beside the same counts worked out from the raw tables.

    The raw side shares only the value parsers with the models, so a fault in their logic shows.
    """
    expected = _count_measures(
        _raw_order_facts(raw.order_events),
        _raw_lines(raw.order_items),
        raw.order_items,
        month,
    )
    order_facts = orders.select(
        "order_id",
        "create_month",
        (col("latest_op") == DELETE_OP).alias("is_deleted"),
        (col("current_status") == COMPLETED).alias("is_completed"),
    )
    actual = _count_measures(order_facts, lines, raw.order_items, month)
    return (
        expected.withColumnRenamed("figure", "expected")
        .join(actual.withColumnRenamed("figure", "actual"), "measure")
        .withColumn("matches", col("expected") == col("actual"))
    )


def _raw_order_facts(events: DataFrame) -> DataFrame:
    last_delete = F.max(when(col("op") == DELETE_OP, col("event_seq")))
    is_deleted = last_delete.eqNullSafe(F.max("event_seq"))
    last_status = F.max(struct("event_seq", "event_ts_parsed", "status_norm"))[
        "status_norm"
    ]
    return (
        parse_events(events)
        .groupBy("order_id")
        .agg(
            truncate_to_month(
                F.min(when(col("op") == CREATE_OP, col("event_ts_parsed")))
            ).alias("create_month"),
            is_deleted.alias("is_deleted"),
            (~is_deleted & (last_status == COMPLETED)).alias("is_completed"),
        )
    )


def _raw_lines(items: DataFrame) -> DataFrame:
    price = parse_money(col("unit_price"))
    discount = zeroifnull("discount_amount")
    return items.select(
        "order_id",
        "product_id",
        "quantity",
        price.alias("price"),
        discount.alias("off"),
    ).distinct()


def _count_measures(
    order_facts: DataFrame, lines: DataFrame, items: DataFrame, month: date
) -> DataFrame:
    in_month = col("create_month") == month_literal(month)
    line_counts = lines.groupBy("order_id").agg(count("*").alias("lines"))
    orders = order_facts.withColumn("is_known", lit(True)).join(
        line_counts, "order_id", "full"
    )
    figures = {
        "orders": count("is_known"),
        "deleted_orders": count_if("is_deleted"),
        "month_creates": count_if(in_month),
        "duplicates_dropped": items.agg(count("*")).scalar()
        - zeroifnull(F.sum("lines")),
        "counted_lines": zeroifnull(
            F.sum(when(in_month & col("is_completed"), col("lines")))
        ),
    }
    return aggregate_by_label(
        orders,
        "measure",
        {name: {"figure": figure} for name, figure in figures.items()},
    )
