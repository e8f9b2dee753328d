"""Test the business rules of the order, line and fact models, with one hand-written case per rule."""

from decimal import Decimal
from orderflow.operators.history import status_history
from orderflow.operators.lines import clean_order_items
from orderflow.operators.orders import current_orders
from tests.support import (
    APRIL,
    MAY,
    Event,
    Item,
    Product,
    row_multiset,
    by_key,
    make_dataframe,
)


def build_orders(spark, *events):
    return current_orders(make_dataframe(spark, "order_events", events))


def build_lines(spark, *items, products=(Product(),)):
    return clean_order_items(
        make_dataframe(spark, "order_items", items),
        make_dataframe(spark, "products", products),
    )


def test_current_order_uses_highest_sequence_regardless_of_timestamp(spark):
    latest = Event(
        "O1", 2, "u", "refunded", "2020-01-01 00:00:00", store_id="S2", customer_id=None
    )
    orders = build_orders(spark, latest, Event("O1", 1))
    assert row_multiset(
        orders, "current_status", "store_id", "customer_id"
    ) == row_multiset([("refunded", "S2", None)])


def test_order_is_deleted_only_when_latest_op_is_lowercase_d(spark):
    orders = build_orders(
        spark,
        *(
            Event("stale", 2, "d", "completed"),
            Event("blank", 2, "d", None),
            Event("capital", 2, "D", " Completed"),
        ),
        *(Event("revived", 2, "d"), Event("revived", 3, "u", "pending")),
        *(Event("tied", 2, "d", event_ts=None), Event("tied", 2, "u")),
    )
    expected = {
        "stale": "deleted",
        "blank": "deleted",
        "capital": "completed",
        "revived": "pending",
        "tied": "deleted",
    }
    assert by_key(orders, "order_id", "current_status") == expected


def test_create_month_uses_earliest_parseable_create_timestamp(spark):
    orders = build_orders(
        spark,
        *(Event("spans", event_ts="04/30/2024 23:59"), Event("spans", 2, "u")),
        *(Event("twice", event_ts="2024-06-01 00:00:00"), Event("twice", 2, "c")),
        *(
            Event("uncreated", 2, "u"),
            Event("impossible", event_ts="2024-02-30 10:00:00"),
        ),
    )
    expected = {"spans": APRIL, "twice": MAY, "uncreated": None, "impossible": None}
    assert by_key(orders, "order_id", "create_month") == expected


def test_history_merges_repeated_statuses_across_sequence_gaps(spark):
    events = [
        Event("O1", 1, "c", "pending"),
        Event("O1", 4, "u", "PENDING"),
        Event("O1", 5, "u"),
        Event("O1", 9, "d"),
    ]
    history = status_history(make_dataframe(spark, "order_events", events))
    expected = {
        1: ("pending", 5, False),
        5: ("completed", 9, False),
        9: ("deleted", None, True),
    }
    assert by_key(history, "from_seq", "status", "next_seq", "is_current") == expected


def test_deduplicates_cleaned_lines_keeping_lowest_id_in_byte_order(spark):
    lines = build_lines(
        spark,
        Item("L9", unit_price="$5.0"),
        Item("L10", unit_price="5.00", discount_amount=Decimal(0)),
        Item("L11", unit_price="5.00", discount_amount=Decimal(1)),
    )
    expected = {"L10": (5, False), "L11": (4, False)}
    assert (
        by_key(lines, "order_item_id", "net_revenue", "is_discount_imputed") == expected
    )


def test_suspect_lines_are_flagged_and_kept(spark):
    lines = build_lines(
        spark,
        *(Item("none", quantity=0), Item("free", unit_price="0")),
        *(
            Item("negative", quantity=2, unit_price="-4"),
            Item("unreadable", unit_price="1,200.50"),
        ),
    )
    assert by_key(
        lines,
        "order_item_id",
        "has_zero_qty",
        "has_zero_price",
        "has_negative_price",
        "net_revenue",
    ) == {
        "none": (True, False, False, 0),
        "free": (False, True, False, 0),
        "negative": (False, False, True, -8),
        "unreadable": (False, None, None, None),
    }


def test_catalog_join_neither_drops_nor_duplicates_lines(spark):
    products = [Product("plain", None)]
    products += [
        Product("twice", "Teas"),
        Product("twice", "Balms", is_active=False),
        Product("twice", None),
    ]
    lines = build_lines(
        spark,
        *(Item(key, product_id=key) for key in ("plain", "twice", "unknown")),
        products=products,
    )
    assert by_key(
        lines, "order_item_id", "category", "is_active", "is_orphan_product"
    ) == {
        "plain": ("Uncategorized", True, False),
        "twice": ("Balms", False, False),
        "unknown": ("Uncategorized", None, True),
    }
