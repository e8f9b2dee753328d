from datetime import datetime
from decimal import Decimal

import pytest

from orderflow.operators.lines import clean_order_items, priced_lines
from orderflow.operators.orders import current_orders, with_naive_delete_status
from orderflow.reports.delete_leak import leaked_revenue_per_store, top_category_changes
from orderflow.reports.reconciliation import revenue_restatement
from orderflow.reports.revenue import (
    counted_lines,
    is_excluded,
    revenue_per_store,
    top_categories,
    with_total,
)
from tests.support import (
    APRIL,
    JUNE,
    MAY,
    Event,
    Item,
    Product,
    row_multiset,
    raw_tables,
)

PRODUCTS = [Product("P1", "Teas"), Product("P2", "Balms", is_active=False)]


def build_models(spark, events, items):
    raw = raw_tables(spark, events, items, PRODUCTS)
    return current_orders(raw.order_events), clean_order_items(
        raw.order_items, raw.products
    )


def test_revenue_filters_orders_by_month_and_status(spark):
    events = [
        Event("O1"),
        Event("O2", event_ts="2024-04-02 10:00:00"),
        Event("O3", 1, "c", "pending", store_id="S2"),
    ]
    events += [Event("O4"), Event("O4", 2, "u", "refunded", "2024-06-20 10:00:00")]
    orders, lines = build_models(
        spark, events, [Item(f"L{i}", f"O{i}", quantity=i) for i in range(1, 5)]
    )
    assert row_multiset(
        revenue_per_store(counted_lines(orders, lines, MAY))
    ) == row_multiset([("S1", 10)])
    assert row_multiset(
        revenue_per_store(counted_lines(orders, lines, APRIL))
    ) == row_multiset([("S1", 20)])
    assert row_multiset(
        revenue_per_store(counted_lines(orders, lines, MAY, "refunded"))
    ) == row_multiset([("S1", 40)])
    assert row_multiset(
        with_total(revenue_per_store(counted_lines(orders, lines, JUNE)))
    ) == row_multiset([(True, None, None)])


def test_top_categories_tie_on_exact_decimal_sums(spark):
    items = [
        Item("L1", unit_price="0.10"),
        Item("L2", unit_price="0.20"),
        Item("L3", "O1", "P2", unit_price="0.30"),
    ]
    result = top_categories(counted_lines(*build_models(spark, [Event()], items), MAY))
    assert row_multiset(result) == row_multiset(
        [("S1", "Teas", Decimal("0.30")), ("S1", "Balms", Decimal("0.30"))]
    )


def test_exclusions_are_opt_in_and_unknown_products_are_not_inactive(spark):
    items = [
        Item("L1"),
        Item("L2", product_id="P2", quantity=2),
        Item("L3", product_id="P404", quantity=4),
    ]
    revenue_lines = counted_lines(*build_models(spark, [Event()], items), MAY)
    assert row_multiset(revenue_per_store(revenue_lines)) == row_multiset([("S1", 70)])
    assert row_multiset(
        revenue_per_store(revenue_lines, exclude=["inactive"])
    ) == row_multiset([("S1", 50)])
    with pytest.raises(ValueError, match="misspelled"):
        is_excluded(["misspelled"])


def test_naive_delete_status_overstates_revenue_and_changes_top_category(spark):
    events = [Event("O1"), Event("O2"), Event("O2", 2, "d", "completed")]
    orders, lines = build_models(
        spark,
        events,
        [Item("L1", "O1"), Item("L2", "O2", "P2", 2), Item("L3", "O2", "P2", 3)],
    )
    naive_lines = counted_lines(with_naive_delete_status(orders), lines, MAY)
    assert row_multiset(leaked_revenue_per_store(naive_lines)) == row_multiset(
        [("S1", 60, 10, 50, 1)]
    )
    assert row_multiset(top_category_changes(naive_lines)) == row_multiset(
        [("S1", ["Balms"], ["Teas"])]
    )


def test_late_arriving_create_with_earlier_timestamp_restates_both_months(spark):
    late_create = Event(
        "O1", event_ts="2024-04-30 10:00:00", ingested_at=datetime(2024, 6, 2)
    )
    create_at_cutoff = Event("O2", ingested_at=datetime(2024, 6, 1))
    raw = raw_tables(
        spark,
        [Event("O1"), late_create, create_at_cutoff],
        [Item("L1", "O1"), Item("L2", "O2", quantity=2)],
    )
    restated = revenue_restatement(raw.order_events, priced_lines(raw.order_items))
    assert row_multiset(restated) == row_multiset(
        [(APRIL, "S1", 0, 10, 10), (MAY, "S1", 30, 20, -10)]
    )
