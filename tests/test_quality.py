"""Each data quality check passes on valid tables and detects the violation it targets."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from orderflow.operators.orders import current_orders, with_naive_delete_status
from orderflow.plans import steps
from orderflow.quality import gate
from orderflow.quality.events import check_create_events, sequence_gaps
from orderflow.quality.lines import price_outliers
from orderflow.quality.models import QualityError, require_no_deleted_revenue
from orderflow.quality.tables import find_duplicate_keys
from orderflow.sources.layers import FACT, LINES, ORDERS
from tests.support import (
    MAY,
    Event,
    Item,
    row_multiset,
    by_key,
    make_dataframe,
    raw_tables,
)

EVENTS = [Event("O1"), Event("O2"), Event("O2", 2, "d", "completed")]
ITEMS = [Item("L1", "O1"), Item("L2", "O2")]


@pytest.fixture
def sound(spark, warehouse):
    raw = raw_tables(spark, EVENTS, ITEMS)
    steps.write_fact(warehouse, *steps.write_silver(warehouse, raw), raw)
    return raw


def test_quality_gate_passes_valid_data_and_reports_each_injected_violation(
    spark, warehouse, sound
):
    assert gate.run_quality_gate(warehouse, sound).passed

    orders = warehouse.read(ORDERS)
    warehouse.store(
        ORDERS, with_naive_delete_status(orders).union(orders.filter("order_id = 'O1'"))
    )
    warehouse.store(
        FACT,
        warehouse.read(FACT).withColumn("is_discount_imputed", col("order_id") == "O1"),
    )
    events = make_dataframe(spark, "order_events", [*EVENTS, Event("O1", 2, "c")])
    items = make_dataframe(
        spark, "order_items", [*ITEMS, ITEMS[0], Item("L3", "unknown")]
    )
    report = gate.run_quality_gate(
        warehouse, replace(sound, order_events=events, order_items=items)
    )

    assert len(report.failed) == 6
    assert set(by_key(report.results, "check_name", "violations").values()) == {1}
    assert warehouse.read(gate.GATE_RESULTS).count() == 12


def test_reconciliation_detects_missing_rows(warehouse, sound):
    assert gate.run_reconciliation(warehouse, sound, MAY).passed
    warehouse.store(ORDERS, warehouse.read(ORDERS).filter("order_id = 'O1'"))
    warehouse.store(LINES, warehouse.read(LINES).filter("order_id = 'O2'"))
    assert len(gate.run_reconciliation(warehouse, sound, MAY).failed) == 5


def test_orders_with_naive_delete_status_are_not_published(
    spark, warehouse, reopen, monkeypatch
):
    monkeypatch.setattr(
        steps,
        "current_orders",
        lambda events: with_naive_delete_status(current_orders(events)),
    )
    with pytest.raises(QualityError, match="1 deleted orders"):
        steps.store_orders(warehouse, make_dataframe(spark, "order_events", EVENTS))
    assert not reopen().has(ORDERS)


def test_fact_with_deleted_order_revenue_fails_validation(warehouse, sound):
    orders = warehouse.read(ORDERS)
    require_no_deleted_revenue(warehouse.read(FACT), orders)
    invalid_fact = steps.write_fact(
        warehouse, with_naive_delete_status(orders), warehouse.read(LINES), sound
    )
    with pytest.raises(QualityError, match="1 deleted orders"):
        require_no_deleted_revenue(invalid_fact, orders)


def test_redelivered_create_event_counts_once(spark):
    events = [
        Event("again"),
        Event("again", ingested_at=datetime(2024, 6, 1)),
        Event("none", op="u"),
    ]
    events += [Event("two"), Event("two", store_id="S2"), Event("late", 2)]
    violations = by_key(
        check_create_events(make_dataframe(spark, "order_events", events)),
        "order_id",
        "violation",
    )
    assert violations == {
        "again": None,
        "none": "missing",
        "two": "multiple",
        "late": "not_first",
    }


def test_sequence_gap_of_any_length_produces_one_row(spark):
    events = [Event("O1", seq) for seq in (0, 3, 3, 4, 65_535, 65_536, 2**62)]
    gaps = sequence_gaps(make_dataframe(spark, "order_events", events))
    assert by_key(gaps, "gap_start", "gap_end") == {1: 2, 5: 65_534, 65_537: 2**62 - 1}


def test_distinguishes_exact_duplicates_from_conflicts_on_composite_key(spark):
    items = make_dataframe(
        spark,
        "order_items",
        [Item("L1", "same")] * 2 + [Item("L2", "differs"), Item("L3", "differs")],
    )
    assert row_multiset(
        find_duplicate_keys(items, ["order_id", "quantity"])
    ) == row_multiset([("same#1", 2, 1), ("differs#1", 2, 2)])


def test_price_outliers_differ_from_lower_median_by_more_than_3x(spark):
    prices = ["2.99", "3", "9", "12", "27", "27.01"]
    items = [Item(price, price, unit_price=price) for price in prices]
    items += [
        Item(f"rare {price}", price, "P2", unit_price=price)
        for price in prices[:2] + prices[4:]
    ]
    outliers = price_outliers(make_dataframe(spark, "order_items", items))
    assert by_key(outliers, "order_item_id", "median_price") == {"2.99": 9, "27.01": 9}
