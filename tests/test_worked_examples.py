"""Check query results against hand-computed values for a dataset of seven orders and thirteen line items."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderflow.commands import discover_queries
from orderflow.quality.models import imputed_discounts
from orderflow.reports.revenue import filter_in_scope
from orderflow.sources.layers import LINES
from tests.support import (
    APRIL,
    MAY,
    Event,
    Item,
    Product,
    Store,
    row_multiset,
    settings,
    write_tables,
)

QUERIES = discover_queries()

EVENTS = [
    Event("A", 1, "c", "pending", "2024-05-01 10:00:00"),
    *[Event("A", 2, "u", " Completed", "2024-05-01 10:01:00")] * 2,
    Event("B", 1, "c", "completed", "05/02/2024 09:00", store_id=None),
    Event("C", 1, "c", "pending", "2024-05-03 10:00:00"),
    Event("C", 2, "u", "completed", "2024-05-03 10:03:00"),
    Event("C", 2, "d", "completed", "2024-05-03 10:02:00"),
    Event("D", 1, "c", "completed", "2024-05-04 10:00:00"),
    Event(
        "D", 3, "u", "refunded", "2024-05-04 09:00:00", ingested_at=datetime(2024, 6, 2)
    ),
    Event("E", 2, "u", None, None, store_id="S9"),
    Event("F", 1, "c", "pending", "2024-04-30 23:59:00"),
    Event(
        "F",
        2,
        "u",
        "completed",
        "2024-05-01 00:02:00",
        ingested_at=datetime(2024, 6, 1),
    ),
    Event("G", 1, "c", "pending", "31/31/2024 10:00"),
    Event("G", 2, "u", "completed", "2024-05-05 10:00:00"),
]
ITEMS = [
    Item("L9", "A", "P1", 2, "10.00", Decimal(0)),
    Item("L10", "A", "P1", 2, "$10"),
    *[Item("L2", "A", "P2", 1, "25", Decimal(5))] * 2,
    Item("L3", "A", "P1", 1, "n/a"),
    Item("L4", "A", "p1", 0, "3", Decimal(1)),
    Item("L5", "B", None, 1, "-4"),
    Item("L6", "B", "P3", None, "0"),
    Item("L7", "C", "P1", 1, "100"),
    Item("L8", "D", "P1", 1, "200"),
    Item("M1", "F", "P1", 1, "400"),
    Item("M2", "G", "P1", 1, "800"),
    Item("M3", "a", "P1", 1, None),
]
PRODUCTS = [
    Product("P1"),
    Product("P2", "Soaps", True),
    Product("P2", "Balms", False),
    Product("P3", None, None),
]
STORES = [Store("S1"), Store("S2", state="XB")]

PRODUCT_HEADER = "product_id,product_name,category,base_price,is_active"
DELIVERIES = [
    (
        "a.csv",
        "products",
        datetime(2024, 7, 2),
        f"{PRODUCT_HEADER}\nP1,Lesser name,Teas,,true",
    ),
    (
        "b.csv",
        "products",
        datetime(2024, 7, 2),
        f"{PRODUCT_HEADER}\nP1,Earlier line,Teas,,true\nP1,Winner,,1.5,",
    ),
    (
        "c.csv",
        "products",
        datetime(2024, 7, 1),
        f"{PRODUCT_HEADER}\nP1,Older,,,\nP4,New,Oils,,FALSE\nP5,Bad,,x,",
    ),
]


def may(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 5, day, hour, minute)


ORDER = {
    "A": ("A", "S1", "C1", 2, "u", "completed", may(1, 10, 1), may(1, 10), MAY),
    "B": ("B", None, "C1", 1, "c", "completed", may(2, 9), may(2, 9), MAY),
    "C": ("C", "S1", "C1", 2, "d", "deleted", may(3, 10, 2), may(3, 10), MAY),
    "D": ("D", "S1", "C1", 3, "u", "refunded", may(4, 9), may(4, 10), MAY),
    "E": ("E", "S9", "C1", 2, "u", None, None, None, None),
    "F": (
        "F",
        "S1",
        "C1",
        2,
        "u",
        "completed",
        may(1, 0, 2),
        datetime(2024, 4, 30, 23, 59),
        APRIL,
    ),
    "G": ("G", "S1", "C1", 2, "u", "completed", may(5, 10), None, None),
}
UNFLAGGED_TEA_FIELDS = ("Teas", True, False, False, False, False)
FIRST_TEN_LINES = [
    ("L10", "A", "P1", 2, 10, 0, *UNFLAGGED_TEA_FIELDS, 20),
    ("L2", "A", "P2", 1, 25, 5, "Balms", False, False, False, False, False, 20),
    ("L3", "A", "P1", 1, None, 0, "Teas", True, False, False, None, None, None),
    ("L4", "A", "p1", 0, 3, 1, "Uncategorized", None, True, True, False, False, -1),
    ("L5", "B", None, 1, -4, 0, "Uncategorized", None, True, False, False, True, -4),
    (
        "L6",
        "B",
        "P3",
        None,
        0,
        0,
        "Uncategorized",
        None,
        False,
        None,
        True,
        False,
        None,
    ),
    ("L7", "C", "P1", 1, 100, 0, *UNFLAGGED_TEA_FIELDS, 100),
    ("L8", "D", "P1", 1, 200, 0, *UNFLAGGED_TEA_FIELDS, 200),
    ("M1", "F", "P1", 1, 400, 0, *UNFLAGGED_TEA_FIELDS, 400),
    ("M2", "G", "P1", 1, 800, 0, *UNFLAGGED_TEA_FIELDS, 800),
]
SINGLE_ISSUES = "currency_symbol zero_quantity null_quantity zero_price negative_price null_price unreadable_price"

EXPECTED = {
    "table_counts": [
        ("order_events", 14),
        ("order_items", 13),
        ("products", 4),
        ("stores", 2),
    ],
    "create_events": [(order_id, *ORDER[order_id][-2:]) for order_id in "ABCDFG"],
    "deleted_orders": [ORDER["C"]],
    "orders_preview": [
        (row_number, *ORDER[order_id])
        for row_number, order_id in enumerate("ABCDEFG", 1)
    ],
    "orders_as_of": [
        *map(ORDER.get, "ABCEFG"),
        ("D", "S1", "C1", 1, "c", "completed", may(4, 10), may(4, 10), MAY),
    ],
    "flagged_items": FIRST_TEN_LINES[3:6],
    "sorted_items_preview": [
        (row_number, *line) for row_number, line in enumerate(FIRST_TEN_LINES, 1)
    ],
    "status_transitions": [
        ("pending", "completed", 3, 2, 120.0),
        ("pending", "deleted", 1, 1, 120.0),
        ("completed", "refunded", 1, 0, None),
    ],
    "status_variants": [
        ("pending", "pending", 4, 1),
        ("completed", "completed", 6, 2),
        (" Completed", "completed", 2, 2),
        ("refunded", "refunded", 1, 1),
        (None, None, 1, 1),
    ],
    "timestamp_formats": [
        ("standard", 11, 4),
        ("fallback", 1, 1),
        ("missing", 1, 0),
        ("unreadable", 1, 1),
    ],
    "parse_fallback_impact": [(MAY, 4, 3, 1), (APRIL, 1, 1, 0), (None, 2, 3, -1)],
    "sequence_time_conflicts": [("D", 3, may(4, 9), 1, may(4, 10), 3600)],
    "stale_delete_status": [("C", "S1", 2, "completed", MAY)],
    "orphan_products": [("L4", "A", "p1", 0, "3", 1), ("L5", "B", None, 1, "-4", None)],
    "orphan_orders": [("M3", "a", "P1", 1, None, None)],
    "orphan_stores": [("B", None, "completed", MAY), ("E", "S9", None, None)],
    "dirty_value_profile": [
        ("null_discount", 9, 9 / 13),
        *((issue, 1, 1 / 13) for issue in SINGLE_ISSUES.split()),
    ],
    "duplicate_groups": [("L9", "L10", "A", "P1", 2, 10, 0, 2)],
    "repeated_products": [("A", "P1", 2, True, True, False)],
    "full_row_duplicates": [("L2", "A", "P2", 1, "25", 5, 2)],
    "check_discount_flagged": [("S1", 4, 2, 20, 0), (None, 2, 2, -4, 0)],
    "check_deleted_not_completed": [
        ("current", 1, 0, 0, True),
        ("trusting", 1, 1, 1, False),
    ],
    "approx_heavy_products": [
        ("P1", 8, 12),
        ("P2", 2, 12),
        ("P3", 1, 12),
        ("p1", 1, 12),
    ],
    "inactive_product_revenue": [(1, 20, 6, 35)],
    "store_category_revenue": [
        ("S1", "Teas", 20, 1),
        ("S1", "Balms", 20, 1),
        ("S1", "Uncategorized", -1, 3),
        (None, "Uncategorized", -4, 1),
    ],
    "top_products_per_store": [
        ("S1", "P1", "Teas", 2, 20, 1),
        ("S1", "P2", "Balms", 1, 20, 1),
        ("S1", "p1", "Uncategorized", 0, -1, 3),
    ],
    "revenue_with_exclusions": [
        ("S1", "none", 4, 0, 39),
        ("S1", "orphan", 3, 1, 40),
        ("S1", "bad_value", 3, 1, 40),
        ("S1", "inactive", 3, 1, 19),
        ("S1", "all", 2, 2, 20),
        (None, "none", 2, 0, -4),
        (None, "orphan", 1, 1, None),
        (None, "bad_value", 0, 2, None),
        (None, "inactive", 2, 0, -4),
        (None, "all", 0, 2, None),
    ],
    "daily_store_revenue": [
        ("S1", MAY, 1, 39, 39),
        *(("S1", date(2024, 5, day), 0, 0, 39) for day in range(2, 32)),
        *(("S2", date(2024, 5, day), 0, 0, 0) for day in range(1, 32)),
    ],
    "review_sample": [("A", "S1", 1, 1, 4, 39), ("B", None, 1, 1, 2, -4)],
    "revenue_bridge": [
        ("duplicate", 2, 40),
        ("unknown_order", 1, 0),
        ("no_create_month", 1, 800),
        ("other_month", 1, 400),
        ("deleted", 1, 100),
        ("refunded", 1, 200),
        ("voided", 0, 0),
        ("not_completed", 0, 0),
        ("reported", 6, 35),
    ],
    "cleaning_rule_impact": [
        ("none", 2, 35, 0),
        ("normalize_status", 1, -4, -39),
        ("order_by_sequence", 4, 335, 300),
        ("override_deletes", 3, 135, 100),
        ("read_fallback_layout", 1, 39, 4),
        ("use_create_month", 4, 1235, 1200),
        ("strip_currency", 2, 15, -20),
        ("default_discount", 2, 19, -16),
        ("keep_unknown_products", 2, 40, 5),
        ("drop_duplicates", 2, 75, 40),
    ],
    "order_totals": [
        ("A", "S1", "completed", MAY, 4, 1, 1, 45, 6, 39),
        ("B", None, "completed", MAY, 2, 2, 1, -4, 0, -4),
        ("C", "S1", "deleted", MAY, 1, 0, 0, 100, 0, 100),
        ("D", "S1", "refunded", MAY, 1, 0, 0, 200, 0, 200),
        ("E", "S9", None, None, 0, 0, 0, 0, 0, 0),
        ("F", "S1", "completed", APRIL, 1, 0, 0, 400, 0, 400),
        ("G", "S1", "completed", None, 1, 0, 0, 800, 0, 800),
    ],
    "store_order_outcomes": [
        ("S1", MAY, 3, 1, 0, 1, 0, 1, 0, 0.5),
        (None, MAY, 1, 1, 0, 0, 0, 0, 0, 0.0),
        ("S1", APRIL, 1, 1, 0, 0, 0, 0, 0, 0.0),
        ("S1", None, 1, 1, 0, 0, 0, 0, 0, 0.0),
        ("S9", None, 1, 0, 0, 0, 0, 0, 1, None),
    ],
    "tenant_revenue_rollup": [
        (MAY, "store", "T1", "XA", "S1", 1, 39),
        (MAY, "state", "T1", "XA", None, 1, 39),
        (MAY, "tenant", "T1", None, None, 1, 39),
        *(
            (MAY, level, None, None, None, 1, -4)
            for level in ("store", "state", "tenant")
        ),
        (MAY, "total", None, None, None, 2, 35),
        (APRIL, "store", "T1", "XA", "S1", 1, 400),
        (APRIL, "state", "T1", "XA", None, 1, 400),
        (APRIL, "tenant", "T1", None, None, 1, 400),
        (APRIL, "total", None, None, None, 1, 400),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        "order_events": EVENTS,
        "order_items": ITEMS,
        "products": PRODUCTS,
        "stores": STORES,
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"), tables | {"landing_files": DELIVERIES}
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert row_multiset(QUERIES[name](spark, folder)) == row_multiset(EXPECTED[name])


def test_review_sample_selects_orders_by_hash(spark, tmp_path):
    # The hashes of order IDs A, B, C and D start with 55, df, 6b and 3f, respectively.
    tables = {
        "order_events": [Event(key) for key in "ABCD"],
        "order_items": [Item(key, key) for key in "ABCD"],
    }
    sample_df = QUERIES["review_sample"](spark, write_tables(tmp_path, tables), count=3)
    assert row_multiset(
        sample_df, "order_id", "draw_no", "store_orders"
    ) == row_multiset([("D", 1, 4), ("A", 2, 4), ("C", 3, 4)])


def test_sorted_items_preview_writes_globally_sorted_files(
    spark, folder, warehouse, reopen
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        QUERIES["sorted_items_preview"](spark, folder, target=warehouse.root.location)
    files = sorted(reopen().read(LINES).inputFiles())
    stored_ids = [
        item_id
        for file in files
        for item_id in pq.read_table(file)["order_item_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_ids == [
        *(line[0] for line in FIRST_TEN_LINES),
        "M3",
    ]
