"""Batch jobs are safe to rerun, and a crash at any step neither loses nor duplicates data."""

from datetime import datetime

import pytest
from pyspark.sql.functions import udf

from orderflow.crosscheck import crosscheck_sql
from orderflow.operators.lines import clean_order_items
from orderflow.operators.orders import current_orders
from orderflow.plans import incremental, monthly, steps
from orderflow.sources.event_log import (
    LOG_BY_DAY,
    read_days_from_watermark,
    file_by_day,
    read_watermark,
)
from orderflow.sources.layers import FACT, LINES, ORDERS, ORDERS_WATERMARK
from orderflow.sources.warehouse import TableExistsError
from tests.support import (
    APRIL,
    JUNE,
    MAY,
    Event,
    Item,
    SimulatedCrash,
    assert_matches_sql,
    row_multiset,
    by_key,
    make_dataframe,
    raw_tables,
    stop,
    write_exports,
)

FACT_AFTER_DELIVERIES = """-- uses: fct_order_revenue
-- with: order_events = all_delivered_events, order_items = all_delivered_items, products = catalog_upsert
SELECT * FROM fct_order_revenue
"""


def partition_files(fact, month) -> set[str]:
    return {file for file in fact.inputFiles() if f"create_month={month}" in file}


def test_monthly_run_reports_counts_and_overwrites_only_with_replace(reopen, tmp_path):
    exports = write_exports(tmp_path)
    run = monthly.run_month(reopen(), exports, MAY)
    assert row_multiset(run.reports) == row_multiset([("S1", "Teas", 20, 25, 55)])
    assert run.raw_rows == {
        "order_events": 4,
        "order_items": 5,
        "products": 1,
        "stores": 1,
    }
    assert (run.orders, run.deleted_orders) == (2, 1)
    assert (
        run.lines.duplicates_dropped,
        run.lines.flagged_lines,
        run.lines.unreadable_prices,
    ) == (1, 1, 1)
    with pytest.raises(TableExistsError):
        monthly.run_month(reopen(), exports, MAY)
    rerun = monthly.run_month(reopen(), exports, MAY, "deleted", replace=True)
    assert row_multiset(rerun.reports) == row_multiset([("S1", "Teas", 30, 30, None)])


def test_rejected_strict_load_preserves_existing_lines(spark, warehouse, reopen):
    valid_raw = raw_tables(
        spark, items=[Item("L1", unit_price=None), Item("L2", unit_price="-$1")]
    )
    assert steps.write_lines_strict(
        warehouse, valid_raw.order_items, valid_raw.products
    ).published
    malformed = make_dataframe(
        spark,
        "order_items",
        [Item("L3"), Item("L5", unit_price=""), Item("L4", unit_price="")],
    )
    result = steps.write_lines_strict(warehouse, malformed, valid_raw.products)
    assert (result.published, row_multiset(result.malformed)) == (
        False,
        row_multiset([("", 2, "L4")]),
    )
    assert row_multiset(reopen().read(LINES), "order_item_id") == row_multiset(
        [("L1",), ("L2",)]
    )


def test_crashed_run_is_reprocessed_and_logged_once(
    awkward, awkward_folder, reopen, monkeypatch
):
    incremental.process_backlog(
        reopen(), awkward.order_events.filter("month(ingested_at) < 6")
    )
    orders = row_multiset(reopen().read(ORDERS))
    watermark = read_watermark(reopen(), ORDERS_WATERMARK)

    failing_warehouse = reopen()
    monkeypatch.setattr(failing_warehouse, "append", stop)
    with pytest.raises(SimulatedCrash):
        incremental.process_backlog(failing_warehouse, awkward.order_events)
    assert (
        row_multiset(reopen().read(ORDERS)),
        read_watermark(reopen(), ORDERS_WATERMARK),
    ) == (orders, watermark)

    for _ in range(2):
        run_log = incremental.process_backlog(reopen(), awkward.order_events)
        assert_matches_sql(
            run_log, awkward_folder, crosscheck_sql("incremental_catch_up")
        )


def test_incremental_load_prunes_partitions_scans_once_and_is_noop_without_new_events(
    spark, warehouse, tmp_path
):
    events = [
        Event("O1", day, ingested_at=datetime(2024, 6, day, 12)) for day in (1, 2, 3)
    ]
    steps.store_orders(
        warehouse,
        make_dataframe(spark, "order_events", events),
        until=datetime(2024, 6, 2),
    )
    file_by_day(
        warehouse,
        make_dataframe(spark, "order_events", events[:2]),
        since=datetime(2024, 6, 2),
    )
    file_by_day(warehouse, make_dataframe(spark, "order_events", events))
    assert row_multiset(warehouse.read(LOG_BY_DAY), "event_seq") == row_multiset(
        [(1,), (2,), (3,)]
    )
    recent_events = read_days_from_watermark(warehouse, ORDERS_WATERMARK)
    assert {file.split("/")[-2] for file in recent_events.inputFiles()} == {
        "ingest_date=2024-06-02",
        "ingest_date=2024-06-03",
    }

    rows_read = spark.sparkContext.accumulator(0)
    count_read = udf(lambda: rows_read.add(1) is None, "boolean").asNondeterministic()
    run = incremental.upsert_new_events(warehouse, recent_events.filter(count_read()))
    assert row_multiset(
        incremental.late_event_effects(run), "late_events", "seq_after"
    ) == row_multiset([(2, 3)])
    assert rows_read.value == 2

    version = warehouse.version
    file_by_day(warehouse, make_dataframe(spark, "order_events", events))
    assert (
        incremental.upsert_new_events(
            warehouse, read_days_from_watermark(warehouse, ORDERS_WATERMARK)
        ).events_read
        == 0
    )
    assert warehouse.version == version


def test_fact_refresh_moves_lines_between_months_and_skips_unaffected_partitions(
    spark, warehouse
):
    late_create = Event(
        "moved", event_ts="2024-04-30 10:00:00", ingested_at=datetime(2024, 7, 1)
    )
    events = [
        Event("moved"),
        Event("calm", event_ts="2024-06-02 10:00:00"),
        late_create,
    ]
    raw = raw_tables(spark, events, [Item("L1", "moved"), Item("L2", "calm")])
    before = steps.write_fact(
        warehouse, *steps.write_silver(warehouse, raw, until=datetime(2024, 6, 30)), raw
    )
    for events_read in (1, 0):
        run = incremental.refresh_fact(
            warehouse, raw.order_events, raw.products, raw.stores
        )
        after = warehouse.read(FACT)
        assert run.events_read == events_read
        assert by_key(after, "order_id", "create_month") == {
            "moved": APRIL,
            "calm": JUNE,
        }
        assert partition_files(after, JUNE) == partition_files(
            before, JUNE
        ) and not partition_files(after, MAY)
