"""Each stream is restarted for every micro-batch and must replay one batch that it has already published."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from orderflow.crosscheck import crosscheck_sql
from orderflow.operators.lines import LINE_COLUMNS
from orderflow.operators.orders import ORDER_COLUMNS
from orderflow.plans.steps import store_orders
from orderflow.sources.layers import LINES, ORDERS
from orderflow.sources.warehouse import TableExistsError
from orderflow.streaming import models, monitoring
from tests.support import (
    Event,
    write_stream_file,
    assert_matches_sql,
    row_multiset,
    random_split,
)


def delete_last_commit(tmp_path: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the batch was published."""
    last_commit = max((tmp_path / "warehouse").glob("_checkpoints/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(reopen, tmp_path):
    """Provide a function that runs a stream over the given batches of a table and returns the warehouse."""

    def run_stream(start_stream, table: str, batches):
        for batch_id, batch in enumerate(batches):
            start_stream(
                reopen(), write_stream_file(tmp_path / table, table, batch)
            ).awaitTermination()
            if batch_id == 1:
                delete_last_commit(tmp_path)
        return reopen()

    return run_stream


def test_order_stream_matches_reference_sql(feed, awkward_rows, awkward_folder):
    orders = feed(
        models.maintain_orders,
        "order_events",
        random_split(awkward_rows["order_events"]),
    ).read(ORDERS)
    assert_matches_sql(
        orders.select(*ORDER_COLUMNS), awkward_folder, crosscheck_sql("current_orders")
    )


def test_stream_without_checkpoint_rejects_existing_table(awkward, warehouse, tmp_path):
    warehouse.store(ORDERS, awkward.stores)
    with pytest.raises(TableExistsError):
        models.maintain_orders(
            warehouse, write_stream_file(tmp_path / "events", "order_events", [Event()])
        )


def test_line_stream_matches_reference_sql(feed, awkward, awkward_rows, awkward_folder):
    def start_stream(warehouse, source_dir):
        return models.maintain_lines(warehouse, source_dir, awkward.products)

    lines = feed(
        start_stream, "order_items", random_split(awkward_rows["order_items"])
    ).read(LINES)
    assert_matches_sql(
        lines.select(*LINE_COLUMNS), awkward_folder, crosscheck_sql("clean_order_items")
    )


def test_deduplicates_events_across_batches(feed, awkward_rows):
    events = awkward_rows["order_events"]
    unique_events = feed(
        models.deduplicate_events, "order_events", random_split(events * 2)
    ).read(models.UNIQUE_EVENTS)
    assert row_multiset(unique_events) == row_multiset({event[:-1] for event in events})


def test_feed_monitor_aggregates_hourly_metrics(feed):
    hour = datetime(2024, 5, 10, 10)
    batches = [
        [Event(ingested_at=hour), Event(op="d", event_ts=None, ingested_at=hour)],
        [
            Event(
                op="d",
                order_status=" Deleted",
                ingested_at=hour + timedelta(microseconds=1),
            )
        ],
        [Event(ingested_at=hour + timedelta(hours=1))],
    ]
    hourly_metrics = feed(monitoring.monitor_feed, "order_events", batches).read(
        monitoring.FEED_HOURS
    )
    assert row_multiset(hourly_metrics) == row_multiset(
        [(hour, 3, 1, 1, 1), (hour + timedelta(hours=1), 1, 0, 1, 0)]
    )


def test_stalled_orders_alert_once_and_only_after_deadline(feed):
    first_seen, deadline, after_deadline = (datetime(2024, 5, day) for day in (1, 2, 9))
    order_ids = ("on the dot", "too late", "silent")
    batches = [
        [
            *(
                Event(order_id, order_status="pending", ingested_at=first_seen)
                for order_id in order_ids
            ),
            Event("clock", ingested_at=deadline),
        ],
        [
            Event("on the dot", 2, "d", None, ingested_at=deadline),
            Event("too late", 2, ingested_at=deadline + timedelta(0, 1)),
        ],
        [
            Event(order_id, order_status="pending", ingested_at=after_deadline)
            for order_id in ("silent", "young")
        ],
        [Event("clock", ingested_at=after_deadline + timedelta(days=1))],
    ]
    warehouse = feed(monitoring.alert_stalled_orders, "order_events", batches)
    assert row_multiset(warehouse.read(monitoring.STALLED_ORDERS)) == row_multiset(
        [("too late", first_seen, deadline), ("silent", first_seen, deadline)]
    )
    assert row_multiset(
        warehouse.read(monitoring.OPEN_DEADLINES), "order_id"
    ) == row_multiset([("young",)])
