"""Incrementally update the current orders and the fact table from the change log."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from orderflow.functions.timestamps import date_literal, truncate_to_month
from orderflow.operators.orders import COMPLETED, DELETED, ORDER_COLUMNS
from orderflow.operators.relational import lookup_join
from orderflow.plans.gold import outdated_by, refresh_orders
from orderflow.plans.layered import require_no_unfinished_build
from orderflow.plans.upserts import has_changed, upsert_orders
from orderflow.session import materialize, empty_dataframe
from orderflow.sources.event_log import events_since, read_watermark, save_watermark
from orderflow.sources.layers import BRONZE, ORDERS, ORDERS_WATERMARK
from orderflow.sources.warehouse import Warehouse

RUN_LOG = "audit/order_runs"

_RUN_LOG_SCHEMA = (
    StructType()
    .add("run_month", "date")
    .add("events_read", "long")
    .add("orders_touched", "long")
    .add("orders_inserted", "long")
    .add("state_rows", "long")
    .add("completed_orders", "long")
    .add("deleted_orders", "long")
    .add("mark", "timestamp_ntz")
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OrderRun:
    """The result of an incremental run: the input ``events`` and the ``changes`` from :func:`upsert_orders`.

    ``growth`` holds the net change in ``state_rows``, ``completed_orders`` and ``deleted_orders``.
    """

    events: DataFrame
    changes: DataFrame
    events_read: int
    orders_touched: int
    growth: dict[str, int]


def upsert_new_events(
    warehouse: Warehouse, event_log: DataFrame, until: datetime | None = None
) -> OrderRun:
    """Upsert events ingested after the stored watermark, committing the orders and new watermark together.

    The log is read once. ``until`` is an inclusive upper bound on ingestion time. If other writers may
    still add rows with earlier timestamps, set it to a time up to which the log is complete.
    """
    new_events = events_since(
        event_log, read_watermark(warehouse, ORDERS_WATERMARK), until
    )
    return _upsert_event_batch(warehouse, materialize(new_events, "pulled-events"))


def _upsert_event_batch(warehouse: Warehouse, events: DataFrame) -> OrderRun:
    current_counts = _state_counts()
    previous_counts = _state_counts("previous.")
    with warehouse.transaction():
        changes = upsert_orders(warehouse, events)
        events_read, orders_touched, watermark, deltas = changes.agg(
            zeroifnull(F.sum("new_events")),
            count("*"),
            F.max("last_arrival"),
            struct(
                *(
                    (current_counts[name] - previous_counts[name]).alias(name)
                    for name in current_counts
                )
            ),
        ).first()
        save_watermark(warehouse, ORDERS_WATERMARK, watermark)
    log.info(
        "%s: %d events touched %d orders, %d of them new",
        ORDERS,
        events_read,
        orders_touched,
        deltas.state_rows,
    )
    return OrderRun(events, changes, events_read, orders_touched, deltas.asDict())


def with_upsert_outcomes(orders: DataFrame, run: OrderRun) -> DataFrame:
    """Label each order as ``inserted``, ``updated`` or ``unchanged`` by ``run``."""
    outcome = when(col("previous").isNull(), "inserted").otherwise("updated")
    outcomes = run.changes.filter(has_changed(ORDER_COLUMNS)).select(
        "order_id", outcome.alias("outcome")
    )
    return (
        orders.select(*ORDER_COLUMNS)
        .join(outcomes, "order_id", "left")
        .fillna({"outcome": "unchanged"})
    )


def late_event_effects(run: OrderRun) -> DataFrame:
    """Return event counts and before/after state for each existing order that received events in ``run``."""
    compared_cols = {
        "seq": "latest_event_seq",
        "status": "current_status",
        "month": "create_month",
    }
    state_cols = {
        f"{label}_{suffix}": col(prefix + column)
        for label, column in compared_cols.items()
        for suffix, prefix in (("before", "previous."), ("after", ""))
    }
    existing = (
        run.changes.filter(col("previous").isNotNull())
        .withColumns(state_cols)
        .select("order_id", *state_cols)
    )
    is_stale = col("event_seq") < col("seq_before")
    return (
        lookup_join(run.events, existing, "order_id")
        .groupBy(*existing.columns)
        .agg(count("*").alias("late_events"), count_if(is_stale).alias("stale_events"))
        .select("order_id", "late_events", "stale_events", *state_cols)
    )


def process_backlog(warehouse: Warehouse, event_log: DataFrame) -> DataFrame:
    """Process the backlog after the stored watermark, one ingestion month per run, and return the run log.

    Each run commits its orders, watermark and log entry together, so an interrupted run is redone and counted once.
    """
    backlog = events_since(event_log, read_watermark(warehouse, ORDERS_WATERMARK))
    backlog = backlog.withColumn("run_month", truncate_to_month(col("ingested_at")))
    # Materialize the backlog partitioned by month so that the log is scanned only once across all runs.
    backlog = materialize(backlog, "backlog", partition_by="run_month")
    totals = _stored_counts(warehouse)
    for month in sorted(backlog.agg(collect_set("run_month")).first()[0]):
        with warehouse.transaction():
            run = _upsert_event_batch(
                warehouse, backlog.filter(col("run_month") == date_literal(month))
            )
            totals = {name: total + run.growth[name] for name, total in totals.items()}
            _log_run(warehouse, month, run, totals)
    return (
        warehouse.read(RUN_LOG)
        if warehouse.has(RUN_LOG)
        else empty_dataframe(warehouse.spark, _RUN_LOG_SCHEMA)
    )


def refresh_fact(
    warehouse: Warehouse,
    event_log: DataFrame,
    catalog: DataFrame,
    stores: DataFrame,
    lines_up_to_date: bool = False,
) -> OrderRun:
    """Upsert new events into the stored orders and refresh the affected orders' old and new fact partitions.

    If the warehouse has a bronze layer, the events are also appended there to keep it consistent with the models.
    Set ``lines_up_to_date`` if the stored lines already match ``catalog``, to avoid shuffling them.
    """
    require_no_unfinished_build(warehouse)
    with warehouse.transaction():
        run = upsert_new_events(warehouse, event_log)
        refresh_orders(
            warehouse, outdated_by(run.changes), catalog, stores, lines_up_to_date
        )
        if run.events_read and warehouse.has(BRONZE["order_events"]):
            warehouse.append(BRONZE["order_events"], run.events)
    return run


def _state_counts(prefix: str = "") -> dict[str, Column]:
    status = col(f"{prefix}current_status")
    return {
        "state_rows": count(f"{prefix}latest_op"),
        "completed_orders": count_if(status == COMPLETED),
        "deleted_orders": count_if(status == DELETED),
    }


def _stored_counts(warehouse: Warehouse) -> dict[str, int]:
    counts = _state_counts()
    if not warehouse.has(ORDERS):
        return dict.fromkeys(counts, 0)
    return dict(zip(counts, warehouse.read(ORDERS).agg(*counts.values()).first()))


def _log_run(
    warehouse: Warehouse, month: date, run: OrderRun, totals: dict[str, int]
) -> None:
    entry = {
        "run_month": month,
        "events_read": run.events_read,
        "orders_touched": run.orders_touched,
        "orders_inserted": run.growth["state_rows"],
        **totals,
        "mark": read_watermark(warehouse, ORDERS_WATERMARK),
    }
    columns = (
        lit(str(entry[field.name])).cast(field.dataType).alias(field.name)
        for field in _RUN_LOG_SCHEMA
    )
    warehouse.append(
        RUN_LOG, warehouse.spark.range(1, numPartitions=1).select(*columns)
    )
