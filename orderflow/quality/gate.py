"""Automated post-build data quality checks and their audit history."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
    zeroifnull,
)

from orderflow.operators.pruning import bloom_anti_join, bloom_semi_join
from orderflow.operators.relational import aggregate_by_label, union_all
from orderflow.quality.events import check_create_events
from orderflow.quality.models import (
    check_deletes,
    reconcile_counts,
    with_missing_discount_flags,
)
from orderflow.sources.layers import FACT, LINES, ORDERS
from orderflow.sources.raw import RawTables
from orderflow.sources.warehouse import Warehouse

GATE_RESULTS = "audit/quality_gate"
RECONCILIATIONS = "audit/reconciliations"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckReport:
    """The stored ``results`` of a set of checks, and the names of those that ``failed``."""

    results: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed


def run_quality_gate(warehouse: Warehouse, raw: RawTables) -> CheckReport:
    """Validate the sources and the stored models. A failed check does not stop the others."""
    results = gate_checks(raw, warehouse.read(ORDERS), warehouse.read(FACT))
    return _record(
        warehouse, GATE_RESULTS, results, name="check_name", outcome="passed"
    )


def run_reconciliation(
    warehouse: Warehouse, raw: RawTables, month: date
) -> CheckReport:
    """Reconcile the stored models against counts from their sources."""
    results = reconcile_counts(
        raw, warehouse.read(ORDERS), warehouse.read(LINES), month
    )
    return _record(
        warehouse, RECONCILIATIONS, results, name="measure", outcome="matches"
    )


def gate_checks(raw: RawTables, orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row per check with the number of records checked, the violation count and whether it passed."""
    has_events = col("create_count").isNotNull()
    order_checks = {
        "one_create": _check_metrics(count_if(has_events), count("violation")),
        "one_row_per_order": _check_metrics(
            count_if(has_events), count_if(has_events & ~col("stored").eqNullSafe(1))
        ),
        "known_order": _check_metrics(
            F.sum("lines"), F.sum(when(~has_events, col("lines")))
        ),
        "no_repeated_rows": _check_metrics(
            F.sum("rows"), F.sum(col("rows") - col("lines"))
        ),
    }
    delete_check = {
        "deleted_not_completed": _check_metrics(
            F.sum("deleted_orders"), F.sum("violations")
        )
    }
    discount_check = {
        "discount_flagged": _check_metrics(
            count_if("lacked_discount"), count_if("is_unflagged")
        )
    }
    results = [
        aggregate_by_label(_counts_per_order(raw, orders), "check_name", order_checks),
        aggregate_by_label(check_deletes(orders), "check_name", delete_check),
        aggregate_by_label(
            with_missing_discount_flags(fact, raw.order_items),
            "check_name",
            discount_check,
        ),
    ]
    return union_all(results).withColumn("passed", col("violations") == 0)


def _counts_per_order(raw: RawTables, orders: DataFrame) -> DataFrame:
    """Count create events, ``stored`` order rows, distinct ``lines`` and raw line ``rows`` per order id."""
    stored_counts = orders.groupBy("order_id").agg(count("*").alias("stored"))
    line_counts = _line_counts_per_order(raw.order_items)
    return (
        check_create_events(raw.order_events)
        .join(stored_counts, "order_id", "left")
        .join(line_counts, "order_id", "full")
    )


def _line_counts_per_order(items: DataFrame) -> DataFrame:
    """Count distinct ``lines`` and raw ``rows`` per order.

    Only rows that share an id can be exact duplicates, so only those are shuffled with all their columns.
    """
    duplicate_ids = (
        items.groupBy("order_item_id").count().filter(col("count") > 1).drop("count")
    )
    deduplicated = bloom_semi_join(items, duplicate_ids).groupBy(*items.columns).count()
    lines = deduplicated.unionByName(
        bloom_anti_join(items, duplicate_ids).withColumn("count", lit(1))
    )
    return lines.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum("count").alias("rows")
    )


def _check_metrics(checked: Column, violations: Column) -> dict[str, Column]:
    return {"checked": zeroifnull(checked), "violations": zeroifnull(violations)}


def _record(
    warehouse: Warehouse, table: str, results: DataFrame, name: str, outcome: str
) -> CheckReport:
    """Append a run's results to an audit table, with a timestamp and the warehouse version that was checked."""
    audit_columns = {
        "checked_at": current_timestamp(),
        "version": lit(warehouse.version),
    }
    stored = warehouse.append(table, results.withColumns(audit_columns)).select(
        results.columns
    )
    failed = sorted(row[name] for row in stored.filter(~col(outcome)).collect())
    if failed:
        log.warning("%s: %s failed", table, ", ".join(failed))
    return CheckReport(stored, failed)
