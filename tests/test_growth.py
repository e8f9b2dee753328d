"""Task count, not task size, must grow with the data, and jobs must shuffle only the rows they need."""

from datetime import datetime
from random import Random

import pytest

from orderflow.operators import skew
from orderflow.operators.pruning import bloom_anti_join, bloom_semi_join
from orderflow.plans import queries as plans
from orderflow.plans.steps import write_fact, write_silver
from orderflow.quality import gate
from orderflow.quality import queries as quality
from orderflow.quality.models import with_missing_discount_flags
from orderflow.sources import exports
from orderflow.sources.layers import FACT, LINES
from orderflow.sources.raw import RawTables
from orderflow.sources.schemas import STORES
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.models import maintain_lines
from tests.support import (
    Event,
    Item,
    Product,
    Store,
    write_stream_file,
    row_multiset,
    make_dataframe,
    max_operator_metric,
    settings,
    write_tables,
)

N_ORDERS = 3000
LINES_PER_ORDER = 4
N_PRODUCTS = 400
N_LINES = N_ORDERS * LINES_PER_ORDER
LATE_INGEST_TIME = datetime(2024, 6, 9)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write one month of orders with one event per line, plus a refund of the first order after month close."""
    line_indices = [(i, *divmod(i, LINES_PER_ORDER)) for i in range(N_LINES)]
    events = [
        Event(f"O{order}", offset + 1, event_ts=f"2024-05-09 {9 - offset}:00:00")
        for _, order, offset in line_indices
    ]
    tables = {
        "order_events": [
            *events,
            Event("O0", 9, "u", "refunded", ingested_at=LATE_INGEST_TIME),
        ],
        "order_items": [
            Item(f"L{i}", f"O{order}", f"P{i % N_PRODUCTS}")
            for i, order, _ in line_indices
        ],
        "products": [Product(f"P{i}") for i in range(N_PRODUCTS)],
        "stores": [Store()],
    }
    return write_tables(tmp_path_factory.mktemp("growth"), tables)


@pytest.fixture
def raw(spark, folder) -> RawTables:
    return RawTables.read(spark, folder)


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def max_shuffle_records(rows) -> int:
    return max_operator_metric(rows, "Exchange", "shuffleRecordsWritten")


def spy_on_writes(monkeypatch, table_name: str, metric_fn) -> list:
    """Return a list that collects the result of ``metric_fn`` for each DataFrame written to ``table_name``."""
    metrics, original_write = [], Warehouse._write

    def measure_and_write(warehouse, name, table, rows, **options):
        if name == table_name:
            metrics.append(metric_fn(rows))
        return original_write(warehouse, name, table, rows, **options)

    monkeypatch.setattr(Warehouse, "_write", measure_and_write)
    return metrics


def test_bloom_semi_and_anti_joins_reuse_one_broadcast(spark, capsys):
    df = spark.range(1000)
    keys_df = spark.range(0, 1000, 10)
    combined = bloom_semi_join(df, keys_df).union(bloom_anti_join(df, keys_df))
    assert sorted(combined.collect()) == df.collect()
    combined.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_reading_upserted_table_does_not_shuffle_keys(spark, warehouse, no_broadcasts):
    for batch_id in range(3):
        batch = spark.range(batch_id * 1000, batch_id * 1000 + 1001)
        warehouse.upsert(
            "table",
            batch.selectExpr("sha2(string(id), 256) AS key", f"{batch_id} AS batch"),
            ["key"],
        )
    assert row_multiset(warehouse.read("table"), "batch") == {
        (0,): 1000,
        (1,): 1000,
        (2,): 1001,
    }
    assert (
        max_operator_metric(warehouse.read("table"), "Exchange", "shuffleBytesWritten")
        < 32 * 3000
    )


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Scale down thresholds so the tables need 24 tasks and only the stores table is broadcast."""
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", N_LINES // 24)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        yield


def busiest_share(rows) -> float:
    partition_sizes = row_multiset(rows.selectExpr("spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_repeated_products_balances_partitions_despite_hot_order(
    spark, tmp_path, monkeypatch, small_tasks
):
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    items = [Item(f"L{i}", f"O{max(i // 2, 99)}", quantity=i) for i in range(N_LINES)]
    result = quality.repeated_products(
        spark, write_tables(tmp_path, {"order_items": items})
    )
    assert row_multiset(result, "line_count", "quantity_differs") == {
        (200, True): 1,
        (2, True): N_LINES // 2 - 100,
    }
    assert busiest_share(result) < 0.1


@pytest.fixture
def fact_shares(spark, monkeypatch, small_tasks):
    """Record the fraction of rows in the largest partition for each write to the fact table."""
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    with settings(
        spark, {f"spark.sql.adaptive.{name}": "4k" for name in size_settings}
    ):
        yield spy_on_writes(monkeypatch, FACT, busiest_share)


def test_fact_partition_count_scales_with_line_count(spark, folder, fact_shares):
    assert plans.fct_order_revenue(spark, folder).count() == N_LINES
    assert max(fact_shares) < 0.15


def test_quality_gate_shuffles_full_rows_only_for_duplicate_line_ids(spark, tmp_path):
    items = [
        Item(f"L{i}", f"O{i % 2}", Random(i).randbytes(100).hex()) for i in range(1000)
    ]
    items += [items[0], items[0], items[1]._replace(quantity=None)]
    line_counts = gate._line_counts_per_order(
        RawTables.read(
            spark, write_tables(tmp_path, {"order_items": items})
        ).order_items
    )
    assert max_operator_metric(
        line_counts, "Exchange", "shuffleBytesWritten"
    ) < 50 * len(items)
    assert row_multiset(line_counts) == row_multiset(
        [("O0", 500, 502), ("O1", 501, 501)]
    )


def test_discount_check_balances_partitions(spark, folder, fact_shares):
    result = quality.check_discount_flagged(spark, folder)
    assert row_multiset(result, "imputed_lines", "unflagged_lines") == {
        (N_LINES - LINES_PER_ORDER, 0): 1
    }
    assert max(fact_shares) < 0.15


def test_sequence_time_conflicts_balances_partitions(spark, folder, small_tasks):
    conflicts = quality.sequence_time_conflicts(spark, folder)
    assert row_multiset(conflicts, "seconds_back") == {(3600,): N_LINES - N_ORDERS}
    assert busiest_share(conflicts) < 0.1


def test_compressed_csv_export_splits_files_and_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "ROWS_PER_TASK", 100)
    stores = make_dataframe(
        spark,
        "stores",
        [Store(f"S{i}", 'The "Corner",\r\nupstairs') for i in range(300)],
    )
    exports.write_csv(stores.coalesce(1), str(tmp_path / "stores.csv"), compress=True)
    assert len(list(tmp_path.glob("stores.csv/part-*.gz"))) == 3
    assert row_multiset(
        exports.read_csv(spark, str(tmp_path / "stores.csv"), STORES)
    ) == row_multiset(stores)


def test_create_event_check_balances_partitions(spark, folder, small_tasks):
    result = quality.check_one_create(spark, folder)
    assert row_multiset(result, "violation", "create_count") == {
        ("multiple", LINES_PER_ORDER): N_ORDERS
    }
    assert busiest_share(result) < 0.1


def test_raw_discount_join_balances_partitions_despite_many_duplicates(
    spark, raw, monkeypatch, small_tasks
):
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    items = raw.order_items.union(
        make_dataframe(spark, "order_items", [Item("L0", "O0", "P0")] * 200)
    )
    fact = raw.order_items.selectExpr(
        "order_item_id", "order_item_id != 'L0' AS is_discount_imputed"
    )
    imputed = with_missing_discount_flags(fact, items).filter("lacked_discount")
    assert row_multiset(imputed, "is_unflagged") == {(True,): 1, (False,): N_LINES - 1}
    assert busiest_share(imputed) < 0.1


def test_line_stream_scales_shuffle_partitions_beyond_session_setting(
    spark, raw, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    items_dir = write_stream_file(
        tmp_path / "items", "order_items", [Item(f"L{i}", f"O{i}") for i in range(60)]
    )
    query = maintain_lines(warehouse, items_dir, raw.products, expected_lines=60)
    query.awaitTermination()
    assert {
        state.numShufflePartitions
        for progress in query.recentProgress
        for state in progress.stateOperators
    } == {6}
    assert warehouse.read(LINES).count() == 60
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_reading_large_upserted_table_balances_partitions(
    spark, warehouse, monkeypatch
):
    for batch_id in range(3):
        warehouse.upsert(
            "table",
            spark.range(N_ORDERS).selectExpr("id", f"{batch_id} AS batch"),
            ["id"],
        )
    monkeypatch.setattr(
        "orderflow.sources.warehouse.BYTES_PER_TASK", warehouse.root.size("table") // 24
    )
    assert row_multiset(warehouse.read("table")) == row_multiset(
        (key, 2) for key in range(N_ORDERS)
    )
    assert busiest_share(warehouse.read("table")) < 0.1
