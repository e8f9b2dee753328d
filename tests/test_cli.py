from datetime import datetime

import pytest

from orderflow.cli import main
from orderflow.sources.layers import FACT, ORDERS
from tests.support import (
    Event,
    Item,
    write_stream_file,
    row_multiset,
    by_key,
    write_landing_files,
    write_exports,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda command, *options: main(
        [command, "--warehouse", str(tmp_path / "warehouse"), *options]
    )


def test_build_check_report_and_refresh(run, reopen, tmp_path, capsys):
    assert run("build", "--source", write_exports(tmp_path), "--csv") == 0
    assert run("check", "--month", "2024-05") == 0
    capsys.readouterr()
    assert run("report", "--month", "2024-05", "--exclude", "orphan") == 0
    stdout = capsys.readouterr().out
    assert "20.00" in stdout and "25.00" not in stdout

    refund = Event("O1", 3, "u", "refunded", ingested_at=datetime(9000, 1, 1))
    assert (
        run(
            "refresh",
            "--events",
            write_stream_file(tmp_path / "log", "order_events", [refund]),
        )
        == 0
    )
    assert run("compact") == 0
    assert run("check", "--month", "2024-05") == 0
    assert by_key(
        reopen().read(FACT).filter("order_item_id = 'L1'"), "order_id", "current_status"
    ) == {"O1": "refunded"}


def test_csv_pipeline_reports_deleted_orders_flagged_lines_and_audits(
    run, tmp_path, capsys
):
    def read_output_ids() -> list[str]:
        return [
            line.split("\t")[0] for line in capsys.readouterr().out.splitlines()[1:]
        ]

    exports_path = write_exports(tmp_path)
    assert (
        run("run-month", "--source", exports_path, "--month", "2024-05"),
        read_output_ids(),
    ) == (0, ["S1"])
    assert (run("deleted-orders"), read_output_ids()) == (0, ["O2"])
    assert (run("flagged-lines"), read_output_ids()) == (0, ["L3"])
    for source_path in (exports_path, str(tmp_path / "warehouse")):
        for name, expected in (
            ("deleted_orders", "O2"),
            ("flagged_items", "L3"),
            ("duplicate_groups", "L2"),
        ):
            assert (
                main(["query", "--name", name, "--source", source_path]),
                read_output_ids(),
            ) == (0, [expected])


def test_rejected_commands_exit_with_status_one(run, tmp_path):
    assert run("backfill", "--month", "2024-05") == 1
    assert run("stream-landing", "--landing", str(tmp_path / "mistyped")) == 1
    source_path = write_tables(
        tmp_path / "source", {"order_items": [Item(unit_price="n/a")]}
    )
    assert run("load-lines-strictly", "--source", source_path) == 1


def test_history_prints_all_bucketed_events_for_order(run, tmp_path, capsys):
    long_history = [
        Event("wanted", event_seq, "u", "x" * 99) for event_seq in range(150)
    ]
    events_path = write_stream_file(
        tmp_path / "log", "order_events", [*long_history, Event("other")]
    )
    assert run("file-by-order", "--events", events_path, "--buckets", "2") == 0
    assert run("history", "--orders", "wanted") == 0
    stdout = capsys.readouterr().out
    assert stdout.count("x" * 99) == 150 and "other" not in stdout


def test_deliveries_can_be_inspected_before_loading(spark, tmp_path, capsys):
    landing_path = write_landing_files(
        tmp_path,
        [("drifted.csv", "products", datetime(2024, 7, 1), "sku,price\nP1,1.5")],
    )
    assert main(["inspect-deliveries", "--landing", landing_path]) == 0
    assert "products\t2\tprice\tdecimal\t1\tdrifted.csv" in capsys.readouterr().out


def test_stream_stops_after_processing_available_files(run, reopen, tmp_path):
    for order_id in ("O1", "O2"):
        events_path = write_stream_file(
            tmp_path / "log", "order_events", [Event(order_id)]
        )
    assert run("stream-orders", "--events", events_path, "--files-per-batch", "1") == 0
    assert reopen().read(ORDERS).count() == 2


def test_named_query_accepts_month_and_writes_output(spark, tmp_path):
    tables = {
        "order_events": [Event(event_ts="2023-11-02 10:00:00")],
        "order_items": [Item()],
    }
    source_path = write_tables(tmp_path / "source", tables)
    output_path = str(tmp_path / "result")
    options = ["--source", source_path, "--month", "2023-11", "--output", output_path]
    assert main(["query", "--name", "revenue_with_total", *options]) == 0
    assert row_multiset(spark.read.parquet(output_path)) == row_multiset(
        [(False, "S1", 10), (True, None, 10)]
    )
