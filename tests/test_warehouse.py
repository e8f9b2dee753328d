from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from orderflow.sources import event_log, manifest
from orderflow.sources.folders import Folder
from orderflow.sources.queries import partition_log_by_order
from orderflow.sources.warehouse import MAX_WRITES, ConcurrentWriteError
from tests.support import (
    Event,
    SimulatedCrash,
    row_multiset,
    by_key,
    run_duckdb_query,
    make_dataframe,
    stop,
)

MAX_PATCHES = MAX_WRITES - 1


def make_keyed_df(spark, *keys: int, label: str = "old"):
    return spark.range(1).select(
        explode(lit(list(keys))).alias("key"), lit(label).alias("label")
    )


def test_transaction_is_atomic(spark, warehouse, reopen):
    warehouse.store("table", make_keyed_df(spark, 1))
    with pytest.raises(SimulatedCrash), warehouse.transaction():
        warehouse.store("table", make_keyed_df(spark, 2))
        warehouse.set_note("mark", 2)
        assert reopen().note("mark") is None
        raise SimulatedCrash
    for reader in (warehouse, reopen()):
        assert (row_multiset(reader.read("table")), reader.note("mark")) == (
            row_multiset([(1, "old")]),
            None,
        )


def test_second_concurrent_writer_fails(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.store("table", make_keyed_df(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.store("table", make_keyed_df(spark, 2))
    assert row_multiset(reopen().read("table")) == row_multiset([(1, "old")])


def test_upserts_apply_in_order_and_match_null_keys(spark, warehouse, reopen):
    original_df = warehouse.store("table", make_keyed_df(spark, 1, 2, None))
    with warehouse.transaction():
        for label in "abc":
            warehouse.upsert(
                "table", make_keyed_df(spark, 2, 3, None, label=label), ["key"]
            )
    assert by_key(reopen().read("table"), "key", "label") == {
        1: "old",
        2: "c",
        3: "c",
        None: "c",
    }
    assert by_key(original_df, "key", "label") == {1: "old", 2: "old", None: "old"}


def test_small_upserts_do_not_rewrite_large_table_or_patch(spark, warehouse):
    def make_large_df(start: int):
        return spark.range(start, 100_000).select(
            col("id").cast("int").alias("key"), lit("old").alias("label")
        )

    warehouse.store("table", make_large_df(0))
    warehouse.upsert("table", make_large_df(80_000), ["key"])
    original_files = set(warehouse.read("table").inputFiles())
    for i in range(MAX_PATCHES + 2):
        warehouse.upsert("table", make_keyed_df(spark, 0, i + 1, label=str(i)), ["key"])
    table_df = warehouse.read("table")
    assert original_files < set(table_df.inputFiles())
    expected = {0: str(MAX_PATCHES + 1)} | {
        i + 1: str(i) for i in range(MAX_PATCHES + 2)
    }
    assert by_key(table_df.filter("label != 'old'"), "key", "label") == expected
    assert len(warehouse.unused_folders()) == MAX_PATCHES

    warehouse.compact("table")
    assert row_multiset(warehouse.read("table")) == row_multiset(table_df)


def test_patches_larger_than_base_table_are_compacted(spark, warehouse):
    for i in range(MAX_PATCHES + 2):
        warehouse.upsert(
            "table",
            make_keyed_df(spark, 1, 2, label=str(i)),
            ["key"],
            partition_by="label",
        )
    table_df = warehouse.read("table")
    assert by_key(table_df, "key", "label") == dict.fromkeys(
        [1, 2], str(MAX_PATCHES + 1)
    )
    assert len(table_df.inputFiles()) == 1


def test_replace_partitions_drops_empty_and_rejects_unlisted_partitions(
    spark, warehouse
):
    warehouse.store("table", make_keyed_df(spark, 1, 2, 3, None), partition_by="key")
    warehouse.replace_partitions(
        "table", make_keyed_df(spark, 2, None, label="new"), [1, 2, None]
    )
    with pytest.raises(ValueError, match="key=3"):
        warehouse.replace_partitions(
            "table", make_keyed_df(spark, 3, label="stray"), [2]
        )
    assert by_key(warehouse.read("table"), "key", "label") == {
        2: "new",
        3: "old",
        None: "new",
    }


def test_replacing_patched_partition_does_not_restore_stale_rows_or_rewrite_other_partitions(
    spark, warehouse
):
    warehouse.store(
        "table",
        make_keyed_df(spark, 1, 2, label="a").union(
            make_keyed_df(spark, 3, 4, label="b")
        ),
        "label",
    )
    warehouse.upsert(
        "table",
        make_keyed_df(spark, 1, 5, label="b").union(make_keyed_df(spark, 4, label="c")),
        ["key"],
    )
    other_files = {
        file for file in warehouse.read("table").inputFiles() if "label=b" not in file
    }
    warehouse.replace_partitions("table", make_keyed_df(spark, 5, 6, label="b"), ["b"])
    assert other_files == {
        file for file in warehouse.read("table").inputFiles() if "label=b" not in file
    }
    for _ in range(2):
        assert by_key(warehouse.read("table"), "key", "label") == {
            2: "a",
            4: "c",
            5: "b",
            6: "b",
        }
        assert row_multiset(
            warehouse.read_matching("table", make_keyed_df(spark, 1, 5).select("key"))
        ) == row_multiset([(5, "b")])
        warehouse.compact("table")


def test_repeated_appends_keep_manifest_bounded_and_preserve_versions(
    spark, warehouse, reopen, monkeypatch
):
    for version in range(1, 25):
        warehouse.append("table", make_keyed_df(spark, version))
        assert reopen().version == version
        assert (
            len(manifest.read_latest(warehouse.root)[1]["table"].writes) <= MAX_WRITES
        )
    monkeypatch.setattr(Folder, "names", stop)
    for version in (0, 4, 10, 23, 24):
        assert row_multiset(
            reopen().read_appended("table", version), "key"
        ) == row_multiset((key,) for key in range(version + 1, 25))
        assert reopen().changed_since("table", version) == (version < 24)


def test_pull_reads_events_strictly_after_watermark_and_advances_it(
    spark, warehouse, reopen
):
    watermark = datetime(2024, 6, 1)
    later_ts = datetime(2024, 6, 1, microsecond=1)
    events = [
        Event("at", ingested_at=watermark),
        Event("after", event_ts=None, ingested_at=later_ts),
    ]
    events_df = make_dataframe(spark, "order_events", events)
    event_log.save_watermark(warehouse, event_log.PULL_WATERMARK, watermark)
    assert row_multiset(
        event_log.pull_new_events(reopen(), events_df), "order_id"
    ) == row_multiset([("after",)])
    assert event_log.pull_new_events(reopen(), events_df).isEmpty()
    assert event_log.read_watermark(reopen(), event_log.PULL_WATERMARK) == later_ts


def test_overwriting_date_partition_is_idempotent_and_preserves_other_partitions(
    awkward, warehouse
):
    before_df = event_log.write_by_ingest_date(warehouse, awkward.order_events)
    after_df = event_log.write_by_ingest_date(
        warehouse, awkward.order_events, [date(2024, 6, 1)]
    )
    assert row_multiset(after_df.drop("ingest_date")) == row_multiset(
        awkward.order_events
    )
    changed_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert changed_files and all(
        "ingest_date=2024-06-01" in file for file in changed_files
    )


def test_bucketing_colocates_order_events_without_skew(spark, sample_folder):
    bucketed_df = partition_log_by_order(spark, sample_folder)
    sql = "SELECT order_id, count(*), max(event_seq) FROM order_events GROUP BY ALL"
    expected = run_duckdb_query(sample_folder, sql).fetchall()
    assert row_multiset(bucketed_df.drop("bucket")) == row_multiset(expected)
    bucket_counts = row_multiset(bucketed_df, "bucket")
    assert sorted(bucket_counts) == [(bucket,) for bucket in range(16)]
    assert max(bucket_counts.values()) < 2 * len(expected) / 16


def test_later_events_are_appended_to_same_order_bucket(spark, warehouse):
    for event_seq in (1, 2):
        events_df = make_dataframe(
            spark, "order_events", [Event(f"O{i}", event_seq) for i in range(9)]
        )
        event_log.append_by_order(warehouse, events_df, buckets=4)
    history_df = event_log.order_history(warehouse, events_df.filter("order_id = 'O7'"))
    assert row_multiset(history_df, "order_id", "event_seq") == row_multiset(
        [("O7", 1), ("O7", 2)]
    )
    with pytest.raises(ValueError, match="4 buckets"):
        event_log.append_by_order(warehouse, events_df, buckets=8)
