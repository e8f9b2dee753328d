"""Tests for CSV exports and deliveries. All malformed records are synthetic."""

from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from orderflow.plans.steps import write_bronze
from orderflow.sources.exports import ExportError, open_exports, read_csv, write_csv
from orderflow.sources.raw import RawTables, read_bronze
from orderflow.sources.schemas import ORDER_ITEMS, STORES
from orderflow.sources.warehouse import TableExistsError
from tests.support import (
    EXPORTS,
    ITEM_HEADER,
    row_multiset,
    make_dataframe,
    settings,
    write_exports,
)


def test_bronze_tables_match_csv_exports(
    spark, awkward, awkward_rows, warehouse, tmp_path
):
    for name, source_df in awkward.by_name().items():
        write_csv(source_df, f"{tmp_path}/{name}.csv")
    exports = RawTables.from_csv(spark, str(tmp_path))
    row_counts = write_bronze(warehouse, exports)
    for name, bronze_df in read_bronze(warehouse).by_name().items():
        assert row_counts[name] == len(awkward_rows[name])
        assert row_multiset(bronze_df) == row_multiset(
            [None if value == "" else value for value in row]
            for row in awkward_rows[name]
        )
    with pytest.raises(TableExistsError):
        write_bronze(warehouse, exports)


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    values = [
        "".join(characters) for characters in product('"\\,\n\r\0 #\ufeffa', repeat=3)
    ]
    rows = [(value,) * 4 for value in values]
    write_csv(make_dataframe(spark, "stores", rows), str(tmp_path / "stores.csv"))
    assert row_multiset(
        read_csv(spark, str(tmp_path / "stores.csv"), STORES)
    ) == row_multiset(rows)


def test_preserves_embedded_newlines_in_crlf_export(spark, tmp_path):
    path = write_exports(
        tmp_path,
        stores='\ufeffstore_id,store_name,state,tenant_id\r\nS1,"a\r\nb\nc",XA,\r\n',
    )
    assert row_multiset(read_csv(spark, f"{path}/stores.csv", STORES)) == row_multiset(
        [("S1", "a\r\nb\nc", "XA", None)]
    )


def test_multiline_csv_is_split_across_partitions(spark, tmp_path):
    names = [
        "plain",
        "two\nlines",
        "\n\n",
        'S9,"looks like",a,record\n' * 40,
        'a""\r\n"b',
        "x" * 900,
    ]
    rows = [(f"S{i}", names[i % 6], names[i % 4], None) for i in range(60)]
    write_csv(
        make_dataframe(spark, "stores", rows).coalesce(1), str(tmp_path / "stores.csv")
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        [export] = open_exports(spark, [str(tmp_path / "stores.csv")])
    assert (row_multiset(export.rows(STORES)), export.n_records) == (
        row_multiset(rows),
        60,
    )
    assert len(row_multiset(export.rows(STORES).select(spark_partition_id()))) > 2


@pytest.mark.parametrize("unix_rows", [1, 9])
def test_line_endings_are_detected_per_file(spark, tmp_path, unix_rows):
    for name, line_ending, count in (
        ("unix", "\n", unix_rows),
        ("windows", "\r\n", 10 - unix_rows),
    ):
        lines = [",".join(STORES.names), *['S1,"a\r\nb",XA,T1'] * count, "", ""]
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(lines).encode())
    assert row_multiset(read_csv(spark, str(tmp_path), STORES)) == row_multiset(
        [("S1", "a\r\nb", "XA", "T1")] * 10
    )


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        (b"L1,O1,P1,two,5,", "type"),
        (b'L1,O1,P1,1,5,"1,5"', "type"),
        (b"L1,O1,P1,1,5,1.239", "type"),
        (b",O1,P1,1,5,", "missing"),
        (b"L1,,P1,1,5,", "missing"),
        (b"L1,O1", "shape"),
        (b'L1,O1,P1,1,"5"x,', "shape"),
        (b'L1,O1,5" nail,1,5,\nL2,O1,6" nail,1,5,', "shape"),
        (b"L1,O1,P\xff,1,5,", "encoding"),
    ],
)
def test_malformed_record_raises_on_read(spark, tmp_path, record, fault):
    (tmp_path / "items.csv").write_bytes(f"{ITEM_HEADER}\n".encode() + record)
    with pytest.raises(SparkRuntimeException, match=f"items.csv: bad record: {fault}"):
        read_csv(spark, str(tmp_path / "items.csv"), ORDER_ITEMS).count()


@pytest.mark.parametrize(
    "events",
    [
        EXPORTS["order_events"].replace("c,pending", 'c,"pending', 1),
        EXPORTS["order_events"].replace(",1,", ",,", 1),
        EXPORTS["order_events"].replace("order_status", "status"),
    ],
    ids=["unclosed quote", "no sequence number", "other header"],
)
def test_invalid_export_publishes_no_tables(spark, warehouse, reopen, tmp_path, events):
    with pytest.raises((ExportError, SparkRuntimeException), match="order_events.csv"):
        write_bronze(
            warehouse,
            RawTables.from_csv(spark, write_exports(tmp_path, order_events=events)),
        )
    assert reopen().table_names() == []


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    with pytest.raises(ExportError, match="different headers"):
        read_csv(spark, write_exports(tmp_path), STORES)


def test_prices_remain_strings_only_with_explicit_schema(spark, tmp_path):
    path = (
        write_exports(tmp_path, order_items=f"{ITEM_HEADER}\nL1,O1,P1,1,5.50,")
        + "/order_items.csv"
    )
    assert row_multiset(
        read_csv(spark, path, ORDER_ITEMS), "unit_price"
    ) == row_multiset([("5.50",)])
    assert row_multiset(read_csv(spark, path), "unit_price") == row_multiset([(5.5,)])
