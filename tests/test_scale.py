"""Test the properties that jobs need in order to scale on a large cluster."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from orderflow.commands import discover_queries
from orderflow.crosscheck import crosscheck_sql
from orderflow.operators import pruning, skew
from orderflow.operators.history import status_history
from orderflow.operators.lines import clean_order_items, priced_lines
from orderflow.operators.orders import current_orders
from orderflow.operators.pruning import build_key_range_filter, bloom_semi_join
from orderflow.plans.steps import store_orders
from orderflow.reports.breakdowns import sample_orders
from orderflow.session import CHECKPOINT_SETTING, materialize
from orderflow.sources.raw import RawTables
from tests.support import (
    Event,
    Item,
    Product,
    arrow_table,
    assert_matches_sql,
    row_multiset,
    settings,
    write_tables,
)

QUERIES = discover_queries()
ROWS = 600_000

# Simulate a large cluster: disable automatic broadcast joins and lower partition size thresholds to kilobytes.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.maxPartitionBytes": "400k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
}


def explain_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def busiest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> RawTables:
    """Build tables where one order has a third of the events and lines, and one product has a third of the lines."""
    folder = tmp_path_factory.mktemp("skewed")
    write_tables(folder, {"products": [Product(f"P{i}") for i in range(1000)]})
    order_ids = ["hot" if i % 3 == 0 else f"O{i // 3}" for i in range(ROWS)]
    tables = {
        "order_events": (
            Event(order_id, i, "c", f"step {i}") for i, order_id in enumerate(order_ids)
        ),
        "order_items": (
            Item(f"L{i}", order_id, f"P{0 if i % 9 < 3 else i % 1000}", i)
            for i, order_id in enumerate(order_ids)
        ),
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(name, rows),
            folder / f"{name}.parquet",
            row_group_size=ROWS // 24,
        )
    return RawTables.read(spark, str(folder))


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(lambda raw: status_history(raw.order_events), id="history"),
        pytest.param(lambda raw: priced_lines(raw.order_items), id="deduplication"),
        pytest.param(
            lambda raw: clean_order_items(raw.order_items, raw.products),
            id="catalog lookup",
        ),
    ],
)
def test_hot_key_is_split_across_partitions(spark, skewed, job):
    with settings(spark, SCALED_DOWN_SETTINGS):
        assert busiest_task_share(job(skewed)) < 0.2


@pytest.mark.parametrize(
    "name",
    [
        "clean_order_items",
        "cleaning_rule_impact",
        "fct_order_revenue",
        "order_status_history",
        "order_totals",
        "revenue_bridge",
        "revenue_restatement",
        "sequence_gaps",
        "sequence_time_conflicts",
    ],
)
def test_results_are_independent_of_hot_key_threshold(
    spark, awkward, awkward_folder, monkeypatch, name
):
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    assert all(
        not df.isEmpty()
        for df in skew.split_and_repartition(awkward.order_events, "order_id")
    )
    assert_matches_sql(
        QUERIES[name](spark, awkward_folder), awkward_folder, crosscheck_sql(name)
    )


def test_salted_lookup_join_distributes_hot_and_null_keys_without_aqe(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 'walk-in' WHEN 1 THEN string(id) END AS key"
    df = spark.range(90_000).selectExpr("id", key_expr)
    lookup = df.filter("id < 1000").groupBy("key").count()
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined = skew.salted_lookup_join(df, lookup, ["key"], "id", "left")
        assert row_multiset(joined, "id", "count") == row_multiset(
            df.join(lookup, "key", "left"), "id", "count"
        )
        assert (
            max(row_multiset(joined.selectExpr("spark_partition_id()")).values())
            < 30_000
        )


def test_revenue_query_prunes_unused_columns(spark, sample_folder, capsys):
    plan = explain_plan(
        QUERIES["revenue_with_total"](spark, sample_folder), capsys, "formatted"
    )
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert "unit_price" in read_schemas and not re.search(
        "order_item_id|ingested_at|category", read_schemas
    )


def test_ranked_reports_apply_window_group_limit_before_shuffle(
    spark, awkward, awkward_folder, capsys
):
    sampled_orders = sample_orders(current_orders(awkward.order_events), 20)
    for df in (
        sampled_orders,
        QUERIES["top_products_per_store"](spark, awkward_folder),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", explain_plan(df, capsys))


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 3_000_000, 10)
    filtered = bloom_semi_join(spark.range(3_000_000), keys_df)
    assert filtered.filter("id % 10 = 0").count() == 300_000
    assert filtered.count() < 301_000


@pytest.mark.parametrize("neighbourhoods", [10_000, 7])
def test_key_range_filter_matches_all_requested_keys(
    spark, monkeypatch, neighbourhoods
):
    monkeypatch.setattr(pruning, "_MAX_NEIGHBOURHOODS", neighbourhoods)
    keys = [
        None,
        "",
        "a",
        "é",
        "\N{GRINNING FACE}1234",
        *(f"O{i**3}" for i in range(200)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    assert row_multiset(
        keys_df.filter(build_key_range_filter(keys_df, "key"))
    ) == row_multiset(keys_df)


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3), "example").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)
