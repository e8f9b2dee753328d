"""Test the market basket analysis jobs against brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, expr, sort_array

from orderflow.baskets import itemsets
from orderflow.baskets.affinity import affinity_groups
from orderflow.baskets.itemsets import frequent_sets
from orderflow.baskets.pairs import product_pairs
from orderflow.operators.components import connected_components
from tests.support import row_multiset, by_key, stop


def make_basket_items_df(spark, baskets):
    rows = [
        {"order_id": f"O{i}", "product_id": product}
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def random_baskets(seed: int, sizes: list[int], products: int) -> list[list[str]]:
    rng = random.Random(seed)
    product_ids, weights = zip(*((f"P{i}", 1 / (i + 3)) for i in range(products)))
    return [sorted(set(rng.choices(product_ids, weights, k=size))) for size in sizes]


def count_itemsets(baskets, size: int) -> Counter:
    return Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize("small_basket", [1, 4, 100])
def test_pair_counts_are_exact_for_any_bulk_basket_threshold(spark, small_basket):
    baskets = random_baskets(
        small_basket,
        [1, 2, 3, 4, 6] * 30 + [10, 10, 15, 20, 20, 30, 60, 200],
        products=60,
    )
    product_counts = count_itemsets(baskets, 1)
    expected = {
        pair: basket_count
        for pair, basket_count in count_itemsets(baskets, 2).items()
        if basket_count
        >= max(3, *(product_counts[(product,)] // 4 for product in pair))
    }
    pairs = product_pairs(
        make_basket_items_df(spark, baskets),
        expr("greatest(3, basket_count div 4)"),
        small_basket,
    )
    pair = sort_array(array("first", "second")).alias("pair")
    assert (
        by_key(pairs.counts.select(pair, "basket_count"), "pair", "basket_count")
        == expected
    )
    assert row_multiset(pairs.occurrences.select(pair)) == {
        (pair,): basket_count for pair, basket_count in expected.items()
    }


def test_finds_frequent_itemsets_occurring_only_in_bulk_orders(spark):
    baskets = random_baskets(0, [2, 3, 5, 8] * 25, products=30)
    baskets += [
        sorted([*"ABCDE", *(f"P{i + offset}" for i in range(29))])
        for offset in range(0, 60, 10)
    ]
    itemsets_df = frequent_sets(
        make_basket_items_df(spark, baskets), min_baskets=2, min_support=Fraction(1, 20)
    )
    expected = {
        itemset: count
        for size in (2, 3, 4)
        for itemset, count in count_itemsets(baskets, size).items()
        if count >= 6
    }
    assert ("A", "B", "C", "D") in expected
    assert by_key(itemsets_df, "product_ids", "basket_count") == expected


def test_skips_bulk_basket_search_when_pair_graph_has_no_triangles(spark, monkeypatch):
    products = [f"P{i:02d}" for i in range(40)]
    pairs = [[even, odd] for even in products[::2] for odd in products[1::2]]
    monkeypatch.setattr(itemsets, "_occurrences", stop)
    itemsets_df = frequent_sets(
        make_basket_items_df(spark, [products, *pairs]), min_baskets=2
    )
    assert row_multiset(itemsets_df, "set_size", "basket_count") == {(2, 2): 400}


def test_full_catalog_order_is_counted_without_generating_all_pairs(spark):
    catalog = [f"P{i}" for i in range(200_000)]
    baskets = [
        catalog,
        catalog[:100_000],
        ["P1", "P2"],
        ["P2", "P3"],
        ["P4", "P199999"],
    ]
    groups_df = affinity_groups(make_basket_items_df(spark, baskets))
    assert by_key(
        groups_df.filter("group_size > 1"), "product_id", "group_id"
    ) == dict.fromkeys(["P1", "P2", "P3"], "P1")
    assert groups_df.count() == len(catalog)


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = [f"chain {i}" for i in range(600)]
    star = [f"star {i}" for i in range(600)]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        ("a", "b"),
        ("b", "a"),
    ]
    edge_table = pa.Table.from_pylist(
        [{"one": src, "other": dst} for src, dst in edges]
    )
    components = defaultdict(set)
    for node, label in by_key(
        connected_components(spark.createDataFrame(edge_table)), "node", "component"
    ).items():
        components[label].add(node)
    assert sorted(map(sorted, components.values())) == [
        ["a", "b"],
        sorted(chain),
        sorted(star),
    ]
