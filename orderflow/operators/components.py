"""Connected components for graphs of any diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from orderflow.operators.relational import lookup_join
from orderflow.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by a representative node.

    Each iteration merges every node into the neighbour with the lowest hash, which removes a constant
    fraction of the nodes regardless of graph topology (Łącki et al., "Connected Components at
    Scale via Local Contractions"). A chain of n nodes takes about log n iterations over a shrinking table.
    """
    edges = materialize(edge_list.toDF("left", "right"), "links")
    mappings = [_find_merge_targets(edges, seed=0)]
    while not (
        edges := materialize(_contract_edges(edges, mappings[-1]), "links")
    ).isEmpty():
        mappings.append(_find_merge_targets(edges, seed=len(mappings)))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hashed = (
        struct(xxhash64(side, lit(seed)).alias("hash"), col(side).alias("id"))
        for side in edges.columns
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), least(*hashed).alias("lower")
    )
    return candidates.groupBy("node").agg(F.min("lower")["id"].alias("component"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace edge endpoints with their merge targets, then drop self-loops and duplicate edges."""
    for side in ("left", "right"):
        edges = lookup_join(edges, targets.toDF(side, f"new_{side}"), side)
    endpoints = ("new_left", "new_right")
    remaining = edges.filter(col("new_left") != col("new_right"))
    return remaining.select(
        least(*endpoints).alias("left"), greatest(*endpoints).alias("right")
    ).distinct()
