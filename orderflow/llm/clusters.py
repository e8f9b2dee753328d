"""Connected components for duplicate graphs, which consist mostly of star subgraphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    xxhash64,
)

from orderflow.llm.frames import store
from orderflow.operators.relational import lookup_join


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Label every ``doc`` in a two-column edge list with its ``component``, identified by a representative node.

    Each iteration merges every node into its highest-degree neighbour, so a star of any size takes one.
    A hash breaks ties between nodes of similar degree, so a path of n nodes takes about log n iterations.
    """
    edges = store(edge_list.toDF("doc", "other"), "links")
    merges = [_find_merge_targets(edges, seed=0)]
    while not (edges := store(contract_edges(edges, merges[-1]), "links")).isEmpty():
        merges.append(_find_merge_targets(edges, seed=len(merges)))

    labels = merges.pop()
    for previous_labels in reversed(merges):
        labels = store(relabelled(previous_labels, labels), "components")
    return labels


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct edges between different components. An unlabelled node is its own component."""
    for endpoint in ("doc", "other"):
        labelled = lookup_join(edges, labels.toDF(endpoint, "label"), endpoint, "left")
        edges = labelled.withColumn(endpoint, coalesce("label", endpoint)).drop("label")
    canonical_edges = edges.select(
        least("doc", "other").alias("doc"), greatest("doc", "other").alias("other")
    )
    return canonical_edges.filter("doc != other").distinct()


def relabelled(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Return ``labels`` with each merged component replaced by its target in ``merges``."""
    joined = lookup_join(
        labels, merges.toDF("component", "merged_into"), "component", "left"
    )
    return joined.select("doc", coalesce("merged_into", "component").alias("component"))


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.union(edges.select("other", "doc"))
    degrees = neighbours.groupBy("other").agg(floor(log2(count("*"))).alias("degree"))
    candidates = lookup_join(neighbours, degrees, "other").unionByName(
        degrees.withColumn("doc", col("other"))
    )
    merge_target = F.max(struct("degree", xxhash64("other", lit(seed)), "other"))[
        "other"
    ]
    return store(
        candidates.groupBy("doc").agg(merge_target.alias("component")), "merges"
    )
