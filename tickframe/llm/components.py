"""Connected components using distributed graph contraction, followed by union-find in a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tickframe.storage import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK, iteration: int = 0
) -> DataFrame:
    """Return ``node, component`` for every node in the edge list ``a, b``. A component's label is one of its nodes.

    Each iteration relabels every node with the minimum among itself and its neighbours, which merges nodes but never
    components. The ordering alternates between node ID, which contracts a star into its smallest node, and a reseeded
    hash, which halves a path. Union-find runs in a single task only once the graph has at most ``links_per_task``
    edges. Every iteration is materialized, so losing an executor costs at most one iteration.
    """
    links = materialize(links.select("a", "b").filter("a != b"), "links")
    if links.count() <= links_per_task:
        components = links.groupBy(lit("all")).applyInArrow(
            _label_nodes, "node long, component long"
        )
        return materialize(components, "components")
    endpoint_pairs = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src in "ab"
        for dst in "ab"
    ]
    sort_key = xxhash64("other", lit(iteration)) if iteration % 2 else col("other")
    node_mapping = (
        links.select(inline(array(*endpoint_pairs)))
        .groupBy("node")
        .agg(min_by("other", sort_key).alias("name"))
    )
    node_mapping = materialize(node_mapping, "renamed-nodes")
    for endpoint in "ab":
        links = (
            links.join(node_mapping.toDF(endpoint, "name"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("name", endpoint)
        )
    contracted_edges = links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    contracted_components = connected_components(
        contracted_edges, links_per_task, iteration + 1
    ).toDF("name", "component")
    labels = node_mapping.join(contracted_components, "name", "left").select(
        "node", coalesce("component", "name").alias("component")
    )
    return materialize(labels, "components")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def get_min_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node, component_id`` for non-isolated nodes, using each component's minimum ``least_id`` as its ID."""
    min_ids = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("least_id").alias("component_id"))
    )
    return components.join(materialize(min_ids, "component-ids"), "component").select(
        "node", "component_id"
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a[i]`` and ``b[i]`` in place. ``roots`` maps each element to its set's smallest member."""
    while True:
        a, b = roots[a], roots[b]
        disjoint = a != b
        if not disjoint.any():
            return
        a, b = a[disjoint], b[disjoint]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _label_nodes(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[roots]})
