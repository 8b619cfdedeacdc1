"""Connected components of a graph with bigint nodes."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from punchcard.sources.storage import stage

EDGES_PER_TASK = 100_000

# Number of salt buckets used to spread a skewed value or very large component across tasks.
_SALTS = 1024


def edges_from_shared_values(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges ``(a, b)`` connecting all nodes that share a value: n - 1 edges for n nodes.

    Each node links to the minimum node in its salt bucket, and each bucket's minimum links to the
    overall minimum for that value.
    """
    salted_window = Window.partitionBy(value_col, pmod(xxhash64(node_col), lit(_SALTS)))
    local_edges = df.select(
        value_col,
        F.min(node_col).over(salted_window).alias("a"),
        col(node_col).alias("b"),
    )
    cross_bucket_edges = local_edges.where("a = b").withColumn(
        "a", F.min("b").over(Window.partitionBy(value_col))
    )
    return local_edges.unionByName(cross_bucket_edges).where("a <> b").select("a", "b")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in edges ``(a, b)`` with its component's ``lowest`` node and ``size``."""
    return _with_component_stats(component_roots(edges, edges_per_task))


def component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with the ``root`` node that identifies its component.

    Each iteration merges components within every partition. Nodes that appear in several partitions
    link their local roots, forming a much smaller graph for the next iteration. The number of
    iterations is logarithmic in the graph's size, regardless of its diameter.
    """
    root_mappings = []
    edges = stage(edges)
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned_edges = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        local_roots = _merge_within_tasks(partitioned_edges, seed=len(root_mappings))
        # A node has at most one root per partition.
        roots_by_node = stage(
            local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        root_mappings.append(
            roots_by_node.select("node", array_min("roots").alias("root"))
        )
        if num_partitions == 1:
            break
        root_edges = roots_by_node.select(
            array_min("roots").alias("a"), explode("roots").alias("b")
        )
        edges = stage(root_edges.where("a <> b").distinct())

    node_roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = node_roots.toDF("root", "final_root")
        node_roots = mapping.join(final_roots, "root", "left").select(
            "node", coalesce("final_root", "root").alias("root")
        )
    return node_roots


def _merge_within_tasks(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` the ``root`` of its connected component within each partition.

    The root is the node with the lowest hash. Using the lowest id would shorten a chain of
    increasing ids by only one node per iteration.
    """

    def find_local_roots(batches):
        batches = list(batches)
        if not batches:
            return
        a, b, hash_a, hash_b = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[hash_a, hash_b][first_indices], kind="stable")
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})

    hashes = (
        xxhash64(lit(seed), endpoint).alias(f"hash_{endpoint}")
        for endpoint in ("a", "b")
    )
    return edges.select("a", "b", *hashes).mapInArrow(
        find_local_roots, "node bigint, root bigint"
    )


def _with_component_stats(node_roots: DataFrame) -> DataFrame:
    salted_df = node_roots.withColumn("salt", pmod(xxhash64("node"), lit(_SALTS)))
    component_window = Window.partitionBy("root")
    component_stats = salted_df.groupBy("root", "salt").agg(
        F.min(F.min("node")).over(component_window).alias("lowest"),
        F.sum(count("*")).over(component_window).alias("size"),
    )
    return salted_df.join(component_stats, ["root", "salt"]).select(
        "node", "lowest", "size"
    )
