"""Identity resolution: cluster keys that are transitively linked by shared attribute values."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.csv import is_blank
from cupel.operators.joins import SALT_COLUMN, HotKeys, lookup_join
from cupel.operators.sizing import ensure_size_estimate, get_shuffle_partitions
from cupel.session import materialize

# A task's edges must fit in memory, but many small tasks take more iterations to converge.
MAX_EDGES_PER_TASK = 1_000_000
MIN_EDGES_PER_TASK = 25_000


def find_identity_clusters(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return ``cluster_id`` (the cluster's smallest key) and ``cluster_size`` per integer key.

    Two keys are linked if they share a non-blank value in the same string attribute.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    unpivoted_df = keyed_df.unpivot(
        key, list(attributes), "_attribute", "_value"
    ).filter(~is_blank(F.col("_value")))
    # Link each key only to the smallest key with the same value to keep the edge count linear.
    shared_values_df = (
        unpivoted_df.groupBy("_attribute", "_value")
        .agg(F.min(key).alias("b"), F.max(key).alias("_largest"))
        .filter("b < _largest")
    )
    edges_df = lookup_join(
        unpivoted_df,
        ensure_size_estimate(shared_values_df),
        ["_attribute", "_value"],
        "inner",
    )
    components_df = connected_components(edges_df.select(F.col(key).alias("a"), "b"))

    sizes_df = components_df.groupBy("root").agg(F.count("*").alias("_size"))
    members_df = lookup_join(components_df, sizes_df, ["root"]).withColumnRenamed(
        "node", key
    )
    return (
        keyed_df.select(key)
        .distinct()
        .join(members_df, key, "left")
        .select(
            key,
            F.coalesce("root", key).alias("cluster_id"),
            F.coalesce("_size", F.lit(1)).alias("cluster_size"),
        )
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its component ``root``, ignoring self-loops.

    The root is the smallest node. Each iteration shuffles the edges into partitions of bounded
    size, and each task contracts its local components. Nodes that span partitions produce the edges
    of a smaller graph for the next iteration. Edges are partitioned by the endpoint with the lower
    hash, so each iteration eliminates a fraction of the nodes and even long chains converge quickly.
    """
    root_mappings: list[DataFrame] = []
    edges_df = _materialize_edges(edges_df)
    while (num_edges := edges_df.count()) or not root_mappings:
        parallelism = min(
            num_edges // MIN_EDGES_PER_TASK, get_shuffle_partitions(edges_df)
        )
        num_partitions = max(math.ceil(num_edges / edges_per_task), parallelism, 1)
        local_roots_df = materialize(
            _find_local_roots(
                _partition_edges(edges_df, num_partitions, seed=len(root_mappings))
            ),
            "roots",
        )
        if num_partitions == 1:
            root_mappings.append(local_roots_df)
            break
        roots_df = materialize(
            local_roots_df.groupBy("node").agg(F.min("root").alias("root")), "roots"
        )
        root_mappings.append(roots_df)
        root_edges_df = lookup_join(
            local_roots_df.toDF("node", "a"),
            roots_df.toDF("node", "b"),
            ["node"],
            "inner",
        )
        edges_df = _materialize_edges(root_edges_df)

    resolved_df = root_mappings.pop()
    for roots_df in reversed(root_mappings):
        joined_df = lookup_join(roots_df, resolved_df.toDF("root", "_final"), ["root"])
        resolved_df = materialize(
            joined_df.select("node", F.coalesce("_final", "root").alias("root"))
        )
    return resolved_df


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    pairs_df = edges_df.filter("a != b").selectExpr(
        "CAST(a AS bigint)", "CAST(b AS bigint)"
    )
    return materialize(pairs_df.distinct(), "edges")


def _partition_edges(edges_df: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Repartition edges by their lower-hash endpoint, salting high-degree nodes to avoid skew."""
    if num_partitions == 1:
        return edges_df.coalesce(1)
    a_hashes_lower = F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed))
    keyed_df = edges_df.withColumn(
        "_end", F.when(a_hashes_lower, F.col("a")).otherwise(F.col("b"))
    )
    salted_df = HotKeys(keyed_df, ["_end"]).salted(keyed_df, ["_end"])
    return salted_df.repartition(num_partitions, "_end", SALT_COLUMN).select("a", "b")


def _find_local_roots(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node reachable within its partition."""

    # Nested so that it is serialized by value and executors do not need to import this package.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not pairs:
            return
        nodes, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch([nodes, nodes[parent]], names=["node", "root"])

    return edges_df.mapInArrow(union_find, "node bigint, root bigint")
