"""Connected components, PageRank and shortest paths.

Each algorithm runs the same distributed steps regardless of graph size; only the task count scales with the
edge count. Every pass is persisted to shared storage, so losing an executor costs at most one pass.
"""

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    nullif,
    when,
    xxhash64,
)

from flightlake.operators.joins import MAX_BROADCAST_ROWS
from flightlake.session import SHUFFLE_PARTITIONS, session_settings
from flightlake.storage import checkpointed, new_workspace_path

EDGES_PER_TASK = 500_000

# Below this many edges per task, startup overhead dominates.
_MIN_EDGES_PER_TASK = 2_000

_HOPS_PER_PASS = 8

# Adaptive query execution (AQE) would lose the checkpoint's partitioning and reshuffle the edges on every hop.
_PRESERVE_PARTITIONING_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with its `component`, identified by a member node.

    Each pass contracts the graph by replacing every node with a parent at most two hops away, until no
    edges remain. A hub and its neighbours collapse into one node in a single pass, and a long chain
    shrinks to about a third of its length. The number of passes is independent of the edge partitioning.
    """
    spark = edges.sparkSession
    edges = _materialize_as_table(edges.select("a", "b"))
    parent_levels = []
    while num_edges := edges.count():
        with session_settings(
            spark,
            {
                SHUFFLE_PARTITIONS: str(
                    _choose_num_partitions(spark, num_edges, edges_per_task)
                )
            },
        ):
            parents, edges = _contract_graph(edges, num_edges, seed=len(parent_levels))
        parent_levels.append(parents)

    labels = (parent_levels.pop() if parent_levels else edges).toDF("node", "component")
    for parents in reversed(parent_levels):
        parent_labels = parents.join(
            labels.withColumnRenamed("node", "parent"), "parent", "left"
        )
        labels = _materialize_as_table(
            parent_labels.select(
                "node", coalesce("component", "parent").alias("component")
            )
        )
    return labels


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the converged PageRank `score` of each `node`, given distinct edges (source, target, weight).

    Dangling nodes teleport uniformly, which only scales the solution, so their mass is ignored while
    iterating and the final scores are normalized to sum to 1. Between passes, scores are rescaled to
    balance outgoing and incoming teleport mass, which would otherwise be the slowest term to converge.
    """
    normalized_weight = col("weight") / F.sum("weight").over(
        Window.partitionBy("source")
    )
    teleport_mass = col("value") * when(col("sends"), 1 - damping).otherwise(1)
    ranks = _propagate_until_converged(
        edges.withColumn("weight", normalized_weight),
        initial=lit(1.0),
        gather=lambda value, weight: 1 + damping * F.sum(value * weight),
        moved=F.abs(col("value") - col("before")) > tolerance * col("value"),
        scale=count("*") / F.sum(teleport_mass),
        edges_per_task=edges_per_task,
    )
    return ranks.select(
        "node", (col("value") / ranks.select(F.sum("value")).scalar()).alias("score")
    )


def shortest_paths(
    edges: DataFrame, source_node: object, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the weighted shortest-path `distance` from `source_node` to each `node`, or null if unreachable."""
    distances = _propagate_until_converged(
        edges,
        initial=when(col("node") == lit(source_node), 0.0).otherwise(math.inf),
        gather=lambda value, weight: F.min(value + weight),
        moved=col("value") < col("before"),
        scale=lit(1.0),
        edges_per_task=edges_per_task,
    )
    return distances.select("node", nullif("value", lit(math.inf)).alias("distance"))


def _contract_graph(
    edges: DataFrame, num_edges: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `node`-to-`parent` mapping and the distinct edges between different parents.

    A node's parent is the node with the minimum hash within two hops, including the node itself.
    """
    can_broadcast = 2 * num_edges <= MAX_BROADCAST_ROWS

    def hash_node(column: str) -> Column:
        return xxhash64(column, lit(seed))

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_endpoint = when(
        hash_node("node") < hash_node("neighbour"), col("node")
    ).otherwise(col("neighbour"))
    min_parent = min_by("parent", hash_node("parent")).alias("parent")
    one_hop_parents = (
        symmetric_edges.withColumn("parent", min_endpoint)
        .groupBy("node")
        .agg(min_parent)
    )
    # AQE can split a hub's skewed partition when joining to a table, but not when joining to an aggregate.
    messages = symmetric_edges.join(
        (
            broadcast(one_hop_parents)
            if can_broadcast
            else _materialize_as_table(one_hop_parents).hint("merge")
        ),
        "node",
    )
    parents = _materialize_as_table(
        messages.groupBy(col("neighbour").alias("node")).agg(min_parent)
    )

    for endpoint in "ab":
        endpoint_parents = parents.toDF(endpoint, f"{endpoint}_parent")
        edges = edges.join(
            endpoint_parents.hint("broadcast" if can_broadcast else "merge"), endpoint
        )
    endpoint_exprs = (
        "least(a_parent, b_parent) AS a",
        "greatest(a_parent, b_parent) AS b",
    )
    return parents, _materialize_as_table(
        edges.selectExpr(*endpoint_exprs).filter("a != b").distinct()
    )


def _materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back.

    Unlike a checkpoint, a table has a known size, so Spark scales the number of read tasks to match.
    """
    path = new_workspace_path(rows.sparkSession, "graph")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _propagate_until_converged(
    edges: DataFrame,
    initial: Column,
    gather: Callable[[Column, Column], Column],
    moved: Column,
    scale: Column,
    edges_per_task: int,
) -> DataFrame:
    """Iteratively aggregate the `value` of each `node` over its inbound edges until no node satisfies `moved`.

    Edges are partitioned and sorted by source once. Each hop shuffles only the messages, partially
    aggregated per task and target, and its output is co-partitioned with the edges for the next hop.
    """
    spark = edges.sparkSession
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (source, sends)"
    )
    nodes = endpoints.groupBy("source").agg(F.max("sends").alias("loop_sends"))
    # Zero-weight self-loops preserve each node, its previous value and its outbound-edge flag across hops.
    self_loops = nodes.selectExpr(
        "source", "source AS target", "0D AS weight", "loop_sends"
    )
    edges_with_loops = self_loops.union(
        edges.selectExpr("source", "target", "double(weight)", "NULL")
    )
    is_added_loop = col("loop_sends").isNotNull()

    num_partitions = _choose_num_partitions(spark, edges.count(), edges_per_task)
    with session_settings(
        spark,
        {**_PRESERVE_PARTITIONING_SETTINGS, SHUFFLE_PARTITIONS: str(num_partitions)},
    ):
        partitioned_edges = checkpointed(
            edges_with_loops.repartition("source").sortWithinPartitions("source")
        )
        node_values = (
            partitioned_edges.filter(is_added_loop)
            .selectExpr("source AS node")
            .withColumn("value", initial)
        )
        for hop in itertools.count(1):
            messages = partitioned_edges.join(
                node_values.selectExpr("node AS source", "value"), "source"
            )
            node_values = messages.groupBy(col("target").alias("node")).agg(
                gather(col("value"), col("weight")).alias("value"),
                F.max(when(is_added_loop, col("value"))).alias("before"),
                F.max("loop_sends").alias("sends"),
            )
            if hop % _HOPS_PER_PASS == 0:
                node_values = checkpointed(node_values)
                any_changed, scale_factor = node_values.agg(F.max(moved), scale).first()
                if not any_changed:
                    return node_values
                node_values = node_values.withColumn(
                    "value", col("value") * scale_factor
                )


def _choose_num_partitions(spark: SparkSession, edges: int, edges_per_task: int) -> int:
    """Return a partition count of at least two: one per core given enough edges, or more to bound task memory."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, edges // _MIN_EDGES_PER_TASK
    )
    return max(2, usable_cores, math.ceil(edges / edges_per_task))
