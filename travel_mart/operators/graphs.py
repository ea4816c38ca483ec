"""Graph algorithms implemented as iterative joins and aggregations.

Intermediate state is checkpointed to the shared scratch directory to keep query plans short, so
losing an executor only requires recomputing the current step.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from travel_mart.operators.picking import least_per_key
from travel_mart.operators.skew import join_salted
from travel_mart.scratch import materialize, materialize_and_count

PATH_STEPS_PER_WRITE, RANK_STEPS_PER_WRITE = 3, 5
# Bound task memory by limiting the Arrow batches processed at once (a million edges by default).
EDGE_BATCHES_PER_CHUNK = 100


def shortest_paths(
    edges: DataFrame, origins: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Find the lowest-cost path from each ``origin`` to each reachable ``node``, with no hop limit.

    ``edges`` has ``source``, ``target`` and a non-negative ``cost``. The result has ``node``,
    ``cost``, ``hops`` and ``origin``; cost ties are broken by fewest hops. With ``nearest_only``,
    each node keeps only its nearest origin, with remaining ties going to the smallest origin. Each
    iteration extends only the paths improved by the previous one.
    """
    keys = ["node"] if nearest_only else ["origin", "node"]
    paths = origins.select(
        col("origin").alias("node"),
        lit(0).cast("long").alias("cost"),
        lit(0).alias("hops"),
        "origin",
        lit(True).alias("improved"),
    )
    edges = edges.withColumnRenamed("cost", "edge_cost")
    join_condition = col("improved") & (col("node") == col("source"))
    current_path = struct(
        "node", "cost", "hops", "origin", lit(False).alias("improved")
    )
    extended_path = struct(
        col("target").alias("node"),
        (col("cost") + col("edge_cost")).alias("cost"),
        (col("hops") + 1).alias("hops"),
        "origin",
        "improved",
    )
    both_paths = inline(array(current_path, extended_path))
    improved = True
    while improved:
        for _ in range(PATH_STEPS_PER_WRITE):
            candidates = (
                paths.join(edges, join_condition, "left")
                .select(both_paths)
                .filter("node IS NOT NULL")
            )
            paths = least_per_key(candidates, keys)
        paths, improved = materialize_and_count(paths, col("improved"))
    return paths.drop("improved")


def page_rank(edges: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank for a fixed number of iterations, starting from uniform scores.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. The result has ``node``,
    ``score`` and ``out_weight``. Rank that is redistributed uniformly, by teleportation or from
    dangling nodes, is tracked in a virtual null node that behaves like the average node. Each
    iteration then needs one join and one aggregation, with no global sum to collect in between.
    """
    endpoints = array(_end("source", col("weight")), _end("target", lit(0)))
    nodes, num_nodes = materialize_and_count(
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"))
    )
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"), "out_weight")

    virtual_node = lit(None).cast(nodes.schema["node"].dataType)
    edge_transitions = edges.join(nodes, col("source") == col("node")).select(
        "source", "target", (damping * col("weight") / col("out_weight")).alias("share")
    )
    teleport_transitions = nodes.select(
        "node", virtual_node, when(col("out_weight") > 0, 1 - damping).otherwise(1.0)
    )
    transitions = edge_transitions.union(teleport_transitions)
    avg_transitions = transitions.groupBy("target").agg(
        (F.sum("share") / num_nodes).alias("share")
    )
    transitions = materialize(
        transitions.union(avg_transitions.select(virtual_node, "target", "share"))
    )

    ranks = edges.sparkSession.range(1).select(
        virtual_node.alias("node"), lit(1.0).alias("held")
    )
    for step in range(1, num_iterations + 1):
        contributions = ranks.join(transitions, col("node").eqNullSafe(col("source")))
        ranks = contributions.groupBy(col("target").alias("node")).agg(
            F.sum(col("held") * col("share")).alias("held")
        )
        if step % RANK_STEPS_PER_WRITE == 0 or step == num_iterations:
            ranks = materialize(ranks)

    uniform_score = (
        ranks.filter(col("node").isNull()).agg(F.sum("held") / num_nodes).scalar()
    )
    score = coalesce("held", lit(0.0)) + coalesce(uniform_score, lit(0.0))
    return nodes.join(ranks, "node", "left").select(
        "node", score.alias("score"), "out_weight"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with a ``component``, the id of one of its members.

    ``edges`` is undirected, with endpoints ``a`` and ``b``. Each iteration rehashes the nodes,
    merges each into the lowest-hash node it is connected to within any task, and contracts the
    edges. The candidates always include the node's direct neighbours, so the graph shrinks by a
    constant factor on average regardless of partitioning, and a chain of any length takes a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges, num_edges = materialize_and_count(_normalize_edges(edges))
    mappings = []
    while num_edges:
        mapping = least_per_key(
            _find_local_components(edges, step=len(mappings)), ["node"]
        )
        mapping = materialize(mapping.drop("priority"))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, edges), "b", mapping, edges
        )
        edges, num_edges = materialize_and_count(_normalize_edges(contracted))
        mappings.append(mapping)

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components, mapping)
    return components


def _end(column: str, weight: Column) -> Column:
    return struct(col(column).alias("node"), weight.cast("long").alias("weight"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_local_components(edges: DataFrame, step: int) -> DataFrame:
    """Label each ``node`` with the lowest-``priority`` ``component`` reachable within a task."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_components(batches):
        while chunk := list(islice(batches, EDGE_BATCHES_PER_CHUNK)):
            endpoints = pa.Table.from_struct_array(
                pa.chunked_array(
                    [batch[endpoint] for endpoint in "ab" for batch in chunk]
                )
            )
            nodes = (
                endpoints.group_by(endpoints.column_names)
                .aggregate([])
                .sort_by("priority")
            )
            pairs = (
                pc.index_in(endpoints["node"], nodes["node"]).to_numpy().reshape(2, -1)
            )
            parent = np.arange(len(nodes))
            while (parent[pairs[0]] != parent[pairs[1]]).any():
                np.minimum.at(
                    parent, parent[pairs].max(axis=0), parent[pairs].min(axis=0)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            labels = nodes.take(parent).rename_columns({"node": "component"})
            labels = labels.append_column("node", nodes["node"])
            yield from labels.select(["node", "priority", "component"]).to_batches()

    def with_priority(endpoint: str) -> Column:
        priority = xxhash64(lit(step), endpoint).alias("priority")
        return struct(col(endpoint).alias("node"), priority).alias(endpoint)

    node_type = dict(edges.dtypes)["a"]
    schema = f"node {node_type}, priority bigint, component {node_type}"
    return edges.select(*map(with_priority, "ab")).mapInArrow(label_components, schema)


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, sizing_df: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their components, leaving unmapped nodes unchanged."""
    joined = join_salted(df, mapping.toDF(column, "group"), column, "left", sizing_df)
    return joined.withColumn(column, coalesce("group", column)).select(*df.columns)
