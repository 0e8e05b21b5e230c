"""Connected components of arbitrarily large graphs, using iterative local contraction."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepframe.llm.frames import materialize_lookup
from sweepframe.runtime import materialize, ship_package


def connected_components(edges: DataFrame, max_local_edges: int = 200_000) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its smallest reachable node, as ``component``.

    Each iteration merges the nodes that choose the same neighbour as their leader. Leaders are
    chosen by a newly salted hash, so a constant fraction of the nodes is eliminated regardless of
    topology, and a high-degree node costs only a partial aggregate. Once an iteration leaves at
    most ``max_local_edges`` edges, they are processed in a single task.
    """
    ship_package(edges.sparkSession)
    labels = materialize(
        _contract_graph(materialize(edges.toDF("a", "b")), max_local_edges, step=0)
    )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(materialize_lookup(component_ids), "label").select(
        "node", "component"
    )


def _contract_graph(edges: DataFrame, max_local_edges: int, step: int) -> DataFrame:
    """Label all nodes in each component with the same arbitrary representative node."""

    def hash_node(node_col: str):
        return F.xxhash64(node_col, F.lit(step))

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    leaders = materialize_lookup(
        candidates.groupBy("node").agg(
            F.min_by("leader", hash_node("leader")).alias("leader")
        )
    )
    cross_edges = (
        edges.join(leaders.toDF("a", "x"), "a")
        .join(leaders.toDF("b", "y"), "b")
        .filter("x != y")
    )
    contracted = materialize(
        cross_edges.select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
        ).distinct()
    )
    num_edges = contracted.count()
    if num_edges == 0:
        return leaders.toDF("node", "label")
    if num_edges <= max_local_edges:
        leader_labels = contracted.coalesce(1).mapInArrow(
            _label_local_components, "node long, label long"
        )
    else:
        leader_labels = _contract_graph(contracted, max_local_edges, step + 1)
    labelled = leaders.join(
        materialize_lookup(leader_labels.toDF("leader", "label")), "leader", "left"
    )
    return labelled.select("node", F.coalesce("label", "leader").alias("label"))


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches))
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "label": nodes[parent]})
