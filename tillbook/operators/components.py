"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is labelled with its lowest-hash neighbour, itself included, and
nodes with the same label are merged. The graph is expected to shrink by a constant factor each
time, so the number of iterations is logarithmic regardless of the graph's diameter.

Before each iteration, every task converts its local edges into star graphs centred on the
lowest-hash nodes. This preserves connectivity, reduces skew from high-degree nodes and avoids a
long tail of iterations over a small graph.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import find_hot_key_hashes, salted_join
from tillbook.scratch import Store, materialize, working_copy, workspace

# A task buffers at most this many edges at a time, plus one Arrow batch.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph given as ``node`` and ``neighbour`` columns.

    Returns ``node`` and ``component`` for every node linked to another. The label is the id of
    one of the component's nodes.
    """
    spark = edges.sparkSession
    with workspace(spark) as store, ExitStack() as stack:
        label_history = []
        edges = stack.enter_context(working_copy(_simplify_graph(edges), "edges"))
        while (num_tasks := math.ceil(edges.count() / EDGES_PER_TASK)) > 1:
            # Release this iteration's edges as soon as the next iteration's are written.
            with stack.pop_all(), workspace(spark) as temp_store:
                stars = temp_store(
                    _contract_local_components(
                        edges.coalesce(num_tasks), len(label_history)
                    ),
                    "stars",
                )
                label_history.append(
                    store(_find_min_neighbours(stars, len(label_history)), "labels")
                )
                contracted = _simplify_graph(
                    _relabel_edges(stars, label_history[-1], temp_store)
                )
                edges = stack.enter_context(working_copy(contracted, "edges"))

        # The remaining edges fit in one task, so each star is a complete component.
        endpoints = F.explode(F.array("node", "neighbour"))
        stars = _contract_local_components(edges.coalesce(1), len(label_history))
        components = (
            stars.select(endpoints, "neighbour").toDF("node", "component").distinct()
        )

        # Compose the labels in reverse order so each table is only joined to a smaller one.
        for labels in reversed(label_history):
            lookup = store(components, "components").withColumnRenamed("node", "label")
            joined = salted_join(
                labels.toDF("node", "label"), lookup, ["label"], "left"
            )
            components = joined.select(
                "node", F.coalesce("component", "label").alias("component")
            )
        return materialize(components, "components")


def _node_priority(name: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), name)


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    endpoints = F.least("node", "neighbour"), F.greatest("node", "neighbour")
    canonical_edges = edges.filter(F.col("node") != F.col("neighbour")).select(
        *endpoints
    )
    return canonical_edges.toDF("node", "neighbour").distinct()


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Link each node directly to the lowest-hash node reachable within its local chunk of edges."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
        root = np.arange(num_nodes)
        while (root[left] != root[right]).any():
            endpoints = root[left], root[right]
            np.minimum.at(root, np.maximum(*endpoints), np.minimum(*endpoints))
            while (root[root] != root).any():
                root = root[root]
        return root

    def chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= EDGES_PER_TASK:
                yield chunk
                chunk, num_rows = [], 0
        if chunk:
            yield chunk

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            columns = pa.Table.from_batches(chunk).columns
            endpoints = pa.concat_arrays(
                columns[0].chunks + columns[1].chunks
            ).dictionary_encode()
            indices = endpoints.indices.to_numpy()
            priority = np.empty(len(endpoints.dictionary), np.int64)
            priority[indices] = np.concatenate([columns[2], columns[3]])
            by_priority = np.argsort(priority)
            node_ids = endpoints.dictionary.take(by_priority)
            ranks = np.argsort(by_priority)
            root = find_roots(*np.split(ranks[indices], 2), len(node_ids))
            leaves = np.flatnonzero(root != np.arange(len(node_ids)))
            star_edges = {
                "node": node_ids.take(leaves),
                "neighbour": node_ids.take(root[leaves]),
            }
            yield pa.record_batch(star_edges)

    hashed = edges.select(
        "*", _node_priority("node", seed), _node_priority("neighbour", seed)
    )
    return hashed.mapInArrow(build_stars, edges.schema)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = _symmetrise_edges(edges).select(
        "node", F.explode(F.array("node", "neighbour")).alias("candidate")
    )
    min_neighbour = F.min_by("candidate", _node_priority("candidate", seed))
    return candidates.groupBy("node").agg(min_neighbour.alias("component"))


def _relabel_edges(edges: DataFrame, labels: DataFrame, store: Store) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    hot_key_hashes = find_hot_key_hashes(_symmetrise_edges(edges), ["node"])

    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        joined = salted_join(df, labels, ["node"], hot=hot_key_hashes)
        return joined.select("neighbour", "component").toDF("node", "neighbour")

    return relabel_and_reverse(store(relabel_and_reverse(edges), "edges"))
