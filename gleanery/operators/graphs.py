"""Connected components and tree roots over links between records.

Both algorithms have a local and a distributed phase. Each task first resolves the edges in its
partition with NumPy, in bounded chunks. Joins then resolve cross-chunk edges, in a number of
iterations that is logarithmic in the longest path length. No component has to fit in a task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.skew import lookup_join, max_group_rows
from gleanery.workspace import checkpoint, checkpoint_with_metric

# An edge is only two integers, so a chunk can hold more rows than a group of full records.
_CHUNK_FACTOR = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` label, given edges between bigint nodes `a` and `b`.

    Each iteration contracts every chunk-local component to a single node. Local components that
    share a node are connected by edges, which form the smaller graph for the next iteration.
    """
    edge_pair = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    contractions, remaining = [], True
    while remaining:
        neighbours = edges.select(F.inline(edge_pair)).hint("rebalance", "a")
        local_labels = checkpoint(
            _map_chunks(
                neighbours,
                _make_component_labeller(len(contractions)),
                "node long, piece long",
            )
        )
        labels = local_labels.groupBy("node").agg(F.min("piece").alias("component"))
        links = lookup_join(local_labels, labels, ["node"]).selectExpr(
            "piece AS a", "component AS b"
        )
        edges, remaining = checkpoint_with_metric(
            links.filter("a != b").distinct(), F.count("*")
        )
        contractions.append(labels)
    components = contractions.pop()
    for level in reversed(contractions):
        joined = lookup_join(
            level, components.toDF("component", "merged"), ["component"], "left"
        )
        components = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def find_roots(links: DataFrame, locality: str, weight: str | None = None) -> DataFrame:
    """Return `root`, `depth` and `distance` for each bigint `node`, given its nullable `parent`.

    `distance` sums the optional `weight` column along the path to the root. All three are null
    for a node whose path reaches a cycle. Every parent must also be a node. `locality` is the
    partitioning column; a node should usually have the same value in it as its parent.
    """
    is_root = F.col("parent").isNull()
    edge_weight = (
        F.when(is_root, 0).otherwise(F.col(weight) if weight else 0).cast("bigint")
    )
    pointers = links.hint("rebalance", locality).select(
        "node", F.coalesce("parent", "node"), edge_weight, is_root
    )
    schema = "node long, ancestor long, depth long, distance long, settled boolean, cyclic boolean"
    count_active = F.count_if(~F.col("settled"))
    state, n_active = checkpoint_with_metric(
        _map_chunks(pointers, _resolve_chunk_ancestors, schema), count_active
    )
    # Each iteration doubles the path length covered and resolves at least the active node nearest
    # to each root. Once an iteration resolves nothing, only cycles remain.
    prev_n_active = None
    while n_active not in (0, prev_n_active):
        ancestors = state.selectExpr("node AS ancestor", "struct(*) AS ahead")
        updated = lookup_join(
            state.filter(~F.col("settled")), ancestors, ["ancestor"]
        ).selectExpr(
            "node",
            "ahead.ancestor",
            "depth + ahead.depth",
            "distance + ahead.distance",
            "ahead.settled",
            "ahead.cyclic",
        )
        prev_n_active = n_active
        state, n_active = checkpoint_with_metric(
            state.filter("settled").union(updated), count_active
        )
    has_root = F.col("settled") & ~F.col("cyclic")
    result = F.struct(F.col("ancestor").alias("root"), "depth", "distance")
    return state.select("node", F.when(has_root, result).alias("found")).select(
        "node", "found.*"
    )


def _map_chunks(df: DataFrame, func: Callable[..., dict], schema: str) -> DataFrame:
    """Apply `func` to bounded chunks of each partition, passing the columns as NumPy arrays."""
    chunk_size = _CHUNK_FACTOR * max_group_rows(df)

    def process_chunk(chunk: pa.Table) -> pa.RecordBatch:
        return pa.record_batch(
            func(*(column.to_numpy().copy() for column in chunk.columns))
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            table = pa.Table.from_batches([*buffer, batch])
            while table.num_rows > chunk_size:
                yield process_chunk(table.slice(0, chunk_size))
                table = table.slice(chunk_size)
            buffer = table.to_batches()
        if buffer:
            yield process_chunk(pa.Table.from_batches(buffer))

    return df.mapInArrow(process_partition, schema)


def _make_component_labeller(seed: int) -> Callable[..., dict]:
    def label_components(a: np.ndarray, b: np.ndarray) -> dict:
        nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
        # Label each local component by its first node in hash order, reseeded per iteration and
        # identical across tasks. In ID order, a path would shrink by only one node per iteration.
        order = np.argsort(_hash_ids(nodes, seed))
        left, right = np.argsort(order)[endpoints].reshape(2, -1)
        label = np.arange(len(nodes))
        while (label[left] != label[right]).any():
            low, high = np.sort([label[left], label[right]], axis=0)
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label = label[label]
        return {"node": nodes[order], "piece": nodes[order][label]}

    return label_components


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    hashes = ids.astype(np.uint64)
    for factor in np.random.default_rng(seed).integers(2**63, size=2, dtype=np.uint64):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * (factor | np.uint64(1))
    return hashes


def _resolve_chunk_ancestors(
    node: np.ndarray, ancestor: np.ndarray, distance: np.ndarray, settled: np.ndarray
) -> dict:
    """Follow parents by pointer doubling until they reach a root, leave the chunk or cycle."""
    depth = (~settled).astype(np.int64)
    order = np.argsort(node)
    candidate_index = order[
        np.searchsorted(node, ancestor, sorter=order).clip(max=len(node) - 1)
    ]
    ancestor_index = np.where(node[candidate_index] == ancestor, candidate_index, -1)
    for _ in range(len(node).bit_length()):
        active_rows = np.flatnonzero(~settled & (ancestor_index >= 0))
        ancestor_rows = ancestor_index[active_rows]
        for totals in (depth, distance):
            totals[active_rows] += totals[ancestor_rows]
        for values in (ancestor, settled, ancestor_index):
            values[active_rows] = values[ancestor_rows]
    cyclic = ~settled & (ancestor_index >= 0)
    result = {"node": node, "ancestor": ancestor, "depth": depth, "distance": distance}
    return result | {"settled": settled | cyclic, "cyclic": cyclic}
