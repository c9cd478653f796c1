"""Approximate nearest neighbour search using a permutation index.

Nearby vectors rank a fixed set of pivots by distance in nearly the same order. Each vector is
therefore represented by a ranked list of its nearest pivots, and stored with the rank in each
pivot's inverted file. A query reads only the inverted files of its nearest pivots, orders the
candidates by Spearman footrule distance between the pivot lists, and reranks only the top
candidates by exact distance (Amato and Savino, 2008).

Inverted files are stored per shard, so even a pivot shared by a third of all rows causes no skew.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import quoted
from gleanery.llm import vectors
from gleanery.llm.vectors import Vectors, to_matrix

InvertedFiles = Mapping[int, tuple[np.ndarray, np.ndarray]]

_CALIBRATION_QUERIES = 256
_CALIBRATION_NEIGHBOURS = 10
_MIN_CANDIDATES_PER_NEIGHBOUR = 10
_PIVOT_SORT_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class PermutationIndex:
    """A set of pivots, with vectors and inverted files partitioned by shard.

    `entries` has one row (`id`, `vector`) per vector and one row (`pivot`, `postings`, `positions`)
    per inverted file. For repeated searches, write it to a table and substitute that table using
    `dataclasses.replace`.
    `rerank_share` is the fraction of each shard reranked by exact distance; 1 gives exact results.
    """

    pivots: np.ndarray
    depth: int
    rerank_share: float
    shards: int
    entries: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_rows: int = vectors.BLOCK_ROWS,
    ) -> DataFrame:
        """Return each query's approximate top k: `query_id`, 1-based `rank`, `vec_id` and `score`.

        The score is the exact Euclidean distance in double precision. Ties go to the smaller id,
        and the query's own id is excluded. Queries are cleaned the same way as indexed rows. If a
        query has fewer than k candidates, all are returned; if it has none, it produces no rows.
        """
        query_vectors = _prepare_valid_vectors(queries, id_column, vector_column)
        width = max(query_vectors.width, self.pivots.shape[1])
        pivots = np.pad(self.pivots, ((0, 0), (0, width - self.pivots.shape[1])))
        with_pivots = _with_nearest_pivots(query_vectors.rows, pivots, self.depth)
        candidates = vectors.search_tiles(
            with_pivots.toDF("query_id", "query", "nearest"),
            query_vectors.parts(block_rows),
            self.entries,
            self.shards,
            partial(_search_shard, k=k, share=self.rerank_share, width=width),
            pa.float64(),
        )
        return vectors.top_k_per_query(candidates, F.asc("score"), k)


def build_index(
    df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_pivots: int = 1_024,
    depth: int = 64,
    sample_rows: int = 8_192,
    target_recall: float = 0.98,
    shard_rows: int = vectors.SHARD_ROWS,
) -> PermutationIndex:
    """Index each row by its `depth` nearest pivots out of `n_pivots`.

    The index is fitted on at most `sample_rows` rows, sampled by id hash. Part of the sample is
    used as pivots. The rest is used to calibrate `rerank_share` to `target_recall` by comparing
    trial searches with brute-force results.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated by id, and shorter vectors are zero-padded.
    Other columns are ignored, and empty input gives an index that returns no results.
    """
    valid_vectors = _prepare_valid_vectors(df, id_column, vector_column)
    sample = valid_vectors.sample(sample_rows)
    distinct = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    pivots, calibration_sample = np.split(distinct, [min(n_pivots, len(distinct) // 2)])
    if not len(pivots):
        pivots = np.zeros((1, valid_vectors.width))
    depth = min(depth, len(pivots))

    n_shards = valid_vectors.parts(shard_rows)
    sharded = valid_vectors.rows.withColumn(
        "shard", vectors.partition_id("id", n_shards)
    )
    inverted_files = (
        _with_nearest_pivots(sharded, pivots, depth)
        .select("shard", "id", "nearest")
        .repartition("shard")
        .select("shard", "id", F.posexplode("nearest").alias("position", "pivot"))
        .groupBy("shard", "pivot")
        .agg(
            F.collect_list(F.expr("(id, smallint(position) AS position)")).alias(
                "postings"
            )
        )
        .selectExpr(
            "shard",
            "pivot",
            "postings.id AS postings",
            "postings.position AS positions",
        )
    )
    entries = sharded.unionByName(inverted_files, allowMissingColumns=True)
    rerank_share = _estimate_candidate_fraction(
        calibration_sample, pivots, depth, target_recall
    )
    return PermutationIndex(pivots, depth, rerank_share, n_shards, entries)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, counting equally close results as hits."""
    bounds = ground_truth.groupBy("query_id").agg(
        F.max("score").alias("bound"), F.count("*").alias("n")
    )
    hits = F.count_if(F.col("score") <= F.col("bound")).alias("hits")
    counts = (
        bounds.join(retrieved, "query_id", "left").groupBy("query_id", "n").agg(hits)
    )
    return counts.agg(F.coalesce(F.sum("hits") / F.sum("n"), F.lit(1.0))).first()[0]


def nearest_pivots(matrix: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of each row's `depth` nearest pivots, nearest first."""
    nearest = np.empty((len(matrix), depth), np.int32)
    squared_norms = np.square(pivots).sum(axis=1)
    for start in range(0, len(matrix), _PIVOT_SORT_BATCH_SIZE):
        batch = slice(start, start + _PIVOT_SORT_BATCH_SIZE)
        distances = squared_norms - 2 * matrix[batch] @ pivots.T
        top_indices = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
        order = np.argsort(np.take_along_axis(distances, top_indices, axis=1), axis=1)
        nearest[batch] = np.take_along_axis(top_indices, order, axis=1)
    return nearest


def build_inverted_files(pivot_lists: np.ndarray) -> InvertedFiles:
    """Map each pivot to the rows whose pivot lists contain it and its position in each list."""
    order = np.argsort(pivot_lists, axis=None, kind="stable")
    pivots, starts = np.unique(pivot_lists.ravel()[order], return_index=True)
    postings = (
        np.divmod(flat_indices, pivot_lists.shape[1])
        for flat_indices in np.split(order, starts[1:])
    )
    return dict(zip(pivots.tolist(), postings))


def footrule_distances(
    query_pivots: np.ndarray, inverted_files: InvertedFiles, n_rows: int
) -> np.ndarray:
    """Compute the Spearman footrule distance from `query_pivots` to each of `n_rows` indexed rows.

    A pivot missing from a list is ranked one position past the end, so disjoint lists have the
    maximum distance. Every row starts at that maximum, and each matching posting reduces it.
    """
    depth = len(query_pivots)
    distances = np.full(n_rows, depth * (depth + 1))
    for position, pivot in enumerate(query_pivots.tolist()):
        if pivot in inverted_files:
            row_indices, positions = inverted_files[pivot]
            distances[row_indices] -= 2 * (depth - np.maximum(positions, position))
    return distances


def _prepare_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> Vectors:
    vector = F.col(quoted(vector_column))
    is_valid = vectors.is_finite(vector) & F.exists(vector, lambda x: x != 0)
    return vectors.stage_valid_vectors(df, id_column, vector, is_valid)


def _with_nearest_pivots(df: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    def rank_pivots(batch: pa.Array) -> pa.Array:
        nearest = nearest_pivots(to_matrix(batch, pivots.shape[1]), pivots, depth)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * depth, nearest.ravel()
        )

    # Mark the UDF non-deterministic so that filters on its result do not evaluate it twice.
    rank_pivots_udf = F.arrow_udf(rank_pivots, "array<int>").asNondeterministic()
    return df.withColumn("nearest", rank_pivots_udf("vector"))


def _estimate_candidate_fraction(
    sample: np.ndarray, pivots: np.ndarray, depth: int, target_recall: float
) -> float:
    """Estimate the fraction of rows, in footrule order, to rerank to reach `target_recall`."""
    if len(sample) <= _CALIBRATION_NEIGHBOURS:
        return 1.0
    pivot_lists = nearest_pivots(sample, pivots, depth)
    inverted_files = build_inverted_files(pivot_lists)
    ranks = []
    ground_truth = nearest_pivots(
        sample[:_CALIBRATION_QUERIES], sample, _CALIBRATION_NEIGHBOURS + 1
    )[:, 1:]
    for query_pivots, neighbours in zip(pivot_lists, ground_truth):
        distances = footrule_distances(query_pivots, inverted_files, len(sample))
        ranks.append(np.searchsorted(np.sort(distances), distances[neighbours]) + 1)
    return float(np.quantile(ranks, target_recall) / len(sample))


def _search_shard(
    blocks: Iterator[pa.Table], shard: pa.Table, k: int, share: float, width: int
) -> Iterator[tuple]:
    vector_rows = shard.select(["id", "vector"]).drop_null().sort_by("id")
    ids = np.asarray(vector_rows["id"])
    matrix = to_matrix(vector_rows["vector"], width)
    posting_rows = shard.select(["pivot", "postings", "positions"]).drop_null()
    inverted_files = {
        pivot.as_py(): (
            np.searchsorted(ids, postings.values),
            np.asarray(positions.values, int),
        )
        for pivot, postings, positions in zip(*posting_rows.columns)
    }
    n_candidates = max(math.ceil(share * len(ids)), _MIN_CANDIDATES_PER_NEIGHBOUR * k)
    cutoff_index = min(n_candidates, len(ids)) - 1

    for block in blocks:
        pivot_lists = np.asarray(pc.list_flatten(block["nearest"])).reshape(
            block.num_rows, -1
        )
        queries = zip(
            block["query_id"].to_pylist(), to_matrix(block["query"], width), pivot_lists
        )
        for query_id, query, query_pivots in queries:
            footrule = footrule_distances(query_pivots, inverted_files, len(ids))
            # Also rerank all rows tied at the cutoff.
            is_candidate = (
                footrule <= np.partition(footrule, cutoff_index)[cutoff_index]
            )
            candidates = np.flatnonzero(is_candidate & (ids != query_id))
            distances = np.sqrt(np.square(matrix[candidates] - query).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            yield np.full(len(top_k), query_id), ids[candidates[top_k]], distances[
                top_k
            ]
