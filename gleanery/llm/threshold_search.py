"""Exact top-k search by integer inner product, with the three-phase uniform threshold method.

The components are split into m slices. For a query, each slice has a list of partial scores, and a
row's score is the sum of its m entries (Cao and Wang, 2004).

1. Gather the heads of all local lists and complete their scores. A query's k-th best of these is a
   safe cutoff: at least k rows reach it.
2. Send the cutoff to every shard. A row that reaches it has at least cutoff / m in some list, so
   only such entries are collected. A missing entry is below that, which bounds each sum from above.
3. Look up the missing entries of the rows whose bound still reaches the cutoff.

The m lists of a shard are worked on in one task. Collected entries therefore never become rows,
even if a third of all vectors are alike, and after the first phase a shard sends only rows that
reach the cutoff.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import quoted
from gleanery.llm import vectors
from gleanery.llm.vectors import to_matrix

_LEAST, _GREATEST = -(2**63), 2**63 - 1
_EXACT_DOUBLE_LIMIT = 2**52
_LOOKUP_BATCH_SIZE = 8_192


def quantize(vector: Column, scale: int) -> Column:
    """Each component x as floor(`scale` * x); null if some component is null or not finite."""
    floors = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(vectors.is_finite(vector), floors)


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    slices: int = 2,
    shard_rows: int = vectors.SHARD_ROWS,
    block_rows: int = vectors.BLOCK_ROWS,
) -> DataFrame:
    """Each query's k highest scores: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both tables have integer vectors, see `quantize`. Ties go to the smaller id, and the row with
    the query's own id is no candidate. With fewer than k candidates all are returned, and an empty
    table gives no rows. Vectors that are null or have a null component take no part, nor do rows
    with a null id. A repeated id counts once. Shorter vectors are read as ending in zeros. A score
    beyond 64 bits counts as the nearest 64-bit value. Other columns are ignored.
    """
    vector = F.col(quoted(vector_column)).cast("array<bigint>")
    searched, asked = (
        vectors.stage_valid_vectors(table, id_column, vector, vectors.is_finite(vector))
        for table in (rows, queries)
    )
    shards = searched.parts(shard_rows)
    width = max(searched.width, asked.width)
    sharded = searched.rows.withColumn("shard", vectors.partition_id("id", shards))

    def on_every_shard(phase: Callable, block: DataFrame) -> DataFrame:
        search = partial(
            _search_shard, phase=phase, k=k, slices=min(slices, width), width=width
        )
        blocks = asked.parts(block_rows)
        found = vectors.search_tiles(block, blocks, sharded, shards, search, pa.int64())
        return vectors.top_k_per_query(found, F.desc("score"), k)

    asking = asked.rows.toDF("query_id", "query")
    gathered = on_every_shard(_score_top_candidates, asking).filter(F.col("rank") == k)
    cutoffs = gathered.select("query_id", F.col("score").alias("cutoff"))
    return on_every_shard(
        _collect_and_resolve, asking.join(cutoffs, "query_id", "left")
    )


class _ScoreLists:
    """The partial scores of some queries against one shard. A cell is a query and a row."""

    def __init__(
        self, queries: np.ndarray, rows: np.ndarray, is_own: np.ndarray, slices: int
    ):
        largest = [np.abs(matrix.astype(float)).max() for matrix in (queries, rows)]
        reach = largest[0] * largest[1] * rows.shape[1] * slices**2
        # Doubles multiply fastest. Where they could round, Python's integers take over.
        self.number_type = float if reach < _EXACT_DOUBLE_LIMIT else object
        self._queries, self._rows = (
            np.array_split(matrix.astype(self.number_type), slices, axis=1)
            for matrix in (queries, rows)
        )
        self.slices = slices
        self.size = len(rows)
        self._is_own = is_own

    def entries(self, number: int, choose: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The cells of one slice's lists that `choose` picks, and their partial scores."""
        scores = self._queries[number] @ self._rows[number].T
        cells = choose(scores)
        cells = cells[~self._is_own.ravel()[cells]]
        return cells, scores.ravel()[cells]

    def collect(self, choose: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cells picked in any list, the sums of their entries, and which lists lack them."""
        picked = [self.entries(number, choose) for number in range(self.slices)]
        merged = np.sort(np.concatenate([cells for cells, _ in picked]))
        cells = merged[np.diff(merged, prepend=-1) > 0]
        sums = np.zeros(len(cells), self.number_type)
        missing = np.ones((len(cells), self.slices), bool)
        for number, (its_cells, scores) in enumerate(picked):
            places = np.searchsorted(cells, its_cells)
            sums[places] += scores
            missing[places, number] = False
        return cells, sums, missing

    def resolve(
        self, cells: np.ndarray, sums: np.ndarray, missing: np.ndarray
    ) -> np.ndarray:
        """Exact scores: the sums plus the missing entries, which are looked up one by one."""
        for number in range(self.slices):
            lacking = np.flatnonzero(missing[:, number])
            for start in range(0, len(lacking), _LOOKUP_BATCH_SIZE):
                places = lacking[start : start + _LOOKUP_BATCH_SIZE]
                query, row = np.divmod(cells[places], self.size)
                sums[places] += (
                    self._queries[number][query] * self._rows[number][row]
                ).sum(axis=1)
        return np.clip(sums, _LEAST, _GREATEST).astype(np.int64)


def _score_top_candidates(
    lists: _ScoreLists, block: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    # One more than k, because the query's own row may be among them.
    length = min(k + 1, lists.size)

    def heads(scores: np.ndarray) -> np.ndarray:
        rows = np.argpartition(scores, -length, axis=1)[:, -length:]
        return (rows + np.arange(block.num_rows)[:, None] * lists.size).ravel()

    cells, sums, missing = lists.collect(heads)
    return cells, lists.resolve(cells, sums, missing)


def _collect_and_resolve(
    lists: _ScoreLists, block: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    given = np.asarray(block["cutoff"].fill_null(_LEAST))
    cutoffs, thresholds = (
        np.where(given == _LEAST, -np.inf, bounds.astype(lists.number_type))
        for bounds in (given, -(-given // lists.slices))
    )

    def above_threshold(scores: np.ndarray) -> np.ndarray:
        return np.flatnonzero(scores >= thresholds[:, None])

    cells, sums, missing = lists.collect(above_threshold)
    query = cells // lists.size
    at_most = sums + np.where(missing, thresholds[query, None] - 1, 0).sum(axis=1)
    is_open = at_most >= cutoffs[query]
    cells, scores = cells[is_open], lists.resolve(
        cells[is_open], sums[is_open], missing[is_open]
    )
    reaches = scores >= given[cells // lists.size]
    return cells[reaches], scores[reaches]


def _search_shard(
    blocks: Iterator[pa.Table],
    shard: pa.Table,
    phase: Callable,
    k: int,
    slices: int,
    width: int,
) -> Iterator[tuple]:
    """Apply a phase to each block of queries, and keep each query's k best cells."""
    ids = np.asarray(shard["id"])
    rows = to_matrix(shard["vector"], width, np.int64)
    for block in blocks:
        query_ids = np.asarray(block["query_id"])
        queries = to_matrix(block["query"], width, np.int64)
        lists = _ScoreLists(queries, rows, query_ids[:, None] == ids, slices)
        cells, scores = phase(lists, block, k)
        query, row = np.divmod(cells, len(ids))
        order = np.lexsort((ids[row], ~scores, query))
        best = order[np.arange(len(order)) - np.searchsorted(query, query[order]) < k]
        yield query_ids[query[best]], ids[row[best]], scores[best]
