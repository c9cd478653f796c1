"""Shared vector search utilities: input validation and processing in tiles of bounded size.

The corpus is hash-partitioned into shards and the queries into blocks. A tile pairs one block with
one shard. It yields at most k rows per query regardless of the data, and nothing is broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import quoted
from gleanery.operators.ordering import latest_per_group, top_per_group
from gleanery.workspace import stage_with_metric

SHARD_ROWS = 8_192
BLOCK_ROWS = 4_096

# A tile processes this many queries at a time to bound the size of its matrices.
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class Vectors:
    """Staged `id` and `vector` rows, with their row count and maximum vector length."""

    rows: DataFrame
    count: int
    width: int

    def parts(self, rows_per_partition: int) -> int:
        """Return the number of shards or blocks needed for about `rows_per_partition` rows each."""
        return max(1, -(-self.count // rows_per_partition))

    def sample(self, size: int) -> np.ndarray:
        """Return the `size` vectors with the smallest id hashes, as the rows of a matrix.

        Rows are prefiltered with a loose bound on the hash. Otherwise, every task would send `size`
        rows to the single task that merges them.
        """
        id_hash = F.xxhash64("id")
        fraction = (2 * size + 100) / max(self.count, 1)
        sampled = self.rows.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        return to_matrix(
            sampled.orderBy(id_hash, "id").limit(size).toArrow()["vector"], self.width
        )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def stage_valid_vectors(
    df: DataFrame, id_column: str, vector: Column, is_valid: Column
) -> Vectors:
    """Stage valid vectors with non-null ids, keeping the greatest vector for a duplicate id."""
    vector_id = F.col(quoted(id_column)).cast("bigint")
    valid_df = df.filter(vector_id.isNotNull() & is_valid)
    vector_df = valid_df.select(vector_id.alias("id"), vector.alias("vector"))
    stats = F.struct(F.count("*"), F.max(F.size("vector")))
    staged, (count, width) = stage_with_metric(
        latest_per_group(vector_df, ["id"], ["vector"]), "vectors", stats
    )
    return Vectors(staged, count, width or 1)


def partition_id(id_column: str, n_partitions: int) -> Column:
    """Assign a row to a shard or block by hashing its id."""
    return F.pmod(F.xxhash64(id_column), F.lit(n_partitions)).cast("int")


def search_tiles(
    queries: DataFrame,
    n_blocks: int,
    sharded: DataFrame,
    n_shards: int,
    search: Callable[[Iterator[pa.Table], pa.Table], Iterator[tuple]],
    score_type: pa.DataType,
) -> DataFrame:
    """Run `search` on every tile and return its rows of `query_id`, `vec_id` and `score`.

    `queries` needs a `query_id` column and `sharded` a `shard` column. `search` receives the
    block's queries in batches, along with the shard's rows. It yields triples of arrays.
    """
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return schema.empty_table()
        starts = range(0, block.num_rows, _QUERY_BATCH_SIZE)
        results = search(
            (block.slice(start, _QUERY_BATCH_SIZE) for start in starts), shard
        )
        batches = [pa.record_batch(list(columns), schema) for columns in results]
        return pa.Table.from_batches(batches, schema).combine_chunks()

    def explode_partition_ids(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    query_df = queries.select("*", partition_id("query_id", n_blocks).alias("block"))
    left = query_df.withColumn("shard", explode_partition_ids(n_shards)).groupBy(
        "shard", "block"
    )
    right = sharded.withColumn("block", explode_partition_ids(n_blocks)).groupBy(
        "shard", "block"
    )
    score_sql_type = "bigint" if pa.types.is_integer(score_type) else "double"
    output_schema = f"query_id bigint, vec_id bigint, score {score_sql_type}"
    return left.cogroup(right).applyInArrow(search_tile, output_schema)


def top_k_per_query(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return each query's top k rows with a 1-based `rank`. Ties go to the smaller `vec_id`."""
    top_k = top_per_group(candidates, ["query_id"], [order_by, "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Convert vectors to the rows of a matrix, zero-padding shorter ones."""
    values = np.asarray(pc.list_flatten(vectors))
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]] = (
        values
    )
    return matrix
