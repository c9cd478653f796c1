import math
import re
from dataclasses import replace

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.llm import jobs
from gleanery.llm.permutation_index import (
    build_index,
    footrule_distances,
    build_inverted_files,
    nearest_pivots,
    recall,
)
from gleanery.llm.threshold_search import quantize, top_inner_products
from gleanery.llm.vectors import Vectors
from tests.llm.support import read_rows
from tests.support.compare import assert_same_rows, executed_plan, collect_rows
from tests.support.frames import evaluate_column, create_df

FLOAT_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INT_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def brute_force_top_k(rows, query_ids, k, score_fn, sign):
    vectors = dict(rows)
    return [
        (query_id, rank, vec_id, sign * score)
        for query_id in query_ids
        for scores in [
            [(sign * score_fn(vectors[query_id], v), n) for n, v in vectors.items()]
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(s for s in scores if s[1] != query_id)[:k], 1
        )
    ]


def nearest(rows, query_ids, k):
    return brute_force_top_k(rows, query_ids, k, math.dist, 1)


def top_k_by_inner_product(rows, query_ids, k):
    def clamped_inner_product(a, b):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b))))

    return brute_force_top_k(rows, query_ids, k, clamped_inner_product, -1)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_embeddings_table(spark, data_root, scale):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(data_root / scale, "embeddings")
    ]
    expected = nearest(rows, [n for n, _ in rows if n % 100 == 0], 10)
    actual = collect_rows(jobs.nearest_neighbours(spark, str(data_root / scale)))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    vectors = dict(rows)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )


def test_recall_on_skewed_data_larger_than_sample(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6_000, 24))
    matrix[::3] = matrix[0] + rng.normal(size=(2_000, 24)) / 100
    rows = list(enumerate(matrix.tolist()))
    df = create_df(spark, FLOAT_VECTOR_SCHEMA, rows)
    index = build_index(df, n_pivots=256, depth=32, sample_rows=2_000, shard_rows=2_000)
    result_df = index.search(df.filter("vec_id % 100 = 0"), 10, block_rows=25)
    expected_df = create_df(
        spark, RESULT_SCHEMA, nearest(rows, range(0, 6_000, 100), 10)
    )
    assert index.rerank_share < 0.6 and recall(result_df, expected_df) >= 0.9
    assert (
        index.entries.selectExpr("sum(array_size(postings))").first()[0] == 6_000 * 32
    )
    assert not re.search("Cartesian|NestedLoop", executed_plan(result_df))


@pytest.mark.parametrize("size", [1, 50])
def test_sample_selects_rows_with_smallest_hashes(spark, size):
    df = spark.range(20_000).selectExpr("id", "array(id) AS vector")
    expected = collect_rows(df.orderBy(F.xxhash64("id")).limit(size))
    assert Vectors(df, 20_000, 1).sample(size).tolist() == [
        vector for _, vector in expected
    ]


def test_computes_footrule_distance_from_inverted_files():
    rng = np.random.default_rng(0)
    pivot_lists = nearest_pivots(rng.normal(size=(50, 4)), rng.normal(size=(20, 4)), 5)
    ranks = np.full((50, 20), 5)
    np.put_along_axis(ranks, pivot_lists, np.arange(5), axis=1)
    expected = np.abs(ranks - ranks[0]).sum(axis=1)
    assert (
        footrule_distances(
            pivot_lists[0], build_inverted_files(pivot_lists), 50
        ).tolist()
        == expected.tolist()
    )


def test_neighbour_search_skips_invalid_and_duplicate_rows(spark, as_if_huge):
    valid_rows = [(n, [1.0, 0.0]) for n in range(40)] + [
        (40, [3e38, -1.0]),
        (41, [0.0, 2.0]),
    ]
    skipped_rows = [
        *enumerate([*INVALID_VECTORS, [], [0.0, -0.0]], 50),
        (None, [1.0, 0.0]),
        valid_rows[0],
        (1, [1.0]),
    ]
    df = create_df(
        spark,
        f"{FLOAT_VECTOR_SCHEMA}, id string, shard int",
        [(*row, "x", 1) for row in valid_rows + skipped_rows],
    )
    index = replace(build_index(df, shard_rows=10), rerank_share=1.0)
    result_df = index.search(df, 3, block_rows=16)
    assert_same_rows(collect_rows(result_df), nearest(valid_rows, range(42), 3))


@pytest.mark.parametrize("count", [0, 1, 2])
def test_search_handles_fewer_than_k_rows(spark, count):
    rows = [(n, [n + 1, 2]) for n in range(count)]
    df = create_df(spark, INT_VECTOR_SCHEMA, rows)
    assert_same_rows(
        collect_rows(build_index(df).search(df, 5)), nearest(rows, range(count), 5)
    )
    assert_same_rows(
        collect_rows(top_inner_products(df, df, 5)),
        top_k_by_inner_product(rows, range(count), 5),
    )


def test_embedding_inner_products_match_reference_sql(spark, data_root):
    conn = duckdb.connect()
    data_dir = data_root / "sf0.1"
    conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
    expected = conn.sql(jobs.HIGHEST_INNER_PRODUCTS_SQL).fetchall()
    assert_same_rows(
        collect_rows(jobs.highest_inner_products(spark, str(data_dir))), expected
    )


@pytest.mark.parametrize(
    "slices, spread", [(1, 3), (2, 1), (3, 50), (9, 2**30), (2, 2**40)]
)
def test_inner_products_are_exact_with_ties_and_negative_scores(spark, slices, spread):
    matrix = np.random.default_rng(slices).integers(-spread, spread + 1, size=(150, 7))
    matrix[::3], matrix[1], matrix[4] = matrix[0], 0, -matrix[0]
    rows = list(enumerate(matrix.tolist()))
    df = create_df(spark, INT_VECTOR_SCHEMA, rows)
    result_df = top_inner_products(
        df, df.filter("vec_id < 40"), 6, slices=slices, shard_rows=40, block_rows=16
    )
    assert_same_rows(
        collect_rows(result_df), top_k_by_inner_product(rows, range(40), 6)
    )


def test_inner_product_search_skips_invalid_and_duplicate_rows(spark, as_if_huge):
    valid_rows = [(0, [-1, -2]), (1, [5]), (2, []), (3, [4, 4])]
    rows = [*valid_rows, valid_rows[3], (None, [9, 9]), (5, None), (6, [1, None])]
    df = create_df(
        spark,
        f"{INT_VECTOR_SCHEMA}, score string, block int",
        [(*row, "x", 1) for row in rows],
    )
    assert_same_rows(
        collect_rows(top_inner_products(df, df, 2)),
        top_k_by_inner_product(valid_rows, range(4), 2),
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.99, -0.001, 0.0], *INVALID_VECTORS]
    actual = evaluate_column(
        spark, "array<float>", vectors, lambda _: quantize(F.col("value"), 64)
    )
    assert actual == [[63, -1, 0], *[None] * len(INVALID_VECTORS)]
