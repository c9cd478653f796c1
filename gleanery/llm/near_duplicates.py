"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Documents with identical shingle sets are deduplicated first. The rest are candidates if their
signatures match on a band, which puts them in the same bucket. The full set of candidate pairs is
never materialized:

1. Each bucket member is compared with the bucket's representative, its minimum id. This costs one
   comparison per member and connects most of a large duplicate cluster.
2. Bucket members that are still in different components are compared in bounded-size tiles, which
   emit only edges that merge two components.

Every candidate pair is therefore either compared or already known to be connected. A comparison
runs the sequential test on the signatures and, if it passes, the exact test on the shingle sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from gleanery.functions.arrow import nondeterministic_batch_udf, limit_arrow_batch_size
from gleanery.functions.text import quoted
from gleanery.llm.minhash import SIGNATURE_TYPE, Similarity
from gleanery.llm.tables import unique_column_name, sanitize_text_column
from gleanery.operators.graphs import connected_components
from gleanery.operators.ordering import top_per_group
from gleanery.operators.skew import lookup_join
from gleanery.workspace import checkpoint_with_metric, stage

BLOCK_DOCUMENTS = 512

# When sizing blocks, a long document counts as one document per this many shingles.
_DOCUMENT_SHINGLES = 2_048
_MAX_BROADCAST_IDS = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    By default, documents match if they share at least 0.8 of their five-word shingles, computed
    over the full text. Null texts and texts with no words match nothing. Rows with a null id also
    match nothing and get a null component. Duplicate rows are preserved, and rows with the same id
    are treated as one document with the matches of all its texts. Other columns are ignored, and
    empty input gives an empty result. `block_documents` limits the work per task and does not
    affect the result.
    """
    similarity = similarity or Similarity()
    limit_arrow_batch_size(docs.sparkSession)
    doc_id = F.col(quoted(id_column)).cast("bigint")
    texts = docs.select(
        doc_id.alias("id"), sanitize_text_column(text_column).alias("text")
    )
    sketches = stage(_compute_sketches(texts, similarity), "sketches")
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    members = stage(_bucket_members(valid_sketches, similarity), "buckets")
    shingle_sets = stage(
        _compute_shingle_sets(_filter_by_ids(texts, members.select("id")), similarity),
        "sets",
    )

    representatives = valid_sketches.groupBy("fingerprint").agg(
        F.min("id").alias("b"), F.max("id").alias("last")
    )
    exact_duplicates = lookup_join(
        valid_sketches, representatives.filter("b != last"), ["fingerprint"]
    )
    initial_edges = _link_to_representatives(members, shingle_sets, similarity)
    groups = stage(connected_components(initial_edges).toDF("id", "group"), "groups")
    spanning_edges = _link_components(
        members, groups, shingle_sets, similarity, block_documents
    )
    edges = (
        spanning_edges.union(groups)
        .union(exact_duplicates.select("id", "b"))
        .filter("a != b")
    )

    components = stage(
        connected_components(edges).toDF("id", "component"), "components"
    )
    min_ids = components.groupBy("component").agg(F.min("id").alias("least"))
    labeled = lookup_join(components, min_ids, ["component"])
    return sketches.join(labeled, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("least", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the minimum-id row of each `find_near_duplicates` component, with all its columns.

    Rows with the same id are deduplicated to one row. Rows with a null id are deduplicated by text.
    """
    components = find_near_duplicates(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    id_key, text_key, rank = (
        unique_column_name(docs, name) for name in ("id", "text_key", "rank")
    )
    doc_id = F.col(quoted(id_column))
    text = F.col(quoted(text_column))
    keyed = docs.withColumns(
        {
            id_key: doc_id.cast("bigint"),
            text_key: F.when(doc_id.isNull(), F.sha2(text, 256)),
        }
    )
    duplicate_ids = components.filter("doc_id != component_id").select(
        F.col("doc_id").alias(id_key)
    )
    deduplicated = _filter_by_ids(keyed, duplicate_ids, "left_anti")
    # Check for duplicate ids first: counting is far cheaper than shuffling all texts to drop them.
    if not keyed.groupBy(id_key).count().filter("count > 1").isEmpty():
        deduplicated = top_per_group(
            deduplicated, [id_key, text_key], [F.xxhash64(text)], 1, rank
        )
    return deduplicated.drop(id_key, text_key, rank)


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter wide rows by id, broadcasting the ids to avoid a shuffle unless there are too many."""
    distinct_ids, n_ids = checkpoint_with_metric(ids.distinct(), F.count("*"))
    lookup = F.broadcast(distinct_ids) if n_ids <= _MAX_BROADCAST_IDS else distinct_ids
    return df.join(lookup, ids.columns, how)


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_sketch(text: str) -> tuple:
        shingles = similarity.shingles(text)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            similarity.signature(shingles),
        )

    schema = StructType.fromDDL(
        "n_shingles bigint, fingerprint binary, signature binary"
    )
    sketches = texts.select(
        "id", nondeterministic_batch_udf(compute_sketch, schema)("text").alias("sketch")
    )
    return sketches.select("id", "sketch.*")


def _compute_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_shingle_set(text: str) -> tuple:
        shingles = similarity.shingles(text)
        return similarity.signature(shingles), shingles.tobytes()

    schema = StructType.fromDDL("signature binary, shingles binary")
    keyed = texts.withColumn("text_key", F.sha2("text", 256))
    deduplicated = top_per_group(keyed, ["id", "text_key"], ["id"], 1)
    shingle_sets = deduplicated.select(
        "id",
        nondeterministic_batch_udf(compute_shingle_set, schema)("text").alias("set"),
    )
    return shingle_sets.select("id", "set.*").filter("length(shingles) > 0")


def _bucket_members(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `band`, `bucket`, `id` and `first` (minimum id) for buckets with 2+ distinct sets."""
    band_bytes = similarity.band_rows * SIGNATURE_TYPE.itemsize
    bucket_keys = (
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    )
    keyed = sketches.select("id", "fingerprint", F.array(*bucket_keys).alias("keys"))
    deduplicated = top_per_group(keyed, ["fingerprint"], ["id"], 1)
    banded = deduplicated.select(
        "id", F.posexplode_outer("keys").alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    return lookup_join(banded, buckets.filter("first != last").drop("last"), ["bucket"])


def _link_to_representatives(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified edges (`a`, `b`) from bucket members to their bucket's representative."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            lookup = shingle_sets.select(
                F.col("id").alias(side), F.col(column).alias(f"of_{side}")
            )
            pairs = lookup_join(pairs, lookup, [side])
        return pairs

    def passes_signature_test(
        signatures_a: pa.Array, signatures_b: pa.Array
    ) -> pa.Array:
        indices = np.arange(len(signatures_a))
        signatures = _unpack_signatures(
            pa.concat_arrays([signatures_a, signatures_b]), similarity
        )
        return pa.array(
            np.isin(
                indices,
                similarity.surviving(signatures, indices, indices + len(indices)),
            )
        )

    def passes_exact_test(shingles_a: bytes, shingles_b: bytes) -> bool:
        return bool(
            _meets_similarity_threshold(
                _unpack_shingles(shingles_a), [_unpack_shingles(shingles_b)], similarity
            )[0]
        )

    pairs = members.filter("id != first").selectExpr("id AS a", "first AS b").distinct()
    is_candidate = F.arrow_udf(
        passes_signature_test, BooleanType()
    ).asNondeterministic()("of_a", "of_b")
    # This shuffle also keeps the two tests in separate stages, so a task needs one Python worker.
    candidates = (
        join_both_sides(pairs, "signature")
        .filter(is_candidate)
        .select("a", "b")
        .distinct()
    )
    is_match = nondeterministic_batch_udf(passes_exact_test, BooleanType())(
        "of_a", "of_b"
    )
    return join_both_sides(candidates, "shingles").filter(is_match).select("a", "b")


def _link_components(
    members: DataFrame,
    groups: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    block_size: int,
) -> DataFrame:
    """Return enough verified edges (`a`, `b`) to merge all components that match in any bucket."""
    non_representatives = members.filter("id != first").drop("first")
    doc_loads = shingle_sets.select(
        "id", F.ceil(F.length("shingles") / 8 / _DOCUMENT_SHINGLES).alias("load")
    )
    doc_groups = doc_loads.join(groups, "id", "left").withColumn(
        "group", F.coalesce("group", "id")
    )
    labeled_members = non_representatives.join(doc_groups, "id")
    group_loads = labeled_members.groupBy("bucket", "group").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = group_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "group"))["group"].alias("main_group"),
        F.ceil(F.max("load") / block_size).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_size).alias("rest_blocks"),
    )
    candidates = lookup_join(
        labeled_members, bucket_stats.filter("rest_blocks > 0"), ["bucket"]
    )
    tiled = candidates.select(
        "id", "group", "band", "bucket", F.inline(_assign_tiles())
    )
    with_shingles = lookup_join(tiled, shingle_sets, ["id"])

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(_find_spanning_edges(tile, similarity), np.int64).reshape(
            -1, 2
        )
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    tiles = with_shingles.groupBy("band", "bucket", "low", "high")
    return tiles.applyInArrow(find_tile_edges, "a bigint, b bigint")


def _assign_tiles() -> Column:
    """Assign a member its `block` and the tiles (block pairs `low` <= `high`) it is compared in.

    A bucket's largest component gets negative block numbers. These blocks are never paired with
    each other, so a bucket dominated by one huge component needs only one tile per negative block.
    """
    in_main_group = F.col("group") == F.col("main_group")
    id_hash_mod = partial(F.pmod, F.xxhash64("id"))
    block = F.when(in_main_group, -1 - id_hash_mod("main_blocks")).otherwise(
        id_hash_mod("rest_blocks")
    )
    min_block = F.when(in_main_group, 0).otherwise(-F.col("main_blocks"))
    return F.transform(
        F.sequence(min_block, F.col("rest_blocks") - 1),
        lambda other_block: F.struct(
            block.alias("block"),
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
        ),
    )


def _find_spanning_edges(
    tile: pa.Table, similarity: Similarity
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest over the matching components in a tile.

    The result must not depend on input row order. After an executor is lost, downstream tasks may
    read output from two task attempts, and mixing different forests can break connectivity.
    """
    tile = tile.sort_by([("id", "ascending"), ("shingles", "ascending")])
    groups = np.asarray(tile["group"]).copy()
    blocks = np.asarray(tile["block"])
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    high_rows = np.flatnonzero(blocks == high)
    low_rows = np.flatnonzero(blocks == low)
    pair_filter = np.less if low == high else np.not_equal
    left, right = np.nonzero(pair_filter.outer(groups[high_rows], groups[low_rows]))
    left, right = high_rows[left], low_rows[right]

    # Compare each pair only in its first matching band.
    signatures = _unpack_signatures(tile["signature"], similarity)
    prefixes = np.ascontiguousarray(signatures[:, : band * similarity.band_rows])
    if band:
        prior_bands = prefixes.view(
            f"V{similarity.band_rows * SIGNATURE_TYPE.itemsize}"
        )
        for keys in np.unique(prior_bands, return_inverse=True)[1].reshape(-1, band).T:
            is_new = keys[left] != keys[right]
            left, right = left[is_new], right[is_new]
    candidate_pairs = similarity.surviving(signatures, left, right)
    if not len(candidate_pairs):
        return []

    shingle_sets = [_unpack_shingles(packed) for packed in tile["shingles"].to_pylist()]
    edges = []
    doc_indices, starts = np.unique(left[candidate_pairs], return_index=True)
    for doc_index, candidates in zip(
        doc_indices, np.split(right[candidate_pairs], starts[1:])
    ):
        candidates = candidates[groups[candidates] != groups[doc_index]]
        if len(candidates):
            is_match = _meets_similarity_threshold(
                shingle_sets[doc_index],
                [shingle_sets[i] for i in candidates],
                similarity,
            )
            for group in set(groups[candidates[is_match]].tolist()):
                edges.append((groups[doc_index], group))
                groups[groups == group] = groups[doc_index]
    return edges


def _meets_similarity_threshold(
    shingles: np.ndarray, candidates: list[np.ndarray], similarity: Similarity
) -> np.ndarray:
    """Run the exact similarity test between a sorted shingle set and each candidate set."""
    sizes = np.array([len(candidate) for candidate in candidates])
    flattened = np.concatenate(candidates)
    is_shared = (
        shingles.take(np.searchsorted(shingles, flattened), mode="clip") == flattened
    )
    intersection_sizes = np.add.reduceat(
        is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
    )
    return similarity.is_linked(intersection_sizes, len(shingles), sizes)


def _unpack_shingles(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64)


def _unpack_signatures(
    column: pa.Array | pa.ChunkedArray, similarity: Similarity
) -> np.ndarray:
    packed = b"".join(column.to_pylist())
    return np.frombuffer(packed, SIGNATURE_TYPE).reshape(-1, similarity.n_hashes)
