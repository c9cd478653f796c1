from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from gleanery.errors import DefinitionError
from gleanery.llm import jobs
from gleanery.llm.minhash import SIGNATURE_TYPE, Similarity
from gleanery.llm.near_duplicates import (
    _find_spanning_edges,
    _compute_shingle_sets,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_df


def brute_force_components(docs, shingle_size, threshold):
    """Return (id, shingle count, component id) per document using exact Jaccard similarity."""
    shingle_sets = {}
    inverted_index = defaultdict(set)
    for doc_id, text in docs:
        words = tuple((text or "").encode().lower().split())
        shingle_sets[doc_id] = {
            words[n : n + shingle_size]
            for n in range(max(1, len(words) - shingle_size + 1))
        } - {()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, shingles in shingle_sets.items():
        for b in set().union(*(inverted_index[shingle] for shingle in shingles)):
            overlap = len(shingles & shingle_sets[b])
            if Fraction(
                overlap, len(shingles) + len(shingle_sets[b]) - overlap
            ) >= Fraction(threshold):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].add(a)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id, _ in docs
    ]


def test_corpus_groups_match_brute_force(spark, corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(corpus, "documents")]
    expected = [
        (*row, row[0] == row[2]) for row in brute_force_components(docs, 3, "0.85")
    ]
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(
        collect_rows(jobs.near_duplicate_groups(spark, str(corpus))), expected
    )


@pytest.mark.parametrize("block_documents", [8, 512])
def test_groups_near_threshold_match_brute_force(spark, as_if_huge, block_documents):
    original = generate_text(1, 200)
    words = [f"w{n}" for n in range(400)]
    # The smallest id in the first group has no edge to any other member.
    texts = [
        mutate_text(original, 0, 8),
        *(mutate_text(original, n, 1 + n % 6) for n in range(1, 60)),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [generate_text(2, 50)] * 40 + [
        generate_text(2, 50).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    # 20, 17 and 14 shingles give one pair exactly at the threshold and one just below it.
    texts += [" ".join(f"v{n}" for n in range(length)) for length in (22, 19, 16)]
    texts += [generate_text(3, 30_000), mutate_text(generate_text(3, 30_000), 1, 100)]
    docs = list(enumerate(texts, -3))
    result_df = find_near_duplicates(
        create_df(spark, DOCUMENT_SCHEMA, docs),
        Similarity(3, 0.85),
        block_documents=block_documents,
    )
    assert_same_rows(collect_rows(result_df), brute_force_components(docs, 3, "0.85"))


def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    similarity = Similarity(threshold=0.8, miss_probability=0.01)
    rng = np.random.default_rng(0)

    def compute_pass_rate(overlap):
        hashes = rng.integers(2**63, size=(2_000, 100))
        shingle_sets = [*hashes, *hashes[:, :overlap]]
        packed = b"".join(similarity.signature(shingles) for shingles in shingle_sets)
        signatures = np.frombuffer(packed, SIGNATURE_TYPE).reshape(4_000, -1)
        indices = np.arange(2_000)
        return len(similarity.surviving(signatures, indices, indices + 2_000)) / 2_000

    assert compute_pass_rate(80) >= 0.995
    assert compute_pass_rate(55) < 0.01


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    docs = [
        (5, text),
        (2, mutate_text(text, 1, 2)),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
    ]
    docs += [(None, text), (None, text), (None, other_text), (None, None)]
    schema = f"{DOCUMENT_SCHEMA}, id string, rank int, component_id int"
    deduplicated_df = drop_near_duplicates(
        create_df(spark, schema, [(*doc, "x", 3, 4) for doc in docs])
    )
    assert_same_rows(
        collect_rows(deduplicated_df), [(*doc, "x", 3, 4) for doc in set(docs[1:])]
    )


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    docs = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b"), (2, "c"), (3, "c")]
    expected = [(None, 1, None), *((doc_id, 1, 1) for doc_id, _ in docs[1:])]
    assert_same_rows(
        collect_rows(find_near_duplicates(create_df(spark, DOCUMENT_SCHEMA, docs))),
        expected,
    )


def test_deduplicates_identical_rows_before_comparison(spark):
    texts_df = create_df(
        spark, "id bigint, text string", [(1, "a b")] * 500 + [(1, "c")]
    )
    assert _compute_shingle_sets(texts_df, Similarity()).count() == 2


def test_retried_task_finds_same_edges_regardless_of_row_order():
    similarity = Similarity(3, 0.85)
    block_key = {"band": 0, "low": 0, "high": 0, "block": 0}
    rows = [
        block_key
        | {
            "id": n,
            "group": n,
            "signature": similarity.signature(s),
            "shingles": s.tobytes(),
        }
        for n in range(30)
        for s in [similarity.shingles(mutate_text(generate_text(1, 300), n, 3))]
    ]
    ordered_table, reversed_table = (
        pa.Table.from_pylist(rows[::step]) for step in (1, -1)
    )
    assert len(_find_spanning_edges(ordered_table, similarity)) == 29
    assert _find_spanning_edges(ordered_table, similarity) == _find_spanning_edges(
        reversed_table, similarity
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_rows(find_near_duplicates(create_df(spark, DOCUMENT_SCHEMA, []))) == []
    )


@pytest.mark.parametrize(
    "options", [{"threshold": 1.5}, {"threshold": 0.01}, {"shingle_words": 0}]
)
def test_rejects_invalid_similarity_options(options):
    with pytest.raises(DefinitionError):
        Similarity(**options)
