import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.llm import jobs
from gleanery.llm.token_planes import TokenStore, from_planes, encode_planes
from gleanery.llm.workers import resolve_tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text, read_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_df


def expected_token_stream(docs, name=jobs.WORD_TOKENIZER_FILE):
    """Return (id, offset, token count, packed token ids) per document. `docs` must be sorted."""
    encode = Tokenizer.from_file(resolve_tokenizer_path(name)).encode
    encoded_docs = [
        [*encode(text or "", add_special_tokens=False).ids, 2] for _, text in docs
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), offset, token_ids in zip(docs, offsets, encoded_docs)
    ]


def stored(docs_df, output_dir, name=jobs.WORD_TOKENIZER_FILE, **options):
    store = TokenStore(docs_df.sparkSession, str(output_dir))
    return store.write(docs_df, resolve_tokenizer_path(name), end_id=2, **options)


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_planes_round_trip(values, plane_bits):
    ids = np.array(values, "<u4")
    assert (
        from_planes(encode_planes(ids, plane_bits), plane_bits, len(ids))
        == ids.tobytes()
    )


def test_stored_corpus_matches_tokenizer_output(spark, corpus, tmp_path):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_rows(corpus, "documents")
    )
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_token_stream(docs)
    ]
    result_df = jobs.stored_token_ids(spark, str(corpus), out_dir=str(tmp_path))
    assert_same_rows(collect_rows(result_df), expected)
    index_df = TokenStore(spark, str(tmp_path / "tokens")).index()
    assert index_df.selectExpr("sum(n_bytes) / sum(n_ids)").first()[0] < 1.8


@pytest.mark.parametrize(
    "name, options",
    [
        (jobs.WORD_TOKENIZER_FILE, {"word_by_word": True, "plane_bits": 8}),
        ("byte_bpe_50k.json", {"plane_bits": 1}),
    ],
)
def test_stores_edge_case_and_long_texts_across_blocks_and_shards(
    spark, as_if_huge, tmp_path, name, options
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, 3 * n) for n in range(40)),
    ]
    docs = list(enumerate(texts, -5))
    store = stored(
        create_df(spark, DOCUMENT_SCHEMA, docs[::-1]),
        tmp_path,
        name,
        block_ids=100,
        **options,
    )
    expected = expected_token_stream(docs, name)
    assert_same_rows(collect_rows(store.documents()), expected)

    assert store.index().filter("n_ids < 100").count() <= 3
    stream = b"".join(ids for *_, ids in expected)
    last_offset = len(stream) // 4 - 1
    blocks = sorted(collect_rows(store.blocks(250, last_offset)))
    assert blocks[0][0] == 200 and b"".join(ids for _, ids in blocks) == stream[800:]
    assert collect_rows(store.blocks(last_offset + 1, last_offset + 9)) == []


def test_handles_duplicate_rows_null_ids_and_conflicting_column_names(spark, tmp_path):
    docs = [(None, "first"), (3, "same text"), (3, "same text"), (4, None)]
    docs_df = create_df(
        spark,
        f"{DOCUMENT_SCHEMA}, shard string, start int",
        [(*doc, "x", 1) for doc in docs],
    )
    assert_same_rows(
        collect_rows(stored(docs_df, tmp_path, block_ids=2).documents()),
        expected_token_stream(docs),
    )


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = stored(create_df(spark, DOCUMENT_SCHEMA, []), tmp_path)
    assert collect_rows(store.documents()) == collect_rows(store.index()) == []
