import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from gleanery.errors import DefinitionError
from gleanery.llm import jobs
from gleanery.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, _chunks, _align_chunks
from gleanery.llm.workers import resolve_tokenizer_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import evaluate_column, create_df


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_tokenizer_path(jobs.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def packed():
    with open(resolve_tokenizer_path(jobs.BYTE_RANKS_FILE), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    encoder = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoder.encode_ordinary(text or ""), "<u4").tobytes()


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, corpus, packed):
    expected = [
        (
            doc["doc_id"],
            len(ids) // 4,
            *(hashlib.sha256(b).hexdigest() for b in (ids, text_bytes)),
        )
        for doc in read_rows(corpus, "documents")
        for ids, text_bytes in [(packed(doc["text"]), doc["text"].encode())]
    ]
    assert_same_rows(
        collect_rows(jobs.byte_pair_round_trip(spark, str(corpus))), expected
    )


@pytest.mark.parametrize("chunk, overlap", [(2, 1), (16, 8), (64, 24)])
def test_token_ids_are_independent_of_chunking(
    spark, as_if_huge, codec, packed, chunk, overlap
):
    fragments = [
        "a",
        "the",
        " ",
        "  ",
        "\n",
        "'",
        "'ll",
        "l",
        "s",
        "7",
        "é",
        "漢",
        "\U0001f600",
        "!",
    ]
    choices = random.Random(chunk).choices
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(choices(fragments, k=3 * n)) for n in range(60)),
    ]
    texts += [
        f"{generate_text(1, 50)} {'x' * 300} {generate_text(2, 50)}",
        " " * 200 + "a",
        generate_text(3, 200),
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    encoded = codec.encode(docs, chunk_chars=chunk, overlap_chars=overlap)
    result_df = encoded.select("doc_id", "token_ids", codec.decode("token_ids"))
    expected = [
        (n, packed(text), (text or "").encode()) for n, text in enumerate(texts)
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_chunk_boundaries_use_encoder_unicode_version(spark, codec, packed):
    # A letter and a digit recently added to Unicode, which not all libraries recognize.
    texts = [
        f"{'a ' * n}{char}'sand {'b ' * 20}"
        for char in "\u088f\U00011de0"
        for n in range(20)
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    result_df = codec.encode(docs, chunk_chars=16, overlap_chars=8).select(
        "doc_id", "token_ids"
    )
    assert_same_rows(
        collect_rows(result_df), [(n, packed(text)) for n, text in enumerate(texts)]
    )


def test_prose_is_split_into_one_piece_per_chunk(spark, codec):
    text = generate_text(1, 2_000)
    chunks = _chunks(
        create_df(spark, "digest binary, text string", [(b"1", text)]), 500, 100
    )
    aligned_df = _align_chunks(chunks, 500, 100, codec._vocabulary)
    pieces = collect_rows(aligned_df.orderBy("piece_no").select("piece"))
    assert len(pieces) == chunks.count() > 20
    assert "".join(piece for (piece,) in pieces) == text


def test_very_long_texts_and_pre_tokens_round_trip(spark, codec, packed):
    texts = [generate_text(1, 300_000), " " * 1_100_000 + "end"]
    encoded = codec.encode(
        create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    ).orderBy("doc_id")
    rows = collect_rows(encoded.select("token_ids", codec.decode("token_ids")))
    assert [decoded.decode() for _, decoded in rows] == texts
    assert rows[0][0] == packed(texts[0])


def test_handles_duplicates_null_ids_and_column_name_collisions(spark, codec, packed):
    schema = f"{DOCUMENT_SCHEMA}, ids int, token_ids string, text_key int, digest int"
    text = generate_text(1, 90)
    docs = create_df(
        spark, schema, [(None, text, 1, "old", 2, 3)] * 2 + [(None, "a", 4, None, 5, 6)]
    )
    expected = [(None, text, 1, packed(text), 2, 3)] * 2 + [
        (None, "a", 4, packed("a"), 5, 6)
    ]
    assert_same_rows(
        collect_rows(codec.encode(docs, chunk_chars=64, overlap_chars=32)), expected
    )
    round_trip_df = codec.encode(
        docs, chunk_chars=64, overlap_chars=32, with_decoded=True
    )
    assert_same_rows(
        collect_rows(round_trip_df), [(*row, row[1].encode()) for row in expected]
    )
    assert collect_dicts(codec.encode(create_df(spark, schema, []))) == []


def test_partial_character_decodes_to_raw_bytes(spark, codec, packed):
    first_id = packed("\U0001f600")[:4]
    partial, empty, null = evaluate_column(
        spark, "binary", [first_id, b"", None], codec.decode
    )
    assert "\U0001f600".encode().startswith(partial) and len(partial) < 4
    assert (empty, null) == (b"", None)


def test_rejects_overlap_too_large_for_chunk(spark, codec):
    with pytest.raises(DefinitionError):
        codec.encode(
            create_df(spark, DOCUMENT_SCHEMA, []), chunk_chars=10, overlap_chars=6
        )
