from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

import corpus_pipeline
from gleanery.llm.tables import read_corpus
from gleanery.workspace import stage
from tests.llm.support import (
    collect_dicts,
    mutate_text,
    generate_text,
    read_rows,
    write_table,
)
from tests.support.frames import create_df


def test_each_stage_produces_expected_output(spark, tmp_path):
    languages = ["en", "de", "es"] * 30
    valid_docs = [
        (generate_text(n, 200, language), language)
        for n, language in enumerate(languages)
    ]
    valid_docs += [(generate_text(100, 200), None), (generate_text(101, 20_000), "en")]
    duplicate_docs = [valid_docs[0], (mutate_text(valid_docs[1][0], 1, 1), "de")]
    rejected_docs = [
        (None, "en"),
        ("", None),
        ("123 456", "de"),
        ("совсем другой язык", None),
    ]
    texts, labels = zip(*valid_docs, *duplicate_docs, *rejected_docs)
    sources = ["a", "b", None] * 8 + ["hot"] * (len(texts) - 24)
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": labels,
        "source": sources,
    }
    conflicting_columns = {
        name: range(len(texts)) for name in ("lang_score", "doc", "position", "id")
    }
    data_dir = write_table(tmp_path, "documents", **columns, **conflicting_columns)

    docs_df = read_corpus(spark, data_dir, "documents")
    stage_outputs = []
    for name, stage_fn in corpus_pipeline.STAGES:
        docs_df = stage(stage_fn(spark, docs_df, data_dir), name)
        stage_outputs.append(collect_dicts(docs_df))
    language_filtered, deduplicated, mixed, encoded = stage_outputs
    input_rows = read_rows(tmp_path, "documents")
    assert all(
        row == input_rows[row["doc_id"]]
        for row in [*language_filtered, *deduplicated, *mixed]
    )
    assert sorted(row["doc_id"] for row in language_filtered) == list(
        range(len(valid_docs) + len(duplicate_docs))
    )
    assert sorted(row["doc_id"] for row in deduplicated) == list(range(len(valid_docs)))
    source_counts = Counter(row["source"] for row in mixed)
    assert (source_counts["a"], source_counts["b"], source_counts[None]) == (
        8,
        8,
        8,
    ) and 40 <= source_counts["hot"] <= 45
    assert len(encoded) == len(mixed) and all(row["round_trip"] for row in encoded)
    encoded.sort(key=lambda row: tuple(row["mix_order"].values()))
    cumulative_hot_counts = accumulate(row["source"] == "hot" for row in encoded)
    assert all(
        abs(hot_count - n * 40 / 64) < 1
        for n, hot_count in enumerate(cumulative_hot_counts, 1)
    )


def test_pipeline_retains_distinct_corpus_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = collect_dicts(corpus_pipeline.run(spark, str(data_dir)))
    assert len({row["text"] for row in rows}) == len(rows)
    assert len(rows) > 0.8 * len(read_rows(data_dir, "documents"))
    assert all(
        row["round_trip"] and len(row["token_ids"]) == 4 * row["n_tokens"]
        for row in rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    string_columns = {
        name: pa.array([], pa.string()) for name in ("text", "lang", "source")
    }
    data_dir = write_table(
        tmp_path, "documents", doc_id=pa.array([], pa.int64()), **string_columns
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 1, 1]),
        ("near_dedup", [None, None, 1, 2]),
        ("source_mixing", [None, None, 1, 1, 2]),
        ("byte_bpe", [None, None, 1, 1, 2]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(spark, name, expected):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [
        (None,) * 5,
        (None, generate_text(1, 50), "en", None, None),
        (2, "", None, None, 0),
    ]
    rows += [(1, generate_text(2, 50), "en", "a", 9)] * 2
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_df(spark, schema, rows), ""
    )
    assert Counter(row["doc_id"] for row in collect_dicts(result_df)) == Counter(
        expected
    )
