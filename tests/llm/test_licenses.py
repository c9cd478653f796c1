import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.errors import DefinitionError
from gleanery.llm import jobs
from gleanery.llm.licenses import (
    COMMON_NOTICES,
    LicenseNotice,
    _LicenseScanner,
    scan_licenses,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    generate_text,
    read_rows,
    write_table,
)
from tests.support.frames import create_df


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def assert_base_columns(spark, data_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(jobs.license_notices(spark, str(data_dir)))
    }
    docs = read_rows(data_dir, "documents")
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        words, row = tokenize(doc["text"]), rows_by_id[doc["doc_id"]]
        matches = [
            (start, label)
            for label, phrase, _ in COMMON_NOTICES
            for phrase_words in [phrase.split()]
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(labels)
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_finds_exact_matches_in_corpus(spark, corpus):
    assert_base_columns(spark, corpus)


def test_finds_exact_matches_in_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by, cc\nby cc",
        "submit license; mit licenseé; ÉMIT LICENSE",
        "MIT License MIT License",
        f"{generate_text(1, 300_000)} Apache---License",
    ]
    write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts)
    assert_base_columns(spark, tmp_path)


def test_fuzzy_match_spans_refer_to_original_text(spark):
    text = "É \U0001f600  under the GNU  Genral Public-Licence, or CC BY-NC."
    (row,) = collect_dicts(
        scan_licenses(create_df(spark, DOCUMENT_SCHEMA, [(1, text)]))
    )
    spans = [
        (m["label"], m["edits"], text[m["start"] : m["end"]]) for m in row["notices"]
    ]
    assert spans == [
        ("gpl", 2, "GNU  Genral Public-Licence"),
        ("cc-by", 0, "CC BY"),
        ("cc-by-nc", 0, "CC BY-NC"),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab ", max_size=24),
    st.sampled_from(["ab ba", "abab", "a a a"]),
    st.integers(0, 2),
)
def test_seed_filter_covers_all_brute_force_matches(text, phrase, max_edits):
    words = text.split()
    distances = {
        (first, last): edit_distance(" ".join(words[first : last + 1]), phrase)
        for first in range(len(words))
        for last in range(first, len(words))
    }
    _, matches = _LicenseScanner([LicenseNotice("x", phrase, max_edits)]).scan(text)
    actual = {(first, last): edits for _, _, edits, first, last, _, _ in matches}
    assert all(distances[span] == edits <= max_edits for span, edits in actual.items())
    for (first, last), edits in distances.items():
        if edits == 0:
            assert (first, last) in actual
        elif edits <= max_edits:
            assert any(
                a <= last and first <= b and n <= edits for (a, b), n in actual.items()
            )


def test_handles_duplicates_null_ids_and_column_name_collisions(spark):
    schema = f"{DOCUMENT_SCHEMA}, found string, notices int, `a.b` int"
    rows = collect_dicts(
        scan_licenses(create_df(spark, schema, [(None, "cc by", "kept", 1, 2)] * 2))
    )
    assert [(row["found"], row["a.b"], len(row["notices"])) for row in rows] == [
        ("kept", 2, 1)
    ] * 2
    assert scan_licenses(create_df(spark, schema, [])).count() == 0


def test_rejects_phrase_too_short_for_max_edits(spark):
    with pytest.raises(DefinitionError):
        scan_licenses(
            create_df(spark, DOCUMENT_SCHEMA, []), [LicenseNotice("x", "ab", 2)]
        )
