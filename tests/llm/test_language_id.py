import pickle
import zlib
from collections import Counter
from itertools import groupby

import pytest

from gleanery.errors import DefinitionError
from gleanery.llm import jobs
from gleanery.llm.language_id import LanguageProfiles, fit_profiles, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    generate_text,
    read_rows,
    write_table,
)
from tests.support.frames import create_df

LABELLED_SCHEMA = "text string, lang string"


def ranked_ngrams(text):
    counts = Counter()
    for is_word, letters in groupby(text.lower(), str.isalpha):
        word = f" {''.join(letters)} " if is_word else ""
        for size in (1, 2, 3):
            counts.update(word[n : n + size] for n in range(len(word) - size + 1))
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))


def test_held_out_accuracy(spark, corpus):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(corpus, "documents")}
    rows = collect_dicts(jobs.document_languages(spark, str(corpus)))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    ids = range(30)
    labels = ["secret" if zlib.crc32(b"%d" % n) % 5 == 0 else "en" for n in ids]
    texts = [
        generate_text(n, 50, "de" if label == "secret" else "en")
        for n, label in zip(ids, labels)
    ]
    data_dir = write_table(tmp_path, "documents", doc_id=ids, text=texts, lang=labels)
    assert {
        row["lang_pred"]
        for row in collect_dicts(jobs.document_languages(spark, data_dir))
    } == {"en"}


def test_distances_match_brute_force(spark, as_if_huge):
    languages = ("de", "en", "es")
    train_rows = [
        (generate_text(n, 80, language), language)
        for language in languages
        for n in range(9)
    ]
    train_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [*train_rows, (None, "fr"), ("123", "it"), ("zzz", None)],
    )
    profiles = {
        language: ranked_ngrams(
            " ".join(t for t, label in train_rows if label == language)
        )[:60]
        for language in languages
    }
    long_text = f"{generate_text(1, 20_000)} {generate_text(2, 90_000, 'es')}"
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *(generate_text(99, 30, language) for language in languages),
    ]
    docs = create_df(spark, LABELLED_SCHEMA, [(text, None) for text in texts])
    predictions = identify_languages(
        docs, fit_profiles(train_df, size=60), document_grams=40
    )
    for row in collect_dicts(predictions):
        doc_ngrams = ranked_ngrams(row["text"] or "")[:40]
        (distance, language), (second_distance, _), _ = sorted(
            (
                sum(
                    abs(profile.index(g) - n) if g in profile else 60
                    for n, g in enumerate(doc_ngrams)
                ),
                language,
            )
            for language, profile in profiles.items()
        )
        expected = (
            (language, 1 - distance / (60 * len(doc_ngrams)))
            if doc_ngrams
            else ("und", 0)
        )
        assert (row["lang_pred"], row["lang_score"]) == pytest.approx(expected)
        assert row["lang_margin"] == pytest.approx(
            1 - distance / second_distance if doc_ngrams else 0
        )


def test_handles_ties_duplicates_and_column_name_collisions(spark):
    schema = f"{LABELLED_SCHEMA}, found int, lang_pred int, count int"
    docs = create_df(
        spark, schema, [("same", "b", 1, 2, 3), ("same", "a", 1, 2, 3)] * 2
    )
    rows = collect_dicts(identify_languages(docs, fit_profiles(docs)))
    assert [(r["lang_pred"], r["lang_score"], r["found"]) for r in rows] == [
        ("a", 1, 1)
    ] * 4


def test_model_size_is_linear_in_language_count():
    ngrams_by_language = {
        f"language {n}": range(300 * n, 300 * n + 1_000) for n in range(200)
    }
    assert (
        len(pickle.dumps(LanguageProfiles(ngrams_by_language, 1_000)))
        < 17 * 200 * 1_000
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(DefinitionError, match="more than 2 languages"):
        fit_profiles(
            create_df(spark, LABELLED_SCHEMA, [("a", label) for label in "xyz"]),
            most_languages=2,
        )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = create_df(spark, LABELLED_SCHEMA, [])
    profiles = fit_profiles(empty_df)
    assert collect_dicts(identify_languages(empty_df, profiles)) == []
    (row,) = collect_dicts(
        identify_languages(
            create_df(spark, LABELLED_SCHEMA, [("words", None)]), profiles
        )
    )
    assert (row["lang_pred"], row["lang_score"]) == ("und", 0)
