"""Language identification using ranked character n-gram profiles.

A profile lists n-grams by descending frequency. The out-of-place distance between a document and a
language sums the rank differences of the n-grams in the document's profile. An n-gram missing from
the language's profile gets the maximum penalty (Cavnar and Trenkle, 1994).

N-grams are one to three characters of a lowercased word, with spaces marking word boundaries. Each
n-gram's code points are packed into a single integer.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.errors import DefinitionError
from gleanery.functions.arrow import nondeterministic_batch_udf, limit_arrow_batch_size
from gleanery.functions.text import quoted
from gleanery.llm.tables import sanitize_text_column, with_struct_fields
from gleanery.operators.ordering import top_per_group

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_WINDOW_CHARS = 1 << 16


class LanguageProfiles:
    """Ranked n-gram profiles with at most `size` n-grams per language."""

    def __init__(self, ranked_ngrams: Mapping[str, Sequence[int]], size: int):
        self.languages = sorted(ranked_ngrams)
        self._size = size
        profiles = [
            np.array(ranked_ngrams[language], np.int64) for language in self.languages
        ]
        lengths = np.array([len(ngrams) for ngrams in profiles], np.int64)
        ngrams = np.concatenate([np.empty(0, np.int64), *profiles])
        # One entry per (n-gram, language) pair, sorted by n-gram.
        order = np.argsort(ngrams)
        language_indices = np.repeat(np.arange(len(profiles)), lengths)[order]
        self._grams = ngrams[order]
        self._owners = language_indices.astype(np.int32)
        self._ranks = (order - (np.cumsum(lengths) - lengths)[language_indices]).astype(
            np.int32
        )

    def nearest(self, text: str, document_grams: int) -> tuple[str, float, float]:
        """Return the nearest language with its score and margin."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[:document_grams]]
        max_distance = len(doc_profile) * self._size
        distances = max_distance - self._savings(doc_profile)
        best_distance, second_distance, *_ = sorted([*distances.tolist(), max_distance])
        margin = (second_distance - best_distance) / max(second_distance, 1)
        return (
            self.languages[distances.argmin()],
            1 - best_distance / max_distance,
            margin,
        )

    def _savings(self, doc_profile: np.ndarray) -> np.ndarray:
        """Return how much matching n-grams reduce each language's distance from the maximum."""
        starts, ends = (
            np.searchsorted(self._grams, doc_profile, side)
            for side in ("left", "right")
        )
        doc_ranks = np.repeat(np.arange(len(doc_profile)), ends - starts)
        entry_indices = (
            np.arange(len(doc_ranks)) + (ends - np.cumsum(ends - starts))[doc_ranks]
        )
        reductions = np.maximum(
            self._size - np.abs(self._ranks[entry_indices] - doc_ranks), 0
        )
        return np.bincount(self._owners[entry_indices], reductions, len(self.languages))


def fit_profiles(
    docs_df: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    size: int = 1_000,
    most_languages: int = 2_000,
) -> LanguageProfiles:
    """Fit a profile of the `size` most frequent n-grams per language from labelled texts.

    Rows with a null text or language are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram length, then by code point. The model uses 16 bytes per
    n-gram per language, regardless of corpus size. It is copied to every task, so more than
    `most_languages` distinct labels raises `DefinitionError`.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    labelled_df = docs_df.select(
        F.col(quoted(language_column)).cast("string").alias("lang"),
        sanitize_text_column(text_column).alias("text"),
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_by_language, "lang string, gram bigint, count bigint"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    top_ngrams_df = top_per_group(counts_df, ["lang"], [F.desc("count"), "gram"], size)
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("rank_no", "gram")))["gram"]
    ranked_ngrams = dict(
        top_ngrams_df.groupBy("lang").agg(sorted_ngrams).take(most_languages + 1)
    )
    if len(ranked_ngrams) > most_languages:
        raise DefinitionError(
            f"{language_column} has more than {most_languages} languages"
        )
    return LanguageProfiles(ranked_ngrams, size)


def identify_languages(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    document_grams: int = 400,
) -> DataFrame:
    """Add the predicted language as `lang_pred`, along with `lang_score` and `lang_margin`.

    The score ranges from 0 (no shared n-grams) to 1 (identical ranking). The margin is the relative
    difference in distance between the two nearest languages; it is small if a text mixes them.

    A document's profile is the `document_grams` most frequent n-grams of its full text. Ties are
    broken by language name. Null texts and texts without letters return `und` with zero score and
    margin, as do all texts if `profiles` has no languages. Rows are classified independently, so
    duplicates are preserved and empty input returns no rows. Existing columns with the output
    names are overwritten.
    """

    def predict_language(text: str) -> tuple[str, float, float]:
        return profiles.nearest(text, document_grams)

    limit_arrow_batch_size(docs_df.sparkSession)
    schema = StructType.fromDDL(
        "lang_pred string, lang_score double, lang_margin double"
    )
    predict_udf = nondeterministic_batch_udf(predict_language, schema)
    return with_struct_fields(
        docs_df, predict_udf(sanitize_text_column(text_column)), schema.names
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, with their counts."""
    padded = f" {text.lower()}  "
    starts = range(0, len(padded) - 2, _WINDOW_CHARS)
    window_counts = [
        _count_window(padded[start : start + _WINDOW_CHARS + 2]) for start in starts
    ]
    if len(window_counts) == 1:
        return window_counts[0]
    ngrams, counts = map(np.concatenate, zip(*window_counts))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_window(window: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams in a window, using its first and last characters only as context."""
    code_points = np.frombuffer(window.encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    unigrams = np.where(is_letter, code_points, ord(" ")).astype(np.int64)
    bigrams = unigrams[:-2] << _CODE_POINT_BITS | unigrams[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | unigrams[2:]
    curr_is_letter = is_letter[1:-1]
    prev_is_letter = is_letter[:-2]
    ngrams = np.concatenate(
        [
            unigrams[1:-1][curr_is_letter],
            bigrams[curr_is_letter | prev_is_letter],
            trigrams[curr_is_letter],
        ]
    )
    return np.unique(ngrams, return_counts=True)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(" ".join(texts))
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "gram": ngrams, "count": counts})
