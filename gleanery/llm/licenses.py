"""Detect short license notices in text using fuzzy matching.

A phrase that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match
contains at least one unchanged seed. An Aho-Corasick automaton finds all seeds in a single pass
over the text, so fuzzy matching only runs on a small window around each hit.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gleanery.errors import DefinitionError
from gleanery.functions.arrow import nondeterministic_batch_udf, limit_arrow_batch_size
from gleanery.llm.tables import sanitize_text_column, with_struct_fields


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


COMMON_NOTICES = (
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("mit", "mit license", 1),
)
# Abbreviations must match exactly, since a single edit can turn them into a different license.
NOTICES = (
    *COMMON_NOTICES,
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
)

_SCAN_SCHEMA = """n_words bigint, notices array<struct<label string, phrase string, edits int,
    first_word bigint, last_word bigint, start bigint, end bigint>>"""

# UTF-8 byte translation table: lowercases ASCII letters and maps non-word bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def scan_licenses(
    docs_df: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words` and `notices`, an array of all exact and fuzzy whole-word phrase matches.

    Words are runs of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased
    and separators are collapsed to a single space. Each match has a `label`, `phrase` and `edits`,
    zero-based `first_word` and `last_word` indices, and `start` and `end` code point offsets into
    the original text. Matches are sorted by position. A fuzzy match is dropped if it overlaps a
    better match of the same phrase.

    Each row is scanned independently and in full, so duplicates are preserved. Null text is treated
    as empty, and empty input returns no rows. Existing columns with the output names are
    overwritten.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    scan_udf = nondeterministic_batch_udf(_LicenseScanner(notices).scan, schema)
    return with_struct_fields(
        docs_df, scan_udf(sanitize_text_column(text_column)), schema.names
    )


def _normalize_text(text: str) -> bytes:
    return text.encode().translate(_NORMALIZATION_TABLE)


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = list(
            dict.fromkeys(
                notice._replace(
                    phrase=b" ".join(_normalize_text(notice.phrase).split()).decode()
                )
                for notice in notices
            )
        )
        if not notices or any(
            not 0 <= n.max_edits < len(n.phrase) for n in self._notices
        ):
            raise DefinitionError(
                "give some phrases, each longer than its number of edits"
            )
        postings_by_seed = defaultdict(list)
        for notice_idx, (_, phrase, max_edits) in enumerate(self._notices):
            boundaries = [
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in pairwise(boundaries):
                postings_by_seed[phrase[start:end]].append((notice_idx, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={n}}}")
                for n in range(max_edits + 1)
            ]
            for _, phrase, max_edits in self._notices
        ]

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        words = normalized.split()
        search_text = b" ".join([b"", *words, b""]).decode()
        candidates = {
            (notice_idx, seed_end - offset)
            for seed_end, postings in self._seeds.iter(search_text)
            for notice_idx, offset in postings
        }
        matches = _select_best_matches(
            {
                match
                for candidate in candidates
                for match in self._verify(search_text, *candidate)
            }
        )
        return len(words), (
            self._describe(matches, search_text, normalized.decode()) if matches else []
        )

    def _verify(
        self, search_text: str, notice_idx: int, expected_start: int
    ) -> Iterator[tuple]:
        """Yield whole-word phrase matches starting near `expected_start`, with edit distances."""
        _, phrase, max_edits = self._notices[notice_idx]
        for space_idx in _spaces_near(search_text, expected_start - 1, max_edits):
            for end in _spaces_near(
                search_text, space_idx + 1 + len(phrase), max_edits
            ):
                candidate = search_text[space_idx + 1 : end]
                if self._patterns[notice_idx][-1].fullmatch(candidate):
                    matches = (
                        pattern.fullmatch(candidate)
                        for pattern in self._patterns[notice_idx]
                    )
                    yield next(
                        n for n, match in enumerate(matches) if match
                    ), space_idx + 1, end, notice_idx

    def _describe(
        self, matches: list[tuple], search_text: str, normalized: str
    ) -> list[tuple]:
        search_word_starts, _ = _word_bounds(search_text)
        starts, ends = _word_bounds(normalized)
        records = []
        for start, end, notice_idx, edits in matches:
            label, phrase, _ = self._notices[notice_idx]
            first_word, next_word = np.searchsorted(search_word_starts, (start, end))
            last_word = next_word - 1
            records.append(
                (
                    label,
                    phrase,
                    edits,
                    first_word,
                    last_word,
                    starts[first_word],
                    ends[last_word],
                )
            )
        return records


def _spaces_near(text: str, position: int, radius: int) -> list[int]:
    window = range(max(0, position - radius), min(len(text), position + radius + 1))
    return [idx for idx in window if text[idx] == " "]


def _select_best_matches(matches: set[tuple]) -> list[tuple]:
    covered, selected = defaultdict(set), []
    for edits, start, end, notice_idx in sorted(matches):
        if edits == 0 or covered[notice_idx].isdisjoint(range(start, end)):
            covered[notice_idx].update(range(start, end))
            selected.append((start, end, notice_idx, edits))
    return sorted(selected)


def _word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32) != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word))
    return boundaries[::2], boundaries[1::2]
