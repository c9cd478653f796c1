"""Helpers for building small test corpora. All texts, pages and vectors are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two Words",
    "1234 5678 !!!",
    "Ünïcödé ÀÉ 漢字 かな \U0001f600\U0001f600 e\u0301 \u00a0\u2003 ΟΔΟΣ İ",
    "nul\x00inside\x1c and <|endoftext|> it's we'll  \n\n  they've\r\n",
]

_SYLLABLES = {
    "en": "the and ing ion ed th er of to wh st ly".split(),
    "de": "der die und sch ung ich keit ein zu ü ß ch".split(),
    "es": "ción que los el ñ ado ue os la ía rr de".split(),
}


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate words from random syllables. Different seeds share almost no word n-grams."""
    choices = random.Random(seed).choices
    return " ".join(
        "".join(choices(_SYLLABLES[language], k=1 + n % 3)) for n in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    """Return `text` with `num_changes` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_changes):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def write_table(data_dir: Path, name: str, **columns) -> str:
    """Write a corpus table as Parquet and return its data directory."""
    pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()
