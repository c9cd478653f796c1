"""Locale-independent string expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

XML_WHITESPACE = " \t\r\n"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing XML whitespace from `text`."""
    return F.btrim(text, F.lit(XML_WHITESPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_digits(text: Column) -> Column:
    """Check whether `text` is non-empty and contains only ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def any_contains_ignore_case(texts: Column, substring: str) -> Column:
    """Check whether any element of `texts` contains `substring`, ignoring ASCII case."""
    escaped_pattern = "".join(f"\\x{{{ord(char):x}}}" for char in substring)
    return F.exists(texts, lambda text: text.rlike(f"(?i){escaped_pattern}"))


def extract_first_year(text: Column) -> Column:
    """Extract the first four consecutive digits of a free-text date (e.g. 'ca. 1899'), or null."""
    return F.regexp_substr(text, F.lit("[0-9]{4}")).cast("int")


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
