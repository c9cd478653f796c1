"""Column bindings that map record nodes to column names and types in a user-defined table."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.errors import DefinitionError
from gleanery.schema import LIST_IDENTIFIERS, LIST_RECORDS

# The declared column types that each node can be bound to.
ACCEPTED_TYPES = {
    "identifier": ("text", "varchar"),
    "content": ("text", "varchar", "xml"),
    "setspec": ("text[]", "varchar[]"),
    "datestamp": ("timestamp",),
    "metadataprefix": ("text", "varchar"),
    "status": ("boolean",),
}

# Declared types that map to a different type name in Spark SQL.
_SPARK_TYPES = {
    "text": "string",
    "varchar": "string",
    "xml": "string",
    "timestamp": "timestamp_ntz",
}


class Binding(NamedTuple):
    """One column of a table definition. A column without a node is always null."""

    column_name: str
    column_type: str
    node: str | None = None


# The columns of every imported table.
IMPORT_BINDINGS = (
    Binding("id", "text", "identifier"),
    Binding("xmldoc", "xml", "content"),
    Binding("sets", "text[]", "setspec"),
    Binding("updatedate", "timestamp", "datestamp"),
    Binding("format", "text", "metadataprefix"),
    Binding("status", "boolean", "status"),
)


def validate_bindings(bindings: Iterable[Sequence]) -> list[Binding]:
    """Return `bindings` as a list; raise `DefinitionError` on unknown nodes or type mismatches."""
    parsed_bindings = [Binding(*binding) for binding in bindings]
    for name, column_type, node in parsed_bindings:
        if node is None:
            continue
        if node not in ACCEPTED_TYPES:
            choices = ", ".join(ACCEPTED_TYPES)
            raise DefinitionError(
                f"column {name!r}: unknown node {node!r}; choose from {choices}"
            )
        if column_type not in ACCEPTED_TYPES[node]:
            accepted = " or ".join(ACCEPTED_TYPES[node])
            raise DefinitionError(
                f"column {name!r}: {node} needs {accepted}, not {column_type!r}"
            )
    return parsed_bindings


def bind_columns(
    records: DataFrame, bindings: Iterable[Sequence], keep: Sequence[str] = ()
) -> DataFrame:
    """Project `records` to the `keep` columns followed by the columns defined in `bindings`.

    If no node is bound, the result is empty and the source is not scanned.
    """
    validated = validate_bindings(bindings)
    columns = [
        (F.col(node) if node else F.lit(None).cast(_spark_type(column_type))).alias(
            name
        )
        for name, column_type, node in validated
    ]
    table = records.select(*keep, *columns)
    return (
        table
        if any(binding.node for binding in validated)
        else table.filter(F.lit(False))
    )


def _spark_type(declared_type: str) -> str:
    if declared_type.endswith("[]"):
        return f"array<{_spark_type(declared_type.removesuffix('[]'))}>"
    return _SPARK_TYPES.get(declared_type, declared_type)


def binds_any(*nodes: str) -> Column:
    """Return a predicate for stored table definitions whose `bindings` include any of `nodes`."""
    has_overlap = F.arrays_overlap(F.col("bindings.node"), F.lit(list(nodes)))
    return F.coalesce(has_overlap, F.lit(False))


def listing_verb() -> Column:
    """Return a stored table definition's listing verb: headers only, unless it binds `content`."""
    return F.when(binds_any("content"), LIST_RECORDS).otherwise(LIST_IDENTIFIERS)
