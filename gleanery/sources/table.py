"""User-defined tables backed by a live repository, archived pages or stored records."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import requests
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.errors import DefinitionError
from gleanery.functions.text import quoted
from gleanery.plans.bindings import bind_columns, validate_bindings
from gleanery.plans.selection import Scope, Selection
from gleanery.schema import NODE_SCHEMA, NODE_TYPES
from gleanery.sources import datasource
from gleanery.sources.archive import ArchiveReader
from gleanery.sources.client import SessionFactory
from gleanery.sources.options import (
    ENDPOINT_OPTIONS,
    SCOPE_OPTIONS,
    Endpoint,
    validate_options,
    scope_to_options,
    scope_from_options,
)
from gleanery.workspace import Output


class RecordReader(Protocol):
    """Reads the records that a repository would return for a request."""

    def read(self, scope: Scope, with_content: bool, limit: int | None) -> DataFrame:
        """Return the records in `scope`. `with_content` and `limit` are pushdown hints."""


class SourceTable:
    """A read-only table defined by a record reader, a default scope and column bindings.

    Without `bindings`, the table exposes the reader's columns, which are named after the nodes.
    """

    def __init__(
        self,
        reader: RecordReader,
        default_scope: Scope,
        bindings: Iterable | None = None,
    ):
        self.reader = reader
        self.defaults = default_scope
        self.bindings = None if bindings is None else validate_bindings(bindings)

    def scan(
        self, columns: Sequence[str] | None = None, limit: int | None = None, **filters
    ) -> DataFrame:
        """Return the rows matching `filters`, which are passed to `Selection`.

        Filters are pushed down to the request and then applied exactly to the result. If none of
        `columns` maps to the content, only headers are requested from a live repository. `limit`
        is pushed down to the reader unless a filter could still drop rows.
        """
        selection = Selection(**filters)
        column_to_node = {node: node for node in NODE_TYPES}
        if self.bindings is not None:
            column_to_node = {
                binding.column_name: binding.node for binding in self.bindings
            }
        with_content = any(
            column_to_node.get(name) == "content" for name in columns or column_to_node
        )
        can_push_limit = filters.keys() <= {"metadataprefix"}
        scope = selection.narrow(self.defaults, isinstance(self.reader, _StoredReader))
        df = self.reader.read(scope, with_content, limit if can_push_limit else None)
        df = df.filter(selection.condition())
        if self.bindings is not None:
            df = bind_columns(df, self.bindings)
        if columns is not None:
            df = df.select(*map(quoted, columns))
        return df if limit is None else df.limit(limit)

    def create_view(self, name: str, **scan_kwargs) -> None:
        """Register a scan of the table as a temporary view."""
        self.scan(**scan_kwargs).createOrReplaceTempView(quoted(name))


def repository_table(
    spark: SparkSession,
    options: Mapping[str, object],
    bindings: Iterable | None = None,
    session_factory: SessionFactory = requests.Session,
) -> SourceTable:
    """Create a table over a live repository. See `gleanery.sources.datasource` for the options."""
    allowed = (*datasource.READER_OPTIONS, *SCOPE_OPTIONS)
    validated = validate_options(options, allowed, required=["url", "metadataprefix"])
    Endpoint.from_options(validated)
    reader_options = {
        name: value for name, value in validated.items() if name not in SCOPE_OPTIONS
    }
    return SourceTable(
        _LiveReader(spark, reader_options, session_factory),
        scope_from_options(validated),
        bindings,
    )


def defined_table(
    name: str,
    sources_df: DataFrame,
    endpoints_df: DataFrame,
    options: Mapping[str, object] | None = None,
    session_factory: SessionFactory = requests.Session,
) -> SourceTable:
    """Create a `repository_table` for the named source, merging `options` over its stored ones."""
    matched_df = sources_df.filter(sources_df.source_name == name)
    row = matched_df.join(
        endpoints_df.select("repo", *ENDPOINT_OPTIONS), "repo", "left"
    ).first()
    if row is None:
        raise DefinitionError(f"there is no source {name!r}")
    source_options = {
        option: row[option]
        for option in (*ENDPOINT_OPTIONS, "metadataprefix", "setspec")
    }
    source_options |= {
        "from": row.from_date,
        "until": row.until_date,
        **(options or {}),
    }
    return repository_table(
        sources_df.sparkSession, source_options, row.bindings or [], session_factory
    )


def archive_table(
    responses_df: DataFrame,
    options: Mapping[str, object],
    bindings: Iterable | None = None,
    output: Output | None = None,
    strict: bool = False,
) -> SourceTable:
    """Create a table over archived pages, optionally filtered by the `repo` option.

    The table reads header listings if `bindings` omits the content, and record listings otherwise.
    """
    responses_df, scope = _apply_options(responses_df, options)
    output = output or Output(responses_df.sparkSession, "scan")
    bindings = None if bindings is None else validate_bindings(bindings)
    has_content = bindings is None or any(
        binding.node == "content" for binding in bindings
    )
    reader = ArchiveReader(responses_df, output, strict, Scope().verb(has_content))
    return SourceTable(reader, scope, bindings)


def stored_table(
    records_df: DataFrame,
    options: Mapping[str, object],
    bindings: Iterable | None = None,
) -> SourceTable:
    """Create a table over already parsed records. Accepts the same options as `archive_table`."""
    records_df, scope = _apply_options(records_df, options)
    return SourceTable(_StoredReader(records_df), scope, bindings)


def _apply_options(
    df: DataFrame, options: Mapping[str, object]
) -> tuple[DataFrame, Scope]:
    validated = validate_options(
        options, ("repo", *SCOPE_OPTIONS), required=["metadataprefix"]
    )
    return (
        df.filter(df.repo == validated["repo"]) if "repo" in validated else df
    ), scope_from_options(validated)


@dataclass(frozen=True)
class _LiveReader:
    spark: SparkSession
    options: dict[str, str]
    session_factory: SessionFactory

    def read(self, scope: Scope, with_content: bool, limit: int | None) -> DataFrame:
        datasource.register(self.spark, self.session_factory)
        options = (
            self.options
            | scope_to_options(scope)
            | ({"max_records": limit} if limit else {})
        )
        read_schema = StructType(
            [node for node in NODE_SCHEMA if with_content or node.name != "content"]
        )
        df = (
            self.spark.read.format(datasource.FORMAT)
            .schema(read_schema)
            .options(**options)
            .load()
        )
        return df.to(NODE_SCHEMA)


@dataclass(frozen=True)
class _StoredReader:
    records: DataFrame

    def read(self, scope: Scope, with_content: bool, limit: int | None) -> DataFrame:
        matches_format = self.records.metadataprefix == scope.metadataprefix
        return self.records.filter(matches_format & scope.covers())
