"""Publish targets as named SQL views, with one view per source for a multi-source target.

Each view is refreshed when its target commits. With a `schema`, the view is persisted in the
catalog and is visible to other sessions. Without one, it is a temporary view whose name may contain
any characters and is quoted as a single identifier, like `Maps / 2024`. Spark's catalog rejects
such names, so even with a schema they fall back to a temporary view, like `library.Maps / 2024`.
"""

import hashlib
import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import quoted
from gleanery.harvest.target import Target
from gleanery.schema import NODE_TYPES

log = logging.getLogger(__name__)


def has_valid_column_names() -> Column:
    """Check that a source's column names are non-null, non-empty and unique, ignoring case."""
    names = F.transform("bindings.column_name", lambda name: F.lower(name))
    valid_names = F.array_distinct(F.filter(names, lambda name: name != ""))
    return F.array_size(valid_names).eqNullSafe(F.array_size(names))


def publish_table(target: Target, name: str, schema: str | None = None) -> None:
    """Publish `target` as a view once it exists, and refresh the view after each commit."""

    def refresh_view(key: list[str], version_cols: list[str]) -> None:
        if _is_in_catalog(name, schema):
            _create_view(
                target.spark, name, schema, _current_rows_sql(target, key, version_cols)
            )
        else:
            target.read().createOrReplaceTempView(_qualified_name(name, schema))

    if schema:
        target.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
    target.watch(refresh_view)


def publish_sources(
    target: Target, sources: DataFrame, schema: str | None = None
) -> None:
    """Create a view of each source's rows in `target`, using the source's name and column names.

    Columns without a known node are null. Spark identifiers are case-insensitive, so when source
    names differ only by case, the later ones get an underscore suffix.
    """
    base_view = f"harvested_{hashlib.sha256(target.path.encode()).hexdigest()[:16]}"
    publish_table(target, base_view, schema)
    used_names = set()
    definitions = sources.select("source_name", "bindings").orderBy("source_name")
    for source, bindings in definitions.toLocalIterator():
        view_name = source
        while view_name.lower() in used_names:
            view_name += "_"
            log.warning("the table of source %r is named %r", source, view_name)
        used_names.add(view_name.lower())
        columns = ", ".join(
            f"{node if node in NODE_TYPES else 'string(NULL)'} AS {quoted(column)}"
            for column, _, node in bindings
        )
        # Views cannot be parameterized, so hex-encode the source name to avoid escaping it.
        source_filter = f"source_name = string(X'{source.encode().hex()}')"
        query = f"SELECT {columns} FROM {_qualified_name(base_view, schema)} WHERE {source_filter}"
        _create_view(target.spark, view_name, schema, query)


def profile_columns(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute `n_rows`, `n_filled` and, except for content, `n_distinct` for each source column.

    All sources are profiled in a single pass over `records`, without shuffling payloads.
    """
    header_nodes = [node for node in NODE_TYPES if node != "content"]
    flagged_df = records.withColumn(
        "content", F.when(F.col("content").isNotNull(), True)
    )
    counts = flagged_df.groupBy("source_name").agg(
        F.count("*").alias("n_rows"),
        _build_node_map({node: F.count(node) for node in NODE_TYPES}).alias("filled"),
        _build_node_map({node: F.count_distinct(node) for node in header_nodes}).alias(
            "different"
        ),
    )
    columns = sources.select(
        "source_name", F.posexplode("bindings").alias("index", "binding")
    )
    return columns.join(counts, "source_name", "left").selectExpr(
        "source_name",
        "index + 1 AS column_no",
        "binding.column_name",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(filled[binding.node], 0) AS n_filled",
        "if(binding.node = 'content', NULL, coalesce(different[binding.node], 0)) AS n_distinct",
    )


def _build_node_map(values: dict[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))


def _is_in_catalog(name: str, schema: str | None) -> bool:
    return bool(schema and re.fullmatch(r"\w+", name, re.ASCII))


def _qualified_name(name: str, schema: str | None) -> str:
    if _is_in_catalog(name, schema):
        return f"{quoted(schema)}.{quoted(name)}"
    return quoted(f"{schema}.{name}" if schema else name)


def _create_view(
    spark: SparkSession, name: str, schema: str | None, query: str
) -> None:
    view_type = "VIEW" if _is_in_catalog(name, schema) else "TEMPORARY VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {_qualified_name(name, schema)} AS {query}"
    )


def _current_rows_sql(target: Target, key: list[str], version_cols: list[str]) -> str:
    """Build the SQL equivalent of `Target.read` for use in a persistent view."""
    layers = [f"parquet.{quoted(folder)}" for folder in target.data_folders()]
    if not layers:
        return f"SELECT inline(CAST(array() AS array<struct<{target.read().schema.toDDL()}>>))"
    if not key or len(layers) == 1:
        return " UNION ALL ".join(f"SELECT * FROM {layer}" for layer in layers)
    layer_queries = (
        f"SELECT *, {index} AS _layer FROM {layer}"
        for index, layer in enumerate(layers)
    )
    order_by = ", ".join(f"{quoted(name)} DESC" for name in [*version_cols, "_layer"])
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, key))} ORDER BY {order_by})"
    ranked_query = (
        f"SELECT *, {rank_expr} AS _rank FROM ({' UNION ALL '.join(layer_queries)})"
    )
    return f"SELECT * EXCEPT (_layer, _rank) FROM ({ranked_query}) WHERE _rank = 1"
