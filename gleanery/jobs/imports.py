"""Jobs that import repositories and their sets as tables with six standard columns.

Each job exposes its tables through the SQL table function named by `function`, so several imports
can coexist, and reports any skipped repositories.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.discovery import Discovery
from gleanery.operators.imports import ImportedTables, Importer
from gleanery.operators.pages import (
    LOCATED_RECORD_COLUMNS,
    deduplicate_responses,
    explode_page_records,
    read_record_pages,
)
from gleanery.operators.versions import deduplicate_deliveries
from gleanery.schema import (
    DUBLIN_CORE,
    LIST_FORMATS,
    LIST_RECORDS,
    LIST_SETS,
    MARC,
    RECORD_COLUMNS,
)
from gleanery.sources.tables import read_for_parsing, read_table
from gleanery.workspace import Output, stage


def _create_importer(
    df: DataFrame,
    data_dir: str,
    metadataprefix: str,
    verbs: Sequence[str],
    output: Output,
) -> Importer:
    responses = read_table(df.sparkSession, data_dir, "discovery_responses")
    importer = Importer(Discovery(responses, verbs), {"metadataprefix": metadataprefix})
    output.report("skipped_repositories", importer.problems(expected=df))
    return importer


def _import_sets(
    spark: SparkSession,
    data_dir: str,
    metadataprefix: str,
    output: Output,
    only: Sequence[str] | None = None,
    without: Sequence[str] = (),
) -> ImportedTables:
    feed = read_table(spark, data_dir, "record_feed")
    feed = feed.filter(F.col("metadataprefix") == metadataprefix)
    verbs = [LIST_FORMATS, LIST_SETS] if only is None else [LIST_FORMATS]
    importer = _create_importer(feed, data_dir, metadataprefix, verbs, output)
    return importer.sets(deduplicate_deliveries(feed, *RECORD_COLUMNS), only, without)


def import_repository(
    spark: SparkSession,
    data_dir: str,
    *,
    metadataprefix: str = DUBLIN_CORE,
    function: str = "repository_table",
    out_dir: str | None = None,
) -> DataFrame:
    """Store each repository's archived records, queryable as `<function>('<repo>_repository')`.

    Only the pages of imported repositories are parsed, and only once: queries read the stored rows.
    """
    list_responses = read_for_parsing(spark, data_dir, "responses").filter(
        (F.col("verb") == LIST_RECORDS) & (F.col("metadataprefix") == metadataprefix)
    )
    output = Output(spark, "import_repository", out_dir)
    importer = _create_importer(
        list_responses, data_dir, metadataprefix, [LIST_FORMATS], output
    )
    pages = deduplicate_responses(
        list_responses.join(importer.repository_names(), "repo", "left_semi")
    )
    records = stage(
        explode_page_records(read_record_pages(pages)).select(*LOCATED_RECORD_COLUMNS),
        "records",
    )
    tables = importer.repositories(records).stored(output)
    tables.register_function(function)
    return tables.rows.drop("repo")


def import_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    metadataprefix: str = DUBLIN_CORE,
    function: str = "set_table",
    out_dir: str | None = None,
) -> DataFrame:
    """Write a table for every declared set, queryable as `<function>('<set>', '<repo>')`."""
    output = Output(spark, "import_sets", out_dir)
    tables = _import_sets(spark, data_dir, metadataprefix, output).stored(output)
    tables.register_function(function)
    return tables.rows


def import_sets_limit_to(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = ("type:book", "open_access", "no_such_set"),
    metadataprefix: str = DUBLIN_CORE,
    function: str = "listed_set_table",
    out_dir: str | None = None,
) -> DataFrame:
    """Expose only `sets`, declared or not, through `function`, and return each table's size."""
    output = Output(spark, "import_sets_limit_to", out_dir)
    tables = _import_sets(spark, data_dir, metadataprefix, output, only=sets)
    tables.register_function(function)
    return tables.sizes()


def import_sets_except(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = ("type", "type:book", "open_access"),
    metadataprefix: str = MARC,
    function: str = "other_set_table",
    out_dir: str | None = None,
) -> DataFrame:
    """Expose all declared sets except `sets` through `function`, and return each table's size."""
    output = Output(spark, "import_sets_except", out_dir)
    tables = _import_sets(spark, data_dir, metadataprefix, output, without=sets)
    tables.register_function(function)
    return tables.sizes()
