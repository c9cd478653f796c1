"""Jobs that list repository metadata and audit records against it."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.discovery import Discovery, check_claims
from gleanery.operators.versions import deduplicate_deliveries
from gleanery.schema import IDENTIFY, LIST_FORMATS, LIST_SETS
from gleanery.sources.tables import read_table
from gleanery.workspace import Output

_ALL_LISTINGS_SQL = """
WITH names AS (SELECT repo FROM repository_names UNION ALL SELECT NULL)
SELECT repo, 'identity' AS kind, name, description AS detail
FROM names, LATERAL repository_identity(names.repo)
UNION ALL
SELECT repo, 'set', setspec, setname FROM names, LATERAL repository_sets(names.repo)
UNION ALL
SELECT repo, 'format', metadataprefix, schema FROM names, LATERAL repository_formats(names.repo)
"""


def _discover(
    spark: SparkSession, data_dir: str, verb: str, out_dir: str | None
) -> Discovery:
    discovery = Discovery(read_table(spark, data_dir, "discovery_responses"), [verb])
    Output(spark, "discovery", out_dir).report(
        "failed_repositories", discovery.failures()
    )
    return discovery


def identify(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """List each repository's Identify properties, and report failed repositories."""
    return _discover(spark, data_dir, IDENTIFY, out_dir).identity()


def list_sets(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """List each repository's sets across all pages, and report incomplete listings."""
    return _discover(spark, data_dir, LIST_SETS, out_dir).sets()


def list_metadata_formats(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """List each repository's metadata formats, and report failed repositories."""
    return _discover(spark, data_dir, LIST_FORMATS, out_dir).formats()


def discovery_udtf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three discovery table functions and call them in SQL for every endpoint."""
    discovery = Discovery(read_table(spark, data_dir, "discovery_responses"))
    discovery.register_functions(read_table(spark, data_dir, "endpoints"))
    return spark.sql(_ALL_LISTINGS_SQL)


def audit_repository_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered records that contradict their repository's Identify response."""
    discovery = Discovery(
        read_table(spark, data_dir, "discovery_responses"), [IDENTIFY]
    )
    feed = read_table(spark, data_dir, "record_feed")
    deliveries = deduplicate_deliveries(feed, "repo", "datestamp", "status")
    return check_claims(discovery.claims(), deliveries)
