"""Jobs that validate and flatten the XML payloads of delivered records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.xml import check_document, select_paths
from gleanery.operators.catalog import parse_dublin_core_columns, explode_marc_fields
from gleanery.operators.versions import deduplicate_deliveries
from gleanery.schema import DUBLIN_CORE, ITEM_KEY, MARC
from gleanery.sources.tables import read_for_parsing, read_table

NAMESPACES = {"dc": "http://ns.example/dc/elements/1.1/"}
FIRST_MATCH_PATHS = {
    "first_title": "//dc:title/text()",
    "first_date": "//dc:date/text()",
}
ALL_MATCH_PATHS = {"subjects": "//dc:subject/text()"}


def extract_xpath(
    spark: SparkSession,
    data_dir: str,
    *,
    first_of: Mapping[str, str] = FIRST_MATCH_PATHS,
    all_of: Mapping[str, str] = ALL_MATCH_PATHS,
    namespaces: Mapping[str, str] = NAMESPACES,
    metadataprefix: str = DUBLIN_CORE,
) -> DataFrame:
    """Extract the first or all matches of namespace-aware XPath expressions from each payload."""
    feed = read_for_parsing(spark, data_dir, "record_feed")
    matches = select_paths(F.col("content"), {**first_of, **all_of}, namespaces)
    extracted = feed.filter(F.col("metadataprefix") == metadataprefix).withColumn(
        "found", matches
    )
    return extracted.select(
        "feed_id",
        *(F.get(F.col("found")[name], 0).alias(name) for name in first_of),
        *(F.col("found")[name].alias(name) for name in all_of),
    )


def validate_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each payload is a single well-formed XML document and whether it has a DOCTYPE."""
    feed = read_for_parsing(spark, data_dir, "record_feed")
    return feed.withColumn("xml", check_document(F.col("content"))).select(
        "feed_id", "xml.*"
    )


def flatten_dublin_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid Dublin Core payload into one array column per element."""
    feed = read_table(spark, data_dir, "record_feed").filter(
        F.col("metadataprefix") == DUBLIN_CORE
    )
    return parse_dublin_core_columns(deduplicate_deliveries(feed, *ITEM_KEY, "content"))


def flatten_marc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid MARC payload into one row per control field or subfield."""
    feed = read_table(spark, data_dir, "record_feed").filter(
        F.col("metadataprefix") == MARC
    )
    return explode_marc_fields(deduplicate_deliveries(feed, "content"))
