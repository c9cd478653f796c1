"""Jobs that join delivered records to subscriptions, holdings and source definitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.datestamps import DatetimeLike, format_datestamp_value
from gleanery.operators.lookups import with_record_state
from gleanery.operators.set_joins import count_contained, join_contained, join_scopes
from gleanery.operators.versions import deduplicate_deliveries
from gleanery.schema import DUBLIN_CORE
from gleanery.sources.tables import read_table

_CONTAINMENT_CONDITION = """f.repo = s.repo AND list_has_all(s.set_list, f.setspec)
    AND list_count(f.setspec) = len(f.setspec)"""


def join_set_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed row to the subscriptions whose `set_list` contains all of its sets."""
    feed = read_table(spark, data_dir, "record_feed")
    joined = join_contained(feed, read_table(spark, data_dir, "subscriptions"))
    return joined.select("subscription_id", "feed_id", "repo", "identifier", "setspec")


JOIN_SET_CONTAINMENT_SQL = f"""
SELECT subscription_id, feed_id, f.repo, identifier, setspec
FROM record_feed f JOIN subscriptions s ON {_CONTAINMENT_CONDITION}
"""


def join_correlated_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each subscription row, count the feed rows whose sets are all in its `set_list`."""
    feed = read_table(spark, data_dir, "record_feed")
    counts = count_contained(feed, read_table(spark, data_dir, "subscriptions"))
    return counts.select("subscription_id", "repo", "n_rows")


JOIN_CORRELATED_COUNT_SQL = f"""
SELECT subscription_id, repo, (SELECT count(*) FROM record_feed f WHERE {_CONTAINMENT_CONDITION}) AS n_rows
FROM subscriptions s
"""


def join_local(
    spark: SparkSession, data_dir: str, *, metadataprefix: str = DUBLIN_CORE
) -> DataFrame:
    """Label each library holding with its record's state: live, deleted or missing."""
    holdings = read_table(spark, data_dir, "holdings")
    return with_record_state(
        holdings, read_table(spark, data_dir, "record_feed"), metadataprefix
    )


JOIN_LOCAL_SQL = """
SELECT h.*, datestamp, setspec,
       CASE WHEN status THEN 'deleted' WHEN NOT status THEN 'live'
            ELSE 'missing' END AS record_state
FROM holdings h LEFT JOIN (
    FROM record_feed WHERE metadataprefix = 'oai_dc' AND datestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo, identifier ORDER BY datestamp DESC, feed_id DESC) = 1
) USING (repo, identifier)
"""


def scan_scoped(
    spark: SparkSession, data_dir: str, *, since: DatetimeLike = "2024-02-01"
) -> DataFrame:
    """Scan every source with its own set and date range, then with `since` as its lower bound.

    A query's bound replaces the source's, so 'override' can return more rows than 'default'.
    """
    is_override = F.col("scan_kind") == "override"
    scans = (
        read_table(spark, data_dir, "source_tables")
        .withColumn("scan_kind", F.explode(F.lit(["default", "override"])))
        .withColumn(
            "from_date",
            F.when(is_override, format_datestamp_value(since)).otherwise(
                F.col("from_date")
            ),
        )
    )
    feed = read_table(spark, data_dir, "record_feed")
    deliveries = deduplicate_deliveries(
        feed, "repo", "metadataprefix", "identifier", "datestamp", "setspec"
    )
    joined = join_scopes(deliveries, scans)
    return joined.select(
        "source_name", "scan_kind", "feed_id", "identifier", "datestamp"
    )
