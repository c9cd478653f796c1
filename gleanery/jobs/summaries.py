"""Jobs that aggregate, rank and sort the record feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators import summaries
from gleanery.operators.ordering import (
    apply_to_ordered_groups,
    add_distributed_row_number,
    top_distinct,
)
from gleanery.operators.versions import deduplicate_deliveries, has_key_and_datestamp
from gleanery.schema import RECORD_KEY
from gleanery.sources.tables import read_for_parsing, read_table


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows: total, non-deleted, deleted, incomplete, and those with an XML document."""
    return summaries.feed_totals(read_for_parsing(spark, data_dir, "record_feed"))


def group_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row counts, deletions, datestamp range and sets per repository and format."""
    return summaries.listing_summaries(read_table(spark, data_dir, "record_feed"))


GROUP_RECORDS_SQL = """
SELECT repo, metadataprefix, count(*) AS n_rows, count(*) FILTER (status) AS n_deleted,
       count(DISTINCT identifier) AS n_identifiers,
       min(datestamp) AS first_datestamp, max(datestamp) AS last_datestamp,
       list_aggregate(list_sort(list_distinct(flatten(list(setspec)))), 'string_agg', ', ')
           AS set_names
FROM record_feed GROUP BY repo, metadataprefix
"""


def number_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each repository's deliveries in arrival order."""
    feed = read_table(spark, data_dir, "record_feed")
    numbered = apply_to_ordered_groups(
        feed.select("feed_id", "repo", "identifier", "fetched_at"),
        ["repo"],
        lambda df, add_row_number: add_row_number(
            df.distinct(), ["fetched_at", "feed_id"]
        ),
    )
    return numbered.withColumnRenamed("position", "arrival_no")


NUMBER_RECORDS_SQL = """
SELECT *, row_number() OVER (PARTITION BY repo ORDER BY fetched_at, feed_id) AS arrival_no
FROM (SELECT DISTINCT feed_id, repo, identifier, fetched_at FROM record_feed)
"""


def sort_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all deliveries by identifier (binary collation), then by datestamp descending."""
    feed = read_table(spark, data_dir, "record_feed")
    deliveries = deduplicate_deliveries(feed, "identifier", "datestamp")
    order_by = [
        F.asc_nulls_last("identifier"),
        F.desc_nulls_first("datestamp"),
        "feed_id",
    ]
    return add_distributed_row_number(deliveries, [], order_by).withColumnRenamed(
        "position", "sort_no"
    )


SORT_BINARY_SQL = """
SELECT *, row_number() OVER (
    ORDER BY identifier NULLS LAST, datestamp DESC NULLS FIRST, feed_id) AS sort_no
FROM (SELECT DISTINCT feed_id, identifier, datestamp FROM record_feed)
"""


def top_k(spark: SparkSession, data_dir: str, *, count: int = 100) -> DataFrame:
    """Return the latest `count` changes to non-deleted records, excluding future-dated ones."""
    is_valid = has_key_and_datestamp() & (F.col("datestamp") <= F.col("fetched_at"))
    active = read_table(spark, data_dir, "record_feed").filter(
        ~F.col("status") & is_valid
    )
    changes = active.select("feed_id", *RECORD_KEY, "datestamp")
    latest = top_distinct(
        changes, [F.desc("datestamp"), "identifier", "feed_id"], count
    )
    return latest.select("rank_no", *changes.columns)


TOP_K_SQL = """
SELECT (row_number() OVER (ORDER BY datestamp DESC, identifier, feed_id))::INTEGER AS rank_no, *
FROM (
    SELECT DISTINCT feed_id, repo, metadataprefix, identifier, datestamp FROM record_feed
    WHERE NOT status AND identifier IS NOT NULL AND datestamp <= fetched_at
) QUALIFY rank_no <= 100
"""


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays per repository to help choose the harvest lookback window."""
    return summaries.arrival_delays(read_table(spark, data_dir, "record_feed"))


LATE_RECORD_REPORT_SQL = """
SELECT repo, count(*) AS n_changes, count(*) FILTER (micros < 0) AS n_future,
       count(*) FILTER (micros > 86400000000) AS n_over_day,
       count(*) FILTER (micros > 7 * 86400000000) AS n_over_week,
       max(micros) FILTER (micros >= 0) // 1000000 AS max_delay_seconds
FROM (
    SELECT repo, epoch_us(min(fetched_at)) - epoch_us(datestamp) AS micros FROM record_feed
    WHERE identifier IS NOT NULL AND datestamp IS NOT NULL
    GROUP BY repo, metadataprefix, identifier, datestamp
) GROUP BY repo
"""


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed items per repository and month, per repository, and overall."""
    return summaries.estimate_changed_items(read_table(spark, data_dir, "record_feed"))


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and extreme payload sizes per repository and format, in bytes."""
    return summaries.estimate_payload_sizes(read_table(spark, data_dir, "record_feed"))
