"""Summary statistics for the raw feed: row counts, payload sizes and arrival delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.xml import check_document
from gleanery.operators.versions import has_key_and_datestamp
from gleanery.schema import ITEM_KEY, RECORD_KEY

_LISTING = ["repo", "metadataprefix"]
# 2^15 registers give a 0.6% standard error and near-exact counts up to a few thousand.
_HLL_PRECISION = 15
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1_000


def feed_totals(feed: DataFrame) -> DataFrame:
    """Return a single row of total, live, deleted and data quality counts for the feed."""
    return feed.withColumn("xml", check_document(F.col("content"))).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("status")).alias("n_live"),
        F.count_if("status").alias("n_deleted"),
        F.count_if(F.col("setspec").isNull() | (F.size("setspec") == 0)).alias(
            "n_without_sets"
        ),
        F.count_if(F.col("identifier").isNull()).alias("n_without_identifier"),
        F.count_if(F.col("datestamp").isNull()).alias("n_without_datestamp"),
        F.count_if("xml.is_document").alias("n_documents"),
    )


def listing_summaries(feed: DataFrame) -> DataFrame:
    """Summarize rows, tombstones, identifiers, time span and sets per repository and format."""
    stats = feed.groupBy(*_LISTING).agg(
        F.count("*").alias("n_rows"),
        F.count_if("status").alias("n_deleted"),
        F.count_distinct("identifier").alias("n_identifiers"),
        F.min("datestamp").alias("first_datestamp"),
        F.max("datestamp").alias("last_datestamp"),
    )
    # Deduplicate first so that collect_list buffers only the names that appear in the output.
    set_names = (
        feed.select(*_LISTING, F.explode("setspec").alias("name")).dropna().distinct()
    )
    sets_per_listing = set_names.groupBy(*_LISTING).agg(
        F.array_join(F.sort_array(F.collect_list("name")), ", ").alias("set_names")
    )
    return stats.join(sets_per_listing, _LISTING, "left")


def arrival_delays(feed: DataFrame) -> DataFrame:
    """Summarize the delay between each change's datestamp and first fetch, per repository."""
    delay = F.col("delay")
    day = F.expr("INTERVAL 1 DAY")
    changes = (
        feed.filter(has_key_and_datestamp())
        .groupBy(*RECORD_KEY, "datestamp")
        .agg((F.min("fetched_at") - F.col("datestamp")).alias("delay"))
    )
    return changes.groupBy("repo").agg(
        F.count("*").alias("n_changes"),
        F.count_if(delay < 0 * day).alias("n_future"),
        F.count_if(delay > day).alias("n_over_day"),
        F.count_if(delay > 7 * day).alias("n_over_week"),
        F.max(F.when(delay >= 0 * day, delay))
        .cast("bigint")
        .alias("max_delay_seconds"),
    )


def estimate_changed_items(feed: DataFrame) -> DataFrame:
    """Estimate distinct items (`approx_items`) by repository and month, by repository and overall.

    One HyperLogLog sketch is built per repository and month; the rollup merges those sketches.
    """
    month = F.trunc(F.col("datestamp").cast("date"), "month").alias("change_month")
    return (
        feed.filter(has_key_and_datestamp())
        .groupBy("repo", month)
        .agg(F.hll_sketch_agg(F.xxhash64(*ITEM_KEY), _HLL_PRECISION).alias("items"))
        .rollup("repo", "change_month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("items")).alias("approx_items"))
    )


def estimate_payload_sizes(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return payload count, max size and approximate size percentiles per repository and format."""
    size_bytes = F.octet_length("content").cast("bigint")
    quantiles = F.percentile_approx(
        size_bytes, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        feed.filter(F.col("content").isNotNull())
        .groupBy(*_LISTING)
        .agg(
            F.count("*").alias("n_rows"),
            F.max(size_bytes).alias("max_bytes"),
            *(quantiles[i].alias(f"p{p}_bytes") for i, p in enumerate(percentiles)),
        )
    )
