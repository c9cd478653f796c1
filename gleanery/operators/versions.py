"""Derive record versions and current state from a feed of deliveries.

A feed can contain duplicate rows, redelivered or out-of-order versions, and different versions with
the same datestamp. Deliveries are ordered by `datestamp`, with `feed_id` as the tiebreaker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.datestamps import DatetimeLike, moment_literal
from gleanery.functions.payloads import DUBLIN_CORE_ELEMENTS, parse_dublin_core
from gleanery.operators.ordering import latest_per_group, deduplicate_by_key
from gleanery.schema import DUBLIN_CORE, RECORD_KEY, VERSION_ORDER


def has_key_and_datestamp() -> Column:
    """Return a predicate for rows where both `identifier` and `datestamp` are non-null."""
    return F.col("identifier").isNotNull() & F.col("datestamp").isNotNull()


def deduplicate_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Select `feed_id` and `columns` once per ID. Rows sharing an ID are assumed identical."""
    return deduplicate_by_key(feed.select("feed_id", *columns), "feed_id")


def versions(feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each record and datestamp."""
    return latest_per_group(
        feed.filter(has_key_and_datestamp()), [*RECORD_KEY, "datestamp"], ["feed_id"]
    )


def latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each record, including tombstones."""
    return latest_per_group(
        feed.filter(has_key_and_datestamp()), RECORD_KEY, VERSION_ORDER
    )


def live_records(feed: DataFrame, *formats: str) -> DataFrame:
    """Return each record's latest version unless deleted, optionally filtered to `formats`."""
    filtered = feed.filter(F.col("metadataprefix").isin(*formats)) if formats else feed
    return latest_versions(filtered).filter(~F.col("status"))


def deliveries_as_of(feed: DataFrame, as_of: DatetimeLike) -> DataFrame:
    """Return deliveries whose `datestamp` and `fetched_at` are both before `as_of`."""
    cutoff = moment_literal(as_of)
    return feed.filter((F.col("fetched_at") < cutoff) & (F.col("datestamp") < cutoff))


def live_dublin_core(
    feed: DataFrame, elements: Sequence[str] = DUBLIN_CORE_ELEMENTS
) -> DataFrame:
    """Return live Dublin Core records with valid payloads, parsing `elements` into the `dc` struct.

    Superseded versions are dropped first, so they are never parsed.
    """
    records = live_records(feed, DUBLIN_CORE)
    parsed = records.withColumn("dc", parse_dublin_core(F.col("content"), elements))
    return parsed.filter(F.col("dc").isNotNull()).drop("content")
