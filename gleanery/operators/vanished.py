"""Detect records that a repository deleted without publishing a tombstone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.datestamps import parse_datestamp
from gleanery.functions.protocol import get_request_argument
from gleanery.operators.chains import COMPLETE, follow_chains
from gleanery.operators.pages import explode_page_records, read_record_pages
from gleanery.operators.ranges import with_range_max
from gleanery.schema import LISTING_VERBS, RECORD_KEY
from gleanery.workspace import stage


def vanished_records(stored_records: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile live stored records against listings, returning a `verdict` for each record.

    A record should appear in the latest complete listing that has no set filter and whose date
    range contains its datestamp; `first_response_id` identifies that listing. The verdict is
    'unchecked' if there is no such listing, 'listed' if the record appears in it, 'changed' if any
    usable page has it with a later datestamp (explaining its absence), and 'vanished' otherwise.
    """
    pages = stage(
        read_record_pages(responses, with_content=False).drop("body"), "headers"
    )
    chain_steps = follow_chains(pages.filter(F.col("verb").isin(*LISTING_VERBS)))
    is_full_listing = (F.col("end_state") == COMPLETE) & ~F.col("first_request").rlike(
        "(^|&)set="
    )
    page_ranges = chain_steps.filter(is_full_listing).select(
        "first_response_id",
        "response_id",
        _parse_request_bound("from").alias("range_start"),
        _parse_request_bound("until").alias("range_end"),
    )
    listing_pages = stage(page_ranges.dropna(), "listings")
    listings = listing_pages.filter("response_id = first_response_id").join(
        pages.select("response_id", "repo", "metadataprefix"), "response_id"
    )
    live = stored_records.filter(~F.col("status")).select(*RECORD_KEY, "datestamp")
    expected = with_range_max(
        live, listings, ["repo", "metadataprefix"], "first_response_id"
    )

    entries = explode_page_records(pages)
    join_keys = ["first_response_id", "identifier"]
    entry_counts = (
        entries.join(listing_pages, "response_id").groupBy(*join_keys).count()
    )
    latest = entries.groupBy(*RECORD_KEY).agg(F.max("datestamp").alias("newest"))
    verdict = (
        F.when(F.col("first_response_id").isNull(), "unchecked")
        .when(F.col("count") > 0, "listed")
        .when(F.col("newest") > F.col("datestamp"), "changed")
        .otherwise("vanished")
    )
    joined = expected.join(entry_counts, join_keys, "left").join(
        latest, list(RECORD_KEY), "left"
    )
    return joined.select(
        *RECORD_KEY, "datestamp", verdict.alias("verdict"), "first_response_id"
    )


def _parse_request_bound(bound: str) -> Column:
    # Escape "+" because Spark uses form decoding, which would turn it into a space.
    encoded = F.replace(
        get_request_argument(F.col("first_request"), bound), F.lit("+"), F.lit("%2B")
    )
    return parse_datestamp(F.try_url_decode(encoded))
