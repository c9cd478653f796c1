"""Match a library's local tables against harvested records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.datestamps import parse_datestamp
from gleanery.functions.protocol import build_record_request
from gleanery.operators.ordering import latest_per_group
from gleanery.operators.pages import read_record_pages
from gleanery.operators.skew import lookup_join
from gleanery.operators.versions import has_key_and_datestamp, latest_versions
from gleanery.plans.requests import build_record_requests
from gleanery.schema import ITEM_KEY, RECORD_KEY
from gleanery.sources.archive import PageSource


def fetch_records(keys: DataFrame, source: PageSource) -> DataFrame:
    """Return each (repo, identifier, metadataprefix) row in `keys` with its record and `outcome`.

    The outcome is 'found' (including tombstones), 'not_found', 'failed' or 'not_fetched'. Each
    record is requested and parsed once, even if its key is duplicated.
    """
    entry = F.get("entries", 0)
    outcome = F.when(~F.col("usable"), "failed").when(entry.isNull(), "not_found")
    results = read_record_pages(
        source.single_pages(build_record_requests(keys))
    ).select(
        "repo",
        "request",
        outcome.otherwise("found").alias("outcome"),
        "response_id",
        parse_datestamp(entry.raw_datestamp).alias("datestamp"),
        *(entry[name].alias(name) for name in ("setspec", "status", "content")),
    )
    request = build_record_request(F.col("identifier"), F.col("metadataprefix"))
    joined = lookup_join(
        keys.withColumn("request", request), results, ["repo", "request"], "left"
    )
    return joined.drop("request").fillna({"outcome": "not_fetched"})


def with_record_state(
    items: DataFrame, feed: DataFrame, metadataprefix: str
) -> DataFrame:
    """Enrich `items` with each record's latest `datestamp`, `setspec` and `record_state`.

    The state is 'live', 'deleted' or, if the feed lacks the record in this format, 'missing'.
    """
    state = F.when(F.col("status"), "deleted").otherwise("live").alias("record_state")
    records = latest_versions(feed.filter(F.col("metadataprefix") == metadataprefix))
    states = records.select(*ITEM_KEY, "datestamp", "setspec", state)
    return lookup_join(items, states, ITEM_KEY, "left").fillna(
        {"record_state": "missing"}
    )


def sync_actions(headers: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare archived header listings with the stored rows and return a sync action per record.

    `sync_action` is 'fetch_new', 'fetch_changed', 'mark_deleted' or 'none'.
    """

    def add_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *RECORD_KEY,
            f"datestamp AS {prefix}_datestamp",
            f"status AS {prefix}_deleted",
        )

    order_by = ["datestamp", "response_id", "entry_no"]
    latest = latest_per_group(
        headers.filter(has_key_and_datestamp()), RECORD_KEY, order_by
    )
    remote_ts = F.col("remote_datestamp")
    local_ts = F.col("local_datestamp")
    action = (
        F.when(local_ts > remote_ts, "none")
        .when(F.col("remote_deleted") & ~F.col("local_deleted"), "mark_deleted")
        .when(F.col("remote_deleted"), "none")
        .when(local_ts.isNull(), "fetch_new")
        .when((local_ts < remote_ts) | F.col("local_deleted"), "fetch_changed")
        .otherwise("none")
    )
    joined = add_prefix(latest, "remote").join(
        add_prefix(stored, "local"), list(RECORD_KEY), "left"
    )
    return joined.select(*RECORD_KEY, remote_ts, local_ts, action.alias("sync_action"))
