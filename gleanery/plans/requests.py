"""Build request DataFrames from queries, harvest windows or repositories."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.datestamps import protocol_form
from gleanery.functions.protocol import build_list_request, build_record_request
from gleanery.plans.bindings import binds_any, listing_verb
from gleanery.plans.selection import MULTIPLE_SETS_WARNING
from gleanery.schema import DISCOVERY_VERBS, GET_RECORD, NODE_TYPES

log = logging.getLogger(__name__)

# Request columns required by a page source.
REQUEST_COLUMNS = ("call_id", "repo", "verb", "metadataprefix", "request")


def build_query_requests(queries: DataFrame, sources: DataFrame) -> DataFrame:
    """Build the most selective request for each stored query, like `Selection.narrow` in bulk.

    Queries are skipped if their source is unknown or has no node bindings.
    """
    defaults = sources.filter(binds_any(*NODE_TYPES)).withColumnRenamed(
        "metadataprefix", "default"
    )
    joined = queries.join(defaults, "source_name")
    n_sets = F.array_size("set_list")
    if n_multi_set_queries := joined.filter(n_sets > 1).count():
        log.warning(
            "%d queries list several sets: %s",
            n_multi_set_queries,
            MULTIPLE_SETS_WARNING,
        )

    setspec = (
        F.when(n_sets == 1, F.get("set_list", 0))
        .when(n_sets > 1, F.lit(None))
        .otherwise(F.col("setspec"))
    )
    since = F.coalesce(protocol_form(F.col("lower_bound")), "from_date")
    until = F.coalesce(protocol_form(F.col("upper_bound")), "until_date")
    metadataprefix = F.coalesce("metadataprefix", "default")
    request = F.coalesce(
        build_record_request(F.col("identifier"), metadataprefix),
        build_list_request(listing_verb(), setspec, since, until, metadataprefix),
    )
    return joined.select(
        "query_id",
        F.lit(None).cast("bigint").alias("call_id"),
        "repo",
        F.when(F.col("identifier").isNotNull(), GET_RECORD)
        .otherwise(listing_verb())
        .alias("verb"),
        metadataprefix.alias("metadataprefix"),
        request.alias("request"),
    )


def build_window_requests(windows: DataFrame) -> DataFrame:
    """Build each harvest window's initial request. Window bounds override the source's dates.

    `until` is inclusive in OAI-PMH, so a record on a window boundary is returned for both windows.
    """
    since = protocol_form(F.col("window_start"))
    until = protocol_form(F.col("window_end"))
    request = build_list_request(
        F.col("verb"), F.col("setspec"), since, until, F.col("metadataprefix")
    )
    return windows.withColumn("request", request).select(*REQUEST_COLUMNS)


def build_record_requests(record_keys: DataFrame) -> DataFrame:
    """Build one request per distinct (repo, identifier, metadataprefix) that contains no nulls."""
    requests = record_keys.select(
        F.lit(None).cast("bigint").alias("call_id"),
        "repo",
        F.lit(GET_RECORD).alias("verb"),
        "metadataprefix",
        build_record_request(F.col("identifier"), F.col("metadataprefix")).alias(
            "request"
        ),
    )
    return requests.filter(
        F.col("repo").isNotNull() & F.col("request").isNotNull()
    ).distinct()


def build_discovery_requests(
    repos: DataFrame, verbs: Sequence[str] = DISCOVERY_VERBS
) -> DataFrame:
    """Build requests for each repository's identity, sets and metadata formats."""
    return repos.select("repo", F.explode(F.lit(list(verbs))).alias("verb")).select(
        F.lit(None).cast("bigint").alias("call_id"),
        "repo",
        "verb",
        F.lit(None).cast("string").alias("metadataprefix"),
        F.concat(F.lit("verb="), "verb").alias("request"),
    )
