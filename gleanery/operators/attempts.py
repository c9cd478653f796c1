"""Retry replay and endpoint health metrics derived from recorded HTTP attempts."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.datestamps import parse_datestamp
from gleanery.functions.protocol import is_success
from gleanery.functions.text import ascii_lower, is_digits
from gleanery.operators.ordering import (
    Sequencer,
    apply_to_ordered_groups,
    latest_per_group,
)
from gleanery.operators.pages import deduplicate_responses
from gleanery.schema import REQUEST_KEY
from gleanery.sources.client import EXCERPT_BYTES, XML_CONTENT_TYPES
from gleanery.sources.options import DEFAULT_RETRIES, TRUE_WORDS

_THROTTLING_STATUSES = (429, 503)
_MOVED_STATUSES = (301, 308)
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_HTTP_DATE = r"\A[A-Z][a-z]{2}, ([0-9]{2}) ([A-Z][a-z]{2}) ([0-9]{4}) ([0-9:]{8}) GMT\z"


def replay_attempts(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Replay every recorded request, using its recorded attempts instead of the network.

    A request is retried until it succeeds, reaches its endpoint's retry limit or has no attempts
    left. Returns its final response, with `attempts` and `succeeded`. Successes have `body_bytes`
    and `type_warning`. Failures have a null body and a short `excerpt` of the original.
    """

    def find_final_attempts(attempts: DataFrame, sequencer: Sequencer) -> DataFrame:
        allowed = sequencer(attempts.distinct(), ["response_id"]).filter(
            "position - 1 <= retries"
        )

        def first_success_or_last(name: str) -> Column:
            return F.coalesce(
                F.min(F.when(F.col("succeeded"), F.col(name))), F.max(name)
            )

        return allowed.groupBy(*REQUEST_KEY).agg(
            first_success_or_last("response_id").alias("response_id"),
            first_success_or_last("position").cast("int").alias("attempts"),
        )

    succeeded = is_success(F.col("http_status"))
    body = F.col("body")
    attempts = responses.join(endpoints, "repo", "left").select(
        *REQUEST_KEY,
        "response_id",
        succeeded.alias("succeeded"),
        positive_int_option("connect_retry", DEFAULT_RETRIES).alias("retries"),
    )
    final_attempts = apply_to_ordered_groups(
        attempts, REQUEST_KEY, find_final_attempts
    ).select("response_id", "attempts")
    content_type = ascii_lower(F.col("content_type"))
    is_xml = reduce(operator.or_, map(content_type.startswith, XML_CONTENT_TYPES))
    return (
        deduplicate_responses(responses)
        .join(final_attempts, "response_id")
        .withColumns(
            {
                "succeeded": succeeded,
                "body_bytes": F.when(succeeded, _body_bytes()),
                "type_warning": F.when(succeeded, content_type.isNotNull() & ~is_xml),
                "excerpt": F.when(~succeeded, F.substring(body, 1, EXCERPT_BYTES)),
                "body": F.when(succeeded, body),
            }
        )
    )


def positive_int_option(name: str, default: float) -> Column:
    """Parse an endpoint option as a number, using `default` unless it is all digits and above 0."""
    # A double holds any number of digits, and is exact for every possible attempt count.
    value = F.when(is_digits(F.col(name)), F.col(name)).cast("double")
    return F.when(value > 0, value).otherwise(default)


def _body_bytes() -> Column:
    return F.coalesce(F.length("body"), F.lit(0)).cast("bigint")


def health_by_endpoint(responses: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, bytes and exact latency percentiles per repository and verb."""
    keys = ["repo", "verb"]
    succeeded = is_success(F.col("http_status"))
    attempts = responses.select(
        "response_id",
        *REQUEST_KEY,
        "verb",
        (~succeeded).alias("failed"),
        F.when(succeeded, _body_bytes()).otherwise(0).alias("body_bytes"),
    ).distinct()
    totals = attempts.groupBy(*keys).agg(
        F.count("*").alias("n_attempts"),
        F.count_distinct(F.struct("call_id", "request")).alias("n_requests"),
        F.count_if("failed").alias("n_failed"),
        (F.count_if("failed") / F.count("*")).alias("failure_rate"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    # Percentiles come from a histogram, so the window has one row per distinct millisecond
    # rather than one per response.
    histogram = (
        responses.filter(succeeded & F.col("elapsed_ms").isNotNull())
        .groupBy(*keys, "elapsed_ms")
        .agg(F.count_distinct("response_id").alias("n"))
        .withColumn(
            "up_to", F.sum("n").over(Window.partitionBy(*keys).orderBy("elapsed_ms"))
        )
        .withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))
    )

    def percentile(percent: int) -> Column:
        meets_percentile = 100 * F.col("up_to") >= percent * F.col("total")
        return F.min(F.when(meets_percentile, F.col("elapsed_ms"))).alias(
            f"p{percent}_ms"
        )

    latencies = histogram.groupBy(*keys).agg(percentile(50), percentile(95))
    return totals.join(latencies, keys, "left")


def retry_after_seconds() -> Column:
    """Parse `retry_after` (a number or an HTTP date) into a delay in seconds, defaulting to 0."""
    header = F.col("retry_after")
    day, month, year, time = (
        F.regexp_extract(header, _HTTP_DATE, group) for group in (1, 2, 3, 4)
    )
    month_no = F.lpad(F.array_position(F.lit(_MONTHS), month), 2, "0")
    retry_at = parse_datestamp(
        F.concat_ws(" ", F.concat_ws("-", year, month_no, day), time)
    )
    date_delay = F.ceil((retry_at - F.col("fetched_at")).cast("decimal(19, 6)")).cast(
        "bigint"
    )
    numeric_delay = F.when(header.rlike(r"\A[0-9]{1,9}\z"), header).cast("bigint")
    return F.greatest(numeric_delay, date_delay, F.lit(0))


def throttling_by_endpoint(replies: DataFrame) -> DataFrame:
    """Aggregate total replies, throttled replies and requested retry delays per repository."""
    is_throttled = F.col("http_status").isin(*_THROTTLING_STATUSES)
    delays = replies.select(
        "reply_id", "repo", F.when(is_throttled, retry_after_seconds()).alias("pause")
    )
    return (
        delays.distinct()
        .groupBy("repo")
        .agg(
            F.count("*").alias("n_replies"),
            F.count("pause").alias("n_throttled"),
            F.coalesce(F.sum("pause"), F.lit(0)).alias("pause_seconds"),
            F.max("pause").alias("longest_pause"),
        )
    )


def find_moved_endpoints(replies: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Find endpoints whose configured URL last returned a permanent redirect, with its `location`.

    `is_followed` indicates whether the endpoint's options allow scans to follow the redirect.
    """
    successful = replies.filter(is_success(F.col("http_status")))
    endpoint_replies = successful.join(endpoints, ["repo", "url"], "left_semi")
    latest = latest_per_group(endpoint_replies, ["repo"], ["reply_id"])
    moved = latest.filter(
        F.col("http_status").isin(*_MOVED_STATUSES) & (F.col("location") != "")
    )
    return moved.join(endpoints, ["repo", "url"]).select(
        "repo",
        "url",
        "location",
        "fetched_at",
        follows_redirects().alias("is_followed"),
    )


def follows_redirects() -> Column:
    """Return whether an endpoint is configured to follow redirects."""
    return F.coalesce(
        ascii_lower(F.col("request_redirect")).isin(*TRUE_WORDS), F.lit(False)
    )
