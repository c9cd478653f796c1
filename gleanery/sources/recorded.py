"""Serve scans by replaying recorded HTTP replies with each endpoint's retry and redirect settings.

The n-th time a request is sent to a URL, it receives the n-th reply recorded for that request and
URL. Requests are therefore independent and are resolved in parallel using only the small metadata
columns. Only the body of each request's final reply is read and parsed.
"""

import logging
import math
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.functions.arrow import nondeterministic_batch_udf
from gleanery.functions.protocol import (
    is_resumption_request,
    is_success,
    get_request_argument,
)
from gleanery.operators.attempts import positive_int_option, follows_redirects
from gleanery.operators.chains import COMPLETE, Listings
from gleanery.operators.ordering import top_per_group
from gleanery.operators.skew import lookup_join
from gleanery.sources.options import DEFAULT_RETRIES, HTTP_PATTERN
from gleanery.workspace import stage_with_metric

log = logging.getLogger(__name__)

_REQUEST_KEY = ["repo", "request"]
_QUEUE_KEY = [*_REQUEST_KEY, "url"]
_FIRST_REPLIES = 64


class RecordedFetches:
    """Replays the initial requests in `requests_df` (default: all recorded) with pagination.

    `ends` holds the `repo`, `request` and `end_state` of each fetch whose initial request
    succeeded. `entries` holds the records of complete fetches, with `page_no` and `entry_no`.
    """

    def __init__(
        self,
        replies: DataFrame,
        endpoints: DataFrame,
        requests_df: DataFrame | None = None,
    ):
        replies = replies.withColumn(
            "verb", get_request_argument(F.col("request"), "verb")
        )
        candidates_df = replies
        if requests_df is not None:
            # A resumption request may belong to any initial request with the same repo and verb.
            keys_df = requests_df.select(
                "repo", F.explode(F.array("verb", "request")).alias("kind")
            )
            join_key = F.when(
                is_resumption_request(F.col("request")), F.col("verb")
            ).otherwise(F.col("request"))
            candidates_df = replies.withColumn("kind", join_key).join(
                keys_df, ["repo", "kind"], "left_semi"
            )
        successful_df = replies.join(
            _find_successful_replies(candidates_df, endpoints), "reply_id"
        )
        missing_columns = {"call_id": "bigint", "metadataprefix": "string"}
        successful_df = successful_df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
        )
        listings = Listings(successful_df.withColumnRenamed("reply_id", "response_id"))
        if listings.n_empty:
            log.warning("%d requests matched no records", listings.n_empty)

        steps_df = listings.steps.withColumn("request", F.col("first_request"))
        self.ends = steps_df.filter("is_last").select(*_REQUEST_KEY, "end_state")
        complete_df = steps_df.filter(F.col("end_state") == COMPLETE)
        self.entries = listings.records(
            complete_df.select("response_id", "request", "page_no")
        )

    def failures(self, requests_df: DataFrame) -> DataFrame:
        """Return the requests whose fetch did not complete, with the reason in `problem`."""
        outcomes_df = lookup_join(
            requests_df, self.ends.toDF(*_REQUEST_KEY, "problem"), _REQUEST_KEY, "left"
        )
        return outcomes_df.fillna({"problem": "no_answer"}).filter(
            F.col("problem") != COMPLETE
        )


def _find_successful_replies(replies: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the `reply_id` of each request's successful reply, if any.

    Only the first few replies per request and URL are collected, however many were recorded.
    Requests that reach this limit are replayed with a higher one.
    """
    options_df = endpoints.filter(F.col("url").rlike(HTTP_PATTERN)).select(
        "repo",
        F.col("url").alias("home"),
        (1 + positive_int_option("connect_retry", DEFAULT_RETRIES)).alias("tries"),
        follows_redirects().alias("follows"),
        positive_int_option("request_max_redirect", math.inf).alias("most_redirects"),
    )
    location = F.when(F.expr("http_status BETWEEN 300 AND 399"), F.col("location"))
    succeeded = is_success(F.col("http_status")).alias("answered")
    pending_df = replies.select(
        *_QUEUE_KEY, "reply_id", succeeded, location.alias("location")
    ).distinct()
    replay_udf = nondeterministic_batch_udf(
        _replay_request, StructType.fromDDL("reply_id bigint, is_open boolean")
    )

    result_dfs = []
    reply_limit = _FIRST_REPLIES
    has_pending = True
    while has_pending:
        is_at_limit = (F.col("rank_no") == reply_limit).alias("is_last")
        reply_list = F.collect_list(
            F.struct("reply_id", "url", "answered", "location", is_at_limit)
        )
        grouped_replies = top_per_group(
            pending_df, _QUEUE_KEY, ["reply_id"], reply_limit
        ).groupBy(*_REQUEST_KEY)
        queues_df = grouped_replies.agg(
            F.sort_array(reply_list, asc=False).alias("replies")
        ).join(options_df, "repo")
        outcomes_df = queues_df.select(
            *_REQUEST_KEY, replay_udf("replies", *options_df.columns[1:]).alias("end")
        )
        outcomes_df, has_pending = stage_with_metric(
            outcomes_df, "attempts", F.bool_or("end.is_open")
        )
        result_dfs.append(outcomes_df.select("end.reply_id").dropna())
        pending_df = pending_df.join(
            outcomes_df.filter("end.is_open"), _REQUEST_KEY, "left_semi"
        )
        reply_limit = 8 * reply_limit
    return reduce(DataFrame.union, result_dfs)


def _replay_request(
    replies: Iterable[dict],
    home: str,
    tries: float,
    follows: bool,
    most_redirects: float,
) -> tuple[int | None, bool]:
    """Replay one request to the base URL `home`, given its replies sorted newest first.

    Return the successful `reply_id` (or None) and whether more replies are needed to resolve it.
    """
    queues = defaultdict(list)
    for reply in replies:
        queues[reply["url"]].append(reply)
    while tries > 0 and queues[home]:
        tries, url, redirect_count = tries - 1, home, 0
        while (
            queues[url]
            and redirect_count <= most_redirects
            and re.match(HTTP_PATTERN, url)
        ):
            reply = queues[url].pop()
            if reply["is_last"]:
                return None, True
            if not reply["answered"]:
                break
            if not (follows and reply["location"]):
                return reply["reply_id"], False
            url = _resolve_redirect(url, reply["location"])
            redirect_count = redirect_count + 1
    return None, False


def _resolve_redirect(url: str, location: str) -> str:
    """Resolve a redirect target, preserving the scheme's case. Return "" if it is malformed."""
    try:
        target = urljoin(url, location)
    except ValueError:
        return ""
    scheme = (re.match(HTTP_PATTERN, location) or re.match(HTTP_PATTERN, url))[0]
    return re.sub(HTTP_PATTERN, scheme, target)
