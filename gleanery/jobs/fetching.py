"""Jobs that build and send requests and report on endpoint health."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from requests import Session

from gleanery.harvest.target import Target
from gleanery.operators.attempts import (
    health_by_endpoint,
    find_moved_endpoints,
    replay_attempts,
    throttling_by_endpoint,
)
from gleanery.plans.requests import build_query_requests
from gleanery.sources.client import SessionFactory
from gleanery.sources.live import LivePages
from gleanery.sources.recorded import RecordedFetches
from gleanery.sources.sql_scan import register_recorded_scan
from gleanery.sources.tables import read_table
from gleanery.workspace import Output, stage


def _load_query_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    queries = read_table(spark, data_dir, "scan_queries")
    return build_query_requests(queries, read_table(spark, data_dir, "source_tables"))


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the most selective request from each query's predicates and its source's defaults."""
    urls = read_table(spark, data_dir, "endpoints").select("repo", "url")
    requests = _load_query_requests(spark, data_dir).join(urls, "repo", "left")
    return requests.select("query_id", "url", "verb", "request")


BUILD_REQUESTS_SQL = """
WITH arguments AS (
    SELECT query_id, url, identifier, [b.node FOR b IN bindings] AS nodes,
           coalesce(q.metadataprefix, s.metadataprefix) AS format,
           CASE WHEN len(set_list) = 1 THEN set_list[1] WHEN len(set_list) > 1 THEN NULL
                ELSE setspec END AS one_set,
           coalesce(strftime(lower_bound, '%Y-%m-%dT%H:%M:%SZ'), from_date) AS since,
           coalesce(strftime(upper_bound, '%Y-%m-%dT%H:%M:%SZ'), until_date) AS up_to
    FROM scan_queries q JOIN source_tables s USING (source_name) LEFT JOIN endpoints USING (repo)
)
SELECT query_id, url,
       CASE WHEN identifier IS NOT NULL THEN 'GetRecord'
            WHEN list_contains(nodes, 'content') THEN 'ListRecords'
            ELSE 'ListIdentifiers' END AS verb,
       'verb=' || verb || coalesce(
           '&identifier=' || url_encode(identifier) || '&metadataPrefix=' || format,
           concat('&set=' || url_encode(one_set), '&from=' || url_encode(since),
                  '&until=' || url_encode(up_to), '&metadataPrefix=' || url_encode(format))
       ) AS request
FROM arguments
WHERE list_has_any(
    nodes, ['identifier', 'content', 'setspec', 'datestamp', 'metadataprefix', 'status'])
"""


def fetch_responses(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Replay the recorded attempts of every request, up to its endpoint's retry limit.

    A single pass writes `responses/kind=good`, which scans can replay, and `responses/kind=failed`,
    which keeps only an excerpt of each body. Neither partition contains URLs or credentials.
    """
    responses = read_table(spark, data_dir, "responses")
    final_attempts = replay_attempts(
        responses, read_table(spark, data_dir, "endpoints")
    )
    output = Output(spark, "fetch_responses", out_dir)
    return output.sort_out("responses", final_attempts, F.col("succeeded")).select(
        "response_id",
        "repo",
        "call_id",
        "request",
        "attempts",
        "succeeded",
        "http_status",
        "body_bytes",
        "type_warning",
    )


FETCH_RESPONSES_SQL = """
WITH tries AS (
    SELECT r.*, coalesce(http_status < 400, false) AS succeeded,
           row_number() OVER (PARTITION BY repo, call_id, request ORDER BY response_id) AS attempts,
           coalesce(nullif(try_cast(regexp_extract(connect_retry, '^[0-9]+$') AS DOUBLE), 0), 3)
               AS retries
    FROM (SELECT DISTINCT * FROM responses) r LEFT JOIN endpoints USING (repo)
    QUALIFY attempts <= 1 + retries
)
SELECT response_id, repo, call_id, request, attempts::INTEGER AS attempts, succeeded, http_status,
       if(succeeded, coalesce(octet_length(body), 0), NULL) AS body_bytes,
       if(succeeded, coalesce(NOT regexp_matches(content_type, '^(text|application)/xml', 'i'),
                              false), NULL) AS type_warning
FROM tries
QUALIFY row_number() OVER (
    PARTITION BY repo, call_id, request
    ORDER BY succeeded DESC, if(succeeded, tries.attempts, -tries.attempts)) = 1
"""


def fetch_live_repositories(
    spark: SparkSession,
    data_dir: str,
    *,
    credentials: str | None = None,
    max_connections: int = 4,
    session_factory: SessionFactory = Session,
    out_dir: str | None = None,
) -> DataFrame:
    """Send every query's request over HTTP, follow pagination, and archive all attempts.

    Returns the outcome of each query's first request. An unreachable repository fails only its own
    rows.
    """
    requests = _load_query_requests(spark, data_dir)
    archive = Target(
        spark, Output(spark, "fetch_live_repositories", out_dir).path("responses")
    )
    endpoints = read_table(spark, data_dir, "endpoints")
    pages = LivePages(endpoints, archive, credentials, max_connections, session_factory)
    attempts = pages.listings(requests)
    outcomes = attempts.groupBy("repo", "request").agg(
        F.count("elapsed_ms").alias("attempts"),
        *(
            F.max_by(name, "response_id").alias(name)
            for name in ("http_status", "failure")
        ),
    )
    return requests.join(outcomes, ["repo", "request"]).select(
        "query_id",
        "repo",
        "request",
        "attempts",
        F.col("failure").isNull().alias("succeeded"),
        "http_status",
        "failure",
    )


def answer_sql_queries(
    spark: SparkSession,
    data_dir: str,
    *,
    function: str = "scan_source",
    out_dir: str | None = None,
) -> DataFrame:
    """Run every stored query against the recorded replies, using the SQL scan `function`.

    Queries with an unknown source or an incomplete fetch return no rows and are reported.
    """
    output = Output(spark, "answer_sql_queries", out_dir)
    queries, sources, endpoints, replies = (
        read_table(spark, data_dir, name)
        for name in ("scan_queries", "source_tables", "endpoints", "recorded_replies")
    )
    requests = stage(build_query_requests(queries, sources), "requests")
    fetches = RecordedFetches(replies, endpoints, requests)
    unmatched_queries = queries.join(sources, "source_name", "left_anti")
    failed_queries = fetches.failures(requests).unionByName(
        unmatched_queries.selectExpr("query_id", "'unknown_source' AS problem"),
        allowMissingColumns=True,
    )
    output.report("failed_queries", failed_queries.drop("call_id"), logging.ERROR)

    register_recorded_scan(sources, fetches, function, strict=False)
    arguments = "source_name, q.metadataprefix, set_list, lower_bound, upper_bound, q.identifier"
    statement = f"SELECT query_id, scan.* FROM {{queries}} q, LATERAL {function}({arguments}) scan"
    return spark.sql(statement, queries=queries)


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, volume and response times per repository, to tune retries and timeouts."""
    return health_by_endpoint(read_table(spark, data_dir, "responses"))


ENDPOINT_HEALTH_SQL = """
SELECT * EXCLUDE (times), times[(50 * len(times) + 99) // 100] AS p50_ms,
       times[(95 * len(times) + 99) // 100] AS p95_ms
FROM (
    SELECT repo, verb, count(*) AS n_attempts, count(DISTINCT (call_id, request)) AS n_requests,
           count(*) FILTER (NOT ok) AS n_failed, n_failed / n_attempts AS failure_rate,
           coalesce(sum(octet_length(body)) FILTER (ok), 0)::BIGINT AS body_bytes,
           list(elapsed_ms ORDER BY elapsed_ms) FILTER (ok AND elapsed_ms IS NOT NULL) AS times
    FROM (SELECT DISTINCT *, coalesce(http_status < 400, false) AS ok FROM responses)
    GROUP BY repo, verb
)
"""


def throttling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throttling and Retry-After delays per repository, to tune connection limits."""
    return throttling_by_endpoint(read_table(spark, data_dir, "recorded_replies"))


THROTTLING_REPORT_SQL = """
SELECT repo, count(*) AS n_replies, count(pause) AS n_throttled,
       coalesce(sum(pause), 0)::BIGINT AS pause_seconds, max(pause) AS longest_pause
FROM (
    SELECT DISTINCT reply_id, repo, if(http_status IN (429, 503), greatest(
        try_cast(regexp_extract(retry_after, '^[0-9]{1,9}$') AS BIGINT),
        ceil(epoch(try_strptime(retry_after, '%a, %d %b %Y %H:%M:%S GMT') - fetched_at))::BIGINT,
        0), NULL) AS pause
    FROM recorded_replies
)
GROUP BY repo
"""


def moved_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the repositories that return a permanent redirect, so their URLs can be updated."""
    replies = read_table(spark, data_dir, "recorded_replies")
    return find_moved_endpoints(replies, read_table(spark, data_dir, "endpoints"))


MOVED_REPOSITORIES_SQL = """
SELECT repo, url, location, fetched_at,
       coalesce(lower(request_redirect) IN ('true', 'on'), false) AS is_followed
FROM recorded_replies JOIN endpoints USING (repo, url)
WHERE http_status < 400
QUALIFY row_number() OVER (PARTITION BY repo ORDER BY reply_id DESC) = 1
    AND http_status IN (301, 308) AND location != ''
"""
