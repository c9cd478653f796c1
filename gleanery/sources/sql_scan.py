"""SQL table function that scans a source by name and pushes its arguments down to the request.

    SELECT identifier, content
    FROM scan_source('maps', in_sets => array('atlas'), since => TIMESTAMP_NTZ '2024-01-01')

The source name is followed by `format`, `in_sets`, `since`, `until` and `item` (an identifier),
each of which may be omitted or null. They override the source's defaults in the request and are
then applied as exact filters: bounds are inclusive, and a record must be in at least one of the
sets. A request accepts only one set, so multiple sets are not pushed down. The result contains
`page_no`, `entry_no` and the six node columns, which are null if the source does not bind them.
With LATERAL, the arguments can be columns.

Each call builds its own request, so queries cannot affect each other.
"""

import logging
from collections.abc import Iterator

import requests
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gleanery.functions.datestamps import parse_datestamp_value
from gleanery.operators.chains import COMPLETE
from gleanery.plans.bindings import binds_any, listing_verb
from gleanery.plans.selection import MULTIPLE_SETS_WARNING
from gleanery.schema import GET_RECORD, NODE_TYPES
from gleanery.sources.client import Client, SessionFactory
from gleanery.sources.options import ENDPOINT_OPTIONS, Endpoint
from gleanery.sources.recorded import RecordedFetches

log = logging.getLogger(__name__)

_ENTRY_SCHEMA = """page_no int, entry_no int, identifier string, datestamp timestamp_ntz,
    setspec array<string>, status boolean, content string"""

# Pack the arguments into a row first so that Spark decorrelates a lateral call into equi-joins:
# the distinct arguments with the sources, and their requests with the fetches.
_FUNCTION_TEMPLATE = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
    source STRING, format STRING DEFAULT NULL, in_sets ARRAY<STRING> DEFAULT NULL,
    since TIMESTAMP_NTZ DEFAULT NULL, until TIMESTAMP_NTZ DEFAULT NULL, item STRING DEFAULT NULL
) RETURNS TABLE RETURN
SELECT page_no, entry_no, {nodes}
FROM (
    SELECT q, bound, repo, endpoint, coalesce(q.format, own_format) AS metadataprefix,
           if(q.item IS NULL, listing_verb, '{get_record}') AS verb, {request} AS request
    FROM (
        SELECT named_struct('source', source, 'format', format, 'sets', in_sets,
                            'since', since, 'until', until, 'item', item) AS q
    ) LEFT JOIN {name}_sources ON source_name = q.source
    WHERE coalesce(has_columns, {if_unknown})
) asked {fetch}
WHERE entry_no IS NOT NULL
  AND (q.item IS NULL OR identifier = q.item)
  AND (q.since IS NULL OR datestamp >= q.since)
  AND (q.until IS NULL OR datestamp <= q.until)
  AND (q.sets IS NULL OR arrays_overlap(setspec, q.sets)){or_failure}
"""


def register_live_scan(
    sources_df: DataFrame,
    endpoints_df: DataFrame,
    name: str = "scan_source",
    credentials: str | None = None,
    session_factory: SessionFactory = requests.Session,
) -> None:
    """Register the table function over live repositories.

    A failed fetch or an unknown source raises an error. Each call paginates in a single task. To
    read a long time range in parallel, use `defined_table` with a `step`, or run a harvest.
    """

    class Fetch:
        def eval(
            self, endpoint: Row, verb: str, request: str, sets: list | None
        ) -> Iterator:
            if len(sets or ()) > 1:
                log.warning(MULTIPLE_SETS_WARNING)
            with session_factory() as session:
                client = Client(
                    session, Endpoint.from_options(endpoint.asDict()), credentials
                )
                for page_no, page in enumerate(client.pages(verb, request), 1):
                    for entry_no, (identifier, datestamp, *rest) in enumerate(
                        page.entries, 1
                    ):
                        yield page_no, entry_no, identifier, parse_datestamp_value(
                            datestamp
                        ), *rest

    # Lateral calls require a deterministic function. Spark may re-evaluate it, as with any scan.
    fetch_udtf = F.udtf(Fetch, returnType=_ENTRY_SCHEMA).asDeterministic()
    sources_df.sparkSession.udtf.register(f"{name}_fetch", fetch_udtf)
    joined_df = sources_df.join(
        endpoints_df.select("repo", *ENDPOINT_OPTIONS), "repo", "left"
    )
    fetch_sql = f", LATERAL {name}_fetch(endpoint, verb, request, q.sets)"
    _register_table_function(
        name,
        joined_df.withColumn("endpoint", F.struct(*ENDPOINT_OPTIONS)),
        fetch_sql,
        strict=True,
    )


def register_recorded_scan(
    sources_df: DataFrame,
    fetches: RecordedFetches,
    name: str = "scan_source",
    strict: bool = True,
) -> None:
    """Register the table function over recorded replies.

    Incomplete fetches and unknown sources raise an error if `strict`, and otherwise return no rows.
    """
    fetches.entries.drop("metadataprefix", "verb").createOrReplaceTempView(
        f"{name}_entries"
    )
    fetch_sql = f"JOIN {name}_entries USING (repo, request)"
    if strict:
        fetches.ends.createOrReplaceTempView(f"{name}_ends")
        fetch_sql = f"LEFT JOIN {name}_ends USING (repo, request) LEFT {fetch_sql}"
    failure_condition = f"end_state IS DISTINCT FROM '{COMPLETE}'" if strict else None
    _register_table_function(
        name,
        sources_df.withColumn("endpoint", F.lit(None)),
        fetch_sql,
        strict,
        failure_condition,
    )


def _register_table_function(
    name: str,
    sources_df: DataFrame,
    fetch_sql: str,
    strict: bool,
    failure_condition: str | None = None,
) -> None:
    sources_df.select(
        *("source_name", "repo", "endpoint", "from_date", "until_date"),
        F.col("metadataprefix").alias("own_format"),
        F.col("setspec").alias("own_set"),
        F.col("bindings.node").alias("bound"),
        binds_any(*NODE_TYPES).alias("has_columns"),
        listing_verb().alias("listing_verb"),
    ).createOrReplaceTempView(f"{name}_sources")
    nodes = (
        "metadataprefix",
        "identifier",
        "datestamp",
        "setspec",
        "status",
        "content",
    )
    unknown_source_check = _error_if(
        "q.source IS NOT NULL", "'there is no source ' || q.source"
    )
    failure_check = _error_if(
        failure_condition, "'the fetch is not complete: ' || request"
    )
    function_ddl = _FUNCTION_TEMPLATE.format(
        name=name,
        nodes=", ".join(
            f"if(array_contains(bound, '{n}'), {n}, NULL) AS {n}" for n in nodes
        ),
        get_record=GET_RECORD,
        request=_first_request_sql(),
        if_unknown=unknown_source_check if strict else "false",
        fetch=fetch_sql,
        or_failure=f" OR {failure_check}" if failure_condition else "",
    )
    sources_df.sparkSession.sql(function_ddl)


def _error_if(condition: str | None, message: str) -> str:
    return f"if({condition}, raise_error({message}), false)"


def _first_request_sql() -> str:
    """Return SQL for the initial request given the arguments `q`, like `build_query_requests`."""

    def url_encode(value: str) -> str:
        return f"replace(replace(replace(url_encode({value}), '+', '%20'), '*', '%2A'), '%7E', '~')"

    def format_datestamp(bound: str) -> str:
        return f"replace(left(string({bound}), 19), ' ', 'T') || 'Z'"

    metadataprefix = "coalesce(q.format, own_format)"
    arguments = {
        "set": "if(size(q.sets) > 0, if(size(q.sets) = 1, get(q.sets, 0), NULL), own_set)",
        "from": f"coalesce({format_datestamp('q.since')}, from_date)",
        "until": f"coalesce({format_datestamp('q.until')}, until_date)",
        "metadataPrefix": metadataprefix,
    }
    params_sql = ", ".join(
        f"'{name}=' || {url_encode(value)}" for name, value in arguments.items()
    )
    get_record_sql = f"'verb={GET_RECORD}&identifier=' || {url_encode('q.item')} || '&metadataPrefix='"
    listing_sql = f"concat_ws('&', 'verb=' || listing_verb, {params_sql})"
    return f"coalesce({get_record_sql} || {metadataprefix}, {listing_sql})"
