"""Parse raw responses into classified pages and explode pages into records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.arrow import limit_arrow_batch_size
from gleanery.functions.datestamps import parse_datestamp
from gleanery.functions.envelope import parse_discovery_page, parse_record_page
from gleanery.functions.protocol import MIN_ERROR_STATUS
from gleanery.operators.ordering import latest_per_group, deduplicate_by_key
from gleanery.schema import EMPTY_RESULT_CODES, RECORD_COLUMNS, REQUEST_KEY

LOCATED_RECORD_COLUMNS = ("response_id", "entry_no", *RECORD_COLUMNS)
OUTCOME_COLUMNS = ("outcome", "error_code", "error_message")
QUARANTINE_COLUMNS = (
    "response_id",
    "repo",
    "request",
    "http_status",
    *OUTCOME_COLUMNS,
    "body",
)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id`. Rows sharing an ID are assumed identical."""
    return deduplicate_by_key(responses, "response_id")


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt per request, even if it failed and an earlier one succeeded."""
    return latest_per_group(attempts, REQUEST_KEY, ["response_id"])


def latest_raw_attempts(responses: DataFrame) -> DataFrame:
    """Return the latest attempt per request, like `latest_attempts`, for unparsed responses.

    Attempts are selected using only the key columns, and bodies are shuffled only by ID, so a
    heavily retried request causes no straggler task and superseded attempts are never parsed.
    """
    latest_ids = responses.groupBy(*REQUEST_KEY).agg(
        F.max("response_id").alias("response_id")
    )
    return deduplicate_responses(responses.join(latest_ids, "response_id", "left_semi"))


def read_record_pages(responses: DataFrame, with_content: bool = True) -> DataFrame:
    """Parse and classify responses to the three record verbs, row by row and without a shuffle.

    Adds `outcome`, `error_code`, `error_message`, `usable`, `token`, `declared_size`, `n_entries`
    and `entries`. The outcomes 'ok' and 'empty' are usable. 'transport_error', 'http_error',
    'bad_xml' and 'protocol_error' are not. Unusable pages have no entries or token, and are the
    only pages that retain their `body`.

    Parser input batches are limited to a few megabytes, unless the session already configures a
    batch size in bytes; see `limit_arrow_batch_size`.
    """
    return _classify_pages(
        responses, parse_record_page(_non_error_body(), F.col("verb"), with_content)
    )


def read_discovery_pages(responses: DataFrame) -> DataFrame:
    """Parse and classify responses to the discovery verbs; see `read_record_pages`."""
    return _classify_pages(
        responses, parse_discovery_page(_non_error_body(), F.col("verb"))
    )


def _non_error_body() -> Column:
    return F.expr(f"if(http_status < {MIN_ERROR_STATUS}, body, NULL)")


def _classify_pages(responses: DataFrame, parsed_page: Column) -> DataFrame:
    limit_arrow_batch_size(responses.sparkSession)
    errors_sql = f"filter(page.errors, e -> e.code IS NULL OR e.code NOT IN {EMPTY_RESULT_CODES})"
    classified = responses.withColumn("page", parsed_page).selectExpr(
        "*",
        f"""CASE WHEN http_status IS NULL THEN 'transport_error'
                 WHEN http_status >= {MIN_ERROR_STATUS} THEN 'http_error'
                 WHEN page IS NULL THEN 'bad_xml'
                 WHEN size({errors_sql}) > 0 THEN 'protocol_error'
                 WHEN size(page.errors) > 0 THEN 'empty'
                 ELSE 'ok' END AS outcome""",
        f"get({errors_sql} || page.errors, 0) AS error",
    )
    return classified.withColumn(
        "usable", F.expr("outcome IN ('ok', 'empty')")
    ).selectExpr(
        "* EXCEPT (page, error, body)",
        "error.code AS error_code",
        "error.message AS error_message",
        "if(usable, page.token, NULL) AS token",
        r"if(usable AND page.list_size RLIKE r'\A[0-9]{1,18}\z', bigint(page.list_size), NULL)"
        " AS declared_size",
        "if(usable, size(page.entries), 0L) AS n_entries",
        "if(usable, page.entries, NULL) AS entries",
        "if(usable, NULL, body) AS body",
    )


def explode_page_entries(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per entry, with the page columns, a 1-based `entry_no` and the entry fields.

    With `keep_empty`, a page without entries is retained as one row with a null `entry_no`.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    entries = pages.selectExpr(
        "* EXCEPT (entries)", f"{explode_fn}(entries) AS (index, entry)"
    )
    return entries.selectExpr(
        "* EXCEPT (index, entry)", "index + 1 AS entry_no", "entry.*"
    )


def explode_page_records(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Apply `explode_page_entries` to record pages and parse `raw_datestamp` into `datestamp`."""
    entries = explode_page_entries(pages, keep_empty)
    return entries.withColumn("datestamp", parse_datestamp(F.col("raw_datestamp")))
