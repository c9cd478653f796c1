"""Preview the first records of each archived listing, parsing only the pages needed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.protocol import build_resumption_request, is_resumption_request
from gleanery.operators.chains import CALL_KEY
from gleanery.operators.pages import (
    latest_raw_attempts,
    explode_page_records,
    read_record_pages,
)
from gleanery.operators.skew import lookup_join
from gleanery.schema import LISTING_VERBS, REQUEST_KEY
from gleanery.workspace import checkpoint_with_metric, stage

# Broadcast threshold for the pending requests of unfinished chains. Above this size, they are
# joined to the pages with a shuffle.
_BROADCAST_BYTES = 32 * 1024 * 1024

_HEADER_COLUMNS = ("response_id", "identifier", "datestamp", "setspec", "status")


def preview_listings(responses: DataFrame, limit: int) -> DataFrame:
    """Return each chain's first `limit` entry headers, with `first_response_id` and `row_no`.

    Each iteration advances all chains by one page. A chain stops once it reaches the limit, ends
    or is broken. After the first iteration, the resumption responses of unfinished calls are
    staged so that later iterations do not rescan the archive.
    """
    responses = responses.filter(F.col("verb").isin(*LISTING_VERBS))
    is_resumption = is_resumption_request(F.col("request"))
    first_pages = latest_raw_attempts(responses.filter(~is_resumption)).withColumns(
        {
            "first_response_id": F.col("response_id"),
            "entries_before": F.lit(0).cast("bigint"),
            "asked": F.array("request"),
        }
    )
    records, pending = _advance_chains(first_pages, limit)
    if pending is None:
        return records
    call_responses = lookup_join(
        responses.filter(is_resumption), pending, CALL_KEY, "left_semi"
    )
    resumptions = stage(latest_raw_attempts(call_responses), "follow-ups")
    batches = [records]
    while pending is not None:
        records, pending = _advance_chains(
            lookup_join(resumptions, pending, REQUEST_KEY), limit
        )
        batches.append(records)
    return reduce(DataFrame.union, batches)


def _advance_chains(pages: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Parse one page per chain; return the entries within `limit` and the next requests, if any."""
    remaining = (limit - F.col("entries_before")).cast("int")
    next_request = build_resumption_request(F.col("verb"), F.col("token"))
    should_continue = (F.col("n_entries") < remaining) & ~F.array_contains(
        "asked", next_request
    )
    next_state = F.struct(
        *CALL_KEY,
        next_request.alias("request"),
        "first_response_id",
        (F.col("entries_before") + F.col("n_entries")).alias("entries_before"),
        F.array_append("asked", next_request).alias("asked"),
    )
    parsed = read_record_pages(pages, with_content=False).select(
        "response_id",
        "first_response_id",
        "entries_before",
        F.slice("entries", 1, remaining).alias("entries"),
        F.when(should_continue, next_state).alias("next"),
    )
    parsed, pending_bytes = checkpoint_with_metric(
        parsed, F.sum(F.octet_length(F.to_json("next")))
    )
    row_no = (F.col("entries_before") + F.col("entry_no")).cast("int")
    records = explode_page_records(parsed).select(
        "first_response_id", row_no.alias("row_no"), *_HEADER_COLUMNS
    )
    if not pending_bytes:
        return records, None
    pending = parsed.filter(F.col("next").isNotNull()).select("next.*")
    return records, (
        F.broadcast(pending) if pending_bytes <= _BROADCAST_BYTES else pending
    )
