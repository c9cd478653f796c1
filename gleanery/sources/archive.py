"""Replay archived raw responses instead of querying live repositories."""

import logging
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.errors import RepositoryError
from gleanery.functions.protocol import is_resumption_request
from gleanery.operators.chains import CALL_KEY, COMPLETE, Listings, broken_chains
from gleanery.operators.ordering import add_distributed_row_number
from gleanery.operators.pages import (
    LOCATED_RECORD_COLUMNS,
    latest_attempts,
    explode_page_records,
    read_record_pages,
)
from gleanery.operators.skew import lookup_join
from gleanery.plans.selection import Scope
from gleanery.schema import GET_RECORD, LIST_RECORDS, LISTING_VERBS
from gleanery.workspace import Output, checkpoint_with_metric, stage, stage_with_metric

log = logging.getLogger(__name__)

_CALLS_GROWTH_FACTOR = 8


class PageSource(Protocol):
    """Resolves a DataFrame of requests to rows with the schema of the responses table."""

    def single_pages(self, requests: DataFrame) -> DataFrame:
        """Return at most one response per request, for requests outside any harvest call."""

    def listings(self, requests: DataFrame) -> DataFrame:
        """Return attempts for harvest requests and their resumptions, possibly with extra rows."""


@dataclass(frozen=True)
class ArchivedPages:
    """A `PageSource` that replays `responses`."""

    responses: DataFrame

    def single_pages(self, requests: DataFrame) -> DataFrame:
        """Return the archived response for each request that has one."""
        archived = latest_attempts(self.responses.filter(F.col("call_id").isNull()))
        return archived.join(requests, ["repo", "request"], "left_semi")

    def listings(self, requests: DataFrame) -> DataFrame:
        """Return the requested calls' pages. Unlike the join, the range filter is pushed down."""
        calls, (min_id, max_id) = stage_with_metric(
            requests.select("call_id").distinct(),
            "calls",
            F.expr("(min(call_id), max(call_id))"),
        )
        in_range = F.col("call_id").between(min_id, max_id) & F.col("verb").isin(
            *LISTING_VERBS
        )
        return self.responses.filter(in_range).join(calls, "call_id", "left_semi")


@dataclass(frozen=True)
class ArchiveReader:
    """Reads records from `responses`, including each record's `response_id` and `entry_no`.

    Always reads the listings for `verb`, regardless of the columns a scan selects. Incomplete
    listings are dropped so that partial results are not mistaken for complete ones. These failures
    are written to `output` and logged as errors; `strict` also raises a `RepositoryError`.
    """

    responses: DataFrame
    output: Output
    strict: bool = False
    verb: str = LIST_RECORDS

    def read(
        self, scope: Scope, with_content: bool = True, limit: int | None = None
    ) -> DataFrame:
        """Read the records matching `scope`, in all formats if it specifies none.

        Payloads are extracted only if `with_content` is set. With a `limit`, harvest calls are read
        in exponentially growing batches until it is reached; the remaining pages are not parsed.
        """
        if scope.identifier is not None:
            return self.records(scope)
        responses = self.responses.filter(F.col("verb") == self.verb)
        if scope.metadataprefix is None and limit is None:
            return self._listed(responses, scope, with_content)
        is_resumption = is_resumption_request(F.col("request"))
        if scope.metadataprefix is not None:
            responses = responses.filter(
                is_resumption | (F.col("metadataprefix") == scope.metadataprefix)
            )
        calls = responses.filter(~is_resumption).select(*CALL_KEY).distinct()

        def read_calls(call_batch: DataFrame) -> DataFrame:
            pages = lookup_join(
                responses, stage(call_batch, "calls"), CALL_KEY, "left_semi"
            )
            return self._listed(pages, scope, with_content)

        if limit is None:
            return read_calls(calls)
        calls = add_distributed_row_number(calls, [], CALL_KEY)
        n_calls, batch_end, batches = calls.count(), 0, []
        while not batches or (limit > 0 and batch_end < n_calls):
            batch_start = batch_end + 1
            batch_end = _CALLS_GROWTH_FACTOR * batch_end + 1
            batches.append(
                read_calls(
                    calls.filter(F.col("position").between(batch_start, batch_end))
                )
            )
            limit -= batches[-1].count()
        return reduce(DataFrame.union, batches)

    def records(self, *scopes: Scope) -> DataFrame:
        """Look up the records identified by `scopes`, parsing only the matching responses."""
        id_by_request = {scope.request(): scope.identifier for scope in scopes}
        id_map = F.create_map(
            *(F.lit(text) for pair in id_by_request.items() for text in pair)
        )
        attempts = self.responses.filter(
            (F.col("verb") == GET_RECORD)
            & F.col("call_id").isNull()
            & F.col("request").isin(*id_by_request)
        )
        has_record = F.array_contains("entries.identifier", id_map[F.col("request")])
        pages, (n_responses, n_usable, n_matched, archived_requests) = (
            checkpoint_with_metric(
                read_record_pages(latest_attempts(attempts)).drop("body"),
                F.struct(
                    F.count("*"),
                    F.count_if("usable"),
                    F.count_if(has_record),
                    F.collect_set("request"),
                ),
            )
        )
        for request in sorted(id_by_request.keys() - set(archived_requests)):
            self._fail(f"the archive has no answer to {request}")
        if n_usable < n_responses:
            self._report("failed_answers", pages.filter("NOT usable").drop("entries"))
        if n_matched < n_usable:
            log.warning(
                "%d answers do not know the identifier asked for", n_usable - n_matched
            )
        records = explode_page_records(pages).filter(
            F.col("identifier") == id_map[F.col("request")]
        )
        return records.select(*LOCATED_RECORD_COLUMNS)

    def _listed(
        self, responses: DataFrame, scope: Scope, with_content: bool
    ) -> DataFrame:
        listings = Listings(responses, with_content, scope.covers())
        self._report("broken_chains", broken_chains(listings.steps))
        if listings.n_empty:
            log.warning("%d requests matched no records", listings.n_empty)
        complete = listings.steps.filter(F.col("end_state") == COMPLETE)
        return listings.records(complete.select("response_id").distinct()).select(
            *LOCATED_RECORD_COLUMNS
        )

    def _report(self, name: str, failures: DataFrame) -> None:
        if self.output.report(name, failures, logging.ERROR) and self.strict:
            raise RepositoryError(
                f"the scan is incomplete, see {self.output.path(name)}"
            )

    def _fail(self, message: str) -> None:
        log.error(message)
        if self.strict:
            raise RepositoryError(message)
