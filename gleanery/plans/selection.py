"""Query predicates and their pushdown into OAI-PMH requests."""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions import sets
from gleanery.functions.datestamps import (
    DatetimeLike,
    to_utc_datetime,
    moment_literal,
    parse_datestamp,
    parse_until,
    format_datestamp_value,
)
from gleanery.functions.protocol import request_text
from gleanery.schema import GET_RECORD, LIST_IDENTIFIERS, LIST_RECORDS

log = logging.getLogger(__name__)

MULTIPLE_SETS_WARNING = (
    "a request can name only one set; reading all sets and filtering afterwards"
)


@dataclass(frozen=True)
class Scope:
    """The arguments of one request. Date bounds are strings and are sent verbatim."""

    metadataprefix: str | None = None
    setspec: str | None = None
    since: str | None = None
    until: str | None = None
    identifier: str | None = None

    def verb(self, with_content: bool = True) -> str:
        """Return the cheapest verb that provides the required data."""
        if self.identifier is not None:
            return GET_RECORD
        return LIST_RECORDS if with_content else LIST_IDENTIFIERS

    def request(self, with_content: bool = True) -> str:
        """Build the initial request. GetRecord requests omit the set and date arguments."""
        if self.identifier is not None:
            base_request = request_text(GET_RECORD, {"identifier": self.identifier})
            return f"{base_request}&metadataPrefix={self.metadataprefix}"
        arguments = {
            "set": self.setspec,
            "from": self.since,
            "until": self.until,
            "metadataPrefix": self.metadataprefix,
        }
        return request_text(self.verb(with_content), arguments)

    def covers(self) -> Column:
        """Build a predicate for the records this request would return, ignoring their format."""
        if self.identifier is not None:
            return F.col("identifier") == self.identifier
        conditions = []
        if self.setspec is not None:
            conditions.append(sets.in_set_hierarchy(F.col("setspec"), self.setspec))
        if self.since is not None:
            conditions.append(F.col("datestamp") >= parse_datestamp(F.lit(self.since)))
        if self.until is not None:
            conditions.append(F.col("datestamp") <= parse_until(F.lit(self.until)))
        return _all_of(conditions)


@dataclass(frozen=True, kw_only=True)
class Selection:
    """A query's record filters, combined with AND.

    Each filter is applied twice: `narrow` pushes it down into the request as far as the protocol
    allows, and `condition` builds the exact predicate that Spark applies to the results.

    `since` and `until` are inclusive datestamp bounds, `after` and `before` are exclusive, and `at`
    is an exact match; dates are treated as midnight. A record's sets must be a subset of
    `sets_within`, contain all of `sets_all`, and contain at least one of `sets_any`.
    """

    identifier: str | None = None
    metadataprefix: str | None = None
    at: DatetimeLike | None = None
    since: DatetimeLike | None = None
    until: DatetimeLike | None = None
    after: DatetimeLike | None = None
    before: DatetimeLike | None = None
    sets_within: Sequence[str] | None = None
    sets_all: Sequence[str] | None = None
    sets_any: Sequence[str] | None = None

    def condition(self) -> Column:
        """Build the exact filter predicate. Its comparisons are pushed down to Parquet scans."""
        comparisons = (
            ("identifier", operator.eq, F.lit, self.identifier),
            ("metadataprefix", operator.eq, F.lit, self.metadataprefix),
            ("datestamp", operator.eq, moment_literal, self.at),
            ("datestamp", operator.ge, moment_literal, self.since),
            ("datestamp", operator.le, moment_literal, self.until),
            ("datestamp", operator.gt, moment_literal, self.after),
            ("datestamp", operator.lt, moment_literal, self.before),
            ("setspec", sets.contained_in, sets.set_list, self.sets_within),
            ("setspec", sets.contains_all, sets.set_list, self.sets_all),
            ("setspec", sets.overlaps, sets.set_list, self.sets_any),
        )
        return _all_of(
            [
                compare(F.col(column), to_literal(value))
                for column, compare, to_literal, value in comparisons
                if value is not None
            ]
        )

    def narrow(self, defaults: Scope, allow_empty_sets: bool = False) -> Scope:
        """Return a table's default scope, overridden with this query's values.

        Values replace the defaults rather than intersecting with them, so a query can return
        records outside the table's default scope. Use `allow_empty_sets` for stored records, which
        unlike live ones may have empty set lists. Such records match any `sets_within` filter but
        belong to no set, so that filter cannot be pushed down.
        """
        lower = [
            to_utc_datetime(ts)
            for ts in (self.at, self.since, self.after)
            if ts is not None
        ]
        upper = [
            to_utc_datetime(ts)
            for ts in (self.at, self.until, self.before)
            if ts is not None
        ]
        return replace(
            defaults,
            identifier=(
                defaults.identifier if self.identifier is None else self.identifier
            ),
            metadataprefix=self.metadataprefix or defaults.metadataprefix,
            since=format_datestamp_value(max(lower)) if lower else defaults.since,
            until=format_datestamp_value(min(upper)) if upper else defaults.until,
            setspec=self._one_set(defaults.setspec, allow_empty_sets),
        )

    def _one_set(self, default: str | None, allow_empty_sets: bool) -> str | None:
        set_filters = [
            names for names in (self.sets_within, self.sets_all, self.sets_any) if names
        ]
        if not set_filters:
            return default
        if allow_empty_sets and self.sets_within:
            del set_filters[0]
        shortest = min(set_filters, key=len, default=[None])
        if len(shortest) > 1:
            log.warning(MULTIPLE_SETS_WARNING)
            return None
        return shortest[0]


def _all_of(conditions: list[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))
