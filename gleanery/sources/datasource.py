"""Read-only Spark data source 'oaipmh' for batch and streaming reads of a live repository.

In addition to the endpoint and table options in `gleanery.sources.options`, it accepts:

    credentials      path to the secrets file on the executors
    step             split the time range into windows of this size, such as '1 day', and read them
                     in parallel; without `from`, they start at the repository's earliest datestamp
    max_connections  maximum number of tasks that read those windows (default 4)
    granularity      'day' for a repository that only accepts date-only bounds
    max_records      batch only: a task stops paginating once it has read this many records
    lag              streaming only: seconds by which the offset trails the current time

A schema without `content` requests headers only. Filters on the loaded DataFrame are not pushed
down: Spark 4.1 would reuse the filtered reader for later queries, which would then miss rows. For
pushdown, use `SourceTable.scan` or the SQL function in `gleanery.sources.sql_scan`.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

import pyarrow as pa
import requests
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.errors import DefinitionError
from gleanery.functions.datestamps import (
    to_utc_datetime,
    parse_until_value,
    format_datestamp_value,
    parse_datestamp_value,
    utc_now,
)
from gleanery.functions.envelope import Page
from gleanery.functions.protocol import request_text
from gleanery.plans.selection import Scope
from gleanery.plans.windows import Period, Step
from gleanery.schema import IDENTIFY, NODE_SCHEMA, NODE_TYPES
from gleanery.session import register_source
from gleanery.sources import options as opts
from gleanery.sources.client import Client, SessionFactory
from gleanery.sources.clock import WindowStreamReader

FORMAT = "oaipmh"
READER_OPTIONS = (
    *opts.ENDPOINT_OPTIONS,
    "credentials",
    "step",
    "max_connections",
    "granularity",
    "max_records",
    "lag",
)

_DEFAULT_CONNECTIONS = 4

# A request scope and its datestamp range [start, end), which does not overlap adjacent slices.
_Slice = tuple[Scope, datetime, datetime]


def register(
    spark: SparkSession, session_factory: SessionFactory = requests.Session
) -> None:
    """Register the data source for use with `spark.read` and `spark.readStream`."""

    class ConfiguredSource(RepositorySource):
        new_session = staticmethod(session_factory)

    register_source(spark, ConfiguredSource)


class RepositorySource(ds.DataSource):
    """OAI-PMH data source that validates options on load and fetches data lazily."""

    new_session = staticmethod(requests.Session)

    def __init__(self, options: Mapping[str, str]):
        allowed = (*READER_OPTIONS, *opts.SCOPE_OPTIONS)
        super().__init__(
            opts.validate_options(options, allowed, required=["url", "metadataprefix"])
        )
        _Scan(self.options, self.schema(), self.new_session)

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return NODE_SCHEMA

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return _BatchReader(_Scan(self.options, schema, self.new_session))

    def streamReader(self, schema: StructType) -> ds.DataSourceStreamReader:
        return _StreamReader(
            self.options, _Scan(self.options, schema, self.new_session)
        )


class _Scan:
    """Reads slices of one repository, keeping one page in memory at a time."""

    def __init__(
        self,
        options: Mapping[str, str],
        schema: StructType,
        session_factory: SessionFactory,
    ):
        for field in schema:
            if NODE_TYPES.get(field.name) != field.dataType:
                raise DefinitionError(f"records have no column {field.simpleString()}")
        if options.get("granularity", "second") not in ("day", "second"):
            raise DefinitionError("option 'granularity' must be 'day' or 'second'")
        self.schema = to_arrow_schema(schema)
        self.new_session = session_factory
        self.endpoint = opts.Endpoint.from_options(options)
        self.credentials = options.get("credentials")
        self.scope = opts.scope_from_options(options)
        self.step = Step.parse(options["step"]) if "step" in options else None
        self.days_only = options.get("granularity") == "day"
        self.connections = (
            opts.number_option(options, "max_connections") or _DEFAULT_CONNECTIONS
        )
        self.max_records = opts.number_option(options, "max_records") or None

    def window(self, start: datetime, end: datetime) -> _Slice:
        return (
            replace(
                self.scope,
                since=format_datestamp_value(start),
                until=format_datestamp_value(end),
            ),
            start,
            end,
        )

    def deal(self, slices: Sequence[_Slice]) -> list[ds.InputPartition]:
        """Assign slices to partitions round-robin to reduce skew from high-volume periods."""
        num_partitions = max(min(self.connections, len(slices)), 1)
        return [
            ds.InputPartition(slices[i::num_partitions]) for i in range(num_partitions)
        ]

    def earliest_datestamp(self) -> datetime | None:
        with self.new_session() as session:
            page = next(self._pages(session, IDENTIFY, request_text(IDENTIFY)))
        repo_info = {name: text for name, text, _ in page.entries}
        return parse_datestamp_value(repo_info.get("earliestDatestamp"))

    def read(self, slices: Iterable[_Slice]) -> Iterator[pa.RecordBatch]:
        record_count = 0
        with self.new_session() as session:
            for records in (
                page for slice_ in slices for page in self._records(session, *slice_)
            ):
                if self.max_records:
                    records = records[: self.max_records - record_count]
                if records:
                    yield pa.RecordBatch.from_pylist(records, self.schema)
                record_count += len(records)
                if record_count == self.max_records:
                    return

    def _records(
        self, session: requests.Session, scope: Scope, start: datetime, end: datetime
    ) -> Iterator[list[dict]]:
        if self.days_only:
            scope = replace(
                scope, since=_to_iso_date(scope.since), until=_to_iso_date(scope.until)
            )
        with_content = "content" in self.schema.names
        for page in self._pages(
            session, scope.verb(with_content), scope.request(with_content)
        ):
            records = [
                {
                    "identifier": identifier,
                    "content": content,
                    "setspec": setspec,
                    "datestamp": parse_datestamp_value(datestamp),
                    "metadataprefix": scope.metadataprefix,
                    "status": status,
                }
                for identifier, datestamp, setspec, status, content in page.entries
            ]
            yield [
                record
                for record in records
                if start <= (record["datestamp"] or start) < end
            ]

    def _pages(
        self, session: requests.Session, verb: str, request: str
    ) -> Iterator[Page]:
        client = Client(session, self.endpoint, self.credentials)
        return client.pages(verb, request, "content" in self.schema.names)


def _to_iso_date(bound: str | None) -> str | None:
    return bound and to_utc_datetime(bound).date().isoformat()


class _BatchReader(ds.DataSourceReader):
    def __init__(self, scan: _Scan):
        self.scan = scan

    def partitions(self) -> Sequence[ds.InputPartition]:
        return self.scan.deal(
            self._windows() or [(self.scan.scope, datetime.min, datetime.max)]
        )

    def _windows(self) -> list[_Slice]:
        scan, scope = self.scan, self.scan.scope
        if scan.step is None or scope.identifier is not None:
            return []
        start = (
            to_utc_datetime(scope.since) if scope.since else scan.earliest_datestamp()
        )
        end = parse_until_value(scope.until) if scope.until else utc_now()
        if start is None or start >= end:
            return []
        bounds = Period(scan.step, start, end, include_tail=True).bounds()
        slices = [scan.window(lower, upper) for lower, upper in pairwise(bounds)]
        # Keep unspecified bounds open, in case the repository has records that predate its
        # reported earliest datestamp or are dated in the future.
        first_scope, _, upper = slices[0]
        slices[0] = (
            replace(first_scope, since=scope.since and first_scope.since),
            datetime.min,
            upper,
        )
        last_scope, lower, _ = slices[-1]
        slices[-1] = (
            replace(last_scope, until=scope.until and last_scope.until),
            lower,
            datetime.max,
        )
        return slices

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        return self.scan.read(partition.value)


class _StreamReader(WindowStreamReader):
    def __init__(self, options: Mapping[str, str], scan: _Scan):
        if scan.max_records:
            raise DefinitionError(
                "a stream reads whole windows, so it cannot take 'max_records'"
            )
        super().__init__(options)
        self.scan = scan

    def partitions(self, start: dict, end: dict) -> Sequence[ds.InputPartition]:
        return self.scan.deal(
            [self.scan.window(*window) for window in self.windows(start, end)]
        )

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        return self.scan.read(partition.value)
