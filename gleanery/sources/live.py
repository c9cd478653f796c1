"""Fetch raw response pages for a DataFrame of requests to multiple repositories."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
import requests as http
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.errors import DefinitionError
from gleanery.functions.envelope import read_page
from gleanery.functions.protocol import TOKEN_ARGUMENT, request_text
from gleanery.harvest.target import Target
from gleanery.operators.pages import latest_attempts
from gleanery.plans.requests import REQUEST_COLUMNS
from gleanery.sources.client import Attempt, Client, SessionFactory
from gleanery.sources.options import ENDPOINT_OPTIONS, Endpoint
from gleanery.workspace import stage

_ATTEMPT_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "call_id": pa.int64(),
        "repo": pa.string(),
        "verb": pa.string(),
        "metadataprefix": pa.string(),
        "request": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "elapsed_ms": pa.int32(),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "body": pa.binary(),
        "failure": pa.string(),
    }
)
_BATCH_BYTES = 8 * 1024 * 1024
_BATCH_ROWS = 1_000


@dataclass(frozen=True)
class LivePages:
    """Fetches pages over HTTP on the executors.

    `endpoints` has one row of options per repo. At most `max_connections` tasks connect to each
    host. See `gleanery.sources.client` for `credentials`. If `archive` is set, every attempt is
    appended to it so that `ArchivedPages` can replay it later. `session_factory` can supply
    sessions with custom TLS settings or transports.
    """

    endpoints: DataFrame
    archive: Target | None = None
    credentials: str | None = None
    max_connections: int = 4
    session_factory: SessionFactory = http.Session

    def single_pages(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each request and return its latest attempt (responses schema plus `failure`)."""
        return latest_attempts(self._fetch(requests_df, follow_tokens=False))

    def listings(self, requests_df: DataFrame) -> DataFrame:
        """Paginate each request and return all attempts (responses schema plus `failure`)."""
        return self._fetch(requests_df, follow_tokens=True)

    def _fetch(self, requests_df: DataFrame, follow_tokens: bool) -> DataFrame:
        host = F.lower(F.try_parse_url("url", F.lit("HOST")))
        salt = F.pmod(F.xxhash64("call_id", "request"), self.max_connections)
        num_partitions = requests_df.sparkSession.sparkContext.defaultParallelism
        partitioned_df = (
            requests_df.select(*REQUEST_COLUMNS)
            .distinct()
            .join(self.endpoints.select("repo", *ENDPOINT_OPTIONS), "repo", "left")
            .repartition(num_partitions, host, salt)
            .sortWithinPartitions("repo")
        )
        task = _FetchTask(self.session_factory, self.credentials, follow_tokens)
        # Interleave the per-partition sequence numbers to get unique IDs. All attempts for a
        # request run in the same task, so a later attempt always has a higher ID.
        first_id = self._last_response_id() + 1
        response_id = (
            first_id + F.col("response_id") * num_partitions + F.spark_partition_id()
        )
        attempts_df = partitioned_df.mapInArrow(
            task.run, from_arrow_schema(_ATTEMPT_SCHEMA, True)
        )
        # Materialize immediately so that later actions do not resend the requests.
        return self._store(attempts_df.withColumn("response_id", response_id))

    def _last_response_id(self) -> int:
        if self.archive is None or not self.archive.exists():
            return 0
        return self.archive.read().agg(F.max("response_id")).first()[0] or 0

    def _store(self, attempts_df: DataFrame) -> DataFrame:
        return (
            self.archive.append(attempts_df)
            if self.archive
            else stage(attempts_df, "responses")
        )


@dataclass(frozen=True)
class _FetchTask:
    """Sends the requests in one partition, which must be sorted by repository."""

    session_factory: SessionFactory
    credentials: str | None
    follow_tokens: bool

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_rows = (row for batch in batches for row in batch.to_pylist())
        local_ids = count()
        with self.session_factory() as session:
            yield from _to_record_batches(
                {"response_id": next(local_ids)} | row | attempt._asdict()
                for _, repo_rows in groupby(request_rows, itemgetter("repo"))
                for row, attempt in self._repository(session, repo_rows)
            )

    def _repository(
        self, session: http.Session, request_rows: Iterable[dict]
    ) -> Iterator[tuple[dict, Attempt]]:
        client = config_error = None
        for row in request_rows:
            if client is None and config_error is None:
                try:
                    client = Client(
                        session, Endpoint.from_options(row), self.credentials
                    )
                except DefinitionError as error:
                    config_error = str(error)
            if config_error:
                yield row, Attempt.begin(
                    row["request"], failure=f"not sent: {config_error}"
                )
                continue
            for attempt in self._listing(client, row["verb"], row["request"]):
                yield row, attempt

    def _listing(self, client: Client, verb: str, request: str) -> Iterator[Attempt]:
        seen_requests = set()
        while request not in seen_requests:
            seen_requests.add(request)
            attempts = list(client.attempts(request))
            yield from attempts
            page = read_page(attempts[-1].body, verb) if self.follow_tokens else None
            if page is None or page.token is None:
                return
            request = request_text(verb, {TOKEN_ARGUMENT: page.token})


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, size_bytes = [], 0
    for row in rows:
        batch.append(row)
        size_bytes += len(row["body"] or b"")
        if size_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, _ATTEMPT_SCHEMA)
            batch, size_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _ATTEMPT_SCHEMA)
