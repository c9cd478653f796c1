"""Jobs that read records from the archive of raw response pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.datestamps import (
    DatetimeLike,
    is_date_only,
    protocol_form,
    report_form,
)
from gleanery.functions.payloads import parse_dublin_core
from gleanery.operators.chains import follow_chains, summarise_chains
from gleanery.operators.lookups import fetch_records, sync_actions
from gleanery.operators.ordering import deduplicate_by_key
from gleanery.operators.pages import (
    LOCATED_RECORD_COLUMNS,
    QUARANTINE_COLUMNS,
    OUTCOME_COLUMNS,
    deduplicate_responses,
    explode_page_records,
    read_record_pages,
)
from gleanery.operators.preview import preview_listings
from gleanery.operators.vanished import vanished_records
from gleanery.plans.selection import Scope, Selection
from gleanery.schema import (
    DUBLIN_CORE,
    GET_RECORD,
    HEADER_COLUMNS,
    LIST_IDENTIFIERS,
    LIST_RECORDS,
    LISTING_VERBS,
    MARC,
)
from gleanery.sources.archive import ArchivedPages, ArchiveReader
from gleanery.sources.table import SourceTable, archive_table
from gleanery.sources.tables import read_for_parsing, read_table
from gleanery.workspace import Output, checkpoint


def _read_responses(spark: SparkSession, data_dir: str, *verbs: str) -> DataFrame:
    responses = read_for_parsing(spark, data_dir, "responses")
    return responses.filter(F.col("verb").isin(*verbs)) if verbs else responses


def set_week_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    setspec: str = "lang:en",
    since: DatetimeLike = "2024-01-03",
    until: DatetimeLike = "2024-01-10",
) -> DataFrame:
    """Extract titles from raw pages for a set's non-deleted records that changed in a given week.

    The output columns are selected before deduplication to avoid shuffling XML.
    """
    responses = _read_responses(spark, data_dir, LIST_RECORDS).filter(
        F.col("metadataprefix") == DUBLIN_CORE
    )
    predicate = Selection(
        sets_all=[setspec], since=since, until=until
    ).condition() & ~F.col("status")
    title = F.get(parse_dublin_core(F.col("content"), ["title"]).title, 0).alias(
        "title"
    )
    records = explode_page_records(read_record_pages(responses)).filter(predicate)
    titles = records.select(
        "response_id", "entry_no", "repo", "identifier", "datestamp", title
    )
    return titles.distinct()


def scan_records(
    spark: SparkSession,
    data_dir: str,
    *,
    repo: str | None = None,
    metadataprefix: str = DUBLIN_CORE,
    setspec: str | None = "type:book",
    since: str | None = "2024-01-01",
    until: str | None = "2024-04-30",
    view: str = "scanned_records",
    out_dir: str | None = None,
) -> DataFrame:
    """Read the complete listings for a format, set and date range, and register them as a view.

    Includes descendant sets and the entire `until` day. Incomplete listings are reported.
    """
    table = archive_table(
        _read_responses(spark, data_dir),
        {
            "repo": repo,
            "metadataprefix": metadataprefix,
            "setspec": setspec,
            "from": since,
            "until": until,
        },
        output=Output(spark, "scan_records", out_dir),
    )
    table.create_view(view)
    return spark.table(view)


def scan_headers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Read headers from all complete header-only listings. Incomplete listings are reported."""
    output = Output(spark, "scan_headers", out_dir)
    reader = ArchiveReader(
        _read_responses(spark, data_dir), output, verb=LIST_IDENTIFIERS
    )
    return SourceTable(reader, Scope()).scan(
        ["response_id", "entry_no", *HEADER_COLUMNS]
    )


def get_record(
    spark: SparkSession,
    data_dir: str,
    *,
    repo: str = "central",
    identifier: str = "oai:central.example:rec/0",
    formats: Sequence[str] = (DUBLIN_CORE, MARC),
    out_dir: str | None = None,
) -> DataFrame:
    """Look up a single record in each of `formats` without scanning listings.

    An unknown identifier produces a warning and a failed response produces an error report.
    Neither returns a row.
    """
    responses = read_table(spark, data_dir, "responses").filter(F.col("repo") == repo)
    reader = ArchiveReader(responses, Output(spark, "get_record", out_dir))
    return reader.records(*(Scope(prefix, identifier=identifier) for prefix in formats))


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching record for each row of `lookups`, or the reason none was found."""
    responses = read_table(spark, data_dir, "responses").filter(
        F.col("verb") == GET_RECORD
    )
    results = fetch_records(
        read_table(spark, data_dir, "lookups"), ArchivedPages(responses)
    )
    return results.drop("repo", "identifier", "metadataprefix")


def _read_chain_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = _read_responses(spark, data_dir, *LISTING_VERBS)
    return follow_chains(read_record_pages(responses, with_content=False))


def scan_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the usable pages of each listing by following their resumption tokens."""
    pages = (
        _read_chain_steps(spark, data_dir)
        .filter("usable")
        .withColumnRenamed("token", "next_token")
    )
    return pages.select(
        "first_response_id",
        "page_no",
        "response_id",
        "n_entries",
        "entries_before",
        "next_token",
    )


def audit_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check listings for broken pagination and missing records, and report the request to retry."""
    return summarise_chains(_read_chain_steps(spark, data_dir))


def limit_records(spark: SparkSession, data_dir: str, *, limit: int = 15) -> DataFrame:
    """Return the first `limit` entries of each listing without reading its remaining pages."""
    preview = preview_listings(_read_responses(spark, data_dir), limit)
    return preview.select(
        "first_response_id", "row_no", "response_id", "identifier", "datestamp"
    )


def parse_responses(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse all raw pages into a table of records and quarantine unusable pages.

    A single pass writes records to `pages/kind=good` and quarantined pages to `pages/kind=failed`.
    """
    pages = read_record_pages(
        deduplicate_responses(read_table(spark, data_dir, "responses"))
    )
    rows = explode_page_records(pages, keep_empty=True).filter(
        "entry_no IS NOT NULL OR NOT usable"
    )
    columns = dict.fromkeys([*LOCATED_RECORD_COLUMNS, *QUARANTINE_COLUMNS])
    output = Output(spark, "parse_responses", out_dir)
    written = output.sort_out(
        "pages", rows.select(*columns), F.col("entry_no").isNotNull()
    )
    return written.filter(F.col("kind") == "good").select(*LOCATED_RECORD_COLUMNS)


def classify_responses(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Classify each response as good, empty or failed, and quarantine the failures."""
    pages = read_record_pages(_read_responses(spark, data_dir), with_content=False)
    outcomes = checkpoint(
        deduplicate_by_key(pages.select(*QUARANTINE_COLUMNS, "usable"), "response_id")
    )
    failed = outcomes.filter(~F.col("usable")).drop("usable")
    Output(spark, "classify_responses", out_dir).report("quarantine", failed)
    return outcomes.select("response_id", "repo", *OUTCOME_COLUMNS)


def normalize_datestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw datestamp and convert it to the protocol and report formats."""
    pages = deduplicate_responses(
        read_record_pages(_read_responses(spark, data_dir), with_content=False)
    )
    raw = F.col("raw_datestamp")
    datestamp = F.col("datestamp")
    granularity = F.when(is_date_only(raw), "day").otherwise("second")
    return explode_page_records(pages).select(
        "response_id",
        "entry_no",
        raw,
        F.when(datestamp.isNotNull(), granularity).alias("granularity"),
        datestamp,
        protocol_form(datestamp).alias("protocol_form"),
        report_form(datestamp).alias("report_form"),
    )


def plan_header_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare header listings with the local table so only new or changed records are fetched."""
    pages = read_record_pages(
        _read_responses(spark, data_dir, LIST_IDENTIFIERS), with_content=False
    )
    return sync_actions(
        explode_page_records(pages), read_table(spark, data_dir, "local_records")
    )


def find_vanished_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check non-deleted local records against the archive to find deletions with no tombstone."""
    local_records = read_table(spark, data_dir, "local_records")
    return vanished_records(local_records, _read_responses(spark, data_dir))
