"""Tests for pruning archived pages before parsing and for scanning archive and record tables."""

from datetime import datetime

import pytest

from gleanery.functions import envelope
from gleanery.harvest.calls import Harvester
from gleanery.jobs import imports
from gleanery.operators.preview import preview_listings
from gleanery.plans.bindings import IMPORT_BINDINGS
from gleanery.sources.archive import ArchivedPages
from gleanery.sources.table import archive_table, stored_table
from gleanery.sources.tables import read_table
from tests.support import pages
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_df

FIRST_WINDOW_PARAMS = "from=2024-01-01T00%3A00%3A00Z&until=2024-01-02T00%3A00%3A00Z"


@pytest.fixture
def parsed(monkeypatch, tmp_path):
    """Spy on the page parser and return a function listing the identifiers Spark workers parsed."""
    log_path = tmp_path / "parsed"
    read_page = envelope.read_page
    log_path.touch()

    def read_page_spy(body, verb, with_content=False):
        page = read_page(body, verb, with_content)
        if verb == "ListRecords":
            with open(log_path, "a") as file:
                file.write("".join(f"{entry[0]}\n" for entry in page.entries))
        return page

    monkeypatch.setattr(envelope, "read_page", read_page_spy)
    return lambda: sorted(log_path.read_text().splitlines())


def make_response(response_id, name, asked=None, token=None, **columns):
    """Build a response row containing a single record with identifier `name`.

    `asked` is the request's resumption token; omit it for the first page of a listing.
    """
    return {
        "response_id": response_id,
        "call_id": 1,
        "repo": "repo",
        "verb": "ListRecords",
        "metadataprefix": "oai_dc",
        "request": "verb=ListRecords&"
        + (f"resumptionToken={asked}" if asked else FIRST_WINDOW_PARAMS),
        "http_status": 200,
        "body": pages.page("ListRecords", [pages.record(name, "2024-01-01")], token),
    } | columns


def test_preview_parses_only_required_pages(spark, parsed):
    chain = [
        make_response(n + 1, f"{n:03d}", n and f"t{n}", f"t{n + 1}") for n in range(200)
    ]
    attempts = [
        make_response(-1, "superseded"),
        make_response(0, "superseded", "t3"),
        chain[4],
    ]
    preview_df = preview_listings(create_df(spark, "responses", chain + attempts), 15)
    assert sorted(row.identifier for row in preview_df.collect()) == parsed()
    assert parsed() == [f"{n:03d}" for n in range(15)]


def test_harvest_parses_only_latest_responses_for_its_calls(spark, parsed):
    archive = [make_response(n, f"call {n}", call_id=n) for n in (1, 2, 3, 3)] + [
        make_response(0, "old")
    ]
    bindings = [binding._asdict() for binding in IMPORT_BINDINGS]
    sources_df = create_df(
        spark, "source_tables", [("s", "repo", "oai_dc", None, None, None, bindings)]
    )
    start = datetime(2024, 1, 1)
    end = datetime(2024, 1, 2)
    calls = [
        (n, source, 1, "day", start, end, end) for n, source in enumerate("s?s", 1)
    ]
    harvester = Harvester(
        sources_df, ArchivedPages(create_df(spark, "responses", archive))
    )
    log_df = harvester.dry_run(create_df(spark, "harvest_calls", calls))
    assert sorted(collect_rows(log_df.select("call_id", "inserted"))) == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    assert parsed() == ["call 1", "call 3"]


def test_scan_skips_continuation_pages_of_other_formats(spark, parsed):
    mods_call = {"call_id": 2, "metadataprefix": "mods"}
    archive = [make_response(1, "a", token="t"), make_response(2, "b", "t")]
    archive += [
        make_response(3, "c", token="t", **mods_call),
        make_response(4, "d", "t", **mods_call),
    ]
    scan_df = archive_table(
        create_df(spark, "responses", archive), {"metadataprefix": "oai_dc"}
    ).scan()
    assert sorted(row.identifier for row in scan_df.collect()) == parsed() == ["a", "b"]


def test_scan_with_limit_skips_parsing_most_calls(spark, parsed):
    responses_df = create_df(
        spark, "responses", [make_response(n, str(n), call_id=n) for n in range(100)]
    )
    assert (
        archive_table(responses_df, {"metadataprefix": "oai_dc"}).scan(limit=3).count()
        == 3
    )
    assert len(parsed()) < 10


def test_import_parses_only_imported_repositories_once(spark, parsed, tmp_path):
    formats = [
        "<metadataFormat><metadataPrefix>oai_dc</metadataPrefix></metadataFormat>"
    ]
    verb = "ListMetadataFormats"
    formats_response = (
        1,
        "repo",
        verb,
        f"verb={verb}",
        None,
        1,
        200,
        None,
        pages.page(verb, formats),
    )
    archive = [
        make_response(1, "a"),
        make_response(1, "a"),
        make_response(2, "b", repo="other"),
    ]
    for name, rows in {
        "discovery_responses": [formats_response],
        "responses": archive,
    }.items():
        create_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    imports.import_repository(spark, str(tmp_path))
    assert collect_rows(
        spark.sql("SELECT id FROM repository_table('repo_repository')")
    ) == [("a",)]
    assert parsed() == ["a"]


def test_column_projection_preserves_archive_rows(spark, awkward):
    responses_df = read_table(spark, awkward.folder, "responses")
    table = archive_table(responses_df, {"metadataprefix": "oai_dc"})
    expected = collect_rows(table.scan().select("identifier"))
    assert expected
    assert_same_rows(collect_rows(table.scan(["identifier"])), expected)


def test_sets_within_matches_stored_record_with_empty_set_list(spark):
    sets_by_identifier = {"none": None, "empty": [], "one": ["a"], "two": ["a", "b"]}
    rows = [
        ("repo", "oai_dc", name, None, sets)
        for name, sets in sets_by_identifier.items()
    ]
    table = stored_table(
        create_df(spark, "local_records", rows), {"metadataprefix": "oai_dc"}
    )
    assert sorted(collect_rows(table.scan(["identifier"], sets_within=["a"]))) == [
        ("empty",),
        ("one",),
    ]
