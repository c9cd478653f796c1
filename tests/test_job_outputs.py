"""Tests for job side effects: output tables, reports, log messages and registered SQL functions."""

import logging
from types import SimpleNamespace

import pytest
import requests
from pyspark.errors import PySparkException

from gleanery import cli
from gleanery.errors import DefinitionError, RepositoryError
from gleanery.harvest.target import Target
from gleanery.jobs import (
    catalog,
    discovery,
    fetching,
    filters,
    harvests,
    imports,
    scans,
)
from gleanery.operators.discovery import Discovery
from gleanery.operators.imports import Importer
from gleanery.operators.lookups import fetch_records
from gleanery.plans.requests import build_discovery_requests
from gleanery.sources.live import LivePages
from gleanery.sources.table import archive_table, defined_table
from gleanery.sources.tables import read_table
from gleanery.workspace import Output
from tests.support import pages, plain, plain_jobs
from tests.support.compare import (
    assert_same_rows,
    executed_plan,
    collect_rows,
    scanned_rows,
)
from tests.support.frames import create_df
from tests.support.network import FakeNetwork

HARVEST_COLUMNS = ["id", "xmldoc", "sets", "updatedate", "format", "status"]


@pytest.fixture
def run(spark, awkward, tmp_path):
    """Run a job on the edge-case tables and return its result and a reader for its outputs."""

    def run_job(job, **kwargs):
        result = job(spark, awkward.folder, out_dir=str(tmp_path), **kwargs)
        return result, lambda name: spark.read.parquet(str(tmp_path / name))

    return run_job


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (scans.parse_responses, "pages/kind=failed"),
        (scans.classify_responses, "quarantine"),
    ],
)
def test_unusable_pages_are_quarantined_with_their_body(run, awkward, job, folder):
    unusable_pages = [page for page in plain.read_pages(awkward) if not page["usable"]]
    assert_same_rows(
        collect_rows(run(job)[1](folder).select("response_id", "outcome", "body")),
        [
            (page["response_id"], page["verdict"][0], page["body"])
            for page in unusable_pages
        ],
    )


def test_broken_chains_are_reported_as_errors(run, awkward, caplog):
    report_df = run(scans.scan_headers)[1]("broken_chains").select(
        "first_request", "end_state"
    )
    broken = [
        c for c in plain.chains(awkward, "ListIdentifiers") if c.end_state != "complete"
    ]
    assert_same_rows(
        collect_rows(report_df), [(c.first["request"], c.end_state) for c in broken]
    )
    assert logging.ERROR in {record.levelno for record in caplog.records}


def test_edge_case_archive_covers_all_chain_end_states_and_shared_pages(awkward):
    chains = plain.chains(awkward, *plain_jobs.LISTINGS)
    assert len({chain.end_state for chain in chains}) == 4
    response_ids = [page["response_id"] for chain in chains for page in chain.pages]
    assert len(set(response_ids)) < len(response_ids), "no two chains share a page"


def make_archive_table(spark, request, body, status=200):
    verb = request.removeprefix("verb=").partition("&")[0]
    row = 1, None, "repo", verb, "oai_dc", request, None, 1, status, None, body
    options = {"repo": "repo", "metadataprefix": "oai_dc"}
    return archive_table(create_df(spark, "responses", [row]), options, strict=True)


@pytest.mark.parametrize(
    ("request_text", "conditions", "code"),
    [
        ("verb=ListRecords&metadataPrefix=oai_dc", {}, "noRecordsMatch"),
        (
            "verb=GetRecord&identifier=x&metadataPrefix=oai_dc",
            {"identifier": "x"},
            "idDoesNotExist",
        ),
    ],
)
def test_empty_response_warns_and_failed_response_raises(
    spark, caplog, request_text, conditions, code
):
    assert (
        collect_rows(
            make_archive_table(spark, request_text, pages.error_page(code)).scan(
                **conditions
            )
        )
        == []
    )
    assert [r.levelno for r in caplog.records if r.name.startswith("gleanery")] == [
        logging.WARNING
    ]
    with pytest.raises(RepositoryError):
        make_archive_table(spark, request_text, None, status=500).scan(**conditions)


def test_fetched_pages_are_archived_and_failed_pages_keep_only_an_excerpt(run, awkward):
    result, read_output = run(fetching.fetch_responses)
    body_by_id = {row["response_id"]: row["body"] for row in awkward["responses"]}
    archive_df = read_output("responses/kind=good")
    failed_df = read_output("responses/kind=failed")
    assert all(body_by_id[row.response_id] == row.body for row in archive_df.collect())
    assert archive_df.count() + failed_df.count() == result.count()
    assert failed_df.selectExpr("count(body)", "max(length(excerpt))").first()[:] == (
        0,
        512,
    )
    assert archive_table(archive_df, {"metadataprefix": "oai_dc"}).scan().count() > 0


def test_live_fetching_records_an_outcome_for_every_query(spark, tmp_path):
    bindings = [{"column_name": "id", "column_type": "text", "node": "identifier"}]
    repos = {
        "up": "https://up.example/",
        "down": "https://down.example/",
        "typo": "up.example",
    }
    rows_by_table = {
        "endpoints": list(repos.items()),
        "source_tables": [
            (r, r, "oai_dc", None, None, None, bindings) for r in [*repos, "unlisted"]
        ],
        "scan_queries": [
            (n, r, str(n))
            for n, r in enumerate(["up", "typo", "unlisted"] + ["down"] * 5)
        ],
    }
    for name, rows in rows_by_table.items():
        create_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    responses = {
        repos["up"]: pages.page("GetRecord"),
        repos["down"]: requests.ConnectTimeout(),
    }
    result = fetching.fetch_live_repositories(
        spark,
        str(tmp_path),
        max_connections=1,
        session_factory=FakeNetwork(tmp_path, responses).session,
    )
    assert_same_rows(
        collect_rows(result.select("repo", "attempts", "failure")),
        [
            ("up", 1, None),
            ("typo", 0, "not sent: option 'url' is not a URL"),
            ("unlisted", 0, "not sent: option 'url' is required"),
            *[("down", 4, "ConnectTimeout")] * 5,
        ],
    )


def live(spark, network, **options):
    endpoints = create_df(spark, "endpoints", [("repo", "https://repo.example/")])
    return LivePages(endpoints, session_factory=network.session, **options)


@pytest.mark.parametrize("connections", [1, 4])
def test_timeouts_do_not_block_other_requests(spark, tmp_path, connections):
    record_page = pages.page("GetRecord", [pages.record("a", "2024-01-01")])
    timed_out = {
        f"verb=GetRecord&identifier={n}&metadataPrefix=oai_dc" for n in range(60)
    }
    responses = {"https://repo.example/": record_page} | dict.fromkeys(
        timed_out, requests.Timeout()
    )
    source = live(spark, FakeNetwork(tmp_path, responses), max_connections=connections)
    lookups_df = create_df(
        spark, "lookups", [(n, "repo", str(n), "oai_dc") for n in range(200)]
    )
    outcome_counts = fetch_records(lookups_df, source).groupBy("outcome").count()
    assert dict(collect_rows(outcome_counts)) == {"found": 140, "failed": 60}


def test_duplicate_lookups_send_one_request(spark, tmp_path):
    record_page = pages.page("GetRecord", [pages.record("a", "2024-01-01")])
    network = FakeNetwork(tmp_path, {"https://repo.example/": record_page})
    lookups_df = create_df(
        spark, "lookups", [(n, "repo", "a", "oai_dc") for n in range(5)]
    )
    results = fetch_records(lookups_df, live(spark, network))
    assert collect_rows(results.select("outcome")) == [("found",)] * 5
    assert network.sent() == ["verb=GetRecord&identifier=a&metadataPrefix=oai_dc"]


def test_discovery_works_on_live_pages(spark, tmp_path):
    responses = {
        "verb=ListSets": pages.page(
            "ListSets", ["<set><setSpec>a</setSpec></set>"], "2"
        ),
        "verb=ListSets&resumptionToken=2": pages.page(
            "ListSets", ["<set><setSpec>b</setSpec></set>"]
        ),
        "verb=Identify": pages.page(
            "Identify", ["<repositoryName>Maps</repositoryName>"]
        ),
    }
    source = live(spark, FakeNetwork(tmp_path, responses))
    repo_info = Discovery(source.listings(build_discovery_requests(source.endpoints)))
    assert sorted(collect_rows(repo_info.sets())) == [
        ("repo", 1, "a", None),
        ("repo", 2, "b", None),
    ]
    assert collect_rows(repo_info.identity()) == [("repo", 1, "repositoryName", "Maps")]
    assert collect_rows(repo_info.failures()) == [
        ("repo", "verb=ListMetadataFormats", "http_error", None)
    ]


def test_list_sets_reports_broken_listings_but_not_repositories_without_sets(
    run, awkward
):
    incomplete_repos = {
        c.first["repo"]
        for c in plain.chains(awkward, "ListSets")
        if c.end_state != "complete"
    }
    report_df = run(discovery.list_sets)[1]("failed_repositories")
    assert sorted(row.repo for row in report_df.collect()) == sorted(
        incomplete_repos - {"North"}
    )
    assert {"North"} < incomplete_repos


def test_discovery_udtfs_accept_literals_and_reject_unknown_repositories(
    spark, awkward
):
    discovery.discovery_udtf(spark, awkward.folder)
    formats = [
        row[2:]
        for row in plain_jobs.list_metadata_formats(awkward)
        if row[0] == "central"
    ]
    assert_same_rows(
        collect_rows(spark.sql("FROM repository_formats('central')")), formats
    )
    assert spark.sql("FROM repository_sets(NULL)").count() == 0
    with pytest.raises(PySparkException, match="unknown repository far0"):
        spark.sql(
            "FROM VALUES ('far0') t(repo), LATERAL repository_identity(t.repo)"
        ).collect()


def test_imported_set_query_skips_unrelated_files(spark, run, awkward, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result, read_output = run(imports.import_sets)
    repo, name = (
        result.filter("contains(table_name, ':')").select("repo", "table_name").first()
    )
    table = spark.sql(
        "SELECT * FROM set_table(:name, :repo)", {"name": name, "repo": repo}
    )
    expected = [
        row[3:] for row in plain_jobs.import_sets(awkward) if row[:2] == (repo, name)
    ]
    assert table.columns == HARVEST_COLUMNS
    assert_same_rows(collect_rows(table), expected)
    assert 0 < scanned_rows(table) < result.count() / 3
    skipped = collect_rows(
        read_output("skipped_repositories").select("repo", "problem")
    )
    assert ("quiet", "format_not_listed") in skipped


def test_imported_repository_query_pushes_down_table_name_filter(spark, run):
    result, _ = run(imports.import_repository)
    table = spark.sql("SELECT * FROM repository_table('central_repository')")
    assert table.columns == HARVEST_COLUMNS
    assert (
        table.count() == result.filter("table_name = 'central_repository'").count() > 0
    )
    assert "EqualTo(table_name" in executed_plan(
        table
    ) and "Python" not in executed_plan(table)


def test_multiple_imports_coexist_in_one_session(spark, awkward):
    def count_rows(function, name):
        return spark.sql(f"FROM {function}('{name}')").count()

    imports.import_sets(spark, awkward.folder)
    name = next(iter(plain_jobs.import_sets(awkward)))[1].replace("'", "\\'")
    initial_count = count_rows("set_table", name)
    imports.import_sets_limit_to(spark, awkward.folder, sets=["lang:en"])
    imports.import_sets_except(spark, awkward.folder, sets=[name])
    assert (
        count_rows("set_table", name)
        == initial_count
        > 0
        == count_rows("other_set_table", name)
    )
    assert count_rows("listed_set_table", "lang:en") > 0


def test_importer_validates_options_and_creates_views(spark, awkward):
    repo_info = Discovery(read_table(spark, awkward.folder, "discovery_responses"))
    feed_df = read_table(spark, awkward.folder, "record_feed")
    for options in ({}, {"metadataprefix": "oai_dc", "setspec": "a"}):
        with pytest.raises(DefinitionError):
            Importer(repo_info, options)
    tables = Importer(repo_info, {"metadataprefix": "oai_dc"}).sets(
        feed_df, only=["a::b/'"]
    )
    tables.create_view("a::b/'", "central")
    assert spark.table("`a::b/'`").count() > 0


def test_imported_definitions_scan_the_live_repository(spark, awkward, tmp_path):
    repo_info = Discovery(read_table(spark, awkward.folder, "discovery_responses"))
    importer = Importer(repo_info, {"metadataprefix": "mods"})
    sources = importer.definitions().union(
        importer.definitions(importer.set_names(only=["a:b"]))
    )
    endpoints = create_df(spark, "endpoints", [("central", "https://repo.example/")])
    network = FakeNetwork(
        tmp_path, {"https://repo.example/": pages.page("ListRecords")}
    )
    for name in ("central_repository", "central/a:b"):
        df = defined_table(
            name, sources, endpoints, session_factory=network.session
        ).scan()
        assert (df.columns, df.count()) == (HARVEST_COLUMNS, 0)
    assert network.sent() == [
        "verb=ListRecords&metadataPrefix=mods",
        "verb=ListRecords&set=a%3Ab&metadataPrefix=mods",
    ]


@pytest.mark.parametrize(
    "binding",
    [
        ("id", "integer", "identifier"),
        ("sets", "text", "setspec"),
        ("x", "text", "Status"),
    ],
)
def test_invalid_bindings_are_rejected(spark, awkward, binding):
    with pytest.raises(DefinitionError):
        filters.map_columns(spark, awkward.folder, bindings=[binding])


def test_table_without_bound_columns_is_empty(spark, awkward):
    table = filters.map_columns(
        spark, awkward.folder, bindings=[("a", "text[]"), ("b", "integer")]
    )
    assert (table.dtypes, table.count()) == ([("a", "array<string>"), ("b", "int")], 0)


def test_live_rows_and_tombstones_are_written_to_separate_partitions(run, awkward):
    _, read_output = run(filters.filter_deleted)
    for side, status in (("live", False), ("tombstones", True)):
        expected = [
            tuple(r.values()) for r in awkward["record_feed"] if r["status"] == status
        ]
        assert_same_rows(collect_rows(read_output(f"records/side={side}")), expected)


def test_upsert_quarantines_invalid_rows_and_is_idempotent(run, awkward):
    first_result, read_output = run(harvests.harvest_upsert)
    invalid_rows = [
        r for r in awkward["record_feed"] if None in (r["identifier"], r["datestamp"])
    ]
    assert read_output("unplaceable_rows").count() == len(invalid_rows)
    assert_same_rows(
        collect_rows(run(harvests.harvest_upsert, step="1 day")[0]),
        collect_rows(first_result),
    )


def test_single_day_upsert_writes_only_that_day(spark, run, tmp_path):
    run(harvests.harvest_upsert, step="1 day", start="2024-02-15", end="2024-02-16")
    _, layer_path = Target(spark, f"{tmp_path}/records").data_folders()
    days_df = (
        spark.read.parquet(layer_path).selectExpr("string(date(datestamp))").distinct()
    )
    assert collect_rows(days_df) == [("2024-02-15",)]


def test_output_dir_is_separate_from_checkpoint_dir(spark, configure, tmp_path):
    conf = {
        "spark.checkpoint.dir": "hdfs:///work",
        "spark.sql.warehouse.dir": "hdfs:///tables",
    }
    cluster_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"), conf=conf
    )
    assert Output(cluster_spark, "job").folder.startswith("hdfs:///tables/")
    conf["spark.sql.warehouse.dir"] = "file:/project/spark-warehouse"
    local_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]"), conf=conf
    )
    assert "/project/" not in Output(local_spark, "job").folder
    configure({"spark.gleanery.outputDir": str(tmp_path)})
    assert Output(spark, "job").folder.startswith(f"{tmp_path}/job-")


def test_incremental_harvest_upserts_full_records_and_preserves_others(
    spark, run, awkward, tmp_path
):
    columns = (*plain_jobs.HEADER, "content")
    written_ids = {
        row.feed_id for row in run(harvests.harvest_incremental)[0].collect()
    }
    rows = awkward["local_records"] + [
        r for r in awkward["record_feed"] if r["feed_id"] in written_ids
    ]
    expected = {
        plain.pick(row, *columns[:3]): plain.pick(row, *columns) for row in rows
    }
    assert_same_rows(
        collect_rows(Target(spark, f"{tmp_path}/records").read()), expected.values()
    )


def test_union_catalog_reports_unreadable_records(run, awkward):
    latest_records = [
        v[-1]
        for p in ("oai_dc", "MARC21-xml")
        for v in plain.record_versions(awkward, p)
    ]
    unreadable = [
        row
        for row in latest_records
        if not row["status"] and not plain.parse_xml_root(row["content"])
    ]
    report_df = run(catalog.build_union_catalog)[1]("unreadable_records")
    assert_same_rows(
        collect_rows(report_df),
        [plain.pick(row, *report_df.columns) for row in unreadable],
    )


def test_requesting_multiple_sets_logs_a_warning(spark, awkward, caplog):
    fetching.build_requests(spark, awkward.folder)
    assert "only one set" in caplog.text


def test_cli_lists_and_runs_jobs(spark, awkward, tmp_path, capsys):
    cli.main(["list"])
    assert "harvest_table" in capsys.readouterr().out
    cli.main(
        ["run", "top_k", awkward.folder, "--set", "count=3", "--out", str(tmp_path)]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    with pytest.raises(SystemExit):
        cli.main(["run", "top_k", awkward.folder, "--set", "size=3"])
