"""Tests for the `scan_source` SQL function, using a fake network and recorded responses."""

import logging
import re

import pytest
from pyspark.errors import PySparkException

from gleanery.jobs import fetching
from gleanery.plans.bindings import IMPORT_BINDINGS
from gleanery.sources.recorded import RecordedFetches
from gleanery.sources.sql_scan import register_live_scan, register_recorded_scan
from tests.support import pages
from tests.support.compare import assert_same_rows, executed_plan, collect_rows
from tests.support.frames import create_df
from tests.support.network import FakeNetwork

URL = "https://repo.example/oai"
DATE_RANGE_PARAMS = "from=2024-01-02T00%3A00%3A00Z&until=2024-01-03T00%3A00%3A00Z"
FILTERED_SCAN_SQL = """SELECT identifier, metadataprefix, page_no FROM scan_source('maps', 'mods',
    array('a:b'), TIMESTAMP_NTZ '2024-01-02 00:00:00.5', TIMESTAMP_NTZ '2024-01-03')"""


def records(**day_by_id):
    return [
        pages.record(record_id, f"2024-01-0{day}", ["a:b"])
        for record_id, day in day_by_id.items()
    ]


RESPONSES = {
    f"verb=ListRecords&set=a%3Ab&{DATE_RANGE_PARAMS}&metadataPrefix=mods": pages.page(
        "ListRecords", records(early=2), "more"
    ),
    "verb=ListRecords&resumptionToken=more": pages.page("ListRecords", records(x=3)),
    "verb=GetRecord&identifier=b&metadataPrefix=oai_dc": pages.page(
        "GetRecord", records(b=2)
    ),
    "verb=GetRecord&identifier=z&metadataPrefix=oai_dc": pages.error_page(
        "idDoesNotExist"
    ),
    "verb=ListRecords&set=own&metadataPrefix=oai_dc": pages.page(
        "ListRecords", records(a=1, b=2, c=3)
    ),
}


@pytest.fixture(params=["live", "recorded"])
def network(request, spark, tmp_path):
    bindings = [binding._asdict() for binding in IMPORT_BINDINGS]
    sources = create_df(
        spark, "source_tables", [("maps", "r", "oai_dc", "own", None, None, bindings)]
    )
    endpoints = create_df(spark, "endpoints", [("r", URL)])
    if request.param == "live":
        network = FakeNetwork(tmp_path, RESPONSES)
        register_live_scan(sources, endpoints, session_factory=network.session)
        return network
    reply_rows = [
        (reply_id, "r", URL, query_string, None, 1, 200, None, body)
        for reply_id, (query_string, body) in enumerate(RESPONSES.items())
    ]
    fetches = RecordedFetches(
        create_df(spark, "recorded_replies", reply_rows), endpoints
    )
    return register_recorded_scan(sources, fetches)


def test_arguments_are_pushed_down_and_queries_are_independent(spark, network):
    assert collect_rows(spark.sql(FILTERED_SCAN_SQL)) == [("x", "mods", 2)]
    lookup_sql = (
        "FROM VALUES ('b'), ('z') w(id), LATERAL scan_source('maps', item => w.id)"
    )
    assert collect_rows(spark.sql(lookup_sql).select("id", "identifier")) == [
        ("b", "b")
    ]
    if network:
        assert sorted(network.sent()) == sorted(list(RESPONSES)[:4])

    df = spark.sql("FROM scan_source('maps')")
    assert [df.count(), df.filter("identifier = 'a'").count(), df.count()] == [3, 1, 3]


def test_unknown_sources_and_failed_fetches_raise(spark, network):
    assert spark.sql("FROM scan_source(NULL)").count() == 0
    with pytest.raises(PySparkException, match="no source Maps"):
        spark.sql("FROM scan_source('Maps')").collect()
    with pytest.raises(PySparkException, match="metadataPrefix=unheard"):
        spark.sql("FROM scan_source('maps', 'unheard')").collect()


def test_results_are_unchanged_when_replies_exceed_initial_limit(
    spark, awkward, monkeypatch
):
    expected = collect_rows(fetching.answer_sql_queries(spark, awkward.folder))
    monkeypatch.setattr("gleanery.sources.recorded._FIRST_REPLIES", 2)
    assert_same_rows(
        collect_rows(fetching.answer_sql_queries(spark, awkward.folder)), expected
    )


def test_stored_queries_use_equi_joins(spark, awkward, tmp_path, configure, caplog):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = fetching.answer_sql_queries(spark, awkward.folder, out_dir=str(tmp_path))
    assert not re.search("Cartesian|NestedLoop", executed_plan(result))
    failed_df = spark.read.parquet(f"{tmp_path}/failed_queries")
    assert {"unknown_source", "no_answer", "failed_page"} < {
        r.problem for r in failed_df.collect()
    }
    assert failed_df.join(result, "query_id").count() == 0
    assert "only one set" in caplog.text
    assert logging.ERROR in {record.levelno for record in caplog.records}
