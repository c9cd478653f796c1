"""Test harvesting from a mock live repository and a feed, including error handling and recovery."""

import logging
import re
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

import pytest
import requests
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gleanery.errors import DefinitionError, RepositoryError, TargetError
from gleanery.harvest.calls import Harvester
from gleanery.harvest.planned import normalize_plan
from gleanery.harvest.publishing import publish_sources, publish_table
from gleanery.harvest.records import load_period, merge_live_records
from gleanery.harvest.target import Target
from gleanery.jobs.harvests import harvest_window_plan
from gleanery.plans.bindings import IMPORT_BINDINGS
from gleanery.plans.windows import Period, Step, call_windows
from gleanery.sources.archive import ArchivedPages
from gleanery.sources.live import LivePages
from gleanery.sources.tables import read_table
from tests.support import pages
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import evaluate_column, create_df
from tests.support.network import FakeNetwork


def day(number):
    date_range = f"from=2024-01-0{number}T00%3A00%3A00Z&until=2024-01-0{number + 1}T00%3A00%3A00Z"
    return f"verb=ListRecords&set=maps&{date_range}&metadataPrefix=oai_dc"


def make_list_records_page(token=None, **days):
    records = [
        pages.record(name, f"2024-01-0{n}", payload="<a/>") for name, n in days.items()
    ]
    return pages.page("ListRecords", records, token)


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture
def network(tmp_path):
    responses = {
        day(1): make_list_records_page("next", a=1),
        "verb=ListRecords&resumptionToken=next": [
            requests.ConnectionError(),
            make_list_records_page(b=1, edge=2),
        ],
        day(2): make_list_records_page(edge=2, a=2),
        day(4): make_list_records_page(c=4),
    }
    return FakeNetwork(tmp_path, responses)


@pytest.fixture
def harvester(spark, network, tmp_path):
    def make_source(name, excluded_node):
        bindings = [
            binding._asdict()
            for binding in IMPORT_BINDINGS
            if binding.node != excluded_node
        ]
        return name, "repo", "oai_dc", "maps", None, None, bindings

    sources = [
        make_source("maps", None),
        make_source("keyless", "identifier"),
        make_source("undated", "datestamp"),
    ]
    endpoints_df = create_df(spark, "endpoints", [("repo", "https://repo.example/oai")])
    archive = Target(spark, str(tmp_path / "archive"))
    live_pages = LivePages(endpoints_df, archive, session_factory=network.session)
    return Harvester(create_df(spark, "source_tables", sources), live_pages)


def stored(target):
    return sorted(collect_rows(target.read().select("id", F.day("updatedate"))))


def test_harvest_upserts_and_can_be_replayed_from_archive(
    harvester, target, network, caplog
):
    period = "1 day", "2024-01-01", "2024-01-03 12:00:00"
    with caplog.at_level(logging.INFO, "gleanery"):
        initial_counts = harvester.harvest(
            "maps", target, *period, verbose=True, call_id=7
        )
    assert initial_counts == (3, 1)
    assert "2024-01-02 00:00:00): 2 inserted, 0 updated" in caplog.text
    assert "2024-01-03 00:00:00): 1 inserted, 1 updated" in caplog.text
    assert "3 inserted, 1 updated" in caplog.text

    replay_harvester = Harvester(
        harvester.sources, ArchivedPages(harvester.pages.archive.read())
    )
    replay_counts = replay_harvester.harvest(
        "maps", target, *period, create_table=False, call_id=7
    )
    assert replay_counts == (0, 4)
    assert stored(target) == [("a", 2), ("b", 1), ("edge", 2)]
    assert len(network.sent()) == 4


def test_failure_preserves_earlier_windows_and_reports_resume_point(
    harvester, target, network
):
    with pytest.raises(RepositoryError, match="from 2024-01-03 00:00:00"):
        harvester.harvest("maps", target, "1 day", "2024-01-02", "2024-01-05")
    assert stored(target) == [("a", 2), ("edge", 2)]

    network.replies[day(3)] = pages.error_page("noRecordsMatch")
    remaining_period = "1 day", "2024-01-03", "2024-01-05"
    assert harvester.harvest(
        "maps", target, *remaining_period, windows_per_commit=1
    ) == (1, 0)
    assert stored(target) == [("a", 2), ("c", 4), ("edge", 2)]
    archive_df = harvester.pages.archive.read()
    assert archive_df.select("response_id").distinct().count() == len(network.sent())


def test_source_without_identifier_warns_and_include_tail_loads_partial_window(
    harvester, target, caplog
):
    counts = harvester.harvest(
        "keyless", target, "1 week", "2024-01-01", "2024-01-02", include_tail=True
    )
    assert counts == (2, 0)
    assert target.read().count() == 2 and "id" not in target.read().columns
    assert "has no identifier" in caplog.text


def make_single_day_call(spark, source, start_day, call_id=7):
    start = datetime(2024, 1, start_day)
    end = datetime(2024, 1, start_day + 1)
    return create_df(
        spark, "harvest_calls", [(call_id, source, 1, "day", start, end, end)]
    )


@pytest.mark.parametrize("archived", [False, True])
def test_resumed_call_without_identifier_is_append_only(
    spark, harvester, target, archived
):
    if not archived:
        harvester = replace(harvester, pages=replace(harvester.pages, archive=None))
    logs = [
        harvester.run(make_single_day_call(spark, "keyless", start_day), target)
        for start_day in (2, 4, 4)
    ]
    assert [log.select("inserted", "updated").first() for log in logs] == [
        (2, 0),
        (1, 0),
        (1, 0),
    ]
    assert target.read().count() == 4


def test_supports_sub_minute_steps(harvester, target, network):
    network.replies["https://repo.example/oai"] = make_list_records_page(a=1)
    period = "45 seconds", "2024-01-01", "2024-01-01 00:02:00"
    assert harvester.harvest("maps", target, *period) == (1, 0)
    window_ends = sorted(
        re.search("until=.*T(.*)Z", request)[1] for request in network.sent()
    )
    assert window_ends == ["00%3A00%3A45", "00%3A01%3A30"]


def test_planned_windows_are_harvested_independently(spark, harvester, target):
    plan = [
        ("maps", datetime(2024, 1, n), datetime(2024, 1, n + 1)) for n in (4, 3, 2, 2)
    ]
    schema = "source_name string, window_start timestamp_ntz, window_end timestamp_ntz"
    log_df = harvester.run_windows(
        create_df(spark, schema, [*plan, ("maps", None, None)]), target
    )
    assert sorted(row.identifier for row in target.read().collect()) == [
        "a",
        "c",
        "edge",
    ]
    expected = [("bad_arguments", 0), ("ok", 1), ("ok", 0), ("ok", 1)]
    assert (
        collect_rows(log_df.orderBy("call_id").select("verdict", "loaded_windows"))
        == expected
    )


def test_normalize_plan_expands_repository_windows_to_all_its_sources(spark, harvester):
    windows_df = create_df(
        spark, "repo string, a string, b string", [("repo", "2024-01-01", None)]
    )
    expected = [
        (name, datetime(2024, 1, 1), None) for name in ("keyless", "maps", "undated")
    ]
    assert_same_rows(
        collect_rows(normalize_plan(windows_df, harvester.sources)), expected
    )


def test_window_plan_accepts_table_or_period_with_any_step(spark, awkward, tmp_path):
    source = max(
        collect_rows(harvest_window_plan(spark, awkward.folder).select("source_name"))
    )[0]
    start = datetime(2024, 1, 1)
    end = datetime(2024, 3, 1)
    plan = [
        (source, start, end),
        (source, end, start),
        (source, None, end),
        ("?", start, end),
    ]
    create_df(spark, "a string, b timestamp_ntz, c timestamp_ntz", plan).write.parquet(
        f"{tmp_path}/p"
    )
    from_table_df = harvest_window_plan(
        spark, awkward.folder, plan=f"{tmp_path}/p", out_dir=str(tmp_path)
    )
    from_period_df = harvest_window_plan(
        spark, awkward.folder, source=source, step="90 seconds", end=end
    )
    assert from_table_df.count() > 0
    assert_same_rows(collect_rows(from_period_df), collect_rows(from_table_df))
    reasons = {
        row.verdict
        for row in spark.read.parquet(f"{tmp_path}/rejected_windows").collect()
    }
    assert reasons == {"reversed_period", "missing_bound", "unknown_source"}


@pytest.mark.parametrize(
    ("schema", "table", "everything"),
    [
        (None, "maps", "`all ``of`` it`"),
        ("library", "library.maps", "`library.all ``of`` it`"),
    ],
)
def test_views_reflect_current_rows_after_each_harvest(
    spark, harvester, target, schema, table, everything
):
    publish_table(target, "all `of` it", schema)
    harvester.run(make_single_day_call(spark, "unknown", 1), target)
    publish_sources(target, harvester.sources, schema)
    assert spark.table(table).columns == [
        binding.column_name for binding in IMPORT_BINDINGS
    ]
    assert spark.table(table).count() == 0
    for start_day in (1, 2):
        harvester.run(make_single_day_call(spark, "maps", start_day), target)
    session = spark.newSession() if schema else spark
    current_df = session.sql(f"SELECT id, day(updatedate) FROM {table} ORDER BY id")
    assert collect_rows(current_df) == [("a", 2), ("b", 1), ("edge", 2)]
    assert spark.table(everything).count() == 3


@pytest.mark.parametrize(
    ("arguments", "error", "message"),
    [
        ({"end": "2023-01-01"}, DefinitionError, "after its end"),
        ({"source": "Maps"}, DefinitionError, "no source"),
        ({"source": "undated"}, DefinitionError, "no datestamp"),
        ({"step": "0 days"}, DefinitionError, "positive"),
        ({"step": "1 fortnight"}, DefinitionError, "hours, days or months"),
        ({"create_table": False}, TargetError, "does not exist"),
    ],
)
def test_invalid_calls_fail_fast(harvester, target, network, arguments, error, message):
    with pytest.raises(error, match=message):
        kwargs = {"source": "maps", "step": "1 day", "start": "2024-01-01"} | arguments
        harvester.harvest(target=target, **kwargs)
    assert not target.exists() and not network.sent()


def test_failed_feed_harvest_resumes_without_reloading(
    spark, awkward, target, tmp_path
):
    def inject_failure(month):
        error_expr = F.when(F.month("datestamp") == month, F.raise_error("lost"))
        return feed_df.withColumn("content", error_expr.otherwise(F.col("content")))

    feed_df = read_table(spark, awkward.folder, "record_feed")
    period = Period("1 month", "2024-01-01", "2024-05-01")
    with pytest.raises(PySparkException):
        load_period(inject_failure(3), target, period, windows_per_commit=1)
    assert sorted(
        collect_rows(target.read().select(F.month("datestamp")).distinct())
    ) == [(1,), (2,)]

    load_period(inject_failure(2), target, period, windows_per_commit=1, resume=True)
    single_run_target = Target(spark, str(tmp_path / "whole"))
    load_period(feed_df, single_run_target, Period("1 day", "2024-01-01", "2024-05-01"))
    assert_same_rows(
        collect_rows(target.read()), collect_rows(single_run_target.read())
    )


def test_merge_live_records_reports_change_counts(spark):
    def make_row(identifier, day_of_month, deleted=False):
        return (
            "repo",
            "oai_dc",
            identifier,
            datetime(2024, 1, day_of_month),
            None,
            deleted,
        )

    local = [
        make_row("stale", 2),
        make_row("changed", 2),
        make_row("gone", 2),
        make_row("back", 2, True),
    ]
    feed = [
        make_row("stale", 1, True),
        make_row("changed", 2),
        make_row("gone", 3, True),
        make_row("back", 3),
    ]
    feed = [
        (feed_id, *values) for feed_id, values in enumerate([*feed, make_row("new", 1)])
    ]
    observation = Observation()
    merged_df = merge_live_records(
        create_df(spark, "record_feed", feed),
        create_df(spark, "local_records", local),
        observation,
    )
    assert sorted(r.identifier for r in merged_df.collect()) == [
        "back",
        "changed",
        "new",
        "stale",
    ]
    assert observation.get == {"inserted": 2, "updated": 1, "removed": 1}


@pytest.mark.parametrize(
    "step",
    [
        "7 hours",
        "2 weeks",
        "1 month",
        "5 months",
        "1 year",
        "1 day 90 seconds",
        "1 month 12 hours",
    ],
)
def test_period_windows_match_in_spark_and_python(spark, step):
    period = Period(step, "2023-01-31 02:30:00", "2024-04-29", include_tail=True)
    bounds = list(period.bounds())
    assert sorted(collect_rows(period.windows(spark).drop("window_no"))) == list(
        pairwise(bounds)
    )
    timestamps = bounds[:-1] + [bound - datetime.resolution for bound in bounds[1:]]
    assert (
        evaluate_column(spark, "timestamp_ntz", timestamps, period.window_start)
        == bounds[:-1] * 2
    )


def test_month_steps_carry_forward_clamped_day():
    bounds = Period(Step(months=1), "2024-01-31", "2024-04-01").bounds()
    assert [bound.day for bound in bounds] == [31, 29, 29]


def test_max_step_does_not_overflow(spark):
    start = datetime(2024, 1, 31)
    end = datetime(9999, 12, 31)
    rows = [
        (1, "s", 2**31 - 1, unit, start, end, end) for unit in ("hour", "day", "month")
    ]
    windows_df = call_windows(create_df(spark, "harvest_calls", rows))
    partial_windows = collect_rows(
        windows_df.select("window_start", "window_end", "harvested")
    )
    assert partial_windows == [(start, end, False)] * 3
