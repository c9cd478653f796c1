"""Compare every job that has an exact result with its SQL or brute-force reference."""

import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gleanery.cli import discover_jobs
from tests.support import plain, plain_jobs
from tests.support.compare import assert_same_rows, collect_rows

JOBS = discover_jobs()
SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}
EXACT_RESULT_JOBS = sorted(
    name for name in JOBS if name in SQL_BY_JOB or hasattr(plain_jobs, name)
)
TESTED_ELSEWHERE = {
    "approx_distinct_records",
    "approx_payload_sizes",
    "balanced_windows",
    "fetch_live_repositories",
    "forecast_daily_changes",
    "suggest_topic_sets",
}

# Payloads extracted from a page must be equivalent XML, but may be serialized differently.
TRUNCATED_PAYLOAD_COLUMNS = {
    "answer_sql_queries": "content",
    "get_record": "content",
    "harvest_table": "content",
    "import_repository": "xmldoc",
    "lookup_records": "content",
    "parse_responses": "content",
    "scan_records": "content",
    "stream_responses": "content",
}

# Jobs that take a different code path when a group, a graph or a join side is large.
SIZE_SENSITIVE_JOBS = [
    "answer_sql_queries",
    "audit_chains",
    "dublin_core_changes",
    "fetch_responses",
    "harvest_gaps",
    "harvest_table",
    "lead_intervals",
    "link_same_works",
    "number_records",
    "record_history",
    "resolve_part_of",
    "scan_paged",
    "set_membership_changes",
    "sort_binary",
]


def assert_job_matches_reference(spark, tables, name):
    result = JOBS[name](spark, tables.folder)
    actual = collect_rows(result)
    if name in SQL_BY_JOB:
        columns, expected = tables.query(SQL_BY_JOB[name])
        assert result.columns == columns
    else:
        expected = list(getattr(plain_jobs, name)(tables))
    if name in TRUNCATED_PAYLOAD_COLUMNS:
        i = result.columns.index(TRUNCATED_PAYLOAD_COLUMNS[name])
        assert all(plain.parse_xml_root(row[i]) for row in actual if row[i] is not None)
        actual = [
            (*row[:i], plain.shape(plain.parse_xml_root(row[i])), *row[i + 1 :])
            for row in actual
        ]
    assert expected, "these tables do not exercise the job"
    assert_same_rows(actual, expected)


def test_every_job_is_tested():
    assert set(JOBS) == {*EXACT_RESULT_JOBS, *TESTED_ELSEWHERE}


@pytest.mark.parametrize("name", EXACT_RESULT_JOBS)
def test_result_matches_reference(spark, tables, name):
    assert_job_matches_reference(spark, tables, name)


@pytest.mark.parametrize("name", SIZE_SENSITIVE_JOBS)
def test_large_data_code_path_matches_reference(spark, awkward, as_if_huge, name):
    assert_job_matches_reference(spark, awkward, name)


@pytest.mark.parametrize(
    "name",
    """answer_sql_queries find_vanished_records harvest_window_plan import_repository limit_records
    publish_source_tables scan_records stream_responses""".split(),
)
def test_empty_input_returns_no_rows(spark, awkward, tmp_path, name):
    for table_path in Path(awkward.folder).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), tmp_path / table_path.name
        )
    assert JOBS[name](spark, str(tmp_path)).count() == 0
