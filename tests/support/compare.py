"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

from collections import Counter
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from gleanery.sources.tables import TABLE_SCHEMAS


class Tables:
    """Expose a directory of Parquet working tables as lists of dicts and as DuckDB views."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._read = cache(
            lambda name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        )

    def __getitem__(self, name: str) -> list[dict]:
        return self._read(name)

    @cached_property
    def _database(self):
        conn = duckdb.connect()
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'")
        return conn

    def query(self, sql: str) -> tuple[list[str], list[tuple]]:
        result = self._database.sql(sql)
        return list(result.columns), result.fetchall()


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(actual, expected) -> None:
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows {unexpected[:3]}\n{len(missing)} missing rows {missing[:3]}"
        )


def executed_plan(df) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def scanned_rows(df) -> int:
    """Return the file scan's row count before filtering. The query must not contain a shuffle."""
    fresh_df = df.select("*")
    fresh_df.collect()
    scan = fresh_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
