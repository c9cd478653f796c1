"""Structured Streaming jobs designed to run on a schedule.

Each job processes all available data, stops, and returns the contents of its target. Reusing an
earlier run's `out_dir` resumes from that checkpoint and processes only new data. Input files are
read in place, in micro-batches of at most `batch_bytes`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.datestamps import DatetimeLike
from gleanery.harvest.target import Target
from gleanery.schema import RECORD_COLUMNS
from gleanery.sources.clock import window_stream
from gleanery.sources.tables import read_table
from gleanery.streaming import sinks
from gleanery.streaming.running import BATCH_BYTES, run_available_now, read_table_stream
from gleanery.workspace import Output


def stream_records(
    spark: SparkSession,
    data_dir: str,
    *,
    step: str = "1 day",
    start: DatetimeLike = "2024-01-01",
    run_ends: Sequence[DatetimeLike | None] = ("2024-03-01", "2024-05-01"),
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the feed in datestamp windows, with one run per entry in `run_ends`.

    Each run resumes from the checkpointed datestamp and stops once it has caught up.
    """
    output = Output(spark, "stream_records", out_dir)
    target = Target(spark, output.path("records"))
    records = read_table(spark, data_dir, "record_feed").select(
        "feed_id", *RECORD_COLUMNS
    )
    for end in run_ends:
        windows = window_stream(spark, step, start, end)
        writer = sinks.append_windows(
            windows, records, step, target, output.path("checkpoint")
        )
        run_available_now(spark, writer)
    return target.read()


STREAM_RECORDS_SQL = """
SELECT datestamp::DATE::TIMESTAMP AS window_start, * EXCLUDE (fetched_at) FROM record_feed
WHERE datestamp >= '2024-01-01' AND datestamp < '2024-05-01'
"""


def stream_harvest(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each record into a table, with one commit per micro-batch."""
    output = Output(spark, "stream_harvest", out_dir)
    target = Target(spark, output.path("records"))
    rejects = Target(spark, output.path("rejects"))
    feed = read_table_stream(spark, data_dir, "record_feed", batch_bytes)
    run_available_now(
        spark, sinks.upsert_records(feed, target, rejects, output.path("checkpoint"))
    )
    return target.read()


STREAM_HARVEST_SQL = """
SELECT repo, metadataprefix, identifier, datestamp, setspec, status, content, feed_id
FROM record_feed WHERE identifier IS NOT NULL AND datestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo, metadataprefix, identifier ORDER BY datestamp DESC, feed_id DESC) = 1
"""


def stream_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse incoming raw pages, append their records exactly once and quarantine unusable pages."""
    output = Output(spark, "stream_responses", out_dir)
    target = Target(spark, output.path("records"))
    quarantine = Target(spark, output.path("quarantine"))
    pages = read_table_stream(spark, data_dir, "responses", batch_bytes)
    run_available_now(
        spark,
        sinks.append_page_records(pages, target, quarantine, output.path("checkpoint")),
    )
    return target.read()


def stream_distinct_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Append each change exactly once, dropping duplicates from overlapping harvests."""
    output = Output(spark, "stream_distinct_changes", out_dir)
    target = Target(spark, output.path("changes"))
    feed = read_table_stream(spark, data_dir, "record_feed", batch_bytes)
    run_available_now(
        spark, sinks.append_new_changes(feed, target, output.path("checkpoint"))
    )
    return target.read()


STREAM_DISTINCT_CHANGES_SQL = """
SELECT DISTINCT repo, metadataprefix, identifier, datestamp, status FROM record_feed
WHERE identifier IS NOT NULL AND datestamp IS NOT NULL
"""


def stream_daily_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain running change and deletion counts per repository and day, including late data."""
    output = Output(spark, "stream_daily_changes", out_dir)
    target = Target(spark, output.path("counts"))
    feed = read_table_stream(spark, data_dir, "record_feed", batch_bytes)
    run_available_now(
        spark, sinks.update_daily_counts(feed, target, output.path("checkpoint"))
    )
    return target.read()


STREAM_DAILY_CHANGES_SQL = """
SELECT repo, datestamp::DATE AS change_day, count(*) AS n_rows,
       count(*) FILTER (status) AS n_deleted, max(fetched_at) AS last_fetched_at
FROM record_feed WHERE datestamp IS NOT NULL GROUP BY ALL
"""
