"""Exactly-once streaming sinks for target tables.

Each function returns a configured writer; the caller sets the trigger and starts it. None uses a
watermark, because repositories deliver changes weeks late and late data must not be dropped. State
is therefore retained indefinitely, in RocksDB on the executors' disks instead of on their heap.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gleanery.harvest.target import Target
from gleanery.operators.pages import (
    LOCATED_RECORD_COLUMNS,
    QUARANTINE_COLUMNS,
    deduplicate_responses,
    explode_page_records,
    read_record_pages,
)
from gleanery.operators.versions import has_key_and_datestamp, latest_versions
from gleanery.plans.selection import Selection
from gleanery.plans.windows import Period, Step
from gleanery.schema import RECORD_COLUMNS, RECORD_KEY, VERSION_ORDER

_CHANGE_KEY = (*RECORD_KEY, "datestamp", "status")
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_Writes = Iterable[tuple[Target, DataFrame]]


def upsert_records(
    feed: DataFrame, target: Target, rejects: Target, checkpoint_dir: str
) -> DataStreamWriter:
    """Upsert each record's latest version into `target`, and write invalid rows to `rejects`.

    The target compares versions itself, so a batch never reads it, and the stream is stateless.
    """
    columns = [*RECORD_COLUMNS, "feed_id"]
    target.ensure(feed.select(*columns).schema, RECORD_KEY, VERSION_ORDER)
    rejects.ensure(feed.schema)

    def build_writes(batch_df: DataFrame) -> _Writes:
        yield rejects, batch_df.filter(~has_key_and_datestamp())
        yield target, latest_versions(batch_df).select(*columns)

    return _idempotent_writer(feed, build_writes, checkpoint_dir)


def append_page_records(
    responses: DataFrame, target: Target, quarantine: Target, checkpoint_dir: str
) -> DataStreamWriter:
    """Append the records of each new page to `target`, and unusable pages to `quarantine`.

    The stream is stateless. Pages are deduplicated with an anti join against the response ids in
    both tables, reading only the ids within the batch's range.
    """

    def route_pages(pages: DataFrame) -> _Writes:
        yield target, explode_page_records(pages).select(*LOCATED_RECORD_COLUMNS)
        yield quarantine, pages.filter(~F.col("usable")).select(*QUARANTINE_COLUMNS)

    def build_writes(batch_df: DataFrame) -> _Writes:
        min_id, max_id = batch_df.agg(
            F.min("response_id"), F.max("response_id")
        ).first()
        stored_ids = (
            target.read()
            .select("response_id")
            .union(quarantine.read().select("response_id"))
        )
        seen_ids = stored_ids.filter(
            F.col("response_id").between(min_id, max_id)
        ).distinct()
        new_responses = deduplicate_responses(
            batch_df.join(seen_ids, "response_id", "left_anti")
        )
        pages = read_record_pages(new_responses).persist()
        try:
            yield from route_pages(pages)
        finally:
            pages.unpersist()

    for table, df in route_pages(read_record_pages(responses)):
        table.ensure(df.schema)
    return _idempotent_writer(responses, build_writes, checkpoint_dir)


def append_new_changes(
    feed: DataFrame, target: Target, checkpoint_dir: str
) -> DataStreamWriter:
    """Append each distinct (record, datestamp, status) to `target` when it is first seen.

    A change is new if its earliest and latest batch timestamps are equal. Unlike `dropDuplicates`,
    this partially aggregates the duplicates of a hot key before the shuffle.
    """
    _configure_state_store(feed.sparkSession)
    valid_df = feed.filter(has_key_and_datestamp()).withColumn(
        "batch_time", F.current_timestamp()
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    changes = valid_df.groupBy(*_CHANGE_KEY).agg(is_new).filter("is_new").drop("is_new")
    target.ensure(changes.schema)
    return _idempotent_writer(
        changes, lambda batch_df: [(target, batch_df)], checkpoint_dir
    ).outputMode("update")


def update_daily_counts(
    feed: DataFrame, target: Target, checkpoint_dir: str
) -> DataStreamWriter:
    """Upsert daily row and tombstone counts per repository into `target`, for changed days only."""
    _configure_state_store(feed.sparkSession)
    counts = (
        feed.filter(F.col("datestamp").isNotNull())
        .groupBy("repo", F.col("datestamp").cast("date").alias("change_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("status").alias("n_deleted"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    target.ensure(counts.schema, ["repo", "change_day"])
    return _idempotent_writer(
        counts, lambda batch_df: [(target, batch_df)], checkpoint_dir
    ).outputMode("update")


def append_windows(
    windows: DataFrame,
    records: DataFrame,
    step: Step | str,
    target: Target,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """For each batch of a `window_stream`, append the `records` with a datestamp in its windows.

    `records` is a static table. Each batch pushes a datestamp range filter down to the scan, so
    completed windows are not read again. A `window_start` column is added to the output.
    """
    target.ensure(records.select(F.col("datestamp").alias("window_start"), "*").schema)

    def build_writes(batch_df: DataFrame) -> _Writes:
        start, end = batch_df.agg(F.min("window_start"), F.max("window_end")).first()
        if start is not None:
            df = records.filter(Selection(since=start, before=end).condition())
            window_start = Period(step, start, end).window_start(F.col("datestamp"))
            yield target, df.withColumn("window_start", window_start)

    return _idempotent_writer(windows, build_writes, checkpoint_dir)


def _configure_state_store(spark: SparkSession) -> None:
    for key, value in _STATE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _idempotent_writer(
    stream: DataFrame, build_writes: Callable[[DataFrame], _Writes], checkpoint_dir: str
) -> DataStreamWriter:
    """Return a writer that commits each write with its batch id, making replays idempotent."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Like batch ids, the query id survives restarts and is reset by a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_key = f"stream {query_id or checkpoint_dir}"
        has_written = False
        for target, df in build_writes(batch_df):
            if target.progress.get(progress_key, -1) < batch_id:
                target.write(df, {progress_key: batch_id})
                has_written = True
        if not has_written:
            # Stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_dir
    )
