"""Load a feed of parsed records into a target."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gleanery.functions.datestamps import DatetimeLike, to_utc_datetime
from gleanery.harvest.counts import count_upserts
from gleanery.harvest.target import Target
from gleanery.operators.skew import lookup_join
from gleanery.operators.versions import has_key_and_datestamp, latest_versions
from gleanery.plans.selection import Selection
from gleanery.plans.windows import Period
from gleanery.schema import RECORD_COLUMNS, RECORD_KEY
from gleanery.workspace import stage

log = logging.getLogger(__name__)

NO_IDENTIFIER_WARNING = (
    "%s has no identifier, so records that are harvested again will be duplicated"
)


def seed_target(records: DataFrame, target: Target) -> Target:
    """Seed `target` with `records` (one row per record) unless it already contains data."""
    target.ensure(records.schema, RECORD_KEY)
    if not target.data_folders():
        target.write(records)
    return target


def assign_windows(feed: DataFrame, period: Period) -> DataFrame:
    """Filter `feed` to the rows that a harvest of `period` loads, and add their `window_start`."""
    records = feed.filter(
        Selection(since=period.start, before=period.last_bound()).condition()
    )
    if "identifier" in feed.columns:
        records = records.filter(has_key_and_datestamp())
    return records.withColumn("window_start", period.window_start(F.col("datestamp")))


def count_changes(
    feed: DataFrame, existing_df: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Count the inserts and updates that harvesting `period` would apply to `existing_df`.

    Counts are grouped by `window_start` and the key columns in `by`. Empty windows are omitted.
    """
    key = RECORD_KEY if "identifier" in feed.columns else ()
    return count_upserts(
        assign_windows(feed, period), existing_df, key, ["window_start", *by]
    )


def load_period(
    feed: DataFrame,
    target: Target,
    period: Period,
    *,
    windows_per_commit: int | None = None,
    resume: bool = False,
    create_table: bool = True,
    should_stop: Callable[[datetime], bool] | None = None,
) -> DataFrame:
    """Harvest `period` from `feed` into `target`; return the counts per window and repository.

    With an `identifier` column, each record's latest delivery overwrites the existing row, even a
    newer one. Without it, all rows are appended. Tombstones are stored like any other row.

    Windows are committed atomically, in one batch or in batches of `windows_per_commit`. Each
    commit records its end datestamp as a watermark. With `resume`, a harvest with the same start
    and step continues from that watermark. `should_stop` is called with the current watermark
    before each commit and can end the run early, for example on a timeout.
    """
    key = RECORD_KEY if "identifier" in feed.columns else ()
    columns = [name for name in RECORD_COLUMNS if name in feed.columns]
    if (
        target.ensure(feed.select(*columns).schema, key, create=create_table)
        and not key
    ):
        log.warning(NO_IDENTIFIER_WARNING, target.path)

    progress_key = f"harvest from {period.start.isoformat()} by {period.step}"
    start = period.start
    if resume:
        start = min(
            to_utc_datetime(target.progress.get(progress_key, start)), period.end
        )
    remaining_period = Period(period.step, start, period.end, period.include_tail)
    existing_df, watermark = target.read(), start
    for batch in remaining_period.parts(windows_per_commit):
        if should_stop and should_stop(watermark):
            log.warning("the harvest into %s stopped at %s", target.path, watermark)
            break
        records = feed.filter(
            Selection(since=batch.start, before=batch.end).condition()
        )
        records = latest_versions(records) if key else records
        target.write(records.select(*columns), {progress_key: batch.end.isoformat()})
        watermark = batch.end
    loaded_period = Period(period.step, start, watermark, include_tail=True)
    return count_changes(feed, existing_df, loaded_period, by=["repo"])


def load_changes(feed: DataFrame, target: Target, until: DatetimeLike) -> DataFrame:
    """Incrementally upsert each repository's changes from its watermark up to `until` (exclusive).

    The watermark is the latest stored datestamp per repository and format. It is inclusive because
    more records may have arrived with a datestamp in that same second.
    Returns the written deliveries with `harvested_from` and `change_kind`.
    """
    existing_df = target.read()
    group_cols = ["repo", "metadataprefix"]
    max_datestamps = existing_df.groupBy(*group_cols).agg(
        F.max("datestamp").alias("harvested_from")
    )
    watermarks = stage(max_datestamps, "starts")
    watermark = F.col("harvested_from")
    candidates = lookup_join(
        feed.filter(Selection(before=until).condition()), watermarks, group_cols, "left"
    )
    changes = latest_versions(
        candidates.filter(watermark.isNull() | (F.col("datestamp") >= watermark))
    )
    target.write(changes.select(*RECORD_COLUMNS))
    existing_keys = existing_df.select(
        *RECORD_KEY, F.lit("updated").alias("change_kind")
    )
    return changes.join(existing_keys, list(RECORD_KEY), "left").fillna(
        {"change_kind": "inserted"}
    )


def merge_live_records(
    feed: DataFrame, existing_df: DataFrame, metrics: Observation | None = None
) -> DataFrame:
    """Merge `feed` into `existing_df` and return the live records.

    Unlike a harvest, this ignores deliveries older than the existing row and removes deleted
    records. `metrics` collects the number of live records inserted, updated and removed.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        values = F.struct("datestamp", "setspec", "content", "status")
        return df.select(*RECORD_KEY, values.alias(alias))

    new, old = F.col("new"), F.col("old")
    joined_df = pack_values(latest_versions(feed), "new").join(
        pack_values(existing_df, "old"), list(RECORD_KEY), "full"
    )
    should_apply = new.isNotNull() & (old.isNull() | (old.datestamp <= new.datestamp))
    if metrics is not None:
        was_live = old.isNotNull() & ~old.status
        joined_df = joined_df.observe(
            metrics,
            F.count_if(should_apply & ~new.status & ~was_live).alias("inserted"),
            F.count_if(should_apply & ~new.status & was_live).alias("updated"),
            F.count_if(should_apply & new.status & was_live).alias("removed"),
        )
    merged_df = joined_df.select(
        *RECORD_KEY, F.when(should_apply, new).otherwise(old).alias("winner")
    )
    return (
        merged_df.select(*RECORD_KEY, "winner.*")
        .filter(~F.col("status"))
        .drop("status")
    )
