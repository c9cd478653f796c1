"""Jobs that harvest into local tables from the raw page archive or the record feed."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.datestamps import DatetimeLike, to_utc_datetime
from gleanery.harvest import records
from gleanery.harvest.calls import Harvester
from gleanery.harvest.counts import build_period_report
from gleanery.harvest.loads import WindowLoads, find_coverage_gaps, planned_windows
from gleanery.harvest.planned import load_windows, validate_windows
from gleanery.harvest.publishing import (
    profile_columns,
    has_valid_column_names,
    publish_sources,
)
from gleanery.harvest.target import Target
from gleanery.operators.versions import has_key_and_datestamp
from gleanery.plans.validation import OK, validate_calls
from gleanery.plans.windows import Period
from gleanery.schema import HEADER_COLUMNS, RECORD_KEY
from gleanery.sources.archive import ArchivedPages
from gleanery.sources.tables import read_for_parsing, read_table
from gleanery.workspace import Output

log = logging.getLogger(__name__)

START, END = "2024-01-01", "2024-05-01"

_KEY = "repo, metadataprefix, identifier"
_IS_LATEST = (
    f"row_number() OVER (PARTITION BY {_KEY} ORDER BY datestamp DESC, feed_id DESC) = 1"
)
_LOADED_CTE = f"""loaded AS (
    FROM record_feed
    WHERE identifier IS NOT NULL AND datestamp >= '{START}' AND datestamp < '{END}'
)"""


def _create_archive_harvester(spark: SparkSession, data_dir: str) -> Harvester:
    pages = ArchivedPages(read_for_parsing(spark, data_dir, "responses"))
    return Harvester(read_table(spark, data_dir, "source_tables"), pages)


def _init_target(spark: SparkSession, data_dir: str, output: Output) -> Target:
    """Return the job's target, seeded from `local_records` unless an earlier run created it."""
    target = Target(spark, output.path("records"))
    return records.seed_target(read_table(spark, data_dir, "local_records"), target)


def harvest_table(
    spark: SparkSession,
    data_dir: str,
    *,
    create_table: bool = True,
    verbose: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Load each harvest call's raw pages into its source's table, and return the stored rows.

    Each call's counts and restart point are written to `call_log`. To run a single call with its
    own target, use `Harvester.harvest`.
    """
    output = Output(spark, "harvest_table", out_dir)
    target = Target(spark, output.path("records"))
    calls = read_table(spark, data_dir, "harvest_calls")
    call_log = _create_archive_harvester(spark, data_dir).run(
        calls, target, create_table, verbose
    )
    Target(spark, output.path("call_log")).append(call_log)
    return target.read().drop("row_key")


def harvest_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run every call and return its progress, insert and update counts, and restart point."""
    calls = read_table(spark, data_dir, "harvest_calls")
    return _create_archive_harvester(spark, data_dir).dry_run(calls).drop("verdict")


def harvest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each source's harvested time range that no call has loaded."""
    harvester = _create_archive_harvester(spark, data_dir)
    calls = validate_calls(
        read_table(spark, data_dir, "harvest_calls"), harvester.sources
    )
    return find_coverage_gaps(
        WindowLoads(planned_windows(calls), harvester.pages, with_content=False).windows
    )


def publish_source_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Harvest every call into one SQL table per source, and count each table's stored values.

    Each table uses its source's name and columns, and is created in `schema` if given. Sources with
    invalid column names are reported and skipped.
    """
    output = Output(spark, "publish_source_tables", out_dir)
    harvester = _create_archive_harvester(spark, data_dir)
    target = Target(spark, output.path("records"))
    invalid_sources = harvester.sources.filter(~has_valid_column_names()).select(
        "source_name"
    )
    output.report("sources_with_unusable_column_names", invalid_sources)
    calls = read_table(spark, data_dir, "harvest_calls").join(
        invalid_sources, "source_name", "left_anti"
    )
    call_log = Target(spark, output.path("call_log"))
    call_log.append(harvester.run(calls, target))
    harvested_calls = call_log.read().filter("planned_windows > 0")
    sources = harvester.sources.join(harvested_calls, "source_name", "left_semi")
    publish_sources(target, sources, schema)
    return profile_columns(target.read(), sources)


def harvest_window_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    plan: str | None = None,
    source: str | None = None,
    step: str = "1 day",
    start: DatetimeLike = START,
    end: DatetimeLike | None = END,
    out_dir: str | None = None,
) -> DataFrame:
    """Load predefined windows of any length from the feed into their sources' tables.

    In order of precedence, windows come from the first three columns (source, start, end) of the
    Parquet table at `plan`, from splitting the period by `step` for one `source`, or from the
    bounds of the stored queries. Invalid windows are reported.
    """
    if plan is not None:
        windows = spark.read.parquet(plan)
    elif source is not None:
        bounds = Period(step, start, end).windows(spark)
        windows = bounds.select(F.lit(source), "window_start", "window_end")
    else:
        queries = read_table(spark, data_dir, "scan_queries")
        windows = queries.select("source_name", "lower_bound", "upper_bound")
    output = Output(spark, "harvest_window_plan", out_dir)
    sources = read_table(spark, data_dir, "source_tables")
    validated_windows = validate_windows(windows, sources)
    output.report("rejected_windows", validated_windows.filter(F.col("verdict") != OK))
    target = Target(spark, output.path("records"))
    load_windows(
        read_table(spark, data_dir, "record_feed"), validated_windows, sources, target
    )
    return target.read().drop("row_key")


HARVEST_WINDOW_PLAN_SQL = """
WITH sources AS (SELECT *, [b.node FOR b IN bindings] AS nodes FROM source_tables)
SELECT source_name, feed_id,
       if('metadataprefix' IN nodes, f.metadataprefix, NULL) AS metadataprefix,
       if('identifier' IN nodes, f.identifier, NULL) AS identifier, datestamp,
       if('setspec' IN nodes, f.setspec, NULL) AS setspec,
       if('status' IN nodes, f.status, NULL) AS status,
       if('content' IN nodes, f.content, NULL) AS content
FROM (SELECT DISTINCT * FROM record_feed) f JOIN sources s USING (repo, metadataprefix)
WHERE 'datestamp' IN nodes AND (f.identifier IS NOT NULL OR NOT list_contains(nodes, 'identifier'))
  AND (s.setspec IS NULL
       OR len([x FOR x IN f.setspec IF starts_with(x || ':', s.setspec || ':')]) > 0)
  AND EXISTS (FROM scan_queries q WHERE q.source_name = s.source_name
              AND lower_bound <= datestamp AND datestamp < upper_bound)
QUALIFY NOT list_contains(nodes, 'identifier') OR row_number() OVER (
    PARTITION BY source_name, f.identifier ORDER BY datestamp DESC, feed_id DESC) = 1
"""


def harvest_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    step: str = "1 month",
    start: DatetimeLike = START,
    end: DatetimeLike | None = END,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the period's feed rows into a copy of the local table, and return the result.

    Feed rows missing an identifier or datestamp cannot be loaded and are quarantined. Only the
    harvested rows are written; existing data files are not rewritten.
    """
    output = Output(spark, "harvest_upsert", out_dir)
    feed = read_table(spark, data_dir, "record_feed")
    target = _init_target(spark, data_dir, output)
    output.report("unplaceable_rows", feed.filter(~has_key_and_datestamp()))
    records.load_period(feed, target, Period(step, start, end))
    return target.read()


HARVEST_UPSERT_SQL = f"""
WITH {_LOADED_CTE}
SELECT {_KEY}, datestamp, setspec, status, content FROM loaded QUALIFY {_IS_LATEST}
UNION ALL
FROM local_records ANTI JOIN loaded USING ({_KEY})
"""


def harvest_append(
    spark: SparkSession,
    data_dir: str,
    *,
    step: str = "1 month",
    periods: Sequence[tuple[DatetimeLike, DatetimeLike]] = (
        (START, "2024-04-01"),
        ("2024-03-01", END),
    ),
    out_dir: str | None = None,
) -> DataFrame:
    """Append each of `periods` from a source with no identifier; overlaps produce duplicates."""
    source = read_table(spark, data_dir, "record_feed").drop(
        "feed_id", "identifier", "fetched_at"
    )
    target = Target(spark, Output(spark, "harvest_append", out_dir).path("records"))
    for start, end in periods:
        records.load_period(source, target, Period(step, start, end))
    return target.read()


HARVEST_APPEND_SQL = """
SELECT repo, metadataprefix, datestamp, setspec, status, content
FROM record_feed JOIN (
    VALUES (DATE '2024-01-01', DATE '2024-04-01'), (DATE '2024-03-01', DATE '2024-05-01')
) runs(low, high) ON datestamp >= low AND datestamp < high
"""


def harvest_report(
    spark: SparkSession,
    data_dir: str,
    *,
    step: str = "1 day",
    start: DatetimeLike = START,
    end: DatetimeLike | None = END,
) -> DataFrame:
    """Count a harvest's inserts and updates against the local table, per window and in total."""
    feed = read_table(spark, data_dir, "record_feed")
    period = Period(step, start, end)
    counts = records.count_changes(
        feed, read_table(spark, data_dir, "local_records"), period
    )
    return build_period_report(counts, period)


HARVEST_REPORT_SQL = f"""
WITH {_LOADED_CTE}, writes AS (
    SELECT day, day = min(day) OVER (PARTITION BY {_KEY}) AND status IS NULL AS is_new
    FROM (SELECT DISTINCT {_KEY}, date_trunc('day', datestamp) AS day FROM loaded)
    LEFT JOIN local_records USING ({_KEY})
)
SELECT min(bound) AS window_start, max(bound) + INTERVAL 1 DAY AS window_end,
       grouping(bound) = 1 AS is_total,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated
FROM range(TIMESTAMP '{START}', TIMESTAMP '{END}', INTERVAL 1 DAY) days(bound)
LEFT JOIN writes ON day = bound GROUP BY ROLLUP (bound)
"""


def harvest_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = 'library."Records / all repositories"',
    step: str = "1 month",
    start: DatetimeLike = START,
    end: DatetimeLike | None = END,
    out_dir: str | None = None,
) -> DataFrame:
    """Harvest into a new table twice, returning per-repository counts that show idempotency."""
    feed = read_table(spark, data_dir, "record_feed")
    period = Period(step, start, end)
    target = Target.named(spark, Output(spark, "harvest_rerun", out_dir).folder, table)

    def run_harvest(run_no: int) -> DataFrame:
        counts = records.load_period(feed, target, period).drop("window_start")
        target_rows = target.read().select("repo", F.lit(1).alias("target_rows"))
        metrics = counts.unionByName(target_rows, allowMissingColumns=True)
        return metrics.withColumn("run_no", F.lit(run_no))

    totals = [
        F.sum(name).alias(name) for name in ("inserted", "updated", "target_rows")
    ]
    return run_harvest(1).union(run_harvest(2)).groupBy("run_no", "repo").agg(*totals)


HARVEST_RERUN_SQL = f"""
WITH {_LOADED_CTE}, sizes AS (
    SELECT repo, count(DISTINCT (metadataprefix, identifier)) AS records,
           count(DISTINCT (metadataprefix, identifier, date_trunc('month', datestamp))) AS writes
    FROM loaded GROUP BY repo
)
SELECT 1 AS run_no, repo, records AS inserted, writes - records AS updated, records AS target_rows
FROM sizes
UNION ALL
SELECT 2, repo, 0, writes, records FROM sizes
"""


def harvest_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_at: DatetimeLike = "2024-03-01",
    step: str = "1 month",
    start: DatetimeLike = START,
    end: DatetimeLike | None = END,
    out_dir: str | None = None,
) -> DataFrame:
    """Commit a harvest one window at a time, stop at `stop_at`, and resume in a second run.

    The second run relies only on the checkpoint stored in the target. Returns the final headers,
    each with the datestamp it had when the first run stopped.
    """
    feed = read_table(spark, data_dir, "record_feed")
    period = Period(step, start, end)
    target = _init_target(spark, data_dir, Output(spark, "harvest_resume", out_dir))
    stop_time = to_utc_datetime(stop_at)
    records.load_period(
        feed,
        target,
        period,
        windows_per_commit=1,
        should_stop=lambda watermark: watermark >= stop_time,
    )
    snapshot_at_stop = target.read().select(
        *RECORD_KEY, F.col("datestamp").alias("datestamp_at_stop")
    )
    records.load_period(feed, target, period, windows_per_commit=1, resume=True)
    return (
        target.read()
        .select(*HEADER_COLUMNS)
        .join(snapshot_at_stop, list(RECORD_KEY), "left")
    )


HARVEST_RESUME_SQL = f"""
WITH {_LOADED_CTE}, early AS (
    SELECT {_KEY}, max(datestamp) AS stamp FROM loaded WHERE datestamp < '2024-03-01' GROUP BY ALL
)
SELECT final.* EXCLUDE (content), coalesce(stamp, local_records.datestamp) AS datestamp_at_stop
FROM ({HARVEST_UPSERT_SQL}) final
LEFT JOIN early USING ({_KEY}) LEFT JOIN local_records USING ({_KEY})
"""


def harvest_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    end: DatetimeLike = END,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert and return the records changed since each repository's latest stored datestamp."""
    target = _init_target(
        spark, data_dir, Output(spark, "harvest_incremental", out_dir)
    )
    upserted = records.load_changes(
        read_table(spark, data_dir, "record_feed"), target, end
    )
    return upserted.select(
        *RECORD_KEY, "feed_id", "datestamp", "status", "harvested_from", "change_kind"
    )


HARVEST_INCREMENTAL_SQL = f"""
SELECT changes.*, if(stored.status IS NULL, 'inserted', 'updated') AS change_kind
FROM (
    SELECT {_KEY}, feed_id, datestamp, status, harvested_from
    FROM record_feed LEFT JOIN (
        SELECT repo, metadataprefix, max(datestamp) AS harvested_from
        FROM local_records GROUP BY ALL
    ) USING (repo, metadataprefix)
    WHERE identifier IS NOT NULL AND datestamp < '{END}'
      AND (harvested_from IS NULL OR datestamp >= harvested_from)
    QUALIFY {_IS_LATEST}
) changes LEFT JOIN local_records stored USING ({_KEY})
"""


def merge_live_catalog(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed's newer changes with the local table, and write the remaining live records."""
    feed = read_table(spark, data_dir, "record_feed")
    observation = Observation()
    merged = records.merge_live_records(
        feed, read_table(spark, data_dir, "local_records"), observation
    )
    catalog = Output(spark, "merge_live_catalog", out_dir).table("catalog", merged)
    log.info(
        "%(inserted)d inserted, %(updated)d updated, %(removed)d removed",
        observation.get,
    )
    return catalog


MERGE_LIVE_CATALOG_SQL = f"""
SELECT {_KEY}, datestamp, setspec, content
FROM (
    FROM record_feed WHERE identifier IS NOT NULL AND datestamp IS NOT NULL
    UNION ALL BY NAME FROM local_records
)
QUALIFY NOT status AND row_number() OVER (
    PARTITION BY {_KEY} ORDER BY datestamp DESC, feed_id DESC NULLS LAST) = 1
"""
