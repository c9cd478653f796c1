"""Jobs that validate definitions and plan time windows before harvesting."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.datestamps import DatetimeLike, to_utc_datetime
from gleanery.plans import forecast, sizing, validation
from gleanery.plans.windows import call_windows
from gleanery.sources.tables import read_table


def validate_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid endpoint options for each repository."""
    return validation.endpoint_problems(read_table(spark, data_dir, "endpoints"))


VALIDATE_ENDPOINTS_SQL = r"""
SELECT repo, option_name, CASE
    WHEN option_name = 'url' AND value IS NULL THEN 'missing'
    WHEN value = '' THEN 'empty'
    WHEN option_name IN ('url', 'http_proxy') AND (regexp_matches(value, '[ \t-\r]')
        OR NOT regexp_matches(value, '^[A-Za-z]+://[^/?#]')) THEN 'bad_url'
    WHEN option_name = 'url' AND lower(split_part(value, ':', 1)) NOT IN ('http', 'https')
        THEN 'bad_scheme'
    WHEN option_name IN ('connect_timeout', 'request_timeout', 'connect_retry')
        AND regexp_matches(value, '[^0-9]') THEN 'bad_number'
    END AS problem
FROM endpoints UNPIVOT INCLUDE NULLS (value FOR option_name IN (COLUMNS(* EXCLUDE repo)))
WHERE problem IS NOT NULL
"""


def validate_source_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source's column bindings against the known nodes and their accepted types."""
    return validation.binding_verdicts(read_table(spark, data_dir, "source_tables"))


VALIDATE_SOURCE_BINDINGS_SQL = """
SELECT source_name, binding_no::INTEGER AS binding_no, b.column_name, b.node,
       CASE WHEN b.node IS NULL THEN 'unbound' WHEN accepted IS NULL THEN 'unknown_node'
            WHEN list_contains(accepted, b.column_type) THEN 'ok' ELSE 'bad_type' END AS verdict
FROM (
    SELECT source_name, generate_subscripts(bindings, 1) AS binding_no, unnest(bindings) AS b
    FROM source_tables
) LEFT JOIN (
    VALUES ('identifier', ['text', 'varchar']), ('content', ['text', 'varchar', 'xml']),
           ('setspec', ['text[]', 'varchar[]']), ('datestamp', ['timestamp']),
           ('metadataprefix', ['text', 'varchar']), ('status', ['boolean'])
) nodes(known, accepted) ON known = b.node
"""


def validate_harvest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate queued harvest calls and determine the write mode and verb for each valid call."""
    calls = read_table(spark, data_dir, "harvest_calls")
    results = validation.validate_calls(
        calls, read_table(spark, data_dir, "source_tables")
    )
    return results.select("call_id", "verdict", "write_mode", "verb")


VALIDATE_HARVEST_CALLS_SQL = """
SELECT call_id, CASE
    WHEN start_date > coalesce(end_date, called_at) THEN 'reversed_period'
    WHEN nodes IS NULL THEN 'unknown_source'
    WHEN NOT list_contains(nodes, 'datestamp') THEN 'no_datestamp'
    WHEN start_date IS NOT NULL AND step_count >= 1 AND step_unit IN ('hour', 'day', 'month')
        THEN 'ok'
    ELSE 'bad_arguments' END AS verdict,
    if(verdict = 'ok', if(list_contains(nodes, 'identifier'), 'upsert', 'append'), NULL)
        AS write_mode,
    if(verdict = 'ok', if(list_contains(nodes, 'content'), 'ListRecords', 'ListIdentifiers'), NULL)
        AS verb
FROM harvest_calls LEFT JOIN (
    SELECT source_name, coalesce([b.node FOR b IN bindings], []) AS nodes FROM source_tables
) USING (source_name)
"""


def harvest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each call's time range into half-open windows and flag the unharvested remainder."""
    windows = call_windows(read_table(spark, data_dir, "harvest_calls"))
    return windows.select(
        "call_id", "window_no", "window_start", "window_end", "harvested"
    )


HARVEST_WINDOWS_SQL = """
WITH RECURSIVE bounds AS (
    SELECT call_id, 1::BIGINT AS window_no, start_date AS bound,
           coalesce(end_date, called_at) AS stop,
           CASE step_unit WHEN 'hour' THEN to_hours(step_count) WHEN 'day' THEN to_days(step_count)
                WHEN 'month' THEN to_months(step_count) END AS step
    FROM harvest_calls WHERE step_count >= 1 AND step IS NOT NULL AND bound < stop
    UNION ALL
    SELECT call_id, window_no + 1, bound + step, stop, step FROM bounds WHERE bound + step < stop
)
SELECT call_id, window_no, bound AS window_start, least(bound + step, stop) AS window_end,
       bound + step <= stop AS harvested
FROM bounds
"""


def split_heavy_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DatetimeLike = "2024-01-01",
    end: DatetimeLike = "2024-05-01",
    max_rows: int = 25,
) -> DataFrame:
    """Bisect each repository's time range until every window is small enough to be served."""
    return sizing.bisect_windows(
        read_table(spark, data_dir, "record_feed"), start, end, max_rows
    )


def balanced_windows(
    spark: SparkSession, data_dir: str, *, slices: int = 16
) -> DataFrame:
    """Compute datestamps that split each repository into equal slices for parallel harvesting."""
    return sizing.compute_split_points(
        read_table(spark, data_dir, "record_feed"), slices
    )


def forecast_daily_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: DatetimeLike = "2024-01-01",
    start: DatetimeLike = "2024-04-01",
    end: DatetimeLike = "2024-05-01",
) -> DataFrame:
    """Forecast daily change counts per repository for `[start, end)`, training on earlier days.

    `actual_rows` is joined to the finished forecast for comparison.
    """
    feed = read_table(spark, data_dir, "record_feed")
    train_from, start, end = (
        to_utc_datetime(bound).date() for bound in (train_from, start, end)
    )
    predictions = forecast.predict_days(
        forecast.fit_weekly_seasonality(feed, train_from, start), start, end
    )
    with_actuals = predictions.join(
        forecast.daily_counts(feed, start, end), ["repo", "change_day"], "left"
    )
    return with_actuals.selectExpr(
        "repo",
        "change_day",
        "coalesce(n_rows, 0) AS actual_rows",
        "baseline_rows",
        "predicted_rows",
    )
