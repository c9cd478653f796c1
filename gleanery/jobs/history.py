"""Jobs that query record history, which upserts overwrite but the feed retains."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.datestamps import DatetimeLike
from gleanery.operators import history
from gleanery.operators.versions import deliveries_as_of, live_records
from gleanery.schema import RECORD_KEY
from gleanery.sources.tables import read_table
from gleanery.workspace import Output

_KEY = "repo, metadataprefix, identifier"
_DATESTAMP_WINDOW = f"PARTITION BY {_KEY} ORDER BY datestamp"
_VERSIONS_CTE = f"""versions AS (
    FROM record_feed WHERE identifier IS NOT NULL AND datestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_KEY}, datestamp ORDER BY feed_id DESC) = 1
)"""


def lead_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between consecutive changes to each record."""
    return history.change_intervals(read_table(spark, data_dir, "record_feed"))


LEAD_INTERVALS_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT {_KEY}, datestamp AS date_from, lead(datestamp) OVER ({_DATESTAMP_WINDOW}) AS date_until,
       (epoch_us(date_until) - epoch_us(date_from)) // 1000000 AS gap_seconds
FROM versions QUALIFY date_until IS NOT NULL
"""


def record_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history: one row per record state, with its validity period."""
    states = history.record_states(read_table(spark, data_dir, "record_feed"))
    return Output(spark, "record_history", out_dir).table("history", states)


RECORD_HISTORY_SQL = f"""
WITH {_VERSIONS_CTE}, flagged AS (
    SELECT *, lag(status) OVER w IS DISTINCT FROM status
           OR lag(setspec) OVER w IS DISTINCT FROM setspec
           OR lag(content) OVER w IS DISTINCT FROM content AS is_new
    FROM versions WINDOW w AS ({_DATESTAMP_WINDOW})
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER ({_DATESTAMP_WINDOW}) AS state_no FROM flagged
)
SELECT {_KEY}, state_no, arg_min(feed_id, datestamp) AS feed_id,
       arg_min(status, datestamp) AS status, min(datestamp) AS valid_from,
       lead(min(datestamp)) OVER (PARTITION BY {_KEY} ORDER BY state_no) AS valid_until,
       count(*) AS n_versions
FROM numbered GROUP BY {_KEY}, state_no
"""


def snapshot_as_of(
    spark: SparkSession, data_dir: str, *, moment: DatetimeLike = "2024-03-01"
) -> DataFrame:
    """Build a point-in-time snapshot of the live catalog from rows delivered before `moment`."""
    deliveries = deliveries_as_of(read_table(spark, data_dir, "record_feed"), moment)
    return live_records(deliveries).select(
        *RECORD_KEY, "feed_id", "datestamp", "setspec", "content"
    )


SNAPSHOT_AS_OF_SQL = f"""
SELECT {_KEY}, feed_id, datestamp, setspec, content FROM record_feed
WHERE identifier IS NOT NULL AND datestamp < '2024-03-01' AND fetched_at < '2024-03-01'
QUALIFY row_number() OVER ({_DATESTAMP_WINDOW} DESC, feed_id DESC) = 1 AND NOT status
"""


def set_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when records joined or left sets. A single-set harvest cannot detect a record leaving."""
    return history.set_changes(read_table(spark, data_dir, "record_feed"))


SET_MEMBERSHIP_CHANGES_SQL = f"""
WITH {_VERSIONS_CTE}, pairs AS (
    SELECT {_KEY}, datestamp, coalesce(setspec, []) AS later,
           lag(coalesce(setspec, [])) OVER ({_DATESTAMP_WINDOW}) AS earlier
    FROM versions WHERE NOT status QUALIFY earlier IS NOT NULL
)
SELECT {_KEY}, datestamp, set_name,
       if(list_contains(later, set_name), 'joined', 'left') AS change_kind
FROM (SELECT *, unnest(list_distinct(earlier || later)) AS set_name FROM pairs)
WHERE list_contains(later, set_name) != list_contains(earlier, set_name)
"""


def dublin_core_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Dublin Core elements changed between versions, ignoring prefixes and formatting."""
    return history.element_changes(read_table(spark, data_dir, "record_feed"))
