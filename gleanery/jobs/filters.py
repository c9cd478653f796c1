"""Jobs that filter delivered records by date, set, format and status, and rename their columns.

These jobs keep duplicate rows, all versions and tombstones. They filter with `Selection`, whose
predicates are also pushed down to the request when passed to a repository scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.datestamps import DatetimeLike
from gleanery.plans.bindings import Binding, bind_columns
from gleanery.plans.selection import Selection
from gleanery.schema import DUBLIN_CORE, HEADER_COLUMNS, MARC, RECORD_COLUMNS
from gleanery.sources.table import stored_table
from gleanery.sources.tables import read_table
from gleanery.workspace import Output

EXAMPLE_BINDINGS = (
    Binding("id", "text", "identifier"),
    Binding("xmldoc", "xml", "content"),
    Binding("sets", "text[]", "setspec"),
    Binding("updatedate", "timestamp", "datestamp"),
    Binding("format", "text", "metadataprefix"),
    Binding("deleted", "boolean", "status"),
    Binding("remark", "text"),
)

_HEADER_COLUMNS_SQL = (
    "feed_id, repo, metadataprefix, identifier, datestamp, setspec, status"
)


def _filter_headers(spark: SparkSession, data_dir: str, **conditions) -> DataFrame:
    feed = read_table(spark, data_dir, "record_feed")
    return feed.filter(Selection(**conditions).condition()).select(
        "feed_id", *HEADER_COLUMNS
    )


def map_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    bindings: Sequence[Binding] = EXAMPLE_BINDINGS,
) -> DataFrame:
    """Project the feed onto the columns defined by a table's column-to-node `bindings`."""
    return bind_columns(read_table(spark, data_dir, "record_feed"), bindings)


MAP_COLUMNS_SQL = """
SELECT identifier AS id, content AS xmldoc, setspec AS sets, datestamp AS updatedate,
       metadataprefix AS format, status AS deleted, NULL::VARCHAR AS remark
FROM record_feed
"""


def filter_datestamp_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DatetimeLike = "2024-02-01",
    end: DatetimeLike = "2024-03-01",
) -> DataFrame:
    """Select rows with a datestamp in [`start`, `end`]; `strictly_inside` is false on a bound."""
    strictly_inside = Selection(after=start, before=end).condition()
    headers = _filter_headers(spark, data_dir, since=start, until=end)
    return headers.withColumn("strictly_inside", strictly_inside)


FILTER_DATESTAMP_RANGE_SQL = f"""
SELECT {_HEADER_COLUMNS_SQL}, datestamp > '2024-02-01' AND datestamp < '2024-03-01' AS strictly_inside
FROM record_feed WHERE datestamp BETWEEN '2024-02-01' AND '2024-03-01'
"""


def filter_datestamp_eq(
    spark: SparkSession, data_dir: str, *, moment: DatetimeLike = "2024-02-15 03:00:00"
) -> DataFrame:
    """Select rows whose datestamp equals `moment`, such as the time of a bulk update."""
    return _filter_headers(spark, data_dir, at=moment)


FILTER_DATESTAMP_EQ_SQL = f"""
SELECT {_HEADER_COLUMNS_SQL} FROM record_feed WHERE datestamp = '2024-02-15 03:00:00'
"""


def select_format(
    spark: SparkSession, data_dir: str, *, metadataprefix: str = MARC
) -> DataFrame:
    """Scan a table with `metadataprefix` overriding its default format, Dublin Core."""
    feed = read_table(spark, data_dir, "record_feed")
    table = stored_table(feed, {"metadataprefix": DUBLIN_CORE})
    return table.scan(["feed_id", *RECORD_COLUMNS], metadataprefix=metadataprefix)


SELECT_FORMAT_SQL = f"""
SELECT {_HEADER_COLUMNS_SQL}, content FROM record_feed WHERE metadataprefix = 'MARC21-xml'
"""


def filter_sets_contained(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = ("type:book", "open_access", "lang:en"),
) -> DataFrame:
    """Select rows whose `setspec` is a subset of `sets`."""
    return _filter_headers(spark, data_dir, sets_within=sets)


FILTER_SETS_CONTAINED_SQL = f"""
SELECT {_HEADER_COLUMNS_SQL} FROM record_feed
WHERE list_has_all(['type:book', 'open_access', 'lang:en'], setspec)
  AND list_count(setspec) = len(setspec)
"""


def filter_sets_contain(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: Sequence[str] = ("type:book", "open_access"),
) -> DataFrame:
    """Select rows whose `setspec` contains all of `sets`."""
    return _filter_headers(spark, data_dir, sets_all=sets)


FILTER_SETS_CONTAIN_SQL = f"""
SELECT {_HEADER_COLUMNS_SQL} FROM record_feed WHERE list_has_all(setspec, ['type:book', 'open_access'])
"""


def filter_sets_overlap(
    spark: SparkSession, data_dir: str, *, sets: Sequence[str] = ("type:map", "lang:de")
) -> DataFrame:
    """Select rows whose `setspec` contains at least one of `sets`."""
    return _filter_headers(spark, data_dir, sets_any=sets)


FILTER_SETS_OVERLAP_SQL = f"""
SELECT {_HEADER_COLUMNS_SQL} FROM record_feed WHERE list_has_any(setspec, ['type:map', 'lang:de'])
"""


def filter_deleted(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write live rows and tombstones to separate partitions in one pass; return the tombstones."""
    feed = read_table(spark, data_dir, "record_feed")
    labeled = feed.withColumn(
        "side", F.when(F.col("status"), "tombstones").otherwise("live")
    )
    stored = Output(spark, "filter_deleted", out_dir).table(
        "records", labeled, partition_by="side"
    )
    return stored.filter(F.col("side") == "tombstones").select(
        "feed_id", *HEADER_COLUMNS
    )


FILTER_DELETED_SQL = f"SELECT {_HEADER_COLUMNS_SQL} FROM record_feed WHERE status"


def filter_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by predicates that cannot be pushed down to a request: OR, text search, null checks.

    Returns rows with a MARC or MODS payload containing 'atlas', rows with a null `setspec`, and
    rows whose identifier has a version suffix.
    """
    mentions_atlas = F.col("metadataprefix").isin(MARC, "mods") & F.col(
        "content"
    ).contains("atlas")
    predicate = (
        mentions_atlas
        | F.col("setspec").isNull()
        | F.col("identifier").rlike("&v=[0-9]")
    )
    feed = read_table(spark, data_dir, "record_feed")
    return feed.filter(predicate).select("feed_id", *HEADER_COLUMNS)


FILTER_RESIDUAL_SQL = f"""
SELECT {_HEADER_COLUMNS_SQL} FROM record_feed
WHERE metadataprefix IN ('MARC21-xml', 'mods') AND contains(content, 'atlas')
   OR setspec IS NULL OR regexp_matches(identifier, '&v=[0-9]')
"""
