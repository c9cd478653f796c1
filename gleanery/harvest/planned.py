"""Load precomputed windows, such as coverage gaps or split windows, from a record feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.harvest.loads import SOURCE_KEY, bound_node_columns, row_key
from gleanery.harvest.target import Target
from gleanery.operators.ordering import latest_per_group
from gleanery.operators.ranges import with_range_max
from gleanery.operators.set_joins import join_scopes
from gleanery.operators.versions import deduplicate_deliveries
from gleanery.plans.bindings import binds_any
from gleanery.plans.selection import Selection
from gleanery.plans.validation import OK
from gleanery.schema import HEADER_COLUMNS, RECORD_COLUMNS, VERSION_ORDER
from gleanery.workspace import stage, stage_with_metric


def normalize_plan(windows: DataFrame, sources: DataFrame) -> DataFrame:
    """Select the first three columns of `windows` as `source_name`, `range_start` and `range_end`.

    If the first column is named `repo`, each window is expanded to every source of that repository.
    """
    bounds = (windows[index].cast("timestamp_ntz") for index in (1, 2))
    plan = windows.select(windows[0], *bounds).toDF(
        "source_name", "range_start", "range_end"
    )
    if windows.columns[0] != "repo":
        return plan
    return (
        plan.withColumnRenamed("source_name", "repo")
        .join(sources, "repo")
        .select(plan.columns)
    )


def validate_windows(windows: DataFrame, sources: DataFrame) -> DataFrame:
    """Apply `normalize_plan` and add a `verdict` column with 'ok' or the rejection reason."""
    start = F.col("range_start")
    end = F.col("range_end")
    verdict = (
        F.when(start.isNull() | end.isNull(), "missing_bound")
        .when(start > end, "reversed_period")
        .when(F.col("is_dated").isNull(), "unknown_source")
        .when(~F.col("is_dated"), "no_datestamp")
        .otherwise(OK)
    )
    source_lookup = sources.select(
        "source_name", binds_any("datestamp").alias("is_dated")
    )
    joined_df = normalize_plan(windows, sources).join(
        source_lookup, "source_name", "left"
    )
    return joined_df.withColumn("verdict", verdict).drop("is_dated")


def load_windows(
    feed: DataFrame, windows: DataFrame, sources: DataFrame, target: Target
) -> None:
    """Load the windows that passed `validate_windows` into `target` in one commit.

    Each source loads the deliveries that match its repository, format and set and fall in any of
    its windows. Each delivery is loaded once, so window order and overlaps do not matter. Sources
    with an identifier keep only the latest delivery per record. Payloads are joined after
    deduplication, and the output is sorted by `source_name`.
    """
    bounds = F.expr("(min(range_start), max(range_end))")
    valid_windows, (start, end) = stage_with_metric(
        windows.filter(F.col("verdict") == OK), "plan", bounds
    )
    feed = feed.filter(Selection(since=start, before=end).condition())
    source_ranges = valid_windows.groupBy("source_name").agg(
        F.min("range_start").cast("string").alias("from_date"),
        F.max("range_end").cast("string").alias("until_date"),
    )
    scopes = sources.selectExpr(
        "source_name", "repo", "metadataprefix", "setspec", "bindings.node AS bound"
    )
    headers = feed.select("feed_id", *HEADER_COLUMNS)
    candidates = join_scopes(
        headers, stage(scopes.join(source_ranges, "source_name"), "scopes")
    )
    windowed_df = with_range_max(
        candidates, valid_windows, ["source_name"], "range_start"
    )
    keyed_df = windowed_df.withColumn("row_key", row_key("feed_id"))
    matched_df = keyed_df.dropna(subset=["range_start", "row_key"])
    latest_df = latest_per_group(matched_df, SOURCE_KEY, VERSION_ORDER).select(
        *SOURCE_KEY, "feed_id", "bound"
    )
    records = latest_df.join(deduplicate_deliveries(feed, *RECORD_COLUMNS), "feed_id")
    records = records.select(*SOURCE_KEY, "feed_id", *bound_node_columns())
    target.ensure(records.schema, SOURCE_KEY)
    target.write(records.orderBy(*SOURCE_KEY))
