"""Compute window bounds from each repository's historical datestamp distribution."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gleanery.functions.arrow import nondeterministic_batch_udf
from gleanery.functions.datestamps import (
    DatetimeLike,
    to_utc_datetime,
    moment_literal,
    seconds_between,
)
from gleanery.plans.selection import Selection
from gleanery.workspace import checkpoint

# A split point's rank error is at most the repository's row count divided by this value.
_QUANTILE_ACCURACY = 2_000

# Window bounds as offsets in seconds from the start of the period.
_WINDOW_TYPE = StructType().add("low", "long").add("high", "long")


def compute_split_points(records: DataFrame, slices: int) -> DataFrame:
    """Compute the datestamps that split each repository's rows into `slices` roughly equal parts.

    Quantile sketches are merged across tasks, which avoids sorting each repository's rows.
    """
    quantiles = [i / slices for i in range(1, slices)]
    return (
        records.filter(F.col("datestamp").isNotNull())
        .groupBy("repo")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("datestamp", quantiles, _QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        .select("repo", "n_rows", F.posexplode("cuts").alias("index", "cut_at"))
        .select("repo", (F.col("index") + 1).alias("cut_no"), "n_rows", "cut_at")
    )


def bisect_windows(
    feed: DataFrame, start: DatetimeLike, end: DatetimeLike, max_rows: int
) -> DataFrame:
    """Bisect the period per repository until each window has at most `max_rows` or is one second.

    Midpoints do not depend on the data, so this runs in two independent phases instead of one pass
    per level. Spans are the windows at half the maximum bisection depth. The coarse phase needs
    only a repository's counts per span, and the fine phase only one oversized span's counts per
    second. Both lists are bounded in size by roughly the square root of the duration in seconds.
    """
    period_start = moment_literal(start)
    duration = int((to_utc_datetime(end) - to_utc_datetime(start)).total_seconds())
    coarse_levels = duration.bit_length() // 2

    # Rows outside the period are not counted, but are kept so their repository still gets a window.
    in_period = Selection(since=start, before=end).condition()
    feed_offsets = feed.select(
        "repo",
        F.when(in_period, seconds_between(period_start, F.col("datestamp")))
        .otherwise(0)
        .alias("offset"),
        F.when(in_period, F.col("feed_id")).alias("feed_id"),
    )
    counts = F.sort_array(F.collect_list(F.struct("offset", "n_rows"))).alias("counts")
    spans = checkpoint(
        feed_offsets.groupBy("repo", "offset")
        .agg(F.count_distinct("feed_id").alias("n_rows"))
        .withColumn(
            "window", _window_at_level(F.col("offset"), duration, coarse_levels)
        )
        .groupBy("repo", "window")
        .agg(F.sum("n_rows").alias("n_rows"), counts)
    )
    periods = (
        spans.withColumn("offset", F.col("window.low"))
        .groupBy("repo")
        .agg(_window(F.lit(0), F.lit(duration)).alias("window"), counts)
    )
    low = F.col("window.low")
    high = F.col("window.high")
    is_oversized = F.col("n_rows") > max_rows
    needs_split = is_oversized & (high - low > 1)
    coarse = _bisect_levels(periods, max_rows, coarse_levels).filter(~needs_split)
    fine = _bisect_levels(spans.filter(needs_split), max_rows, duration.bit_length())
    return coarse.union(fine).select(
        "repo",
        F.timestamp_add("SECOND", low, period_start).alias("window_start"),
        F.timestamp_add("SECOND", high, period_start).alias("window_end"),
        "n_rows",
        is_oversized.alias("too_heavy"),
    )


def _window(low: Column, high: Column) -> Column:
    return F.struct(low, high).cast(_WINDOW_TYPE)


def _window_at_level(offset: Column, duration: int, levels: int) -> Column:
    def select_half(window: Column, _level: Column) -> Column:
        midpoint = F.shiftright(window.low + window.high, 1)
        left = F.when(offset < midpoint, _window(window.low, midpoint))
        return left.otherwise(_window(midpoint, window.high))

    return F.aggregate(
        F.array_repeat(F.lit(0), levels),
        _window(F.lit(0), F.lit(duration)),
        select_half,
    )


def _bisect_levels(windows: DataFrame, max_rows: int, levels: int) -> DataFrame:
    """Recursively bisect each `window` up to `levels` deep, using its sorted `counts`."""

    def bisect(
        low: int,
        high: int,
        offsets: np.ndarray,
        counts: np.ndarray,
        levels: int = levels,
    ):
        total = int(counts.sum())
        if total <= max_rows or high - low == 1 or not levels:
            return [((low, high), total)]
        midpoint = (low + high) // 2
        split_idx = offsets.searchsorted(midpoint)
        left = bisect(
            low, midpoint, offsets[:split_idx], counts[:split_idx], levels - 1
        )
        return left + bisect(
            midpoint, high, offsets[split_idx:], counts[split_idx:], levels - 1
        )

    subwindow_type = StructType().add("window", _WINDOW_TYPE).add("n_rows", "long")
    bisect_udf = nondeterministic_batch_udf(bisect, ArrayType(subwindow_type))
    return windows.withColumn(
        "parts",
        bisect_udf("window.low", "window.high", "counts.offset", "counts.n_rows"),
    ).select("repo", F.inline("parts"))
