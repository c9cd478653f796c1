"""Forecast the daily number of changes published by each repository.

Repositories show weekly seasonality: low weekend volume and often one bulk load day. The model
estimates a level per repository and weekday, with two adjustments for robustness:

- Outliers are capped near the weekday median, since one-off bulk changes are not predictive.
- Estimates for repositories with few rows are shrunk towards the global seasonal profile.

The feed is first aggregated to one row per repository and day.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.errors import DefinitionError
from gleanery.plans.selection import Selection
from gleanery.workspace import checkpoint_with_metric

_WEEKDAYS = range(7)
# Daily counts are capped at this many Poisson standard deviations above the weekday median.
_SPIKE_DEVIATIONS = 6.0
# Row count at which a repository's own seasonality and the global prior have equal weight.
_PRIOR_ROWS = 40.0


def daily_counts(feed: DataFrame, start: date, end: date) -> DataFrame:
    """Count distinct deliveries (`n_rows`) per `repo` and `change_day` for start <= day < end."""
    return (
        feed.filter(Selection(since=start, before=end).condition())
        .groupBy("repo", F.col("datestamp").cast("date").alias("change_day"))
        .agg(F.count_distinct("feed_id").alias("n_rows"))
    )


def fit_weekly_seasonality(feed: DataFrame, start: date, end: date) -> DataFrame:
    """Fit the weekly seasonality model on the training period start <= day < end.

    Returns one row per repository with `baseline_rows`, the unadjusted daily mean, and
    `weekday_rows`, the expected counts for Monday to Sunday.
    """
    n_days = (end - start).days
    if n_days < len(_WEEKDAYS):
        raise DefinitionError("learning a weekly rhythm takes at least one week")
    days_per_weekday = Counter(
        (start + timedelta(days=n)).weekday() for n in range(n_days)
    )
    weekday = F.weekday("change_day")
    levels = [
        _capped_mean(
            F.collect_list(F.when(weekday == w, F.col("n_rows"))), days_per_weekday[w]
        )
        for w in _WEEKDAYS
    ]
    repo_stats = (
        daily_counts(feed, start, end)
        .groupBy("repo")
        .agg(F.sum("n_rows").alias("total"), F.array(*levels).alias("levels"))
    )
    repo_stats, global_levels = checkpoint_with_metric(
        repo_stats,
        F.array(
            *(F.coalesce(F.sum(F.col("levels")[w]), F.lit(0.0)) for w in _WEEKDAYS)
        ),
    )
    shares = F.lit([level / (sum(global_levels) or 1.0) for level in global_levels])
    weekly_rows = _array_sum(F.col("levels"))
    weight = F.col("total") / (F.col("total") + _PRIOR_ROWS)
    smoothed = F.zip_with(
        "levels",
        shares,
        lambda level, share: weight * level + (1 - weight) * share * weekly_rows,
    )
    return repo_stats.select(
        "repo",
        (F.col("total") / n_days).alias("baseline_rows"),
        smoothed.alias("weekday_rows"),
    )


def predict_days(seasonality: DataFrame, start: date, end: date) -> DataFrame:
    """Return `baseline_rows` and `predicted_rows` per repository and day for start <= day < end."""
    days = F.sequence(F.lit(start), F.lit(end - timedelta(days=1)))
    return seasonality.withColumn("change_day", F.explode(days)).select(
        "repo",
        "change_day",
        "baseline_rows",
        F.get("weekday_rows", F.weekday("change_day")).alias("predicted_rows"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _capped_mean(counts: Column, n_days: int) -> Column:
    """Return the outlier-capped mean over `n_days`, treating days missing from `counts` as zero."""
    median = F.coalesce(F.get(F.sort_array(counts, asc=False), n_days // 2), F.lit(0))
    cap = median + _SPIKE_DEVIATIONS * F.sqrt(median + 1)
    return _array_sum(F.transform(counts, lambda count: F.least(count, cap))) / n_days
