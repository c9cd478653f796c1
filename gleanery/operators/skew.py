"""Handle data skew so that a hot repository, record or harvest call does not overload one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_ROWS_SETTING = "spark.gleanery.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Hashes of skewed keys are inlined in the query plan. Above this limit, all groups are treated as
# skewed, which bounds both the IN list and the size of any group processed by a single task.
_MAX_LISTED_GROUPS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def detect_skewed_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching groups too large for one task, or None if there are none.

    Triggers one count with partial aggregation that reads only the key columns.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    group_sizes = df.groupBy(F.expr(hash_sql).alias("group")).count()
    skewed_df = group_sizes.filter(F.col("count") > max_group_rows(df))
    skewed_groups = skewed_df.orderBy("group").limit(_MAX_LISTED_GROUPS + 1).collect()
    if not skewed_groups:
        return None
    if len(skewed_groups) > _MAX_LISTED_GROUPS:
        return F.lit(True)
    return F.expr(
        f"{hash_sql} IN ({', '.join(f'{row.group}L' for row in skewed_groups)})"
    )


def transform_by_skew(
    df: DataFrame, is_skewed: Column | None, light: Transform, heavy: Transform
) -> DataFrame:
    """Apply the distributed `heavy` transform to skewed groups and single-task `light` to the rest.

    `is_skewed` is the predicate returned by `detect_skewed_groups`.
    """
    if is_skewed is None:
        return light(df)
    return light(df.filter(~is_skewed)).unionByName(heavy(df.filter(is_skewed)))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` to `lookup_df` with a null-safe equi-join.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    their shuffles and no downstream step relies on the join's partitioning. A `lookup_df` just
    aggregated by `keys` would prevent that. Using a struct as the join key gives the join its own
    partitioning, so it can always be split. Spark's size check decides whether to broadcast
    `lookup_df` instead.
    """
    join_key = F.expr(f"struct({', '.join(keys)})")
    keyed_lookup = lookup_df.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")
