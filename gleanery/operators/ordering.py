"""Ranking, deduplication, row numbering and lag/lead operations that scale to skewed groups."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.text import quoted
from gleanery.operators.skew import transform_by_skew, detect_skewed_groups, lookup_join
from gleanery.workspace import checkpoint, checkpoint_with_metric, stage

Order = Sequence[Column | str]

_OVERFETCH_FACTOR = 4


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top `n` rows of each group, with their row number in `rank_col`.

    Spark plans a filter on a small row number as a partial group limit: each map task keeps only
    its own top rows per group, so a skewed group is reduced before the shuffle.
    """
    window = Window.partitionBy(*map(quoted, keys)).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def latest_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values of the `order` columns in each group."""
    descending = [F.desc(quoted(name)) for name in order]
    return top_per_group(rows, keys, descending, 1, "_rank").drop("_rank")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`. Rows sharing a key are assumed identical and are not compared."""
    return latest_per_group(rows, [key], [key])


def top_distinct(rows: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the global top `n` distinct rows with `rank_no`. Only duplicates may tie in `order`.

    A top-N query needs no shuffle, but deduplication does. An over-fetched set of top rows is
    deduplicated first, falling back to the full dataset only if too few rows remain.
    """
    candidates = rows.orderBy(*order).limit(_OVERFETCH_FACTOR * n).distinct()
    candidates, n_candidates = checkpoint_with_metric(candidates, F.count("*"))
    top_rows = (
        (candidates if n_candidates >= n else rows.distinct()).orderBy(*order).limit(n)
    )
    return top_rows.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))


def add_distributed_row_number(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Add `position`, a consecutive 1-based row number per group, or global if `keys` is empty.

    A range sort distributes even a single group evenly across partitions. Each partition is
    numbered locally, then offset by the group's row count in earlier partitions. The sort is
    checkpointed because its range bounds are sampled and would change on recomputation.
    """
    sorted_df = checkpoint(
        rows.orderBy(*keys, *order).select(
            "*",
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_n"),
        )
    )
    partition_stats = sorted_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("size"), F.min("_n").alias("first")
    )
    # This window processes one row per partition and group, regardless of the input size.
    cumulative_size = F.sum("size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offset = cumulative_size - F.col("size") - F.col("first") + 1
    offsets = stage(
        partition_stats.select(*keys, "_slice", offset.alias("_shift")), "offsets"
    )
    return (
        lookup_join(sorted_df, offsets, [*keys, "_slice"])
        .withColumn("position", F.col("_n") + F.col("_shift"))
        .drop("_slice", "_n", "_shift")
    )


class Sequencer(Protocol):
    """Callable that adds each row's `position` within its group, plus lag and lead values.

    Columns in `previous` and `following` are added as `previous_<name>` and `next_<name>`, and
    are null at group boundaries. `order` must not have ties within a group.
    """

    def __call__(
        self,
        rows: DataFrame,
        order: Order,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
    ) -> DataFrame: ...


def apply_to_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Sequencer], DataFrame],
) -> DataFrame:
    """Apply an order-dependent `transform` to groups of any size, handling skew.

    `transform` receives a DataFrame of complete groups and a `Sequencer`. Non-skewed groups use a
    window. Skewed groups use a range sort and a self-join on position, which has no hot key.
    """
    return transform_by_skew(
        rows,
        detect_skewed_groups(rows, keys),
        light=lambda df: transform(df, partial(_sequence_in_task, keys)),
        heavy=lambda df: transform(df, partial(_sequence_distributed, keys)),
    )


def _sequence_in_task(keys, rows, order, previous=(), following=()) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("position"),
        *(F.lag(name).over(window).alias(f"previous_{name}") for name in previous),
        *(F.lead(name).over(window).alias(f"next_{name}") for name in following),
    )


def _sequence_distributed(keys, rows, order, previous=(), following=()) -> DataFrame:
    result = numbered = add_distributed_row_number(rows, keys, order)
    for prefix, columns, offset in (("previous", previous, 1), ("next", following, -1)):
        if columns:
            shifted = numbered.select(
                *keys,
                (F.col("position") + offset).alias("position"),
                *(F.col(name).alias(f"{prefix}_{name}") for name in columns),
            )
            result = lookup_join(result, shifted, [*keys, "position"], "left")
    return result
