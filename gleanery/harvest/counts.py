"""Insert and update counts for each window of a harvest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.ordering import top_per_group
from gleanery.plans.windows import Period


def count_upserts(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    window_cols: Sequence[str],
) -> DataFrame:
    """Count `inserted` and `updated` rows grouped by `window_cols`, which must sort in load order.

    The counts match a sequential load of the windows without running one. Each key counts once per
    window: as an insert in its first window if it is not in `existing_df`, otherwise as an update,
    even if no values changed. Without a `key`, every row counts as an insert.
    """
    if key:
        writes = incoming_df.select(*key, F.struct(*window_cols).alias("at"))
        first_writes = top_per_group(writes, key, ["at"], 1)
        inserts = first_writes.join(existing_df, list(key), "left_anti").selectExpr(
            "at.*", "1 AS new"
        )
        all_writes = writes.distinct().selectExpr("at.*", "1 AS written")
        write_flags = inserts.unionByName(all_writes, allowMissingColumns=True)
    else:
        write_flags = incoming_df.selectExpr(*window_cols, "1 AS new", "1 AS written")
    return write_flags.groupBy(*window_cols).agg(
        F.count("new").alias("inserted"),
        (F.count("written") - F.count("new")).alias("updated"),
    )


def build_period_report(counts: DataFrame, period: Period) -> DataFrame:
    """Return the counts for every window of `period`, including empty ones, plus a totals row."""
    windows = period.windows(counts.sparkSession).join(counts, "window_start", "left")
    return (
        windows.withColumn("window", F.col("window_start"))
        .rollup("window")
        .agg(
            F.min("window_start").alias("window_start"),
            F.max("window_end").alias("window_end"),
            (F.grouping("window") == 1).alias("is_total"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("inserted", "updated")
            ),
        )
        .drop("window")
    )
