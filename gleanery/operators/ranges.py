"""Bucketed range join between datestamps and arbitrarily overlapping time ranges.

Time is split into hierarchical buckets, each size a multiple of the previous one. A range is the
union of a few buckets, and a datestamp falls in one bucket of each size. Aggregating ranges per
bucket turns the range join into an equi-join where a datestamp matches at most one row per size.
"""

from collections.abc import Sequence
from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.skew import lookup_join
from gleanery.workspace import stage_with_metric

# Multipliers between bucket sizes: from a microsecond through a second, a minute, an hour and a
# day to more than 10,000 years.
_BUCKET_FACTORS = (10, 10, 10, 10, 10, 10, 10, 6, 10, 6, 6, 4, 8, 8, 8, 8, 8, 8, 16)


def with_range_max(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the maximum `value_col` over ranges containing each row's `datestamp`, or null if none.

    A range matches a row if their `keys` are equal and `range_start` <= datestamp < `range_end`.
    """
    buckets = (
        _split_into_buckets(ranges)
        .groupBy(*keys, "size", "cell")
        .agg(F.max(value_col).alias(value_col))
    )
    buckets, bucket_sizes = stage_with_metric(buckets, "cells", F.collect_set("size"))
    join_keys = [*keys, "datestamp"]
    probes = (
        df.select(*join_keys)
        .distinct()
        .withColumn("size", F.explode(F.lit(bucket_sizes).cast("array<bigint>")))
        .withColumn("cell", F.expr(f"{_microseconds_sql('datestamp')} DIV size"))
    )
    matches = probes.join(buckets, [*keys, "size", "cell"])
    return lookup_join(
        df,
        matches.groupBy(*join_keys).agg(F.max(value_col).alias(value_col)),
        join_keys,
        "left",
    )


def _split_into_buckets(ranges: DataFrame) -> DataFrame:
    """Explode each range into fully contained buckets whose parent is not fully contained."""
    sizes = accumulate(_BUCKET_FACTORS, mul, initial=1)
    levels_sql = ", ".join(
        f"({size}L, {factor}L)" for size, factor in zip(sizes, _BUCKET_FACTORS)
    )
    boundary_buckets_sql = """sequence(first, least(first + factor, last))
        || sequence(greatest(last - factor, first), last)"""
    return (
        ranges.selectExpr("*", f"inline(array({levels_sql})) AS (size, factor)")
        .withColumn(
            "first", F.expr(f"({_microseconds_sql('range_start')} + size - 1) DIV size")
        )
        .withColumn("last", F.expr(f"{_microseconds_sql('range_end')} DIV size - 1"))
        .filter("first <= last AND (first % factor > 0 OR (last + 1) % factor > 0)")
        .withColumn("cell", F.explode(F.expr(boundary_buckets_sql)))
        .filter(
            "cell - cell % factor < first OR cell - cell % factor + factor - 1 > last"
        )
    )


def _microseconds_sql(timestamp_col: str) -> str:
    seconds_since_year_one = (
        f"CAST({timestamp_col} - TIMESTAMP_NTZ '0001-01-01' AS decimal(19, 6))"
    )
    return f"bigint({seconds_since_year_one} * 1000000)"
