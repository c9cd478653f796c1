"""Match records to set lists and scopes using only equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.datestamps import parse_datestamp, parse_until
from gleanery.functions.sets import contained_in, set_list, with_ancestors
from gleanery.operators.skew import lookup_join


def join_contained(records: DataFrame, set_lists: DataFrame) -> DataFrame:
    """Join records to set lists of the same `repo` where `setspec` is a subset of `set_list`.

    A matching list must contain the record's minimum set name. Using that name as a join key
    avoids comparing the record with every list in its repository and produces no duplicate pairs.
    A null sentinel key matches records with an empty `setspec` to every list.
    """
    keyed_records = records.filter(F.col("setspec").isNotNull()).withColumn(
        "_anchor", F.array_min("setspec")
    )
    set_keys = F.array_distinct(_append_null(F.col("set_list")))
    exploded = set_lists.filter(F.col("repo").isNotNull()).withColumn(
        "_anchor", F.explode(set_keys)
    )
    candidates = lookup_join(keyed_records, exploded, ["repo", "_anchor"]).drop(
        "_anchor"
    )
    return candidates.filter(contained_in(F.col("setspec"), F.col("set_list")))


def count_contained(records: DataFrame, set_lists: DataFrame) -> DataFrame:
    """Add `n_rows`, the number of `join_contained` matches, to each row of `set_lists`.

    Both sides are first reduced to distinct lists, so record-level pairs are never materialized.
    """
    setspec_counts = records.groupBy(
        "repo", F.array_sort(F.array_distinct("setspec")).alias("setspec")
    ).count()
    match_counts = (
        join_contained(setspec_counts, set_lists.select("repo", "set_list").distinct())
        .groupBy("repo", "set_list")
        .agg(F.sum("count").alias("n_rows"))
    )
    return lookup_join(set_lists, match_counts, ["repo", "set_list"], "left").fillna(
        {"n_rows": 0}
    )


def join_scopes(records: DataFrame, scopes: DataFrame) -> DataFrame:
    """Join each record to every scope that covers it, as defined by `Scope.covers`.

    A scope has `repo`, `metadataprefix` and the optional (null when unset) `setspec`, `from_date`
    and `until_date`. A scope with an unparseable date matches nothing. Records are scanned once,
    regardless of the number of scopes.
    """
    parsed_scopes = scopes.withColumnRenamed("setspec", "_set").withColumns(
        {
            "_low": parse_datestamp(F.col("from_date")),
            "_high": parse_until(F.col("until_date")),
        }
    )
    sets = F.coalesce(with_ancestors(F.col("setspec")), set_list([]))
    # The null sentinel matches scopes that have no set filter.
    memberships = records.withColumn("_set", F.explode(_append_null(sets)))
    return (
        lookup_join(memberships, parsed_scopes, ["repo", "metadataprefix", "_set"])
        .filter(F.col("from_date").isNull() | (F.col("datestamp") >= F.col("_low")))
        .filter(F.col("until_date").isNull() | (F.col("datestamp") <= F.col("_high")))
        .drop("_set", "_low", "_high")
    )


def _append_null(set_names: Column) -> Column:
    return F.array_append(set_names, F.lit(None).cast("string"))
