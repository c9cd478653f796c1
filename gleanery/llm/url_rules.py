"""Match URLs against any number of allow and block rules on hosts and path prefixes.

With its labels reversed, a host is a prefix of all its subdomains: `org.example.` is a prefix of
`org.example.www.`. In sorted order the keys with a given prefix form an interval, and these
intervals nest. URLs and interval bounds are therefore sorted together, and a sweep line tracks the
stack of open intervals at each URL. The first sweep finds the rule hosts that match a URL, and the
second finds the matching path prefixes for each host. Only DataFrame expressions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.functions.text import ascii_lower, quoted
from gleanery.llm.tables import unique_column_name
from gleanery.operators.skew import lookup_join
from gleanery.workspace import checkpoint, stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with the prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_WORD_BITS = 64


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a small rule table from (verdict, rule) pairs, with rules like `example.org/es/`."""
    rows = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        rows.append(F.struct(F.lit(host), F.lit(slash + path), F.lit(verdict)))
    rule_array = F.array(*rows).cast(
        "array<struct<host string, path string, verdict string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host` and `path`, the longest matching `rule`, and the `verdict`.

    The host follows the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased; the path
    follows it up to `?` or `#`. `rules` has `host`, `path` and `verdict`. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. Ties on rule length go to the
    longer host, and `block` takes precedence among duplicate rules. If no rule matches, `rule` is
    null and the verdict is `default`.

    URLs may have any length. A URL that is null or lacks `://` has an empty host and path and
    matches no rule. A null rule path is treated as empty; rules with no host or an unknown verdict
    are ignored. All rows of `pages` are preserved, including duplicates, and either input may be
    empty. Existing columns with the same names as the added ones are replaced.
    """
    url = F.coalesce(F.col(quoted(url_column)), F.lit(""))
    parsed_url = F.struct(
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    rules = stage(_prepare_rules(rules), "url-rules")
    distinct_urls = pages.select(parsed_url.alias("point")).distinct()

    by_host = distinct_urls.withColumn("key", _host_key(F.col("point.host")))
    host_matches = join_matching_prefixes(
        by_host, rules.selectExpr("host_key AS prefix").distinct()
    )
    by_path = host_matches.select(
        "point", _rule_key(F.col("prefix"), F.col("point.path")).alias("key")
    )
    matches = lookup_join(
        join_matching_prefixes(by_path, rules.select("prefix")), rules, ["prefix"]
    )

    join_key = unique_column_name(pages, "address")
    match_col = unique_column_name(pages, "best")
    longest = matches.groupBy("point.host", "point.path").agg(
        F.max("choice").alias(match_col)
    )
    best_matches = longest.select(F.struct("host", "path").alias(join_key), match_col)
    output_columns = {
        "host": F.col(join_key)["host"],
        "path": F.col(join_key)["path"],
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    joined = pages.withColumn(join_key, parsed_url).join(best_matches, join_key, "left")
    return joined.withColumns(output_columns).drop(join_key, match_col)


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Range-join each `point` to every distinct binary `prefix` of its binary `key`.

    The intervals open at a key are prefixes of it, so their lengths identify them. The stack is
    therefore a bitset with one bit per distinct length, and both bounds of an interval toggle its
    bit. Range partitioning splits the sweep evenly, even within a single hot key. Each partition
    starts from the stack state carried over from the preceding partitions.
    """
    # Safe to collect: the number of distinct lengths is bounded by the longest prefix's length.
    lengths = sorted(
        row[0] for row in prefixes.select(F.length("prefix")).distinct().collect()
    )
    lengths_sql = f"CAST(array({', '.join(map(str, lengths))}) AS array<int>)"
    word_cols = [f"stack_{i}" for i in range(len(lengths) // _WORD_BITS + 1)]

    bit_idx = f"int(array_position({lengths_sql}, length(prefix)) - 1)"
    bit_masks = (
        F.expr(
            f"IF({bit_idx} DIV {_WORD_BITS} = {i}, shiftleft(1L, {bit_idx}), 0) AS {word}"
        )
        for i, word in enumerate(word_cols)
    )
    bound_keys = F.array("prefix", F.concat("prefix", F.lit(_UPPER_BOUND_SENTINEL)))
    bounds = prefixes.select(F.explode(bound_keys).alias("key"), *bit_masks)
    # Bounds have a null point, so they sort before points with the same key.
    events = points.select("key", "point").unionByName(bounds, allowMissingColumns=True)
    ordered = checkpoint(
        events.orderBy("key", "point").withColumn("slice", F.spark_partition_id())
    )

    # This unpartitioned window handles only one row per task, regardless of input size.
    preceding = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    deltas = ordered.groupBy("slice").agg(
        *(F.bit_xor(word).alias(word) for word in word_cols)
    )
    initial_states = deltas.withColumns(
        {word: F.bit_xor(word).over(preceding) for word in word_cols}
    )
    partition_window = Window.partitionBy("slice").orderBy(
        "key", F.col("point").isNotNull()
    )
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    states = ordered.unionByName(initial_states, allowMissingColumns=True).withColumns(
        {word: F.bit_xor(word).over(running_window) for word in word_cols}
    )

    word = f"array({', '.join(word_cols)})[int(level DIV {_WORD_BITS})]"
    stack_sql = f"filter({lengths_sql}, (size, level) -> getbit({word}, level % {_WORD_BITS}) = 1)"
    matches = states.filter("point IS NOT NULL").selectExpr(
        "*", f"explode({stack_sql}) AS size"
    )
    return matches.selectExpr("point", "substring(key, 1, size) AS prefix")


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate the valid rules. When several match a URL, the greatest `choice` wins."""
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    deduplicated = valid_rules.groupBy(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).agg(F.max("verdict").alias("verdict"))
    host_key = _host_key(F.col("host"))
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule).alias("size"),
        F.length("host").alias("depth"),
        rule.alias("rule"),
        "verdict",
    )
    return deduplicated.select(
        host_key.alias("host_key"),
        _rule_key(host_key, F.col("path")).alias("prefix"),
        priority.alias("choice"),
    )


def _host_key(host: Column) -> Column:
    reversed_labels = F.array_join(F.reverse(F.split(host, r"\.")), ".")
    return F.concat(reversed_labels, F.lit(".")).cast("binary")


def _rule_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit(b"#"), path.cast("binary"))
