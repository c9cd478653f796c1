"""Profile element, field, subject, set and format usage in the current catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.payloads import DUBLIN_CORE_ELEMENTS, extract_subject_headings
from gleanery.functions.sets import with_ancestors
from gleanery.operators.catalog import explode_marc_fields
from gleanery.operators.discovery import Discovery
from gleanery.operators.ordering import top_per_group
from gleanery.operators.skew import lookup_join
from gleanery.operators.versions import live_dublin_core, live_records
from gleanery.schema import DUBLIN_CORE, ITEM_KEY, MARC, RECORD_KEY
from gleanery.workspace import checkpoint_with_metric


def element_completeness(feed: DataFrame) -> DataFrame:
    """Compute live-record fill rates and value counts per repository and Dublin Core element."""
    value_counts = F.array(*(F.size(f"dc.{name}") for name in DUBLIN_CORE_ELEMENTS))
    n_filled = F.count_if(F.col("size") > 0)
    return (
        live_dublin_core(feed)
        .select("repo", F.posexplode(value_counts).alias("index", "size"))
        .groupBy(
            "repo",
            F.get(F.lit(list(DUBLIN_CORE_ELEMENTS)), "index").alias("element_name"),
        )
        .agg(
            F.count("*").alias("n_records"),
            n_filled.alias("n_filled"),
            F.sum("size").alias("n_values"),
            (n_filled / F.count("*")).alias("filled_share"),
        )
    )


def subfield_usage(feed: DataFrame) -> DataFrame:
    """Count occurrences, records and repositories per MARC tag and subfield code."""
    subfields = explode_marc_fields(
        live_records(feed, MARC).select(*RECORD_KEY, "content")
    )
    counts_per_record = (
        subfields.filter(F.col("subfield_no") > 0)
        .fillna("", ["tag", "code"])
        .groupBy(*RECORD_KEY, "tag", "code")
        .count()
    )
    return counts_per_record.groupBy("tag", "code").agg(
        F.sum("count").alias("n_occurrences"),
        F.count("*").alias("n_records"),
        F.count_distinct("repo").alias("n_repos"),
        F.max("count").alias("max_per_record"),
    )


def _with_subjects(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("subjects", extract_subject_headings(F.col("content")))
    return parsed.filter(F.col("subjects").isNotNull())


def top_subjects(feed: DataFrame, n: int) -> DataFrame:
    """Return the top `n` subjects by live record count for each repository and set."""
    records_with_sets = live_records(feed, DUBLIN_CORE).filter(
        F.array_size("setspec") > 0
    )
    counts = (
        _with_subjects(records_with_sets)
        .withColumn("set_name", F.explode(F.array_distinct(F.array_compact("setspec"))))
        .withColumn("subject", F.explode("subjects"))
        .groupBy("repo", "set_name", "subject")
        .agg(F.count("*").alias("n_records"))
    )
    ranked = top_per_group(
        counts, ["repo", "set_name"], [F.desc("n_records"), "subject"], n
    )
    return ranked.select("repo", "set_name", "rank_no", "subject", "n_records")


def common_subjects(feed: DataFrame, share: float) -> DataFrame:
    """Return `subject`, `n_records` and `n_total` for subjects in at least `share` of live records.

    Exact counts are cheap relative to parsing, thanks to partial aggregation before the shuffle.
    A null sentinel subject is appended to every record to compute the total in the same pass.
    """
    subjects = F.array_append("subjects", F.lit(None).cast("string"))
    counts = (
        _with_subjects(live_records(feed, DUBLIN_CORE))
        .select(F.explode(subjects).alias("subject"))
        .groupBy("subject")
        .agg(F.count("*").alias("n_records"))
    )
    counts, total = checkpoint_with_metric(counts, F.max("n_records"))
    return counts.withColumn("n_total", F.lit(total).cast("bigint")).filter(
        F.col("subject").isNotNull() & (F.col("n_records") / F.col("n_total") >= share)
    )


def set_tree_counts(
    feed: DataFrame, discovery: Discovery, metadataprefix: str
) -> DataFrame:
    """Count live records per repository and declared or used set, with and without descendants.

    `declared` is null if the repository's complete set list is unavailable.
    """
    set_keys = ["repo", "set_name"]
    set_counts = (
        live_records(feed, metadataprefix)
        .withColumn("set_name", F.explode(with_ancestors(F.col("setspec"))))
        .groupBy(*set_keys)
        .agg(
            F.count_if(F.array_contains("setspec", F.col("set_name"))).alias(
                "n_direct"
            ),
            F.count("*").alias("n_total"),
        )
    )
    declared_sets = discovery.sets().selectExpr(
        "repo", "setspec AS set_name", "true AS listed"
    )
    repos_with_set_list = discovery.repos_with_set_list().withColumn(
        "unlisted", F.lit(False)
    )
    all_sets = set_counts.join(
        declared_sets.dropna().distinct(), set_keys, "full"
    ).fillna(0)
    return lookup_join(all_sets, repos_with_set_list, ["repo"], "left").select(
        *set_keys,
        "n_direct",
        "n_total",
        F.coalesce("listed", "unlisted").alias("declared"),
    )


def format_overlap(feed: DataFrame) -> DataFrame:
    """Count items live in Dublin Core, MARC or both, and stale MARC records, per repository."""
    dc, marc = F.col("dc"), F.col("marc")
    datestamp_aggs = [
        F.max(F.when(F.col("metadataprefix") == prefix, F.col("datestamp"))).alias(name)
        for name, prefix in (("dc", DUBLIN_CORE), ("marc", MARC))
    ]
    items = (
        live_records(feed, DUBLIN_CORE, MARC).groupBy(*ITEM_KEY).agg(*datestamp_aggs)
    )
    return items.groupBy("repo").agg(
        F.count_if(dc.isNotNull() & marc.isNotNull()).alias("n_both"),
        F.count_if(marc.isNull()).alias("n_dc_only"),
        F.count_if(dc.isNull()).alias("n_marc_only"),
        F.count_if(marc < dc).alias("n_marc_stale"),
    )
