"""Jobs that build, profile and search a catalogue of each record's latest live version."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.datestamps import DatetimeLike, moment_literal
from gleanery.operators import catalog, links, profiles
from gleanery.operators.discovery import Discovery
from gleanery.operators.topics import DEFAULT_FEATURES, TopicModel, topic_examples
from gleanery.schema import DUBLIN_CORE, ITEM_KEY, LIST_SETS, RECORD_KEY
from gleanery.sources.tables import read_table
from gleanery.workspace import Output, checkpoint, checkpoint_with_metric

log = logging.getLogger(__name__)


def build_union_catalog(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write one row of common fields per item, preferring MARC and falling back to Dublin Core.

    Live records with a missing or malformed XML payload are reported.
    """
    output = Output(spark, "build_union_catalog", out_dir)
    parsed_df = checkpoint(
        catalog.extract_common_fields(read_table(spark, data_dir, "record_feed"))
    )
    invalid_df = parsed_df.filter(~F.col("is_sound")).select(*RECORD_KEY, "datestamp")
    output.report("unreadable_records", invalid_df)
    return output.table("catalog", catalog.deduplicate_items(parsed_df))


def dublin_core_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each Dublin Core element per repository."""
    return profiles.element_completeness(read_table(spark, data_dir, "record_feed"))


def marc_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and coverage of each MARC tag and subfield code."""
    return profiles.subfield_usage(read_table(spark, data_dir, "record_feed"))


def catalog_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by type, language and decade, with all subtotals, for faceted browsing."""
    return catalog.facet_counts(read_table(spark, data_dir, "record_feed"))


def search_catalog(
    spark: SparkSession, data_dir: str, *, words: Sequence[str] = ("atlas", "river")
) -> DataFrame:
    """Find the records that contain all `words` in their title, subjects or description."""
    return catalog.search(read_table(spark, data_dir, "record_feed"), words)


def top_subjects_per_set(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the most frequent subjects in each set, to help choose which sets to harvest."""
    return profiles.top_subjects(read_table(spark, data_dir, "record_feed"), count)


def frequent_subjects(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the subjects that appear in at least the fraction `share` of all records."""
    subjects = profiles.common_subjects(
        read_table(spark, data_dir, "record_feed"), share
    )
    return subjects.withColumnRenamed("n_records", "approx_records")


def set_hierarchy_counts(
    spark: SparkSession, data_dir: str, *, metadataprefix: str = DUBLIN_CORE
) -> DataFrame:
    """Count records at every level of each set hierarchy, including undeclared and unused sets."""
    discovery = Discovery(
        read_table(spark, data_dir, "discovery_responses"), [LIST_SETS]
    )
    feed = read_table(spark, data_dir, "record_feed")
    return profiles.set_tree_counts(feed, discovery, metadataprefix)


def format_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's items that are live in Dublin Core only, in MARC only or in both."""
    return profiles.format_overlap(read_table(spark, data_dir, "record_feed"))


FORMAT_COVERAGE_SQL = """
WITH live AS (
    FROM record_feed WHERE identifier IS NOT NULL AND datestamp IS NOT NULL
    QUALIFY NOT status AND row_number() OVER (
        PARTITION BY repo, metadataprefix, identifier ORDER BY datestamp DESC, feed_id DESC) = 1
)
SELECT repo, count(*) FILTER (dc.feed_id IS NOT NULL AND marc.feed_id IS NOT NULL) AS n_both,
       count(*) FILTER (marc.feed_id IS NULL) AS n_dc_only,
       count(*) FILTER (dc.feed_id IS NULL) AS n_marc_only,
       count(*) FILTER (marc.datestamp < dc.datestamp) AS n_marc_stale
FROM (FROM live WHERE metadataprefix = 'oai_dc') dc
FULL JOIN (FROM live WHERE metadataprefix = 'MARC21-xml') marc USING (repo, identifier)
GROUP BY repo
"""


def link_same_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records from all repositories into works, linking them by shared ISBNs and DOIs."""
    return links.group_works(read_table(spark, data_dir, "record_feed"))


def resolve_part_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's root ancestor via parent links, such as article to volume to series."""
    return links.resolve_parents(read_table(spark, data_dir, "record_feed"))


def suggest_topic_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = "topic:",
    train_before: DatetimeLike = "2024-04-01",
    features: int = DEFAULT_FEATURES,
) -> DataFrame:
    """Predict topic sets with a model trained on older records that belong to exactly one.

    Newer records that have a topic set are held out, and the accuracy on them is logged.
    """
    examples = checkpoint(
        topic_examples(read_table(spark, data_dir, "record_feed"), prefix)
    )
    is_train = F.col("known_set").isNotNull() & (
        F.col("datestamp") < moment_literal(train_before)
    )
    predictions = TopicModel.fit(examples.filter(is_train), features).suggest(
        examples.filter(~is_train)
    )
    predictions, (correct_count, holdout_count) = checkpoint_with_metric(
        predictions.select(*ITEM_KEY, "known_set", "suggested_set", "confidence"),
        F.struct(
            F.count_if(F.col("known_set") == F.col("suggested_set")),
            F.count("known_set"),
        ),
    )
    if holdout_count:
        log.info(
            "accuracy on %d held-out records: %.3f",
            holdout_count,
            correct_count / holdout_count,
        )
    return predictions
