"""Track changes between consecutive versions of a record.

Every operator uses `apply_to_ordered_groups`, so a record may have any number of versions.
Payloads are reduced to the compared values before sorting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.datestamps import seconds_between
from gleanery.functions.payloads import DUBLIN_CORE_ELEMENTS, parse_dublin_core
from gleanery.functions.sets import set_list
from gleanery.operators.ordering import Sequencer, apply_to_ordered_groups
from gleanery.operators.versions import has_key_and_datestamp, versions
from gleanery.schema import DUBLIN_CORE, ITEM_KEY, RECORD_KEY, VERSION_ORDER


def change_intervals(feed: DataFrame) -> DataFrame:
    """Return `date_from`, `date_until` and `gap_seconds` for a record's consecutive datestamps."""

    def add_next_datestamp(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        return sequencer(df.distinct(), ["datestamp"], following=["datestamp"])

    datestamps = feed.filter(has_key_and_datestamp()).select(*RECORD_KEY, "datestamp")
    start = F.col("datestamp")
    end = F.col("next_datestamp")
    return (
        apply_to_ordered_groups(datestamps, RECORD_KEY, add_next_datestamp)
        .filter(end.isNotNull())
        .select(
            *RECORD_KEY,
            start.alias("date_from"),
            end.alias("date_until"),
            seconds_between(start, end).alias("gap_seconds"),
        )
    )


def record_states(feed: DataFrame) -> DataFrame:
    """Collapse consecutive identical versions of a record into one row with a validity interval.

    Versions are identical if their status, sets and content match. They are compared by SHA-256
    digest to avoid shuffling payloads.
    """

    def build_states(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        ordered = sequencer(versions(df), ["datestamp"], ["digest"], ["datestamp"])
        # A sentinel after the last version lets every state derive its length from the next
        # boundary, which avoids a per-record aggregation.
        state_start = F.struct(
            F.col("position").alias("version_no"),
            "feed_id",
            "status",
            F.col("datestamp"),
        )
        sentinel = state_start.withField("version_no", F.col("position") + 1).withField(
            "datestamp", F.col("next_datestamp")
        )
        markers = F.array(
            F.when(~F.col("digest").eqNullSafe(F.col("previous_digest")), state_start),
            F.when(F.col("next_datestamp").isNull(), sentinel),
        )
        boundaries = ordered.select(*RECORD_KEY, F.inline(F.array_compact(markers)))
        return sequencer(
            boundaries, ["version_no"], following=["version_no", "datestamp"]
        )

    values = F.struct("status", "setspec", F.sha2("content", 256).alias("content"))
    digest = F.unhex(F.sha2(F.to_json(values), 256)).alias("digest")
    digests = feed.filter(has_key_and_datestamp()).select(
        *RECORD_KEY, *VERSION_ORDER, "status", digest
    )
    return (
        apply_to_ordered_groups(digests, RECORD_KEY, build_states)
        .filter(F.col("next_version_no").isNotNull())
        .select(
            *RECORD_KEY,
            F.col("position").alias("state_no"),
            "feed_id",
            "status",
            F.col("datestamp").alias("valid_from"),
            F.col("next_datestamp").alias("valid_until"),
            (F.col("next_version_no") - F.col("version_no")).alias("n_versions"),
        )
    )


def set_changes(feed: DataFrame) -> DataFrame:
    """Return the sets that each record 'joined' or 'left' between consecutive live versions."""

    def add_previous_sets(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        sets = F.coalesce(F.array_compact("setspec"), set_list([])).alias("sets")
        live = (
            versions(df).filter(~F.col("status")).select(*RECORD_KEY, "datestamp", sets)
        )
        return sequencer(live, ["datestamp"], previous=["sets"])

    def diff_sets(kind: str, left_column: str, right_column: str) -> Column:
        return F.transform(
            F.array_except(left_column, right_column),
            lambda name: F.struct(
                name.alias("set_name"), F.lit(kind).alias("change_kind")
            ),
        )

    added = diff_sets("joined", "sets", "previous_sets")
    removed = diff_sets("left", "previous_sets", "sets")
    pairs = apply_to_ordered_groups(
        feed.filter(has_key_and_datestamp()), RECORD_KEY, add_previous_sets
    )
    return pairs.select(*RECORD_KEY, "datestamp", F.inline(F.concat(added, removed)))


def element_changes(feed: DataFrame) -> DataFrame:
    """Return the Dublin Core elements that changed between consecutive live, parseable versions."""

    def add_previous_dc(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        live = versions(df).filter(~F.col("status"))
        parsed = live.select(
            *ITEM_KEY, "datestamp", parse_dublin_core(F.col("content")).alias("dc")
        )
        return sequencer(
            parsed.filter(F.col("dc").isNotNull()), ["datestamp"], previous=["dc"]
        )

    elements = [
        F.struct(
            F.lit(name).alias("element_name"),
            F.col(f"previous_dc.{name}").alias("old_values"),
            F.col(f"dc.{name}").alias("new_values"),
        )
        for name in DUBLIN_CORE_ELEMENTS
    ]
    dc_records = feed.filter(
        (F.col("metadataprefix") == DUBLIN_CORE) & has_key_and_datestamp()
    )
    return (
        apply_to_ordered_groups(dc_records, ITEM_KEY, add_previous_dc)
        .filter(F.col("previous_dc") != F.col("dc"))
        .select(*ITEM_KEY, "datestamp", F.inline(F.array(*elements)))
        .filter(F.col("old_values") != F.col("new_values"))
    )
