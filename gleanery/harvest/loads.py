"""Compute the rows that a batch of harvest calls loads from raw pages.

A call loads its windows in order and stops before the first one whose listing is missing or
incomplete; calls are applied in ID order. Neither rule requires a loop. All windows are read in
parallel, a min aggregation finds each call's first failed window, and the ordering only determines
which entry of a record is kept during deduplication.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.datestamps import protocol_form
from gleanery.functions.protocol import percent_encode, get_request_argument
from gleanery.harvest.counts import count_upserts
from gleanery.operators.chains import COMPLETE, Listings
from gleanery.operators.ordering import (
    Sequencer,
    apply_to_ordered_groups,
    latest_per_group,
)
from gleanery.operators.skew import lookup_join
from gleanery.plans.requests import build_window_requests
from gleanery.plans.validation import OK
from gleanery.plans.windows import call_windows
from gleanery.schema import RECORD_COLUMNS
from gleanery.sources.archive import PageSource
from gleanery.workspace import checkpoint

# `row_key` is the record identifier. Sources without one get a surrogate key that is unique across
# all harvests, so the same upsert appends their rows.
SOURCE_KEY = ("source_name", "row_key")

_NODES = [name for name in RECORD_COLUMNS if name != "repo"]
_WINDOW = ["call_id", "window_no"]


def planned_windows(calls: DataFrame, include_tail: bool = False) -> DataFrame:
    """Return the windows requested by the valid calls in a `validate_calls` result."""
    valid_calls = calls.filter(F.col("verdict") == OK).withColumn(
        "bound", F.col("bindings.node")
    )
    return call_windows(valid_calls.drop("bindings")).filter(
        F.col("harvested") | include_tail
    )


def bound_node_columns() -> list[Column]:
    """Return the six node columns, each null unless the `bound` column contains its node."""
    return [
        F.when(F.array_contains("bound", node), F.col(node)).alias(node)
        for node in _NODES
    ]


def row_key(*lineage_cols: str) -> Column:
    """Return the record identifier if it is bound, otherwise a surrogate key.

    `lineage_cols` must uniquely identify a record within this harvest.
    """
    surrogate_key = F.concat_ws("/", F.lit(uuid.uuid4().hex), *lineage_cols)
    return F.when(
        F.array_contains("bound", "identifier"), F.col("identifier")
    ).otherwise(surrogate_key)


class WindowLoads:
    """The result of loading `planned_windows` from `pages`.

    `windows` has one row per planned window; `loaded` is false from a call's first failure onward.
    `entries` has the records of the loaded windows, with null for nodes a source does not bind.
    """

    def __init__(self, plan: DataFrame, pages: PageSource, with_content: bool = True):
        plan = checkpoint(plan)
        listings = Listings(pages.listings(build_window_requests(plan)), with_content)
        self.windows = checkpoint(_mark_loaded(plan, listings.steps))
        self.entries = _loaded_entries(self.windows, listings)

    def rows(self) -> DataFrame:
        """Return the rows to write, deduplicated by `SOURCE_KEY` to the last entry loaded."""
        order_cols = ["call_id", "datestamp", "page_no", "entry_no"]
        return latest_per_group(self.entries, SOURCE_KEY, order_cols).drop(
            "window_no", "page_no"
        )

    def window_counts(self, existing_keys: DataFrame | None = None) -> DataFrame:
        """Return `windows` with `inserted` and `updated` counts.

        `existing_keys` holds the `SOURCE_KEY` columns of the rows already in the target.
        """
        existing_keys = (
            self.entries.filter(F.lit(False))
            if existing_keys is None
            else existing_keys
        )
        counts = count_upserts(self.entries, existing_keys, SOURCE_KEY, _WINDOW)
        windows = self.windows.drop("bound", "first_response_id")
        return windows.join(counts, _WINDOW, "left").fillna(0, ["inserted", "updated"])


def _mark_loaded(plan: DataFrame, steps: DataFrame) -> DataFrame:
    """Join each window to its call's latest page chain with the same bounds, and set `loaded`."""
    bounds = {"from": "window_start", "until": "window_end"}
    join_keys = ["call_id", *bounds]
    chains = steps.filter("is_last").select(
        "call_id",
        *(
            get_request_argument(F.col("first_request"), name).alias(name)
            for name in bounds
        ),
        "first_response_id",
        "end_state",
    )
    request_args = {
        name: percent_encode(protocol_form(F.col(bound)))
        for name, bound in bounds.items()
    }
    latest_chains = latest_per_group(chains, join_keys, ["first_response_id"])
    windows = plan.withColumns(request_args).join(latest_chains, join_keys, "left")
    failed_windows = windows.filter(~F.col("end_state").eqNullSafe(COMPLETE))
    first_failures = failed_windows.groupBy("call_id").agg(
        F.min("window_no").alias("stop")
    )
    return lookup_join(windows, first_failures, ["call_id"], "left").selectExpr(
        "source_name",
        *_WINDOW,
        *bounds.values(),
        "stop IS NULL OR window_no < stop AS loaded",
        "bound",
        "first_response_id",
    )


def _loaded_entries(windows: DataFrame, listings: Listings) -> DataFrame:
    steps = listings.steps.select("first_response_id", "response_id", "page_no")
    return (
        listings.records(windows.filter("loaded").join(steps, "first_response_id"))
        .filter("window_start <= datestamp AND datestamp < window_end")
        .select(
            "source_name",
            row_key("call_id", "response_id", "entry_no").alias("row_key"),
            *_WINDOW,
            "page_no",
            "response_id",
            "entry_no",
            *bound_node_columns(),
        )
        .filter(F.col("row_key").isNotNull())
    )


def find_coverage_gaps(windows: DataFrame) -> DataFrame:
    """Return the uncovered time ranges between each source's loaded windows.

    With starts and ends sorted independently, there is a gap wherever the n-th end precedes the
    next start. Unlike a running maximum, this only needs row numbers, so it scales to any number
    of windows per source.
    """

    def build_candidate_gaps(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        starts = sequencer(df, ["window_start", *_WINDOW], following=["window_start"])
        ends = sequencer(df, ["window_end", *_WINDOW])
        join_keys = ["source_name", "position"]
        return ends.join(
            starts.select(*join_keys, "next_window_start"), join_keys
        ).selectExpr(
            "source_name", "window_end AS gap_start", "next_window_start AS gap_end"
        )

    loaded_df = windows.filter("loaded").select(
        "source_name", *_WINDOW, "window_start", "window_end"
    )
    return apply_to_ordered_groups(
        loaded_df, ["source_name"], build_candidate_gaps
    ).filter("gap_start < gap_end")
