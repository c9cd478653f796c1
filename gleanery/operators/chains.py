"""Reconstruct the page order of an archive by following resumption tokens.

A *chain* starts at the response to a request without a token. A usable page with a token links to
the response to its resumption request, within the same repository and harvest call. End states:

- 'complete' at a usable page without a token,
- 'failed_page' at an unusable page,
- 'missing_page' at a token that has no response,
- 'token_loop' at a token that points to an already visited page.

Only a few small metadata columns per page are used; bodies and entries are never shuffled here.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, count, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.functions.protocol import build_resumption_request, is_resumption_request
from gleanery.operators.graphs import find_roots
from gleanery.operators.pages import (
    latest_attempts,
    latest_raw_attempts,
    explode_page_records,
    read_record_pages,
)
from gleanery.operators.skew import (
    transform_by_skew,
    detect_skewed_groups,
    lookup_join,
    max_group_rows,
)
from gleanery.workspace import checkpoint, checkpoint_with_metric, stage_with_metric

COMPLETE = "complete"
CALL_KEY = ("repo", "call_id")

_LINK_COLUMNS = (
    *CALL_KEY,
    "response_id",
    "request",
    "usable",
    "outcome",
    "error_code",
    "token",
    "declared_size",
    "n_entries",
)
_STEPS_PER_BATCH = 10_000


def follow_chains(pages: DataFrame, n_pages: float = math.inf) -> DataFrame:
    """Return one row per chain and page reached, including a final unusable page.

    `pages` holds classified pages, including retries and duplicates. Each output row contains:

    - chain columns: `first_response_id`, `first_request`, `declared_size` and `end_state`;
    - page columns: `page_no`, `is_last`, `entries_before`, and the page's metadata.

    A normal-sized call is traversed in a single task. Skewed calls are traversed with joins, in a
    number of iterations that is at most logarithmic in the chain length. Skew detection is
    skipped if `n_pages` is known to be small.
    """
    links = pages.select(
        *_LINK_COLUMNS,
        (~is_resumption_request(F.col("request"))).alias("is_first"),
        build_resumption_request(F.col("verb"), F.col("token")).alias("next_request"),
    )
    is_skewed = (
        detect_skewed_groups(links, CALL_KEY)
        if n_pages > max_group_rows(links)
        else None
    )
    if is_skewed is not None:
        links = checkpoint(links)
    steps = transform_by_skew(links, is_skewed, _traverse_in_task, _traverse_with_joins)
    return steps.selectExpr(
        "first.response_id AS first_response_id",
        "first.request AS first_request",
        "first.declared_size",
        f"""CASE WHEN NOT last.usable THEN 'failed_page'
                 WHEN last.token IS NULL THEN '{COMPLETE}'
                 WHEN loops THEN 'token_loop'
                 ELSE 'missing_page' END AS end_state""",
        "int(page_no) AS page_no",
        "page.response_id = last.response_id AS is_last",
        "entries_before",
        *(f"page.{name}" for name in _LINK_COLUMNS if name != "declared_size"),
    )


def summarise_chains(steps: DataFrame) -> DataFrame:
    """Return the end state, size and restart request of each chain from `follow_chains`."""
    return steps.filter("is_last").selectExpr(
        "first_response_id",
        *CALL_KEY,
        "end_state",
        "page_no - if(usable, 0L, 1L) AS n_pages",
        "entries_before + n_entries AS n_entries",
        "declared_size",
        "declared_size - entries_before - n_entries AS shortfall",
        f"if(end_state = '{COMPLETE}', NULL, first_request) AS restart_request",
    )


def broken_chains(steps: DataFrame) -> DataFrame:
    """Return the incomplete chains from `follow_chains`, each with the last page it reached."""
    return steps.filter(F.col("is_last") & (F.col("end_state") != COMPLETE)).select(
        *CALL_KEY, "first_request", "end_state", "response_id", "outcome", "error_code"
    )


class Listings:
    """The paginated record listings in an archive. Only the latest attempts are parsed, once each.

    `steps` is the result of `follow_chains`, `n_empty` counts the steps that matched no records,
    and `records` returns the entries for selected steps. `entry_filter` is a predicate on those
    entries, applied before staging.
    """

    def __init__(
        self,
        responses: DataFrame,
        with_content: bool = True,
        entry_filter: Column | None = None,
    ):
        entry_filter = F.lit(True) if entry_filter is None else entry_filter
        is_page_start = F.col("entry_no").isNull() | (F.col("entry_no") == 1)
        pages = read_record_pages(latest_raw_attempts(responses), with_content).select(
            *_LINK_COLUMNS, "verb", "metadataprefix", "entries"
        )
        entries = explode_page_records(pages, keep_empty=True).drop("raw_datestamp")
        filtered = entries.filter(is_page_start | entry_filter)
        parsed, n_pages = stage_with_metric(
            filtered, "pages", F.count_if(is_page_start)
        )
        self._entries = parsed.filter(F.col("entry_no").isNotNull() & entry_filter)
        self.steps, self.n_empty = checkpoint_with_metric(
            follow_chains(parsed.filter(is_page_start), n_pages),
            F.expr("count_if(outcome = 'empty')"),
        )

    def records(self, steps: DataFrame) -> DataFrame:
        """Join the page entries to `steps` on `response_id`, keeping all columns of `steps`."""
        entries = self._entries.drop(
            *(name for name in steps.columns if name != "response_id")
        )
        return entries.join(steps, "response_id")


def _traverse_in_task(links: DataFrame) -> DataFrame:
    """Return each reached page with its chain's first and last. Calls must fit `max_group_rows`."""
    link_schema = links.schema.toNullable()
    step_schema = (
        StructType()
        .add("first", link_schema)
        .add("page", link_schema)
        .add("last", link_schema)
        .add("page_no", "long")
        .add("entries_before", "long")
        .add("loops", "boolean")
    )
    calls = latest_attempts(links.repartition(*CALL_KEY)).groupBy(*CALL_KEY)
    collected = calls.agg(F.collect_list(F.struct(*links.columns)).alias("links"))
    return collected.select("links").mapInArrow(_traverse_call_batches, step_schema)


def _traverse_call_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    names = ["first", "page", "last", "page_no", "entries_before", "loops"]
    for batch in batches:
        calls = batch.column("links")
        links = calls.flatten()
        steps = _iter_chain_steps(links, calls.value_lengths().to_pylist())
        while chunk := list(islice(steps, _STEPS_PER_BATCH)):
            first, page, last, *rest = map(pa.array, zip(*chunk))
            yield pa.record_batch(
                [*map(links.take, (first, page, last)), *rest], names=names
            )


def _iter_chain_steps(links: pa.StructArray, call_sizes: list[int]) -> Iterator[tuple]:
    """Yield the chain steps of consecutive calls in `links`, identifying pages by index."""
    request, next_request, is_first, n_entries = (
        links.field(name).to_pylist()
        for name in ("request", "next_request", "is_first", "n_entries")
    )
    for start, end in pairwise(accumulate(call_sizes, initial=0)):
        page_by_request = dict(zip(request[start:end], range(start, end)))
        for first in (index for index in range(start, end) if is_first[index]):
            entries_before, total, page = {}, 0, first
            while page is not None and page not in entries_before:
                entries_before[page] = total
                total += n_entries[page]
                last = page
                page = page_by_request.get(next_request[page])
            for page_no, (visited, offset) in enumerate(entries_before.items(), 1):
                yield first, visited, last, page_no, offset, page is not None


def _traverse_with_joins(links: DataFrame) -> DataFrame:
    """Return the same rows as `_traverse_in_task`, for calls and chains of any size."""
    pages = checkpoint(latest_attempts(links))
    successors = pages.select(
        *CALL_KEY,
        F.col("request").alias("next_request"),
        F.col("response_id").alias("target"),
    )
    page_graph = checkpoint(
        lookup_join(pages, successors, [*CALL_KEY, "next_request"], "left").select(
            F.col("response_id").alias("node"),
            "target",
            F.struct(*links.columns).alias("page"),
        )
    )
    run_pages = checkpoint(_assign_runs(page_graph))
    runs = run_pages.groupBy("run").agg(
        F.min_by("page", "depth").alias("first"),
        F.max_by("page", "depth").alias("last"),
        F.max_by("target", "depth").alias("target"),
        F.count("*").alias("pages"),
        F.sum("page.n_entries").alias("entries"),
    )
    runs = checkpoint(runs)
    visits = _find_run_visits(runs)
    chain_bounds = (
        visits.join(runs, "run")
        .groupBy("chain")
        .agg(
            F.min_by("first", "hops").alias("first"),
            F.max_by("last", "hops").alias("last"),
            F.bool_and(F.col("target").isNotNull()).alias("loops"),
        )
    )
    return lookup_join(
        run_pages, lookup_join(visits, chain_bounds, ["chain"]), ["run"]
    ).selectExpr(
        "first",
        "page",
        "last",
        "pages + depth + 1 AS page_no",
        "entries + distance AS entries_before",
        "loops",
    )


def _assign_runs(page_graph: DataFrame) -> DataFrame:
    """Add each page's `run` and its offset within it, in pages (`depth`) and entries (`distance`).

    A run is a sequence of pages that can only be entered at its first page, whose ID it takes.
    Unless tokens are shared or form a cycle, each chain is a single run.
    """
    single_parents = (
        page_graph.groupBy("target")
        .agg(F.count("*"), F.min("node"), F.min("page.n_entries"))
        .toDF("node", "ways_in", "parent", "parent_entries")
        .filter("ways_in = 1")
    )
    # Bucket by response ID for locality: consecutive pages were fetched close together in time.
    batch = F.floor(F.col("node") / max_group_rows(page_graph))
    links = page_graph.select("node", batch.alias("batch")).join(
        single_parents, "node", "left"
    )
    roots = find_roots(links, locality="batch", weight="parent_entries").dropna()
    return page_graph.join(roots.withColumnRenamed("root", "run"), "node")


def _find_run_visits(runs: DataFrame) -> DataFrame:
    """Return the runs of each `chain`, with `hops`, `pages` and `entries` before their first visit.

    Uses pointer doubling: joining a chain's first n runs to all n-run jumps yields its first 2n.
    """
    sum_columns = ("hops", "pages", "entries")

    def extend_paths(paths: DataFrame, jumps: DataFrame) -> DataFrame:
        next_jumps = jumps.selectExpr("chain AS run", "struct(*) AS jump")
        sum_exprs = (f"{name} + jump.{name} AS {name}" for name in sum_columns)
        return paths.join(next_jumps, "run").selectExpr("chain", "jump.run", *sum_exprs)

    visits = runs.filter("first.is_first").selectExpr(
        "run AS chain", "run", *(f"0L AS {name}" for name in sum_columns)
    )
    jumps = runs.dropna(subset="target").selectExpr(
        "run AS chain", "target AS run", "1L AS hops", "pages", "entries"
    )
    for iteration in count(1):
        first_visits = (
            visits.union(extend_paths(visits, jumps))
            .groupBy("chain", "run")
            .agg(*(F.min(name).alias(name) for name in sum_columns))
        )
        visits, max_hops = checkpoint_with_metric(first_visits, F.max("hops"))
        if (max_hops or 0) + 1 < 2**iteration:
            return visits
        jumps = checkpoint(extend_paths(jumps, jumps))
