"""Run harvests from raw pages, either as a single call or as a batch of calls."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gleanery.errors import DefinitionError, RepositoryError
from gleanery.functions.datestamps import DatetimeLike
from gleanery.functions.text import quoted
from gleanery.harvest.loads import SOURCE_KEY, WindowLoads, planned_windows
from gleanery.harvest.planned import normalize_plan
from gleanery.harvest.records import NO_IDENTIFIER_WARNING
from gleanery.harvest.target import Target
from gleanery.operators.ordering import add_distributed_row_number
from gleanery.plans.bindings import bind_columns, validate_bindings
from gleanery.plans.selection import Scope
from gleanery.plans.validation import OK, validate_calls
from gleanery.plans.windows import Period, Step
from gleanery.schema import NODE_SCHEMA
from gleanery.sources.archive import PageSource
from gleanery.workspace import checkpoint_with_metric, empty_dataframe

log = logging.getLogger(__name__)

_LOG_LINE = "{source_name} [{window_start}, {window_end}): {inserted} inserted, {updated} updated"
# A step longer than any period, so the entire period becomes a single tail window.
_UNBOUNDED_STEP = {"step_count": 2**31 - 1, "step_unit": "hour"}


@dataclass(frozen=True)
class Harvester:
    """Harvests the tables defined in `sources` from live or archived `pages`."""

    sources: DataFrame
    pages: PageSource

    def harvest(
        self,
        source: str,
        target: Target,
        step: Step | str,
        start: DatetimeLike,
        end: DatetimeLike | None = None,
        create_table: bool = True,
        verbose: bool = False,
        *,
        include_tail: bool = False,
        windows_per_commit: int | None = None,
        call_id: int | None = None,
    ) -> tuple[int, int]:
        """Load one period of `source` into `target`, using the source's column names.

        `end` defaults to now. Returns the inserted and updated row counts; `verbose` also logs them
        per window. Windows are fetched and committed in one batch, or in batches of
        `windows_per_commit`. If a window fails, the earlier ones are committed and a
        `RepositoryError` reports the datestamp to restart from. `call_id` tags the fetched pages or
        selects the archived ones; it defaults to the current timestamp.
        """
        period = Period(step, start, end, include_tail)
        call_id = time.time_ns() // 1000 if call_id is None else call_id
        definition = self.sources.filter(F.col("source_name") == source).first()
        if definition is None:
            raise DefinitionError(f"there is no source {source!r}")
        bindings = validate_bindings(definition.bindings or [])
        nodes = [binding.node for binding in bindings if binding.node]
        if "datestamp" not in nodes:
            raise DefinitionError(
                f"source {source!r} has no datestamp column to cut windows by"
            )
        call_columns = {
            "call_id": F.lit(call_id).cast("bigint"),
            "verb": F.lit(Scope().verb("content" in nodes)),
            "bound": F.lit(nodes),
        }
        for name in ("source_name", "repo", "metadataprefix", "setspec"):
            call_columns[name] = F.lit(definition[name]).cast("string")

        key = [
            binding.column_name for binding in bindings if binding.node == "identifier"
        ][:1]
        schema = bind_columns(
            empty_dataframe(target.spark, NODE_SCHEMA), bindings
        ).schema
        if target.ensure(schema, key, create=create_table) and not key:
            log.warning(NO_IDENTIFIER_WARNING, source)

        inserted = updated = 0
        for batch in period.parts(windows_per_commit):
            existing_keys = None
            if key:
                existing_keys = (
                    target.read()
                    .select(F.lit(source), quoted(key[0]))
                    .toDF(*SOURCE_KEY)
                )
            loads = WindowLoads(
                batch.windows(target.spark).withColumns(call_columns), self.pages
            )
            target.write(bind_columns(loads.rows(), bindings))
            _, totals = _summarise_commit(
                loads.window_counts(existing_keys), target, verbose
            )
            if totals.restart_from is not None:
                raise RepositoryError(
                    f"{source!r} failed; start again from {totals.restart_from}"
                )
            inserted = inserted + totals.inserted
            updated = updated + totals.updated
        return inserted, updated

    def run(
        self,
        calls: DataFrame,
        target: Target,
        create_table: bool = True,
        verbose: bool = False,
        *,
        include_tail: bool = False,
    ) -> DataFrame:
        """Run a batch of calls in one commit and return the call log (see `dry_run`).

        `target` stores the rows of all sources, sorted by `source_name`, with columns named after
        the nodes plus lineage columns for the call, page and entry. `publish_sources` exposes each
        source with its own column names. A rejected or failed call does not affect the others.
        """
        calls, (rejected_count, append_count) = checkpoint_with_metric(
            validate_calls(calls, self.sources),
            F.expr(
                f"struct(count_if(verdict != '{OK}'), count_if(write_mode = 'append'))"
            ),
        )
        if rejected_count:
            log.error(
                "%d calls were refused; the call log has their verdicts", rejected_count
            )
        loads = WindowLoads(planned_windows(calls, include_tail), self.pages)
        records = loads.rows().orderBy(*SOURCE_KEY)
        if (
            target.ensure(records.schema, SOURCE_KEY, create=create_table)
            and append_count
        ):
            log.warning(NO_IDENTIFIER_WARNING, f"the source of {append_count} calls")
        existing_df = target.read()
        target.write(records)
        counts, _ = _summarise_commit(loads.window_counts(existing_df), target, verbose)
        return _build_call_log(calls, counts)

    def run_windows(self, windows: DataFrame, target: Target) -> DataFrame:
        """Call `run` on precomputed windows, whose first three columns are source, start and end.

        Each window becomes a separate call with a new ID, so a failure does not block the others.
        Windows are applied in chronological order.
        """
        plan = normalize_plan(windows, self.sources).distinct()
        calls = add_distributed_row_number(
            plan, [], ["range_start", "range_end", "source_name"]
        ).select(
            (F.col("position") + time.time_ns() // 1000).alias("call_id"),
            "source_name",
            *(F.lit(value).alias(name) for name, value in _UNBOUNDED_STEP.items()),
            F.when(F.col("range_end").isNotNull(), F.col("range_start")).alias(
                "start_date"
            ),
            *(F.col("range_end").alias(name) for name in ("end_date", "called_at")),
        )
        return self.run(calls, target, include_tail=True)

    def dry_run(
        self, calls: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Simulate `run` against a target containing `existing_df`, or an empty one by default.

        Returns one row per call with its `verdict`, `planned_windows`, `loaded_windows`,
        `restart_from`, and `inserted` and `updated` row counts.
        """
        calls = validate_calls(calls, self.sources)
        loads = WindowLoads(planned_windows(calls), self.pages, with_content=False)
        return _build_call_log(calls, loads.window_counts(existing_df))


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("planned_windows"),
        F.count_if("loaded").alias("loaded_windows"),
        F.min(F.when(~F.col("loaded"), F.col("window_start"))).alias("restart_from"),
        F.sum("inserted").alias("inserted"),
        F.sum("updated").alias("updated"),
    ]


def _build_call_log(calls: DataFrame, window_counts: DataFrame) -> DataFrame:
    totals = window_counts.groupBy("call_id").agg(*_total_aggregates())
    call_statuses = calls.select("call_id", "source_name", "verdict")
    return call_statuses.join(totals, "call_id", "left").fillna(0)


def _summarise_commit(
    window_counts: DataFrame, target: Target, verbose: bool
) -> tuple[DataFrame, Row]:
    """Compute and log the counts for one commit. Return the per-window counts and the totals."""
    counts, totals = checkpoint_with_metric(
        window_counts, F.struct(*_total_aggregates())
    )
    if verbose:
        for window in (
            counts.filter("loaded").orderBy("call_id", "window_no").toLocalIterator()
        ):
            log.info(_LOG_LINE.format_map(window))
    log.info(
        "%s: %d inserted, %d updated",
        target.path,
        totals.inserted or 0,
        totals.updated or 0,
    )
    if skipped_count := totals.planned_windows - totals.loaded_windows:
        log.error(
            "%s: %d windows failed or came after one that did",
            target.path,
            skipped_count,
        )
    return counts, totals
