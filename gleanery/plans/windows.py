"""Split periods into half-open time windows that are harvested individually.

Each bound is the previous bound plus the step. With month steps, end-of-month clamping therefore
carries forward: 31 January, 29 February, 29 March.
"""

import calendar
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import islice, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.errors import DefinitionError
from gleanery.functions.datestamps import (
    DatetimeLike,
    to_utc_datetime,
    moment_literal,
    utc_now,
    seconds_between,
)

STEP_UNITS = ("hour", "day", "month")

_UNIT_SECONDS = {
    "week": 604_800,
    "day": 86_400,
    "hour": 3_600,
    "minute": 60,
    "second": 1,
}
_UNIT_MONTHS = {"year": 12, "month": 1}
_STEP_PART_PATTERN = rf"\s*([0-9]+)\s*({'|'.join([*_UNIT_SECONDS, *_UNIT_MONTHS])})s?"
_CALENDAR_CYCLE_MONTHS = 400 * 12
_WINDOWS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Step:
    """A window size in months and seconds, applied in that order."""

    months: int = 0
    seconds: int = 0

    def __post_init__(self):
        if min(self.months, self.seconds) < 0 or not (self.months or self.seconds):
            raise DefinitionError(f"the step '{self}' is not positive")

    def __str__(self) -> str:
        unit, size = next(
            item for item in _UNIT_SECONDS.items() if self.seconds % item[1] == 0
        )
        parts = {"month": self.months, unit: self.seconds // size}
        return (
            " ".join(f"{count} {name}" for name, count in parts.items() if count)
            or "0 second"
        )

    @classmethod
    def parse(cls, step: "Step | str") -> "Step":
        """Parse an interval such as '90 seconds', '2 weeks', '1 month' or '1 day 12 hours'."""
        text = str(step).lower().strip()
        if not re.fullmatch(f"(?:{_STEP_PART_PATTERN})+", text):
            units = "seconds, minutes, hours, days or months"
            raise DefinitionError(f"cannot read the step {step!r} as {units}")
        parts = re.findall(_STEP_PART_PATTERN, text)
        return cls(
            sum(int(count) * _UNIT_MONTHS.get(unit, 0) for count, unit in parts),
            sum(int(count) * _UNIT_SECONDS.get(unit, 0) for count, unit in parts),
        )

    def after(self, timestamp: datetime) -> datetime:
        """Return `timestamp` advanced by one step."""
        if self.months:
            year, month = divmod(
                12 * timestamp.year + timestamp.month - 1 + self.months, 12
            )
            day = min(timestamp.day, calendar.monthrange(year, month + 1)[1])
            timestamp = timestamp.replace(year=year, month=month + 1, day=day)
        return timestamp + timedelta(seconds=self.seconds)


class Period:
    """A time range and its window step. `end` defaults to now.

    A trailing partial window is included only if `include_tail` is set. Otherwise, a harvest that
    runs up to the current time defers the incomplete window to the next run.
    """

    def __init__(
        self,
        step: Step | str,
        start: DatetimeLike,
        end: DatetimeLike | None = None,
        include_tail: bool = False,
    ):
        self.step = Step.parse(step)
        self.start = to_utc_datetime(start)
        self.end = utc_now() if end is None else to_utc_datetime(end)
        self.include_tail = include_tail
        if self.start > self.end:
            raise DefinitionError(
                f"the period starts at {self.start}, after its end {self.end}"
            )

    def bounds(self) -> Iterator[datetime]:
        """Yield the period start, followed by the end of each window."""
        bound = self.start
        yield bound
        while (next_bound := self.step.after(bound)) <= self.end:
            yield (bound := next_bound)
        if self.include_tail and bound < self.end:
            yield self.end

    def last_bound(self) -> datetime:
        """Return the end of the last window, or the period start if there are no windows."""
        if self.include_tail:
            return self.end
        if self.step.months:
            return max(self.bounds())
        return self.end - (self.end - self.start) % timedelta(seconds=self.step.seconds)

    def parts(self, batch_size: int | None) -> list["Period"]:
        """Group windows into consecutive periods of up to `batch_size`, or one period if unset."""
        starts = (
            islice(self.bounds(), 0, None, batch_size) if batch_size else [self.start]
        )
        bounds = sorted({*starts, self.last_bound()})
        return [
            Period(self.step, low, high, self.include_tail)
            for low, high in pairwise(bounds)
        ]

    def window_start(self, datestamp: Column) -> Column:
        """Compute the window start for a datestamp within the period, without a join."""
        if self.step.months:
            return F.array_max(
                F.filter(self._listed_bounds(), lambda bound: bound <= datestamp)
            )
        elapsed = seconds_between(moment_literal(self.start), datestamp)
        return self._bound(_quotient(elapsed, F.lit(self.step.seconds)))

    def windows(self, spark: SparkSession) -> DataFrame:
        """Return one row per window: `window_no` (1-based), `window_start` and `window_end`."""
        if self.step.months:
            n_windows = sum(1 for _ in self.bounds()) - 1
        else:
            n_windows = -(
                (self.start - self.last_bound()) // timedelta(seconds=self.step.seconds)
            )
        index = F.col("id")
        return spark.range(n_windows).select(
            (index + 1).alias("window_no"),
            self._bound(index).alias("window_start"),
            F.least(self._bound(index + 1), moment_literal(self.end)).alias(
                "window_end"
            ),
        )

    def _bound(self, index: Column) -> Column:
        if self.step.months:
            return F.get(self._listed_bounds(), index.cast("int"))
        return F.timestamp_add(
            "SECOND", index * self.step.seconds, moment_literal(self.start)
        )

    def _listed_bounds(self) -> Column:
        bounds_csv = ",".join(bound.isoformat() for bound in self.bounds())
        return F.split(F.lit(bounds_csv), ",").cast("array<timestamp_ntz>")


def call_end() -> Column:
    """Return the end of a call's period: `end_date`, falling back to `called_at`."""
    return F.coalesce("end_date", "called_at")


def has_window_arguments() -> Column:
    """Check whether a call has the start date and valid step needed to generate windows."""
    has_step = (F.col("step_count") >= 1) & F.col("step_unit").isin(*STEP_UNITS)
    return F.coalesce(F.col("start_date").isNotNull() & has_step, F.lit(False))


def call_windows(calls: DataFrame) -> DataFrame:
    """Explode calls into windows, adding `window_no`, `window_start`, `window_end` and `harvested`.

    A call's windows cover its whole period; `harvested` is false for a trailing partial window.
    Each bound is computed directly from its index, so a call with many windows can be distributed
    across tasks in blocks.
    """
    start = F.col("start_date")
    end = call_end()
    index = F.col("_index")
    last = F.col("_last")
    is_monthly = F.col("step_unit") == "month"
    step = F.col("step_count").cast("bigint")
    hours = F.when(F.col("step_unit") == "day", 24 * step).otherwise(step)
    last_index = F.when(
        is_monthly, _quotient(_month_no(end) - _month_no(start), step)
    ).otherwise(_quotient(seconds_between(start, end), 3600 * hours))

    def compute_bound(bound_index: Column) -> Column:
        fixed = F.timestamp_add("HOUR", bound_index * hours, start)
        clamped = _month_bound(start, step, bound_index, F.col("_clamps"))
        return F.when(is_monthly, clamped).otherwise(fixed)

    block_end = F.least(F.col("_block") + _WINDOWS_PER_BLOCK - 1, last)
    next_bound = F.when(index < last, compute_bound(index + 1))
    return (
        calls.filter(has_window_arguments() & (end > start))
        .withColumn("_last", last_index)
        .withColumn("_clamps", F.when(is_monthly, _clamps(start, step, last)))
        .withColumn(
            "_block", F.explode(F.sequence(F.lit(0), last, F.lit(_WINDOWS_PER_BLOCK)))
        )
        .repartition(calls.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_index", F.explode(F.sequence("_block", block_end)))
        .select(
            *calls.columns,
            (index + 1).alias("window_no"),
            compute_bound(index).alias("window_start"),
            F.least(next_bound, end).alias("window_end"),
            F.coalesce(next_bound <= end, F.lit(False)).alias("harvested"),
        )
        .filter(F.col("window_start") < F.col("window_end"))
    )


def _quotient(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _month_no(timestamp: Column) -> Column:
    return 12 * F.year(timestamp) + F.month(timestamp)


def _clamps(start: Column, step: Column, last_index: Column) -> Column:
    """Return the indices of the first bounds in a 28-, 29- and 30-day month (0 if none)."""
    indices = F.sequence(F.lit(1), F.least(last_index, F.lit(_CALENDAR_CYCLE_MONTHS)))
    month_lengths = F.transform(
        indices,
        lambda n: F.dayofmonth(F.last_day(F.add_months(start, (n * step).cast("int")))),
    )
    clamp_indices = F.array(
        *(F.array_position(month_lengths, days) for days in (28, 29, 30))
    )
    return F.when((F.dayofmonth(start) > 28) & (last_index > 0), clamp_indices)


def _month_bound(
    start: Column, step: Column, index: Column, clamp_indices: Column
) -> Column:
    shifted = F.timestamp_add("MONTH", index * step, start)
    limits = (
        F.when(clamp_indices[i].between(1, index), days)
        for i, days in enumerate((28, 29, 30))
    )
    day = F.dayofmonth(shifted)
    return F.timestamp_add("DAY", F.least(day, *limits) - day, shifted)
