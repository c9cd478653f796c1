"""Streaming source that emits elapsed time windows, using a datestamp as its offset."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from gleanery.functions.datestamps import DatetimeLike, to_utc_datetime, utc_now
from gleanery.plans.windows import Period, Step
from gleanery.session import register_source
from gleanery.sources.options import validate_options, number_option

CLOCK_OPTIONS = ("from", "until", "step", "lag")

Window = tuple[datetime, datetime]


class WindowStreamReader(DataSourceStreamReader):
    """Emits complete windows of size `step`, starting at `from`, up to now or `until`.

    `lag` delays the offset by that many seconds to allow for late-arriving records. The offset
    never decreases, even after a restart with an earlier `until` or a longer `lag`.
    """

    def __init__(self, options: Mapping[str, str]):
        clock_options = {name: options.get(name) for name in CLOCK_OPTIONS}
        validated = validate_options(
            clock_options, CLOCK_OPTIONS, required=["from", "step"]
        )
        self.step = Step.parse(validated["step"])
        self.start = self.reached = to_utc_datetime(validated["from"])
        self.end = to_utc_datetime(validated.get("until", datetime.max))
        self.lag = timedelta(seconds=number_option(validated, "lag"))

    def initialOffset(self) -> dict:
        return {"datestamp": self.start.isoformat()}

    def latestOffset(self) -> dict:
        cutoff = max(self.reached, min(self.end, utc_now() - self.lag))
        self.reached = max(Period(self.step, self.reached, cutoff).bounds())
        return {"datestamp": self.reached.isoformat()}

    def windows(self, start: dict, end: dict) -> list[Window]:
        """Return the windows in the micro-batch between two offsets.

        After a restart, Spark plans the last checkpointed batch before requesting a new offset,
        which lets the reader restore its current offset here.
        """
        self.reached = to_utc_datetime(end["datestamp"])
        return list(
            pairwise(Period(self.step, start["datestamp"], self.reached).bounds())
        )

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [InputPartition(self.windows(start, end))]

    def read(self, partition: InputPartition) -> Iterator:
        return iter(partition.value)


class WindowSource(DataSource):
    """Data source for the 'datestamp_windows' streaming format."""

    @classmethod
    def name(cls) -> str:
        return "datestamp_windows"

    def schema(self) -> str:
        return "window_start timestamp_ntz, window_end timestamp_ntz"

    def streamReader(self, schema: StructType) -> WindowStreamReader:
        return WindowStreamReader(self.options)


def window_stream(
    spark: SparkSession,
    step: Step | str,
    start: DatetimeLike,
    end: DatetimeLike | None = None,
    lag: int = 0,
) -> DataFrame:
    """Stream complete windows from `start`, emitting each one `lag` seconds after it ends."""
    register_source(spark, WindowSource)
    options = {
        "step": str(step),
        "from": to_utc_datetime(start).isoformat(),
        "lag": str(lag),
    }
    if end is not None:
        options["until"] = to_utc_datetime(end).isoformat()
    return spark.readStream.format(WindowSource.name()).options(**options).load()
