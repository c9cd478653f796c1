"""Datestamp parsing, formatting and arithmetic.

Datestamps are `timestamp_ntz`. `date_format`, `unix_timestamp` and `timestampdiff` would convert
them using the session time zone and shift values that fall in a daylight-saving gap, so this
module uses casts and interval arithmetic instead.
"""

import re
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.errors import DefinitionError
from gleanery.functions.text import XML_WHITESPACE, trimmed

DatetimeLike = datetime | date | str

# Matches a date or datetime. Group 1 excludes the time zone, which repositories often get wrong.
_DATESTAMP = (
    r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:$|[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"
)
_DAY_LENGTH = len("YYYY-MM-DD")
_SECOND_LENGTH = len("YYYY-MM-DD hh:mm:ss")


def parse_datestamp(text: Column) -> Column:
    """Parse `text` as `timestamp_ntz`, or null if invalid. Date-only values become midnight."""
    return F.regexp_extract(trimmed(text), rf"\A{_DATESTAMP}\z", 1).try_cast(
        "timestamp_ntz"
    )


def is_date_only(text: Column) -> Column:
    """Check whether a valid datestamp has no time component."""
    return F.length(trimmed(text)) == _DAY_LENGTH


def parse_until(text: Column) -> Column:
    """Parse an inclusive `until` bound, extending date-only values to the end of the day."""
    end_of_day_offset = F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")
    timestamp = parse_datestamp(text)
    return F.when(is_date_only(text), timestamp + end_of_day_offset).otherwise(
        timestamp
    )


def report_form(moment: Column) -> Column:
    """`YYYY-MM-DD hh:mm:ss`, with any fraction dropped."""
    return F.substring(moment.cast("string"), 1, _SECOND_LENGTH)


def protocol_form(moment: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DDThh:mm:ssZ`, truncating fractional seconds."""
    return F.concat(F.replace(report_form(moment), F.lit(" "), F.lit("T")), F.lit("Z"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def moment_literal(moment: DatetimeLike) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` would apply the system time zone to a datetime."""
    return F.lit(to_utc_datetime(moment).isoformat()).cast("timestamp_ntz")


def parse_datestamp_value(text: str | None) -> datetime | None:
    """Scalar version of `parse_datestamp`."""
    match = re.fullmatch(_DATESTAMP, (text or "").strip(XML_WHITESPACE))
    try:
        return datetime.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def to_utc_datetime(moment: DatetimeLike) -> datetime:
    """Convert a string, date or datetime to a naive UTC datetime."""
    if isinstance(moment, datetime):
        return (
            moment.astimezone(timezone.utc).replace(tzinfo=None)
            if moment.tzinfo
            else moment
        )
    if isinstance(moment, date):
        return datetime.combine(moment, time.min)
    parsed = parse_datestamp_value(moment)
    if parsed is None:
        raise DefinitionError(f"{moment!r} is not a datestamp")
    return parsed


def parse_until_value(until: str) -> datetime:
    """Scalar version of `parse_until`."""
    timestamp = to_utc_datetime(until)
    date_only = len(until.strip(XML_WHITESPACE)) == _DAY_LENGTH
    return datetime.combine(timestamp, time.max) if date_only else timestamp


def format_datestamp_value(moment: DatetimeLike) -> str:
    """Scalar version of `protocol_form`."""
    return to_utc_datetime(moment).isoformat(timespec="seconds") + "Z"


def utc_now() -> datetime:
    """Return the current naive UTC datetime, truncated to seconds to match OAI-PMH granularity."""
    return to_utc_datetime(datetime.now(timezone.utc)).replace(microsecond=0)
