"""Timestamp parsing and calendar period helpers.

All timestamps are UTC, stored as ``timestamp_ntz``. Nothing here depends on the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    date_add,
    expr,
    floor,
    hour,
    lit,
    regexp_extract,
    regexp_replace,
    to_date,
    trunc,
    unix_date,
    when,
)

from fairlead.functions.text import as_column

#: A fixed timestamp, or the name of a timestamp column.
AsOfTime = datetime | str

SECONDS_PER_DAY = 86_400

#: Default formats for parsing timestamps, in order of preference.
TIME_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy", "yyyy/M/d")

# Format letters from year to second, and the template that assembles them into an ISO string.
_FORMAT_FIELDS = "yMdHms"
_ISO_TEMPLATE = "{y}-{M}-{d} {H}:{m}:{s}"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_OFFSET_PATTERN = "[+-][0-9]{2}:[0-9]{2}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_ISO_TIME_PATTERN = (
    r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?" + f"(?:Z| UTC|{_OFFSET_PATTERN})?"
)


def instant(clock: AsOfTime) -> Column:
    """Convert an as-of time to a Column. Unlike ``lit``, this maps a datetime to ``timestamp_ntz``."""
    if isinstance(clock, datetime):
        return expr(f"TIMESTAMP_NTZ '{clock.isoformat(sep=' ')}'")
    return col(clock)


def to_interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def parse_time(text: Column | str, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Parse text as a UTC timestamp, returning null if it is unparseable.

    The first format that gives a valid timestamp is used, so by default ``03/04/2026`` is 4 March.
    """
    return coalesce(*parse_time_candidates(text, formats))


def parse_time_candidates(text: Column | str, formats: Sequence[str]) -> list[Column]:
    """Parse the trimmed text with each format, giving null where a format doesn't fully match.

    In a format, ``yyyy`` is a four-digit year, and ``M``, ``d``, ``H``, ``m`` and ``s`` match one
    or two digits, or exactly two if doubled. All other characters are literals.
    ``yyyy-MM-dd`` also accepts a trailing time with seconds and an optional fraction and zone.

    Raises:
        ValueError: If a format lacks the year, month or day, or repeats a field.
    """
    raw = as_column(text)
    return [
        _parse_iso(raw) if fmt == "yyyy-MM-dd" else _parse_with_format(raw, fmt)
        for fmt in formats
    ]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from start to end, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_days(since: Column | str, clock: AsOfTime) -> Column:
    """Count 24-hour periods up to ``clock``, rounded down; negative if ``since`` is later."""
    return floor(seconds_between(since, instant(clock)) / SECONDS_PER_DAY).cast(
        "bigint"
    )


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def week_label(timestamp: Column | str) -> Column:
    """The Monday-to-Sunday week of a time or date, as in ``2025-12-29/2026-01-04``."""
    monday = week_start(timestamp)
    return concat(monday.cast("string"), lit("/"), date_add(monday, 6).cast("string"))


def time_bucket(timestamp: Column | str, hours: int) -> Column:
    """Return the index of the timestamp's bucket, using epoch-aligned buckets ``hours`` wide."""
    epoch_hour = unix_date(to_date(timestamp)).cast("bigint") * 24 + hour(timestamp)
    return floor(epoch_hour / hours)


def _parse_iso(raw: Column) -> Column:
    iso = regexp_extract(
        raw, rf"(?U)^\s*+({_ISO_DATE_PATTERN}(?:{_ISO_TIME_PATTERN})?)\s*+\z", 1
    )
    source_tz = concat(lit("UTC"), regexp_extract(raw, _OFFSET_PATTERN, 0))
    utc_ts = convert_timezone(source_tz, lit("UTC"), iso.try_cast("timestamp_ntz"))
    # Fast path: most values are plain dates, which need no extraction or time zone conversion.
    return when(
        raw.rlike(rf"^{_ISO_DATE_PATTERN}\z"), raw.try_cast("timestamp_ntz")
    ).otherwise(utc_ts)


def _parse_with_format(raw: Column, fmt: str) -> Column:
    """Rewrite text to ISO and cast it, since Spark's own patterns raise on some malformed dates."""
    pattern, fields = "", []
    for token in re.split("(yyyy|MM?|dd?|HH?|mm?|ss?)", fmt):
        if token == "yyyy" or token[:1] in tuple(_FORMAT_FIELDS[1:]):
            fields.append(token[0])
            pattern += (
                f"({_YEAR_PATTERN})"
                if token == "yyyy"
                else f"([0-9]{{{len(token)},2}})"
            )
        else:
            pattern += re.escape(token)
    if len(set(fields)) < len(fields) or not set("yMd") <= set(fields):
        raise ValueError(f"{fmt!r} must have yyyy, M and d, and no field twice")
    group_refs = {field: f"${index}" for index, field in enumerate(fields, 1)}
    replacement = _ISO_TEMPLATE.format_map(
        dict.fromkeys(_FORMAT_FIELDS, "0") | group_refs
    )
    anchored_pattern = rf"(?Us)^(?:\s*+{pattern}\s*+\z|.*)"
    return regexp_replace(raw, anchored_pattern, replacement).try_cast("timestamp_ntz")
