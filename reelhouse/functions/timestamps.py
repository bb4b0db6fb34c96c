"""ISO 8601 parsing and formatting, and arithmetic on UTC `timestamp_ntz` values.

These functions are independent of the session time zone. They avoid `date_format` and `date_trunc`, which convert
through it and would shift timestamps that fall in a daylight-saving gap.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import as_column

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:[.,]\d{1,6})?)?"
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN})?)?\z"
)
# Nearly all timestamps arrive in this format, which needs no normalization and is parsed on a fast path.
_NORMALIZED_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def instant(moment: datetime) -> Column:
    """Convert a datetime to a UTC `timestamp_ntz` literal. Naive datetimes are assumed to be UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ'{moment.isoformat()}'")


def parse_local_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a local timestamp, ignoring its offset. Return null if it is invalid."""
    text = as_column(text)
    without_offset = F.regexp_replace(
        F.translate(text, ",", "."), rf"(?:Z|{_OFFSET_PATTERN})\z", ""
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), without_offset.try_cast("timestamp_ntz")
    )


def utc_time(text: Column | str) -> Column:
    """Parse an ISO 8601 string and convert it to UTC. Return null if it is invalid or outside years 1 to 9999."""
    text = as_column(text)
    offset = F.when(
        text.rlike(rf"{_OFFSET_PATTERN}\z"), F.substring(text, -6, 6)
    ).otherwise("00:00")
    utc_timestamp = parse_local_timestamp(text) - offset.cast("interval hour to minute")
    return F.when(
        text.rlike(_NORMALIZED_TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    ).when(F.year(utc_timestamp).between(1, 9999), utc_timestamp)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a UTC timestamp as YYYY-MM-DDTHH:MM:SSZ, including six-digit microseconds when nonzero."""
    iso_text = F.translate(as_column(timestamp).cast("string"), " ", "T")
    return F.regexp_replace(
        F.concat(iso_text, F.lit("00000")), r"\A(.{19}(?:\.\d{6})?).*", "$1Z"
    )


def normalized_time(text: Column | str) -> Column:
    """Normalize an ISO 8601 string to UTC. Unparseable input is returned unchanged."""
    text = as_column(text)
    return F.coalesce(
        F.when(
            ~text.rlike(_NORMALIZED_TIMESTAMP_PATTERN),
            format_iso_timestamp(utc_time(text)),
        ),
        text,
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the date of a UTC timestamp."""
    return as_column(timestamp).cast("date")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a UTC timestamp to the hour."""
    return utc_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def _exact_seconds(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end` as a double."""
    return _exact_seconds(start, end).cast("double")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed hours from `start` to `end` as a double. Dividing integer microseconds rounds only once."""
    return (_exact_seconds(start, end) * 1_000_000).cast("bigint") / 3_600_000_000


def format_compact_date(timestamp: Column | str) -> Column:
    """Format a timestamp or date as YYYYMMDD."""
    return F.translate(utc_day(timestamp).cast("string"), "-", "")


def format_compact_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYYMMDD_HHMMSS, truncating fractional seconds."""
    return F.translate(
        F.substring(as_column(timestamp).cast("string"), 1, 19), " -:", "_"
    )
