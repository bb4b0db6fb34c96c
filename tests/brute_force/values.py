"""Value parsing and row helpers shared by the reference implementations."""

import re
from datetime import datetime, timedelta
from fractions import Fraction

from reelhouse.schemas import COUNT_FIELDS

AMOUNT_PATTERN = r"(\d+(?:[.,]\d+)?)"
DURATION_PATTERN = re.compile(
    rf"([+-])?P(?:{AMOUNT_PATTERN}Y)?(?:{AMOUNT_PATTERN}M)?(?:{AMOUNT_PATTERN}W)?(?:{AMOUNT_PATTERN}D)?"
    rf"(?:T(?:{AMOUNT_PATTERN}H)?(?:{AMOUNT_PATTERN}M)?(?:{AMOUNT_PATTERN}S)?)?",
    re.ASCII,
)
TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:[.,](\d{1,6}))?)?(?:Z|([+-])(\d\d):([0-5]\d))?)?",
    re.ASCII,
)
# Exclude the four ASCII separators (0x1C-0x1F), which Python treats as whitespace but Unicode does not.
WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def count(text):
    if not text:
        return 0
    return bigint_or_none(int(text)) if re.fullmatch(r" *[+-]?[0-9]+ *", text) else None


def bigint_or_none(number):
    return number if -(2**63) <= number < 2**63 else None


def readable(video):
    return all(count(video.get(name)) is not None for name in COUNT_FIELDS)


def seconds(text):
    match = DURATION_PATTERN.fullmatch(text or "")
    if not match:
        return 0
    sign, *amounts = match.groups()
    seconds_per_unit = (0, 0, 604800, 86400, 3600, 60, 1)
    total_seconds = sum(
        Fraction(amount.replace(",", ".")) * factor
        for amount, factor in zip(amounts, seconds_per_unit)
        if amount
    )
    return (
        0
        if total_seconds >= 86400 * 10**9
        else int(-total_seconds if sign == "-" else total_seconds)
    )


def parse_local_and_utc(text):
    match = TIMESTAMP_PATTERN.fullmatch(text or "")
    if not match:
        return None, None
    *fields, fraction, sign, hours, minutes = match.groups("0")
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    try:
        local_time = datetime(*map(int, fields), int(fraction.ljust(6, "0")))
        utc_time = local_time + offset if sign == "-" else local_time - offset
    except (ValueError, OverflowError):
        return None, None
    return (local_time, utc_time) if offset <= timedelta(hours=18) else (None, None)


def normalized(text):
    _, utc_time = parse_local_and_utc(text)
    return utc_time.isoformat() + "Z" if utc_time else text


def stamp(timestamp):
    return f"{timestamp.year:04}{timestamp:%m%d_%H%M%S}"


def content_type(title, duration_seconds):
    title_lower = (title or "").lower()
    rules = {
        "live_or_premiere": re.search("live|premiere", title_lower),
        "short": duration_seconds < 60 or "#short" in title_lower,
        "longform": duration_seconds >= 1200,
        "standard": True,
    }
    return next(label for label, matched in rules.items() if matched)


def standardize_video(video):
    string_fields = (
        "description",
        "thumbnail_url",
        "channel_id",
        "channel_title",
        "category_id",
        "default_language",
        "default_audio_language",
    )
    duration_seconds = seconds(video.get("duration"))
    return {
        "video_id": video.get("video_id"),
        "title": (video.get("title") or "").strip(WHITESPACE),
        "published_at": normalized(video.get("published_at")) or "",
        "duration_seconds": duration_seconds,
        "tags": video.get("tags") or [],
        "content_type": content_type(video.get("title"), duration_seconds),
        **{name: count(video.get(name)) for name in COUNT_FIELDS},
        **{name: video.get(name) or "" for name in string_fields},
    }


def select_columns(row, columns):
    return {column: row.get(column) for column in columns}


def sort_distinct_rows(rows, *key_columns):
    """Deduplicate and sort rows by the key columns, keeping the last row for each key."""
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def group_rows(rows, *key_columns):
    groups = {}
    for row in rows:
        key = tuple(row[column] for column in key_columns)
        groups.setdefault(key if len(key_columns) > 1 else key[0], []).append(row)
    return groups
