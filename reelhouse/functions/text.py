"""Text normalization and content type classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title keywords and duration thresholds used to classify a video's content type.
LIVE_KEYWORDS = ("live", "premiere")
SHORT_KEYWORD = "#short"
SHORT_THRESHOLD_SECONDS = 60
LONGFORM_THRESHOLD_SECONDS = 1200

# All characters with the Unicode White_Space property, which excludes zero-width spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Coerce a Column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def is_missing(text: Column | str) -> Column:
    """Return true for null or empty strings. Whitespace-only strings are not considered missing."""
    return or_empty(text) == ""


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_to_empty_array(array_col: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(array_col, F.array())


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def distinct_tags(tags: Column | str) -> Column:
    """Trim spaces from tags, then lowercase and deduplicate them, dropping null and empty values."""
    normalized_tags = F.transform(tags, lambda tag: F.lower(F.trim(tag)))
    return F.array_except(normalized_tags, F.array(F.lit(""), F.lit(None)))


def content_type(title: Column | str, seconds: Column | str) -> Column:
    """Classify a video as `live_or_premiere`, `short`, `longform` or `standard` using the first matching rule.

    Keywords match as case-insensitive substrings, so 'Olive' counts as live. A null duration counts as 0 (short).
    """
    title = as_column(title)
    seconds = F.coalesce(seconds, F.lit(0))
    return (
        F.when(title.rlike("(?i)" + "|".join(LIVE_KEYWORDS)), "live_or_premiere")
        .when(
            (seconds < SHORT_THRESHOLD_SECONDS) | title.rlike("(?i)" + SHORT_KEYWORD),
            "short",
        )
        .when(seconds >= LONGFORM_THRESHOLD_SECONDS, "longform")
        .otherwise("standard")
    )
