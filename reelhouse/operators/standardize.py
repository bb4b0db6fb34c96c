"""Standardize raw video records to the typed core schema."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.counts import are_counts_parseable, read_count
from reelhouse.functions.durations import duration_seconds
from reelhouse.functions.text import (
    content_type,
    or_empty,
    null_to_empty_array,
    strip_white_space,
)
from reelhouse.functions.timestamps import normalized_time
from reelhouse.schemas import COUNT_FIELDS, STANDARD_FIELDS

_PLAIN_TEXT_FIELDS = (
    "description",
    "thumbnail_url",
    "channel_id",
    "channel_title",
    "category_id",
    "default_language",
    "default_audio_language",
)


def _typed_fields(get_field: Callable[[str], Column]) -> dict[str, Column]:
    return {
        "title": strip_white_space(or_empty(get_field("title"))),
        "published_at": or_empty(normalized_time(get_field("published_at"))),
        "duration_seconds": duration_seconds(get_field("duration")),
        "tags": null_to_empty_array(get_field("tags")),
        **{name: read_count(get_field(name)) for name in COUNT_FIELDS},
        **{name: or_empty(get_field(name)) for name in _PLAIN_TEXT_FIELDS},
    }


@cache
def _typed_columns() -> dict[str, Column]:
    return _typed_fields(F.col)


def cast_raw_fields(raw_df: DataFrame) -> DataFrame:
    """Cast and normalize the raw fields, keeping all rows and other columns. Unparseable counts become null."""
    typed_df = raw_df.withColumns(_typed_columns()).drop("duration")
    return typed_df.withColumn(
        "content_type", content_type("title", "duration_seconds")
    )


def standardize(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Standardize records with parseable counts. Other records are dropped, or fail the job if `strict` is set."""
    is_valid = are_counts_parseable()
    if strict:
        message = F.concat(
            F.lit("unreadable count in "),
            F.to_json(F.struct("video_id", *COUNT_FIELDS)),
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(message))
    return cast_raw_fields(raw_df.where(is_valid))


def rejected(raw_df: DataFrame) -> DataFrame:
    """Return the records that `standardize` drops, with their raw values."""
    return raw_df.where(~are_counts_parseable())


def trackable() -> Column:
    """Return a predicate for records that can be tracked over time: those with an id and parseable counts."""
    return (or_empty("video_id") != "") & are_counts_parseable()


def cast_raw_array(videos: Column | str) -> Column:
    """Apply the `cast_raw_fields` conversions to a nested array of raw records without exploding it."""

    def cast_video(video: Column) -> Column:
        fields = {"video_id": video["video_id"], **_typed_fields(video.getField)}
        return F.struct(
            *[fields[name].alias(name) for name in STANDARD_FIELDS if name in fields]
        )

    def add_content_type(video: Column) -> Column:
        return video.withField(
            "content_type", content_type(video["title"], video["duration_seconds"])
        )

    return F.transform(F.transform(videos, cast_video), add_content_type)
