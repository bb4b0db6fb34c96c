"""Field-level and record-level standardization of the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.counts import read_count
from reelhouse.functions.durations import duration_seconds
from reelhouse.functions.text import content_type
from reelhouse.functions.timestamps import normalized_time, utc_time
from reelhouse.plans.transform import standardize_feed
from reelhouse.schemas import COUNT_FIELDS, RECORD_KEY, STANDARD_FIELDS
from reelhouse.sources.inputs import read_input
from reelhouse.sources.warehouse import Warehouse


def _read_distinct_records(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return (
        read_input(spark, data_dir, "video_snapshots")
        .select(*RECORD_KEY, *fields)
        .distinct()
    )


def parse_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's ISO 8601 duration into whole seconds."""
    return _read_distinct_records(spark, data_dir, "duration").withColumn(
        "duration_seconds", duration_seconds("duration")
    )


def normalize_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize `published_at` to a UTC string and a timestamp, leaving unparseable strings unchanged."""
    return _read_distinct_records(spark, data_dir, "published_at").withColumns(
        {
            "normalized": normalized_time("published_at"),
            "published_ts": utc_time("published_at"),
        }
    )


def coerce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's counts to integers and flag whether all three are parseable."""
    counts = _read_distinct_records(spark, data_dir, *COUNT_FIELDS).withColumns(
        {name: read_count(name) for name in COUNT_FIELDS}
    )
    return counts.withColumn(
        "readable", F.expr(" AND ".join(f"{name} IS NOT NULL" for name in COUNT_FIELDS))
    )


def classify_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as `live_or_premiere`, `short`, `longform` or `standard`."""
    feed = read_input(spark, data_dir, "video_snapshots").withColumn(
        "duration_seconds", duration_seconds("duration")
    )
    # Deduplicate after the projection to avoid shuffling titles.
    classified = feed.withColumn(
        "content_type", content_type("title", "duration_seconds")
    )
    return classified.select(
        *RECORD_KEY, "video_id", "duration_seconds", "content_type"
    ).distinct()


def standardize_videos(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert records to the typed core schema, quarantining those with an unparseable count.

    Every scheduled write to core and history applies the same rules.
    """
    videos = standardize_feed(
        Warehouse.scratch(spark), read_input(spark, data_dir, "video_snapshots"), strict
    )
    return videos.select(*RECORD_KEY, *STANDARD_FIELDS, "channel_handle")
