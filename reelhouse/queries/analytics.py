"""Catalogue and growth analytics: reports, approximate aggregates and models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.models.category import suggest_categories
from reelhouse.models.forecast import backtest_forecast
from reelhouse.operators import catalogue, growth, sketches
from reelhouse.plans.reporting import update_coverage_sketches
from reelhouse.sources.inputs import read_input
from reelhouse.sources.warehouse import Warehouse


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "video_snapshots")


def content_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's content mix and engagement, using the latest record of every video.

    Compares how shorts, long videos and live streams perform for a channel.
    """
    return catalogue.content_mix(_read_feed(spark, data_dir))


def recent_channel_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently created core rows for each channel."""
    return catalogue.recent_videos(read_input(spark, data_dir, "core_videos"))


def tag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video, channel and view counts and the most viewed video for each tag."""
    return catalogue.tag_reach(read_input(spark, data_dir, "core_videos"))


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose view count decreased, or that have more likes or comments than views.

    Counts are cumulative, so these records indicate a source data error or removed views.
    """
    return growth.counter_anomalies(_read_feed(spark, data_dir))


def extraction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's consecutive extractions: videos added, dropped and retitled, and views gained."""
    return growth.extraction_diff(_read_feed(spark, data_dir))


def video_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view count and growth by day.

    The API returns only cumulative totals, so deltas are derived from consecutive snapshots.
    """
    return growth.daily_growth(_read_feed(spark, data_dir))


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos by views gained, per day and category."""
    return growth.get_trending_videos(_read_feed(spark, data_dir))


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily feed sketches and use them to estimate distinct videos and channels per day, per week and overall.

    Distinct counts are not additive across days, but sketches can be merged without rescanning the feed.
    """
    return sketches.estimate_coverage_by_period(
        update_coverage_sketches(Warehouse.scratch(spark), _read_feed(spark, data_dir))
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view count quantiles for each category."""
    return sketches.estimate_view_quantiles(_read_feed(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tags in the feed, with estimated counts."""
    return sketches.find_frequent_tags(_read_feed(spark, data_dir))


def learn_video_category(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2025, 2, 10)
) -> DataFrame:
    """Train a text classifier on older core rows, and suggest a category for every row.

    Uploaders often omit the category. Existing categories are never modified.
    """
    return suggest_categories(
        Warehouse.scratch(spark).adopt(data_dir, "core_videos"), test_from
    )


def forecast_video_views(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Train on view growth before the cutoff, and forecast each video's last view count after it.

    Counts after the cutoff are held out from training, so the result also measures forecast accuracy.
    """
    return backtest_forecast(
        Warehouse.scratch(spark), _read_feed(spark, data_dir), cutoff
    )
