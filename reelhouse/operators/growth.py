"""Track changes in video metrics and channel listings between extractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.counts import try_bigint_sum, measured_count
from reelhouse.functions.text import is_missing, or_empty
from reelhouse.functions.timestamps import utc_day
from reelhouse.operators.keyed import latest, union_by_name, top_n_per_key
from reelhouse.operators.skew import find_hot_keys
from reelhouse.operators.timeline import Timeline, lead, previous
from reelhouse.schemas import EVENT_ORDER, RECORD_KEY
from reelhouse.scratch import materialize


def get_view_readings(feed: DataFrame) -> DataFrame:
    """Return feed rows that have a video ID and a measured view count, adding the count as `views`."""
    return (
        feed.where("video_id <> ''")
        .withColumn("views", measured_count("view_count"))
        .where("views IS NOT NULL")
    )


def counter_anomalies(feed: DataFrame) -> DataFrame:
    """Return readings where views decreased since the previous reading, or likes or comments exceed views."""
    exceeds_views_flags = {
        flag: F.coalesce(measured_count(count_col) > F.col("views"), F.lit(False))
        for flag, count_col in (
            ("likes_exceed_views", "like_count"),
            ("comments_exceed_views", "comment_count"),
        )
    }
    readings = (
        get_view_readings(feed)
        .withColumns(exceeds_views_flags)
        .select("video_id", *EVENT_ORDER, "views", *exceeds_views_flags)
    )
    hot_keys = find_hot_keys(feed.where("video_id <> ''"), ["video_id"])
    timeline = Timeline.of(
        readings, ["video_id"], EVENT_ORDER, hot=hot_keys, drop_copies=True
    )
    flagged = timeline.add(previous_views=previous("views")).rows.selectExpr(
        *RECORD_KEY,
        "video_id",
        "views",
        "previous_views",
        "coalesce(views < previous_views, false) AS views_fell",
        *exceeds_views_flags,
    )
    return flagged.where("views_fell OR likes_exceed_views OR comments_exceed_views")


def _daily_gains(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the latest reading per video and day, with days elapsed and views gained since the previous one.

    Deduplicating to one row per video and day keeps downstream windows small regardless of extraction frequency.
    """
    readings = get_view_readings(feed).select(
        "video_id",
        utc_day("extracted_at").alias("day"),
        "views",
        *EVENT_ORDER,
        *columns,
    )
    over_clause = "OVER (PARTITION BY video_id ORDER BY day)"
    return latest(readings, ["video_id", "day"], EVENT_ORDER).selectExpr(
        "video_id",
        "day",
        *columns,
        "views",
        f"datediff(day, lag(day) {over_clause}) AS days_since",
        f"views - lag(views) {over_clause} AS views_gained",
    )


def daily_growth(feed: DataFrame) -> DataFrame:
    """Compute views, gain since the previous observed day, and rolling 7-day gain per video and observed day."""
    return _daily_gains(feed, "channel_handle").selectExpr(
        "*",
        "views_gained / days_since AS views_per_day",
        """zeroifnull(sum(views_gained) OVER (
               PARTITION BY video_id ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)) AS gained_7d""",
    )


def get_trending_videos(feed: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` videos per day and category, ranked by day-over-day view gain."""
    categorized = feed.withColumn("category_id", or_empty("category_id"))
    gains = _daily_gains(categorized, "category_id", "channel_handle", "title")
    positive_gains = gains.where("days_since = 1 AND views_gained > 0")
    ranked = top_n_per_key(
        positive_gains,
        ["day", "category_id"],
        [F.desc("views_gained"), F.asc("video_id")],
        n,
        "trend_rank",
    )
    return ranked.select(
        "day",
        "category_id",
        "trend_rank",
        "video_id",
        "channel_handle",
        "title",
        "views_gained",
    )


def extraction_diff(feed: DataFrame) -> DataFrame:
    """Count videos added, dropped, kept and retitled, and views gained, between a channel's consecutive extractions.

    Each video listing is paired with that video's previous listing in the channel, then aggregated by extraction
    pair. Only these aggregates, not the video-level rows, are matched against the extraction order.
    """
    records = feed.withColumns(
        {
            "extraction": F.struct("extracted_at", "extraction_id"),
            "views": measured_count("view_count"),
        }
    )
    extraction_key = ["channel_handle", "extraction"]
    # An extraction with no video IDs produces no pairs, but must still appear in the extraction order.
    missing_id_rows = records.where(is_missing("video_id")).select(extraction_key)
    # Videos shared with the previous extraction were last listed there, so only the latest `earlier` can match it.
    summaries = (
        union_by_name(
            _aggregate_by_previous_extraction(records.where("video_id <> ''")),
            missing_id_rows,
        )
        .groupBy(extraction_key)
        .agg(
            F.zeroifnull(F.sum("videos")).alias("size"),
            F.max(F.struct("earlier", "videos", "retitled", "views_gained")).alias(
                "shared"
            ),
        )
    )
    timeline = Timeline.of(
        materialize(summaries), ["channel_handle"], ["extraction"]
    ).add(before=previous(F.struct("extraction", "size")))
    compared = timeline.rows.where("before IS NOT NULL").withColumns(
        {
            metric: F.expr(
                f"if(shared.earlier = before.extraction, shared.{metric}, 0)"
            )
            for metric in ("videos", "retitled", "views_gained")
        }
    )
    return compared.selectExpr(
        "extraction.extraction_id",
        "channel_handle",
        "extraction.extracted_at",
        "before.extraction.extraction_id AS previous_extraction_id",
        "size - videos AS added",
        "before.size - videos AS dropped",
        "videos AS kept",
        "retitled",
        "views_gained",
    )


def _aggregate_by_previous_extraction(records: DataFrame) -> DataFrame:
    """Aggregate each extraction's videos by the `earlier` extraction that last listed them (null for new videos)."""
    listing_key = ["channel_handle", "video_id"]
    hot_keys = find_hot_keys(records, listing_key)
    projected = records.select(*listing_key, "extraction", "list_pos", "title", "views")
    paired = (
        Timeline.of(
            projected,
            listing_key,
            ["extraction", "list_pos"],
            hot=hot_keys,
            drop_copies=bool(hot_keys),
        )
        .add(_next=lead("extraction"))
        .where("NOT _next <=> extraction")
        .add(before=previous(F.struct("extraction", "title", "views")))
    )
    return paired.rows.groupBy(
        "channel_handle", "extraction", F.col("before.extraction").alias("earlier")
    ).agg(
        F.count("*").alias("videos"),
        F.expr("count_if(NOT title <=> before.title) AS retitled"),
        try_bigint_sum(F.expr("views - before.views")).alias("views_gained"),
    )
