"""Reports on the current catalogue: content mix, recent videos and tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.counts import try_bigint_sum
from reelhouse.functions.text import distinct_tags
from reelhouse.operators.keyed import latest, top_n_per_key
from reelhouse.operators.standardize import cast_raw_fields, trackable
from reelhouse.schemas import EVENT_ORDER


def content_mix(feed: DataFrame) -> DataFrame:
    """Aggregate video count, duration, totals, engagement and share per channel and content type.

    Only each video's latest record is used, and it is standardized after the deduplication shuffle.
    """
    videos = cast_raw_fields(latest(feed.where(trackable()), ["video_id"], EVENT_ORDER))
    totals = videos.groupBy("channel_handle", "content_type").agg(
        F.count("*").alias("videos"),
        try_bigint_sum("duration_seconds").alias("total_seconds"),
        try_bigint_sum("view_count").alias("total_views"),
        try_bigint_sum("like_count").alias("total_likes"),
        try_bigint_sum("comment_count").alias("total_comments"),
    )
    return totals.withColumns(
        {
            "engagement": F.expr(
                "if(total_views > 0, (double(total_likes) + total_comments) / total_views, NULL)"
            ),
            "video_share": F.col("videos")
            / F.sum("videos").over(Window.partitionBy("channel_handle")),
        }
    )


def recent_videos(
    core: DataFrame, n: int = 10, channel: str | None = None
) -> DataFrame:
    """Return the `n` most recently created rows per channel, optionally filtered to one `channel`."""
    handle = F.col("channel_handle")
    videos = core.where(handle.isNotNull() if channel is None else handle == channel)
    ranked = top_n_per_key(
        videos,
        ["channel_handle"],
        [F.desc("created_at"), F.asc_nulls_last("video_id")],
        n,
        "recency_rank",
    )
    return ranked.select(
        "channel_handle",
        "recency_rank",
        "video_id",
        "title",
        "published_at",
        "view_count",
        "created_at",
    )


def tag_reach(core: DataFrame) -> DataFrame:
    """Compute the video count, channel count, total views and most viewed video for each tag."""
    video_tags = core.withColumns(
        {"tag": F.explode(distinct_tags("tags")), "views": F.zeroifnull("view_count")}
    )
    # Bitwise NOT reverses the sort order of views without overflowing on the minimum bigint.
    return video_tags.groupBy("tag").agg(
        F.count("*").alias("videos"),
        F.count_distinct("channel_handle").alias("channels"),
        try_bigint_sum("views").alias("total_views"),
        F.expr(
            "min(struct(~views, video_id IS NULL, video_id)).video_id AS top_video_id"
        ),
    )
