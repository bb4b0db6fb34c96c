"""DuckDB SQL for the exact (non-approximate) catalogue and growth reports."""

from reelhouse.queries.records_sql import (
    DISTINCT_RECORDS,
    parse_digits_sql,
    standardize_sql,
)

_LATEST_FIRST = "ORDER BY extracted_at DESC, extraction_id DESC, list_pos DESC"
_READINGS = f"(SELECT *, {parse_digits_sql('view_count')} AS views FROM {DISTINCT_RECORDS} WHERE video_id <> '' AND views IS NOT NULL)"
_DAILY_READINGS = f"""(
    SELECT *, CAST(extracted_at AS DATE) AS day FROM {_READINGS}
    QUALIFY row_number() OVER (PARTITION BY video_id, day {_LATEST_FIRST}) = 1)"""

CONTENT_TYPE_SUMMARY = f"""
WITH latest AS (
    SELECT * FROM {standardize_sql(DISTINCT_RECORDS)} WHERE video_id <> ''
    QUALIFY row_number() OVER (PARTITION BY video_id {_LATEST_FIRST}) = 1
), totals AS (
    SELECT channel_handle, content_type, count(*) AS videos, TRY_CAST(sum(duration_seconds) AS BIGINT) AS total_seconds,
           TRY_CAST(sum(view_count) AS BIGINT) AS total_views, TRY_CAST(sum(like_count) AS BIGINT) AS total_likes,
           TRY_CAST(sum(comment_count) AS BIGINT) AS total_comments
    FROM latest GROUP BY ALL
)
SELECT *, if(total_views > 0, (CAST(total_likes AS HUGEINT) + total_comments) / total_views, NULL) AS engagement,
       videos / sum(videos) OVER (PARTITION BY channel_handle) AS video_share
FROM totals"""

RECENT_CHANNEL_VIDEOS = """
SELECT channel_handle,
       CAST(row_number() OVER (PARTITION BY channel_handle ORDER BY created_at DESC, video_id NULLS LAST) AS INT)
           AS recency_rank,
       video_id, title, published_at, view_count, created_at
FROM core_videos WHERE channel_handle IS NOT NULL QUALIFY recency_rank <= 10"""

TAG_STATISTICS = """
SELECT tag, count(*) AS videos, count(DISTINCT channel_handle) AS channels,
       TRY_CAST(sum(views) AS BIGINT) AS total_views,
       first(video_id ORDER BY views DESC, video_id NULLS LAST) AS top_video_id
FROM (SELECT DISTINCT video_id, channel_handle, coalesce(view_count, 0) AS views, lower(trim(unnest(tags), ' ')) AS tag
      FROM core_videos)
WHERE tag <> '' GROUP BY tag"""

COUNTER_ANOMALIES = f"""
SELECT extraction_id, list_pos, video_id, views,
       lag(views) OVER (PARTITION BY video_id ORDER BY extracted_at, extraction_id, list_pos) AS previous_views,
       (views < previous_views) IS TRUE AS views_fell,
       ({parse_digits_sql("like_count")} > views) IS TRUE AS likes_exceed_views,
       ({parse_digits_sql("comment_count")} > views) IS TRUE AS comments_exceed_views
FROM {_READINGS} QUALIFY views_fell OR likes_exceed_views OR comments_exceed_views"""

EXTRACTION_DIFF = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY channel_handle ORDER BY extracted_at, extraction_id) AS step
    FROM {DISTINCT_RECORDS}
), extractions AS (
    SELECT DISTINCT extraction_id, channel_handle, extracted_at, step FROM numbered
), videos AS (
    SELECT channel_handle, step, video_id, title, {parse_digits_sql("view_count")} AS views FROM numbered WHERE video_id <> ''
    QUALIFY row_number() OVER (PARTITION BY channel_handle, step, video_id ORDER BY list_pos DESC) = 1
), changes AS (
    SELECT channel_handle, step, p.video_id IS NULL AS is_added, v.video_id IS NULL AS is_dropped,
           v.video_id = p.video_id AS is_kept, v.title IS DISTINCT FROM p.title AS differs, v.views - p.views AS gain
    FROM videos v FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM videos) p USING (channel_handle, step, video_id)
)
SELECT e.extraction_id, e.channel_handle, e.extracted_at, p.extraction_id AS previous_extraction_id,
       count(*) FILTER (is_added) AS added, count(*) FILTER (is_dropped) AS dropped, count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND differs) AS retitled, CAST(coalesce(sum(gain), 0) AS BIGINT) AS views_gained
FROM extractions e JOIN extractions p ON p.channel_handle = e.channel_handle AND p.step = e.step - 1
LEFT JOIN changes c ON c.channel_handle = e.channel_handle AND c.step = e.step
GROUP BY ALL"""

VIDEO_DAILY_GROWTH = f"""
SELECT *, views_gained / days_since AS views_per_day,
       CAST(coalesce(sum(views_gained) OVER (
           PARTITION BY video_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW), 0) AS BIGINT)
           AS gained_7d
FROM (SELECT video_id, day, channel_handle, views, CAST(day - lag(day) OVER by_day AS INT) AS days_since,
             views - lag(views) OVER by_day AS views_gained
      FROM {_DAILY_READINGS} WINDOW by_day AS (PARTITION BY video_id ORDER BY day))"""

TRENDING_VIDEOS = f"""
WITH readings AS {_DAILY_READINGS}, gains AS (
    SELECT t.day, coalesce(t.category_id, '') AS category_id, t.video_id, t.channel_handle, t.title,
           t.views - y.views AS views_gained
    FROM readings t JOIN readings y ON y.video_id = t.video_id AND y.day = t.day - 1 AND t.views > y.views
)
SELECT day, category_id,
       CAST(row_number() OVER (PARTITION BY day, category_id ORDER BY views_gained DESC, video_id) AS INT)
           AS trend_rank,
       video_id, channel_handle, title, views_gained
FROM gains QUALIFY trend_rank <= 10"""
