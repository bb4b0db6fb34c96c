"""DuckDB SQL for the flattening and listing queries."""

from reelhouse.queries.records_sql import parse_count_sql

_ITEMS = """(
    SELECT response_id, request_id, fetched_at, unnest(video_items) AS item,
           CAST(generate_subscripts(video_items, 1) - 1 AS INT) AS item_pos
    FROM (SELECT DISTINCT * FROM video_responses))"""

PLAYLIST_PAGE_WALK = """
WITH RECURSIVE pages AS (
    SELECT * FROM playlist_pages
    QUALIFY row_number() OVER (PARTITION BY request_id, page_token ORDER BY page_fetch_id DESC) = 1
), chain AS (
    SELECT request_id, 1 AS page_no, next_page_token, video_ids, [''] AS followed,
           coalesce(max_results, if(origin = 'schedule', 50, 5)) AS wanted
    FROM pages JOIN fetch_requests USING (request_id) WHERE page_token IS NULL AND uploads_playlist_id IS NOT NULL
    UNION ALL
    SELECT c.request_id, page_no + 1, p.next_page_token, p.video_ids, list_append(followed, p.page_token), wanted
    FROM chain c JOIN pages p ON p.request_id = c.request_id AND p.page_token = c.next_page_token
    WHERE NOT list_contains(followed, c.next_page_token)
), ids AS (
    SELECT request_id, page_no, wanted, unnest(video_ids) AS video_id, generate_subscripts(video_ids, 1) AS place
    FROM chain WHERE page_no <= ceil(wanted / 50)
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY page_no, place) - 1 AS INT) AS list_pos,
       page_no, video_id
FROM ids QUALIFY list_pos < wanted"""

VIDEO_ID_BATCHES = f"""
SELECT request_id, batch_no, CAST(count(*) AS INT) AS id_count, string_agg(video_id, ',' ORDER BY list_pos) AS ids
FROM (SELECT *, CAST(ceil(row_number() OVER (PARTITION BY request_id ORDER BY list_pos) / 50) AS INT) AS batch_no
      FROM ({PLAYLIST_PAGE_WALK}) WHERE video_id IS NOT NULL)
GROUP BY ALL"""

FLATTEN_ITEMS_FULL = f"""
SELECT response_id, item_pos, request_id, item.id AS video_id, item.snippet.title AS title,
       coalesce(item.snippet.description, '') AS description, item.snippet.published_at AS published_at,
       item.content_details.duration AS duration, {parse_count_sql("item.statistics.view_count")} AS view_count,
       {parse_count_sql("item.statistics.like_count")} AS like_count,
       {parse_count_sql("item.statistics.comment_count")} AS comment_count,
       coalesce(item.snippet.thumbnails.high.url, '') AS thumbnail_url, item.snippet.channel_id AS channel_id,
       item.snippet.channel_title AS channel_title, coalesce(item.snippet.tags, []) AS tags,
       coalesce(item.snippet.category_id, '') AS category_id,
       coalesce(item.snippet.default_language, '') AS default_language,
       coalesce(item.snippet.default_audio_language, '') AS default_audio_language
FROM {_ITEMS}"""

FLATTEN_ITEMS_COMPACT = f"""
SELECT response_id, item_pos, request_id, item.id AS video_id, item.snippet.title AS title,
       item.snippet.published_at AS published_at, item.content_details.duration AS duration,
       coalesce(item.statistics.view_count, '0') AS view_count, coalesce(item.statistics.like_count, '0') AS like_count,
       coalesce(item.statistics.comment_count, '0') AS comment_count,
       coalesce(substring(item.snippet.description, 1, 500), '') AS description,
       coalesce(item.snippet.thumbnails.medium.url, '') AS thumbnail_url, coalesce(item.snippet.tags[1:10], []) AS tags
FROM {_ITEMS}"""

LEGACY_CHANNEL_FETCH = f"""
WITH first_page AS (
    SELECT * FROM playlist_pages JOIN fetch_requests USING (request_id)
    WHERE page_token IS NULL AND origin = 'service' AND NOT use_pagination AND uploads_playlist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY page_fetch_id DESC) = 1
), ids AS (
    SELECT request_id, channel_handle, unnest(video_ids) AS video_id, generate_subscripts(video_ids, 1) AS place
    FROM first_page
), answers AS (
    SELECT * FROM ({FLATTEN_ITEMS_COMPACT})
    QUALIFY row_number() OVER (PARTITION BY request_id, video_id ORDER BY response_id DESC, item_pos DESC) = 1
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY place) - 1 AS INT) AS list_pos,
       channel_handle, video_id, title, published_at, duration, view_count, like_count, comment_count
FROM ids JOIN answers USING (request_id, video_id)"""

UNAVAILABLE_VIDEOS = f"""
WITH returned AS (SELECT request_id, item.id AS video_id, fetched_at FROM {_ITEMS}),
listed AS (
    SELECT *, NOT EXISTS (FROM returned r WHERE r.request_id = p.request_id AND r.video_id = p.video_id) AS missed
    FROM (SELECT request_id, unnest(video_ids) AS video_id, fetched_at FROM playlist_pages) p WHERE video_id IS NOT NULL
)
SELECT video_id, count(DISTINCT request_id) AS listed_requests,
       count(DISTINCT request_id) FILTER (missed) AS missed_requests,
       min(fetched_at) FILTER (missed) AS first_missed_at, max(fetched_at) FILTER (missed) AS last_missed_at,
       (SELECT max(fetched_at) FROM returned r WHERE r.video_id = listed.video_id) AS last_returned_at
FROM listed GROUP BY video_id HAVING bool_or(missed)"""
