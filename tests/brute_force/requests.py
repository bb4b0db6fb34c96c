"""Reference implementations of API request handling, quota accounting and service writes."""

from collections import Counter

from reelhouse.schemas import (
    CORE_COLUMNS,
    COUNT_FIELDS,
    SAVE_ORDER,
    SERVICE_TRACKED_FIELDS,
    STAGING_COLUMNS,
)
from tests.brute_force.store import InMemoryWarehouse
from tests.brute_force.values import (
    count,
    bigint_or_none,
    group_rows,
    sort_distinct_rows,
    select_columns,
    readable,
    stamp,
)


class Fetches:
    def __init__(self, tables):
        self.requests = sort_distinct_rows(
            tables["fetch_requests"], "requested_at", "request_id"
        )
        self.pages = {
            (page["request_id"], page["page_token"]): page
            for page in sort_distinct_rows(tables["playlist_pages"], "page_fetch_id")
        }
        self.items = {
            (response["request_id"], item["id"]): item
            for response in sort_distinct_rows(tables["video_responses"], "response_id")
            for item in response["video_items"] or []
            if item and item["id"] is not None
        }

    def chain(self, request):
        """Follow the request's page tokens, yielding each page's video IDs, or None for a missing page."""
        page_token, seen_tokens = None, {None, ""}
        while request["uploads_playlist_id"] is not None:
            page = self.pages.get((request["request_id"], page_token))
            yield page and (page["video_ids"] or [])
            if not page or page["next_page_token"] in seen_tokens:
                return
            page_token = page["next_page_token"]
            seen_tokens.add(page_token)

    def videos(self, request, video_ids):
        """Return the response items for the given video IDs, flattened by one level."""
        items = [
            self.items[request["request_id"], video_id]
            for video_id in video_ids
            if (request["request_id"], video_id) in self.items
        ]
        return [
            {
                "video_id": item["id"],
                **(item["snippet"] or {}),
                **(item["content_details"] or {}),
                **(item["statistics"] or {}),
            }
            for item in items
        ]

    def snapshots(self):
        for request in (
            request for request in self.requests if request["origin"] == "schedule"
        ):
            max_videos = request["max_results"] or 50
            videos = []
            quota_used = 1
            status = "SAVED"
            for video_ids in self.chain(request):
                if video_ids is None:
                    status = "FAILED" if len(videos) < max_videos else status
                    break
                quota_used += 2 if video_ids else 1
                if not video_ids:
                    break
                videos += self.videos(request, video_ids)
            if request["uploads_playlist_id"] is None:
                status = "NOT_FOUND"
            yield request, status, videos[: max(max_videos, 0)], quota_used


def cost(call):
    return (1 if call["n_requests"] is None else call["n_requests"]) * (
        100 if call["endpoint"] == "search" else 1
    )


def extract_channel_snapshots(tables):
    for request, status, videos, quota_used in Fetches(tables).snapshots():
        snapshot = {
            "file_name": f"video_data_{request['channel_handle']}_{stamp(request['requested_at'])}.json",
            "video_ids": [video["video_id"] for video in videos],
            "total_videos": len(videos),
            "total_views": bigint_or_none(
                sum(count(video.get("view_count")) or 0 for video in videos)
            ),
            "quota_used": quota_used,
        }
        yield {
            "request_id": request["request_id"],
            "status": status,
            **(snapshot if status == "SAVED" else dict.fromkeys(snapshot)),
        }


def daily_ingest(tables):
    store = InMemoryWarehouse(tables)
    for request, status, videos, _ in Fetches(tables).snapshots():
        for video in videos if status == "SAVED" else []:
            counts = {name: count(video.get(name)) for name in COUNT_FIELDS}
            record = {
                **select_columns(
                    video,
                    [
                        "video_id",
                        "title",
                        "published_at",
                        "duration",
                        "channel_id",
                        "channel_title",
                    ],
                ),
                **{
                    name: video.get(name) or ""
                    for name in (
                        "description",
                        "category_id",
                        "default_language",
                        "default_audio_language",
                    )
                },
                **{
                    name: None if value is None else str(value)
                    for name, value in counts.items()
                },
                "tags": video.get("tags") or [],
                "thumbnail_url": (
                    (video.get("thumbnails") or {}).get("high") or {}
                ).get("url")
                or "",
            }
            store.stage(record, request["channel_handle"], request["requested_at"])
    return [
        select_columns(row, [*STAGING_COLUMNS, "action"])
        for row in store.staging.values()
    ]


def quota_admission(tables):
    quota_used = Counter()
    for call in sort_distinct_rows(
        [call for call in tables["api_calls"] if call["attempt"] == 1],
        "called_at",
        "call_id",
    ):
        quota_key = call["account_id"], call["called_at"].date()
        admitted = quota_used[quota_key] + cost(call) <= 10_000
        yield {
            **select_columns(call, ["call_id", "account_id"]),
            "day": quota_key[1],
            "cost": cost(call),
            "used_before": quota_used[quota_key],
            "admitted": admitted,
        }
        quota_used[quota_key] += cost(call) * admitted


def service_channel_requests(tables):
    fetches = Fetches(tables)
    store = InMemoryWarehouse(tables)
    billed_calls = [
        {**call, "day": call["called_at"].date()}
        for call in tables["api_calls"]
        if call["http_status"] == 200
    ]
    calls_by_account_day = group_rows(
        sort_distinct_rows(billed_calls, "call_id", "attempt"), "account_id", "day"
    )
    for request in (
        request for request in fetches.requests if request["origin"] == "service"
    ):
        requested_at, pages = request["requested_at"], list(fetches.chain(request))
        if request["use_pagination"] is not False:
            max_videos = max(
                5 if request["max_results"] is None else request["max_results"], 0
            )
            video_ids = [
                video_id
                for page in pages[: -(-max_videos // 50)]
                for video_id in page or []
            ][:max_videos]
            status = 200 if video_ids else 400
        else:
            video_ids = pages[0] if pages else None
            status = 500 if video_ids is None else 200
        daily_calls = calls_by_account_day.get(
            (request["account_id"], requested_at.date()), []
        )
        if (
            sum(cost(call) for call in daily_calls if call["called_at"] < requested_at)
            > 9997
        ):
            status = 429
        videos = fetches.videos(request, video_ids) if status == 200 else []
        result = {
            "result_id": request["request_id"],
            "saved_at": requested_at,
            "channel_handle": request["channel_handle"],
            "videos": videos,
        }
        upserted_count, inserted_count = (
            store.store_result(result)
            if request["save_to_store"] is not False
            else (0, 0)
        )
        yield {
            "request_id": request["request_id"],
            "http_status": status,
            "videos_retrieved": len(videos),
            "archived": status == 200 and request["save_to_file"] is not False,
            "core_upserts": upserted_count,
            "history_inserts": inserted_count,
        }


def store_results(tables):
    store = InMemoryWarehouse(tables)
    results = sort_distinct_rows(tables["service_extractions"], *SAVE_ORDER)
    return store, [(result, store.store_result(result)) for result in results]


def core_replace(tables):
    return [
        select_columns(row, [*CORE_COLUMNS, "action"])
        for row in store_results(tables)[0].core.values()
    ]


def history_apply_service(tables):
    columns = [
        "stored_version_id",
        "result_id",
        "list_pos",
        "video_id",
        "channel_handle",
        *SERVICE_TRACKED_FIELDS,
        "valid_from",
        "valid_to",
    ]
    return [
        select_columns(version, columns)
        for version in store_results(tables)[0].versions()
    ]


def store_service_extractions(tables):
    for result, (upserted_count, inserted_count) in store_results(tables)[1]:
        videos = [video or {} for video in result["videos"] or []]
        yield {
            "result_id": result["result_id"],
            "extraction_key": f"{result['channel_handle']}_{stamp(result['saved_at'])}",
            "status": (
                "EMPTY"
                if not videos
                else "STORED" if all(map(readable, videos)) else "REJECTED"
            ),
            "total_videos": len(videos),
            "upserted_count": upserted_count,
            "inserted_count": inserted_count,
        }


def raw_extraction_append(tables):
    for result in sort_distinct_rows(tables["service_extractions"], "result_id"):
        videos = result["videos"] or []
        candidate_totals = (
            result["total_videos_retrieved"],
            result["total_videos"],
            len(videos),
        )
        yield {
            **select_columns(result, ["result_id", "channel_handle", "saved_at"]),
            "extraction_key": f"{result['channel_handle']}_{stamp(result['saved_at'])}",
            "total_videos_requested": result["total_videos_requested"] or 0,
            "total_videos_retrieved": next(
                total for total in candidate_totals if total is not None
            ),
            "daily_usage": (result["quota_status"] or {}).get("daily_usage"),
            "raw_data": {
                **result,
                "saved_at": result["saved_at"].isoformat(timespec="microseconds"),
            },
            "video_ids": [video and video["video_id"] for video in videos],
        }
