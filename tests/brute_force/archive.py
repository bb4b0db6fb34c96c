"""Reference implementations of the archive queries over service extraction results."""

import unicodedata
from datetime import datetime

from reelhouse.schemas import SAVE_ORDER
from tests.brute_force.values import (
    parse_local_and_utc,
    count,
    bigint_or_none,
    group_rows,
    sort_distinct_rows,
    select_columns,
    readable,
    stamp,
)


def statistics(videos):
    if not videos or not all(map(readable, videos)):
        return {}
    views, likes, comments = (
        [count(video.get(f"{metric}_count")) for video in videos]
        for metric in ("view", "like", "comment")
    )
    publish_dates = sorted(video.get("published_at") or "" for video in videos)
    return {
        "total_videos": len(videos),
        "total_views": bigint_or_none(sum(views)),
        "total_likes": bigint_or_none(sum(likes)),
        "total_comments": bigint_or_none(sum(comments)),
        "average_views": sum(views) // len(views),
        "most_viewed_video": videos[views.index(max(views))].get("title"),
        "oldest": publish_dates[0],
        "newest": publish_dates[-1],
    }


def iter_results(tables):
    for result in sort_distinct_rows(tables["service_extractions"], *SAVE_ORDER):
        handle, videos = result["channel_handle"], [
            video or {} for video in result["videos"] or []
        ]
        slug = "".join(
            char
            for char in handle
            if unicodedata.category(char)[0] in "LN" or char in "-_"
        ).lower()
        local_time, _ = parse_local_and_utc(result["extraction_date"])
        yield {
            **result,
            "channel": handle.lower(),
            "slug": slug,
            "day": result["saved_at"].date(),
            "used_fallback": local_time is None,
            "file_name": f"{slug}_{stamp(local_time or result['saved_at'])}_data.json",
            "videos_count": len(videos),
            "daily_usage": (result["quota_status"] or {}).get("daily_usage"),
            "statistics": statistics(videos),
        }


def files(rows):
    return sort_distinct_rows(
        [writes[-1] for writes in group_rows(rows, "channel", "file_name").values()],
        *SAVE_ORDER,
    )


def extraction_statistics(tables):
    return [
        {**select_columns(row, ["result_id", "channel_handle"]), **row["statistics"]}
        for row in iter_results(tables)
        if row["statistics"]
    ]


def archive_file_names(tables):
    retained_ids = {file["result_id"] for file in files(iter_results(tables))}
    for row in iter_results(tables):
        yield {
            **select_columns(
                row, ["result_id", "channel", "slug", "file_name", "used_fallback"]
            ),
            "overwritten": row["result_id"] not in retained_ids,
        }


def channel_archive_listing(tables):
    for rows in group_rows(files(iter_results(tables)), "channel").values():
        for rank, row in enumerate(reversed(rows), 1):
            yield {
                **select_columns(
                    row, ["channel", "file_name", "result_id", "videos_count"]
                ),
                "modified_at": row["saved_at"],
                "newest_rank": rank,
                "extractions_count": len(rows),
                "last_extraction": rows[-1]["extraction_date"],
            }


def archive_statistics(tables):
    def build_summary_row(scope, name, rows):
        channel_count = len(group_rows(rows, "channel"))
        return {
            "scope": scope,
            "name": name,
            "files": channel_count if scope == "day" else len(files(rows)),
            "channels": channel_count,
            "last_saved_at": rows[-1]["saved_at"] if rows else None,
        }

    rows = list(iter_results(tables))
    yield build_summary_row("total", "all", rows)
    yield from (
        build_summary_row("channel", channel, group)
        for channel, group in group_rows(rows, "channel").items()
    )
    yield from (
        build_summary_row("day", f"{day:%Y%m%d}", group)
        for day, group in group_rows(rows, "day").items()
    )


def channel_views_timeline(tables):
    for rows in group_rows(
        [file for file in files(iter_results(tables)) if file["statistics"]], "channel"
    ).values():
        prev_views = None
        for point_no, row in enumerate(rows, 1):
            views = row["statistics"]["total_views"]
            yield {
                **select_columns(row, ["channel", "result_id", "extraction_date"]),
                **select_columns(row["statistics"], ["total_videos", "total_views"]),
                "point_no": point_no,
                "views_change": (
                    None
                    if None in (views, prev_views)
                    else bigint_or_none(views - prev_views)
                ),
            }
            prev_views = views


def archive_extractions(tables):
    archive = {}
    for row in iter_results(tables):
        channel = row["channel"]
        day = f"{row['day']:%Y%m%d}"
        for area, relative_path in (
            ("channels", f"{channel}/{row['file_name']}"),
            ("daily_extractions", f"extraction_{day}_{channel}.json"),
            ("metadata", f"{channel}_metadata.json"),
            ("logs", f"extractions_{day}.json"),
        ):
            path = f"{area}/{relative_path}"
            write_count = archive.get(path, {"writes": 0})["writes"] + 1
            archive[path] = {
                "path": path,
                "area": area,
                "writes": write_count,
                "last_result_id": row["result_id"],
                "modified_at": row["saved_at"],
                "entries": {"metadata": min(write_count, 50), "logs": write_count}.get(
                    area, row["videos_count"]
                ),
            }
    return archive.values()


def daily_archive(tables):
    latest_rows = [
        {**rows[-1], "replaced": len(rows) - 1}
        for rows in group_rows(iter_results(tables), "day", "channel").values()
    ]
    for day, rows in group_rows(
        sort_distinct_rows(latest_rows, *SAVE_ORDER), "day"
    ).items():
        for rank, row in enumerate(reversed(rows), 1):
            yield {
                **select_columns(
                    row,
                    [
                        "day",
                        "channel",
                        "result_id",
                        "saved_at",
                        "videos_count",
                        "replaced",
                    ],
                ),
                "file_name": f"extraction_{day:%Y%m%d}_{row['channel']}.json",
                "day_rank": rank,
            }


def channel_manifest(tables):
    for rows in group_rows(iter_results(tables), "channel").values():
        yield {
            **select_columns(rows[-1], ["channel", "channel_handle", "daily_usage"]),
            **select_columns(
                rows[-1]["statistics"],
                ["total_videos", "total_views", "most_viewed_video"],
            ),
            "last_extraction": rows[-1]["extraction_date"],
            "total_extractions": len(files(rows)),
            "extraction_history": [
                select_columns(row, ["extraction_date", "videos_count", "file_name"])
                for row in rows[-50:]
            ],
        }


def channel_manifest_lookup(tables):
    rows_by_channel = {
        rows[0]["channel"]: rows
        for rows in group_rows(iter_results(tables), "channel").values()
    }
    for handle in {request["channel_handle"] for request in tables["fetch_requests"]}:
        rows = rows_by_channel.get(handle.lower(), [])
        latest_row = rows[-1] if rows else {}
        yield {
            "asked_handle": handle,
            "found": bool(rows),
            "extractions_count": len(files(rows)),
            "last_extraction": latest_row.get("extraction_date"),
            **select_columns(latest_row.get("statistics", {}), statistics([{}])),
            "extraction_history": [
                select_columns(row, ["extraction_date", "videos_count", "file_name"])
                for row in rows[-50:]
            ],
        }


def extraction_log(tables):
    for day, rows in group_rows(iter_results(tables), "day").items():
        for entry_no, row in enumerate(rows, 1):
            yield {
                **select_columns(
                    row,
                    [
                        "result_id",
                        "saved_at",
                        "channel_handle",
                        "extraction_date",
                        "videos_count",
                    ],
                ),
                "log_day": day,
                "entry_no": entry_no,
                "quota_used": row["daily_usage"] or 0,
                "status": "success",
            }


def log_retention(tables):
    for day, rows in group_rows(iter_results(tables), "day").items():
        expired = rows[-1]["saved_at"] < datetime(2025, 3, 13, 12)
        yield {
            "log_day": day,
            "entries": len(rows),
            "last_written_at": rows[-1]["saved_at"],
            "expired": expired,
            "entries_left": 0 if expired else len(rows),
        }


def reclaimable_storage(tables):
    """Return the expired log partitions, omitting directory names and sizes because they vary between runs."""
    expired_days = [row["log_day"] for row in log_retention(tables) if row["expired"]]
    return [{"table_name": "archive/logs", "part": str(day)} for day in expired_days]
