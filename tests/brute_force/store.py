"""In-memory staging, core and history tables, stored as dictionaries and lists and updated row by row."""

import operator
from collections import Counter, defaultdict
from datetime import datetime

from reelhouse.schemas import (
    CORE_COLUMNS,
    COUNT_FIELDS,
    SERVICE_FIELDS,
    SERVICE_TRACKED_FIELDS,
    STAGING_COLUMNS,
    TRACKED_FIELDS,
)
from tests.brute_force.values import count, select_columns, readable, standardize_video

HISTORY_COLUMNS = ("version_id", *CORE_COLUMNS, "valid_from", "valid_to")
COMPARATORS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


class InMemoryWarehouse:
    def __init__(self, tables):
        self.staging = {
            row["video_id"]: {**row, "action": "kept", "records_applied": 0}
            for row in tables["staging_videos"]
        }
        self.core = {
            row["video_id"]: {**row, "action": "kept"} for row in tables["core_videos"]
        }
        # Versions per video, ordered from oldest to newest.
        self.history = defaultdict(list)
        for row in sorted(
            tables["video_history"],
            key=lambda row: (row["valid_from"] or datetime.min, row["version_id"]),
        ):
            self.history[row["video_id"]].append(
                {**row, "stored_version_id": row["version_id"], "action": "kept"}
            )

    def versions(self):
        return [version for versions in self.history.values() for version in versions]

    def stage(self, fields, handle, ingested_at):
        new_row = {
            **dict.fromkeys(STAGING_COLUMNS),
            "action": "inserted",
            "records_applied": 0,
        }
        row = self.staging.setdefault(fields.get("video_id"), new_row)
        row.update(
            fields,
            channel_handle=handle,
            ingested_at=ingested_at,
            records_applied=row["records_applied"] + 1,
        )
        row["action"] = "updated" if row["action"] == "kept" else row["action"]

    def accepted(self, rows=None):
        rows = self.staging.values() if rows is None else rows
        return [
            {**standardize_video(row), "channel_handle": row["channel_handle"]}
            for row in rows
            if readable(row)
        ]

    def upsert_core(self, run_time, rows=None):
        for video in self.accepted(rows):
            row = self.core.setdefault(
                video["video_id"],
                {"duration": None, "created_at": run_time, "action": "inserted"},
            )
            row.update(
                video,
                updated_at=run_time,
                action="updated" if row["action"] == "kept" else row["action"],
            )

    def apply_history(self, run_time):
        return sum(
            self.version([video], TRACKED_FIELDS, run_time) for video in self.accepted()
        )

    def version(self, videos, tracked_fields, effective_at):
        """Apply SCD Type 2 changes, comparing all videos with the existing history before modifying it."""
        current_versions = [
            next(
                (
                    v
                    for v in reversed(self.history[video["video_id"]])
                    if v["valid_to"] is None
                ),
                None,
            )
            for video in videos
        ]
        changes = [
            (video, current)
            for video, current in zip(videos, current_versions)
            if not current
            or select_columns(current, tracked_fields)
            != select_columns(video, tracked_fields)
        ]
        for video, current in changes:
            if current:
                current.update(
                    valid_to=effective_at,
                    updated_at=effective_at,
                    action=(
                        "closed" if current["action"] == "kept" else current["action"]
                    ),
                )
            timestamps = dict.fromkeys(
                ["valid_from", "created_at", "updated_at"], effective_at
            )
            self.history[video["video_id"]].append(
                {
                    **video,
                    **timestamps,
                    "version_id": object(),
                    "valid_to": None,
                    "action": "inserted",
                }
            )
        return len(changes)

    def store_result(self, result):
        """Store a service result and return the counts of core upserts and inserted history versions."""
        raw_videos = [video or {} for video in result["videos"] or []]
        if not all(map(readable, raw_videos)):
            return 0, 0
        videos = [
            {
                **select_columns(video, SERVICE_FIELDS),
                **{name: count(video.get(name)) for name in COUNT_FIELDS},
                **{
                    name: video.get(name) or ""
                    for name in ("description", "thumbnail_url")
                },
                **select_columns(result, ["channel_handle", "result_id"]),
                "tags": video.get("tags") or [],
                "list_pos": list_pos,
            }
            for list_pos, video in enumerate(raw_videos)
        ]
        for video in videos:
            is_new = (
                self.core.get(video["video_id"], {"action": "inserted"})["action"]
                == "inserted"
            )
            timestamps = dict.fromkeys(["created_at", "updated_at"], result["saved_at"])
            self.core[video["video_id"]] = {
                **select_columns(video, CORE_COLUMNS),
                **timestamps,
                "action": "inserted" if is_new else "replaced",
            }
        return len(videos), self.version(
            videos, SERVICE_TRACKED_FIELDS, result["saved_at"]
        )

    def judge(self, rule):
        """Evaluate a data quality rule and return its observed value and status."""
        rows, columns = {
            "staging_videos": (self.staging.values(), STAGING_COLUMNS),
            "core_videos": (self.core.values(), CORE_COLUMNS),
            "video_history": (self.versions(), HISTORY_COLUMNS),
        }.get(rule["table_name"], ([], []))
        column = rule["column_name"]
        values = [row[column] for row in rows if row.get(column) is not None]
        metrics = {"row_count": len(rows)} if columns else {}
        if column in columns:
            metrics["missing_count"] = len(rows) - len(values)
            metrics["duplicate_count"] = sum(
                n > 1 for n in Counter(map(repr, values)).values()
            )
            is_integer = rule["table_name"] != "staging_videos" and column in (
                *COUNT_FIELDS,
                "duration_seconds",
                "version_id",
            )
            if is_integer and rule["valid_min"] is not None:
                metrics["invalid_count"] = sum(
                    isinstance(value, int) and value < rule["valid_min"]
                    for value in values
                )
        if rule["metric"] not in metrics or rule["comparator"] not in COMPARATORS:
            return None, "ERROR"
        observed = metrics[rule["metric"]]
        return observed, (
            "PASSED"
            if COMPARATORS[rule["comparator"]](observed, rule["threshold"])
            else "FAILED"
        )
