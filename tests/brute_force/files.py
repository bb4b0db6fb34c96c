"""Reference implementations of snapshot file processing, using Python's built-in JSON parser."""

import json
import re

from reelhouse.schemas import RAW_FIELDS, STAGING_COLUMNS
from tests.brute_force.store import InMemoryWarehouse
from tests.brute_force.values import (
    bigint_or_none,
    group_rows,
    sort_distinct_rows,
    select_columns,
    readable,
    stamp,
    standardize_video,
)

NAME = re.compile(r"video_data_(.+)_([0-9]{8})_[0-9]{6}\.json", re.DOTALL)


class JsonObject(dict):
    """A JSON object that also preserves its original key-value pairs, including duplicate keys."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs


JSON_TYPES = {
    type(None): "null",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    JsonObject: "object",
}


def refuse(constant):
    raise ValueError(constant)


def parse_document(file):
    """Return the parsed file body with `videos` normalized to a list, or None if the file is malformed."""
    try:
        document = json.loads(
            file["body"] or "", parse_constant=refuse, object_pairs_hook=JsonObject
        )
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    videos = [] if document.get("videos") is None else document["videos"]
    if not isinstance(videos, list) or not all(
        isinstance(video, dict) for video in videos
    ):
        return None
    return {**document, "videos": videos}


def compact(value):
    if isinstance(value, JsonObject):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(field_value)}"
                for name, field_value in value.pairs
            )
            + "}"
        )
    return (
        f"[{','.join(map(compact, value))}]"
        if isinstance(value, list)
        else json.dumps(value, ensure_ascii=False)
    )


def text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def header(document):
    return {
        name: text(document.get(name)) for name in ("channel_handle", "extraction_date")
    }


def records(document):
    """Return one record per video, containing only the raw fields present in its JSON object."""

    def coerce_field(name, value):
        if name != "tags":
            return text(value)
        return [text(tag) for tag in value] if isinstance(value, list) else None

    return [
        {
            name: coerce_field(name, value)
            for name, value in video.items()
            if name in RAW_FIELDS
        }
        for video in document["videos"]
    ]


def well_formed(tables):
    files = sort_distinct_rows(tables["snapshot_files"], "modified_at", "file_name")
    return [(file, document) for file in files if (document := parse_document(file))]


def build_loaded_store(tables):
    store = InMemoryWarehouse(tables)
    for file, document in well_formed(tables):
        for record in records(document):
            store.stage(record, header(document)["channel_handle"], file["modified_at"])
    return store


def read_snapshot_files(tables):
    for file, document in well_formed(tables):
        for list_pos, record in enumerate(records(document)):
            yield {
                "file_name": file["file_name"],
                "list_pos": list_pos,
                **header(document),
                **select_columns(record, RAW_FIELDS),
            }


def snapshot_file_audit(tables):
    for file in tables["snapshot_files"]:
        name_match, document = NAME.fullmatch(file["file_name"]), parse_document(file)
        status = "MALFORMED"
        declared_count = None
        actual_count = None
        distinct_id_count = None
        if document:
            declared_count = (
                document["total_videos"]
                if type(document.get("total_videos")) is int
                else None
            )
            actual_count = len(document["videos"])
            distinct_id_count = len(
                {record.get("video_id") for record in records(document)} - {None}
            )
            status = (
                "MISCOUNTED"
                if declared_count not in (None, actual_count)
                else "OK" if actual_count else "EMPTY"
            )
        yield {
            "file_name": file["file_name"],
            "name_channel": name_match and name_match[1],
            "name_day": name_match and name_match[2],
            "status": status,
            "declared_videos": declared_count and bigint_or_none(declared_count),
            "actual_videos": actual_count,
            "distinct_ids": distinct_id_count,
        }


def latest_snapshot_file(tables):
    matching_files = [
        {**file, "channel": name_match[1]}
        for file in tables["snapshot_files"]
        if (name_match := NAME.fullmatch(file["file_name"]))
    ]
    for files in group_rows(
        sort_distinct_rows(matching_files, "file_name"), "channel"
    ).values():
        document = parse_document(files[-1])
        yield {
            **select_columns(files[-1], ["channel", "file_name", "modified_at"]),
            "files": len(files),
            "extraction_date": document and header(document)["extraction_date"],
            "video_ids": document
            and [record.get("video_id") for record in records(document)],
        }


def snapshot_field_types(tables):
    field_occurrences = [
        {
            **file,
            "field": field,
            "json_type": (
                JSON_TYPES[type(video[field])] if field in video else "missing"
            ),
        }
        for file, document in well_formed(tables)
        for video in document["videos"]
        for field in {*video, *RAW_FIELDS}
    ]
    for (field, json_type), rows in group_rows(
        field_occurrences, "field", "json_type"
    ).items():
        yield {
            "field": field,
            "json_type": json_type,
            "records": len(rows),
            "files": len(group_rows(rows, "file_name")),
            "first_seen_at": rows[0]["modified_at"],
        }


def write_snapshot_envelopes(tables):
    key_columns = ("extraction_id", "channel_handle", "extracted_at")
    for (_, handle, extracted_at), rows in group_rows(
        sort_distinct_rows(tables["video_snapshots"], "extraction_id", "list_pos"),
        *key_columns,
    ).items():
        array_columns = {
            f"{name}s": [row[name] for row in rows]
            for name in ("video_id", "title", "view_count")
        }
        yield {
            **select_columns(rows[0], key_columns),
            "file_name": f"video_data_{handle}_{stamp(extracted_at)}.json",
            "total_videos": len(rows),
            **array_columns,
        }


def transform_snapshot_files(tables):
    for file, document in well_formed(tables):
        videos = [standardize_video(record) for record in records(document)]
        summary = {
            **{
                f"{name}s": [video[name] for video in videos]
                for name in ("video_id", "title", "content_type")
            },
            "total_videos": len(videos),
            "total_seconds": sum(video["duration_seconds"] for video in videos),
        }
        result = (
            {**summary, "status": "OK"}
            if all(map(readable, records(document)))
            else {**dict.fromkeys(summary), "status": "FAILED"}
        )
        yield {"file_name": file["file_name"], **header(document), **result}


def load_staging_from_files(tables):
    return [
        select_columns(row, [*STAGING_COLUMNS, "action"])
        for row in build_loaded_store(tables).staging.values()
    ]


def stream_files_to_staging(tables):
    return [
        select_columns(row, [*STAGING_COLUMNS, "records_applied"])
        for row in build_loaded_store(tables).staging.values()
    ]
