"""Upserts on `video_id` into the staging and core tables.

Incoming records are first reduced to one row per video, with a partial aggregate before the shuffle. The join
with the target table is then one-to-one and cannot be skewed. The scheduled upserts touch most rows and return the
whole table, with an `action` for each row.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import instant
from reelhouse.operators.keyed import latest
from reelhouse.schemas import (
    ARRIVAL_ORDER,
    CORE_COLUMNS,
    RAW_FIELDS,
    SAVE_ORDER,
    SERVICE_FIELDS,
    STAGING_COLUMNS,
)

_RAW_VALUE_FIELDS = RAW_FIELDS[1:]

# Struct equality treats null fields as equal, so a struct key makes a regular equi-join null-safe.
# Unlike `<=>`, it also lets the join reuse the partitioning of an aggregate or a bucketed table.
VIDEO_KEY = "video_key"


def with_video_key(df: DataFrame) -> DataFrame:
    """Add the join key unless it is already present, as in rows read from a bucketed table."""
    return (
        df
        if VIDEO_KEY in df.columns
        else df.withColumn(VIDEO_KEY, F.struct("video_id"))
    )


def _merge(
    target_df: DataFrame, updates_df: DataFrame, update_exprs: dict[str, str]
) -> DataFrame:
    """Full outer join the target (`old`) to the updates (`new`), applying `update_exprs` to each upserted row."""
    joined_df = (
        with_video_key(target_df)
        .alias("old")
        .join(updates_df.alias("new"), F.expr("old.video_key = new.video_key"), "full")
    )
    return joined_df.selectExpr(
        "coalesce(old.video_id, new.video_key.video_id) AS video_id",
        *[
            f"if(new.video_key IS NULL, old.{name}, {expr}) AS {name}"
            for name, expr in update_exprs.items()
        ],
        """CASE WHEN new.video_key IS NULL THEN 'kept' WHEN old.video_key IS NULL THEN 'inserted'
                ELSE 'updated' END AS action""",
    )


def merge_feed(staging_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Merge feed records field by field in arrival order. Null fields count as missing and never overwrite a value."""
    keyed_df = with_video_key(feed_df).withColumn("arrival", F.struct(*ARRIVAL_ORDER))
    updates_df = keyed_df.groupBy(VIDEO_KEY).agg(
        *[
            F.expr(f"max_by({name}, if({name} IS NULL, NULL, arrival)) AS {name}")
            for name in _RAW_VALUE_FIELDS
        ],
        F.expr("max_by(channel_handle, arrival) AS channel_handle"),
        F.expr("max(landed_at) AS ingested_at"),
    )
    return _merge(
        staging_df,
        updates_df,
        {name: f"coalesce(new.{name}, old.{name})" for name in STAGING_COLUMNS[1:]},
    )


def merge_file_records(staging_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Merge snapshot file records in order of file modification time, file name and list position.

    Each record updates only the fields it contains, including explicit nulls.
    `records_applied` counts the records merged into each row, added to the existing count if staging has that column.
    """
    if "records_applied" not in staging_df.columns:
        staging_df = staging_df.withColumn("records_applied", F.lit(0).cast("bigint"))
    keyed_df = with_video_key(records_df).withColumn(
        "arrival", F.struct("modified_at", "file_name", "list_pos")
    )
    arrival_if_set = (
        "if({0} IS NOT NULL OR array_contains(field_names, '{0}'), arrival, NULL)"
    )
    updates_df = keyed_df.groupBy(VIDEO_KEY).agg(
        *[
            F.expr(
                f"max_by(struct({name} AS value), {arrival_if_set.format(name)}) AS {name}"
            )
            for name in _RAW_VALUE_FIELDS
        ],
        F.expr("max_by(channel_handle, arrival) AS channel_handle"),
        F.expr("max(modified_at) AS ingested_at"),
        F.expr("count(*) AS records"),
    )
    update_exprs = {
        **{
            name: f"if(new.{name} IS NULL, old.{name}, new.{name}.value)"
            for name in _RAW_VALUE_FIELDS
        },
        **_new_value_exprs(["channel_handle", "ingested_at"]),
        "records_applied": "zeroifnull(old.records_applied) + new.records",
    }
    return _merge(staging_df, updates_df, update_exprs)


def overwrite_staging_rows(
    staging_df: DataFrame, records_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Upsert each video's latest record by `order_by`, overwriting all staging columns, even with nulls."""
    latest_df = latest(with_video_key(records_df), [VIDEO_KEY], order_by)
    return _merge(staging_df, latest_df, _new_value_exprs(STAGING_COLUMNS[1:]))


def with_audit_timestamps(videos_df: DataFrame, run_time: datetime) -> DataFrame:
    """Set `created_at` and `updated_at` on standardized videos to the run time."""
    return videos_df.withColumns(
        dict.fromkeys(["created_at", "updated_at"], instant(run_time))
    )


def upsert_core(core_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Upsert standardized, timestamped videos, one row per id. Existing rows keep `created_at` and `duration`."""
    update_exprs = {
        **_new_value_exprs(CORE_COLUMNS[1:]),
        "duration": "old.duration",
        "created_at": "coalesce(old.created_at, new.created_at)",
    }
    return _merge(core_df, with_video_key(videos_df), update_exprs)


def build_replacement_rows(
    core_dtypes: Sequence[tuple[str, str]], entries_df: DataFrame
) -> DataFrame:
    """Build full core rows from each video's latest service result entry. Columns the service lacks are null."""
    column_exprs = {
        **{name: f"CAST(NULL AS {dtype})" for name, dtype in core_dtypes},
        **{name: name for name in (*SERVICE_FIELDS, "channel_handle")},
        **dict.fromkeys(["created_at", "updated_at"], "saved_at"),
        "action": "'replaced'",
    }
    latest_df = latest(entries_df, ["video_id"], [*SAVE_ORDER, "list_pos"])
    return latest_df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
    )


def apply_replacements(core_df: DataFrame, replacements_df: DataFrame) -> DataFrame:
    """Upsert full rows into core and label each row with its `action`: `kept`, `replaced` or `inserted`."""
    merged_df = _merge(
        core_df, with_video_key(replacements_df), _new_value_exprs(CORE_COLUMNS[1:])
    )
    return merged_df.replace("updated", "replaced", "action")


def _new_value_exprs(columns: Sequence[str]) -> dict[str, str]:
    return {name: f"new.{name}" for name in columns}
