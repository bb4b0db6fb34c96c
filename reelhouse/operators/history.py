"""Build and update the SCD Type 2 history: one row per version, valid from `valid_from` until `valid_to`.

Stored open versions and incoming rows are unioned into one timeline per video. Comparing adjacent rows then
detects changes and identifies the versions to close, with one shuffle and no lookup join.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.keyed import semi_join, union_by_name
from reelhouse.operators.skew import HotKeys, find_hot_keys
from reelhouse.operators.standardize import cast_raw_fields, trackable
from reelhouse.operators.timeline import (
    Timeline,
    lead,
    last_known_before,
    max_before,
    row_number,
    previous,
    sum_before,
)
from reelhouse.schemas import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    RECORD_KEY,
    SERVICE_TRACKED_FIELDS,
    STANDARD_FIELDS,
    TRACKED_FIELDS,
)

# Sorts versions from oldest to newest. Adopted versions have a null load, so they sort before all inserted ones.
VERSION_ORDER_COLUMNS = (
    "opened_by_load",
    "valid_from",
    "result_id",
    "list_pos",
    "version_id",
)

# A record is late-arriving if the delay between extraction and landing exceeds this interval.
IS_LATE = "landed_at > extracted_at + INTERVAL 1 HOUR"


def apply_observations(
    open_versions: DataFrame,
    observations: DataFrame,
    load: int,
    tracked: Sequence[str] = TRACKED_FIELDS,
    observed_rows: int = 0,
) -> DataFrame:
    """Merge standardized video observations, effective at their `valid_from`, into the open versions.

    An observation that differs from its video's latest open version in a tracked column is inserted and closes only
    that version. A video may have several observations, such as one per day of a backfill. The open versions are then
    a poor basis for choosing the task count, so pass the approximate number of observations as `observed_rows`.
    """
    incoming = observations.select(*STANDARD_FIELDS, "channel_handle", "valid_from")
    combined = union_by_name(open_versions, _with_audit_columns(incoming, load))
    hot_keys = find_hot_keys(open_versions, ["video_id"])
    timeline = Timeline.of(
        combined,
        ["video_id"],
        VERSION_ORDER_COLUMNS,
        hot=replace(hot_keys, all_rows=hot_keys.all_rows + observed_rows),
    )
    changes = _flag_unchanged_rows(timeline, tracked).where(
        "version_id IS NOT NULL OR NOT _repeats"
    )
    return _close_superseded(changes, load).select(open_versions.columns)


def _flag_unchanged_rows(timeline: Timeline, columns: Sequence[str]) -> Timeline:
    """Add `_repeats`, which is true if the row matches the previous row on all `columns` (null-safe).

    Comparing a single struct would be simpler, but would duplicate every string value in the sort.
    """
    null_flags = F.array(*map(F.isnull, columns))
    is_unchanged = F.equal_null("_nulls_before", null_flags)
    for name in columns:
        is_unchanged &= F.isnull(name) | F.equal_null(f"_{name}_before", name)
    last_non_null = {f"_{name}_before": last_known_before(name) for name in columns}
    return timeline.add(_nulls_before=previous(null_flags), **last_non_null).derive(
        _repeats=is_unchanged
    )


def apply_results(open_versions: DataFrame, entries: DataFrame, load: int) -> DataFrame:
    """Merge service result entries into the open versions, in result order.

    All entries in a result are compared with the latest open version before that result. Entries that differ
    close that version and are inserted, and the last one inserted becomes the latest version.
    """
    tracked_values = F.struct(*SERVICE_TRACKED_FIELDS)
    # Treat a stored version as a result with a single entry for its video.
    stored = open_versions.withColumn(
        "_candidates",
        F.struct(tracked_values.alias("last"), tracked_values.alias("other")),
    )
    hot_keys = find_hot_keys(union_by_name(open_versions, entries), ["video_id"])
    incoming = _with_audit_columns(
        _with_candidates(entries, tracked_values, hot_keys).withColumnRenamed(
            "saved_at", "valid_from"
        ),
        load,
    )
    timeline = _with_latest_values(
        Timeline.of(
            union_by_name(stored, incoming),
            ["video_id"],
            VERSION_ORDER_COLUMNS,
            hot=hot_keys,
        )
    )
    changes = timeline.where(
        F.isnotnull("version_id") | ~F.equal_null("_newest", tracked_values)
    )
    return _close_superseded(changes, load).select(open_versions.columns)


def _with_candidates(
    entries: DataFrame, tracked_values: Column, hot_keys: HotKeys
) -> DataFrame:
    """Add `_candidates`, the two possible latest values after a result, to each video's last entry in that result.

    `last` holds that entry's values. `other` holds those of the last entry that differs from it, defaulting to `last`.
    """
    timeline = (
        Timeline.of(
            entries,
            ["result_id", "video_id"],
            ["list_pos"],
            hot=None if hot_keys else hot_keys,
        )
        .add(_before=previous(tracked_values), _next=lead("list_pos"))
        .derive(_unlike=F.nullif("_before", tracked_values))
        .add(_earlier_unlike=last_known_before("_unlike"))
    )
    candidates = F.struct(
        tracked_values.alias("last"),
        F.coalesce("_unlike", "_earlier_unlike", tracked_values).alias("other"),
    )
    return timeline.rows.select(
        *entries.columns, F.when(F.isnull("_next"), candidates).alias("_candidates")
    )


def _with_latest_values(timeline: Timeline) -> Timeline:
    """Add `_newest`, the values of the video's latest version before the row's result was applied.

    After a result, the latest version equals `last`, unless it already did, in which case the last entry is skipped
    and `other` is inserted. Each result therefore has one unknown state bit: "already equal to `last`". Comparing its
    `last` with the previous result's candidates gives the state transition:

        equals previous `last`    equals previous `other`    state bit
        no                        no                         reset to 0
        yes                       yes                        reset to 1
        no                        yes                        unchanged
        yes                       no                         flipped

    The bit is the last reset value plus the number of flips since, modulo 2, so running totals give it without a loop.
    """
    return (
        timeline.add(_prior=last_known_before("_candidates"))
        .derive(
            _if_clear=F.expr(
                "if(_candidates IS NULL, NULL, int(_prior.last <=> _candidates.last))"
            ),
            _if_set=F.expr("int(_prior.other <=> _candidates.last)"),
        )
        .add(_flips=sum_before(F.expr("int(_if_clear > _if_set)")))
        .add(
            _settled=last_known_before(
                F.expr("if(_if_clear = _if_set, _if_set + _flips, NULL)")
            )
        )
        .derive(
            _newest=F.expr("if((_settled + _flips) & 1 = 1, _prior.other, _prior.last)")
        )
    )


def _with_audit_columns(rows: DataFrame, load: int) -> DataFrame:
    return rows.selectExpr(
        "*",
        "valid_from AS created_at",
        "valid_from AS updated_at",
        f"{load}L AS opened_by_load",
    )


def _close_superseded(timeline: Timeline, load: int) -> DataFrame:
    """Close each version that is directly followed by a new one, unless both come from the same service result."""
    versions = timeline.add(
        _next=lead(
            F.expr("if(version_id IS NULL, struct(valid_from, result_id), NULL)")
        )
    ).rows
    closed_at = F.expr(
        "if(_next.result_id = result_id AND version_id IS NULL, NULL, _next.valid_from)"
    )
    return versions.withColumns(
        {
            "valid_to": closed_at,
            "updated_at": F.coalesce(closed_at, "updated_at"),
            "closed_by_load": F.when(closed_at.isNotNull(), F.lit(load).cast("bigint")),
        }
    )


def apply_scd2_changes(open_versions: DataFrame, records: DataFrame) -> DataFrame:
    """Apply standardized feed records to numbered open versions in arrival order.

    Returns the previously open versions, any new versions, and stale records, which have a null `version_no`. A record
    is stale if an earlier arrival has a later extraction time. To detect this, each open version stores its video's
    high-water mark in `seen`. `seen` sorts by extraction time and then arrival, so a record is stale if and only if
    an earlier arrival has a greater `seen`, and is a duplicate if one has an equal `seen`.
    """
    incoming = records.withColumns(
        {
            "valid_from": F.col("extracted_at"),
            "seen": F.struct("extracted_at", *ARRIVAL_ORDER),
        }
    )
    tracked_values = F.struct(*TRACKED_FIELDS)
    hot_keys = find_hot_keys(records, ["video_id"])
    # A stored version has null arrival columns, so it sorts first. Its `version_no` seeds the running version count.
    timeline = (
        Timeline.of(
            union_by_name(open_versions, incoming),
            ["video_id"],
            ARRIVAL_ORDER,
            hot=hot_keys,
            drop_copies=bool(hot_keys),
        )
        .add(_seen_before=max_before("seen"))
        .derive(_stale=F.expr("coalesce(seen < _seen_before, false)"))
        .add(_before=last_known_before(F.when(~F.col("_stale"), tracked_values)))
        .derive(_opens=~F.col("_stale") & ~F.equal_null("_before", tracked_values))
        .derive(_counts_for=F.expr("if(_opens, coalesce(version_no, 1), NULL)"))
        .add(
            _versions_before=sum_before("_counts_for"),
            _seen_later=max_before("seen").backward(),
            _next_from=last_known_before(
                F.expr("if(_opens, valid_from, NULL)")
            ).backward(),
        )
        .where("_opens OR _stale")
        .derive(
            version_no=F.expr("int(_versions_before + _counts_for)"),
            valid_to=F.expr("if(_opens, _next_from, NULL)"),
            seen=F.expr(
                "if(_opens AND _next_from IS NULL, greatest(seen, _seen_later), seen)"
            ),
        )
    )
    return timeline.rows.select(open_versions.columns)


def with_load_actions(history: DataFrame, load: int) -> DataFrame:
    """Add the `action` a load applied to each version, and `stored_version_id` for pre-existing versions."""
    return history.selectExpr(
        f"if(opened_by_load <=> {load}, NULL, version_id) AS stored_version_id",
        "*",
        f"""CASE WHEN opened_by_load = {load} THEN 'inserted' WHEN closed_by_load = {load} THEN 'closed'
                 ELSE 'kept' END AS action""",
    )


def rebuild(feed: DataFrame, videos: DataFrame | None = None) -> DataFrame:
    """Rebuild the history from the feed, optionally for `videos` only, with one version per tracked change."""
    hot_keys = find_hot_keys(feed.where("video_id <> ''"), ["video_id"])
    if videos is not None:
        feed = semi_join(feed, videos, ["video_id"])
    records = cast_raw_fields(feed.where(trackable())).select(
        "video_id", *EVENT_ORDER, *TRACKED_FIELDS, "tags"
    )
    tracked_values = F.struct(*TRACKED_FIELDS)
    # A duplicate equals the previous record and opens no version, so deduplication is only needed to reduce skew.
    versions = (
        Timeline.of(
            records, ["video_id"], EVENT_ORDER, hot=hot_keys, drop_copies=bool(hot_keys)
        )
        .add(_before=previous(tracked_values))
        .where(~F.equal_null("_before", tracked_values))
        .add(version_no=row_number(), valid_to=lead("extracted_at"))
    )
    return versions.rows.selectExpr(
        "video_id",
        "version_no",
        *RECORD_KEY,
        *TRACKED_FIELDS,
        "tags",
        "extracted_at AS valid_from",
        "valid_to",
    )


def rebuild_affected(feed: DataFrame, late_records: DataFrame) -> DataFrame:
    """Rebuild the history of videos that have late-arriving records. `feed` must include those records.

    The stored versions are not sufficient: a previously unchanged record becomes a version when a late record
    with different values precedes it in event time.
    """
    return rebuild(feed, late_records.where(trackable()).select("video_id").distinct())


def compare_histories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the `added`, `removed` and `reclosed` versions, each identified by the record that opened it."""
    join_keys = [*RECORD_KEY, "video_id", "view_count", "valid_from"]
    old_versions = old.selectExpr(
        *join_keys, "valid_to AS old_valid_to", "true AS in_old"
    )
    new_versions = new.selectExpr(
        *join_keys, "valid_to AS new_valid_to", "true AS in_new"
    )
    change_expr = """CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
                     WHEN NOT old_valid_to <=> new_valid_to THEN 'reclosed' END AS change"""
    return (
        old_versions.join(new_versions, join_keys, "full")
        .selectExpr(
            *RECORD_KEY,
            change_expr,
            "video_id",
            "view_count",
            "valid_from",
            "old_valid_to",
            "new_valid_to",
        )
        .where("change IS NOT NULL")
    )
