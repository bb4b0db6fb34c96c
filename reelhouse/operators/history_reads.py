"""Query, audit and repair a stored history, which earlier writers may have left inconsistent."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.counts import try_bigint_sum, decimal_sum
from reelhouse.functions.timestamps import instant, utc_day
from reelhouse.operators.history import VERSION_ORDER_COLUMNS
from reelhouse.operators.keyed import latest
from reelhouse.operators.timeline import Timeline, lead, row_number, previous
from reelhouse.schemas import CORE_COLUMNS, COUNT_FIELDS, TRACKED_FIELDS

# Filter and sort order for versions that can be ordered chronologically.
HAS_ID_AND_VALID_FROM = "video_id IS NOT NULL AND valid_from IS NOT NULL"
_TIME_ORDER = ("valid_from", "version_id")

_OUTPUT_COLUMNS = (
    "version_id",
    "channel_handle",
    "title",
    *COUNT_FIELDS,
    "content_type",
    "valid_from",
)

# A set of days is stored as a bigint bitmask; longer ranges are split into chunks of this many days.
_DAYS_PER_MASK = 62


def rank_columns(history: DataFrame) -> list[str]:
    """Return the columns in `history` that sort a video's open versions from oldest to newest."""
    available_columns = history.columns
    return [name for name in VERSION_ORDER_COLUMNS if name in available_columns]


def open_versions(history: DataFrame) -> DataFrame:
    """Return each video's latest open version and its number of open versions."""
    latest_version = F.max_by(
        F.struct(*_OUTPUT_COLUMNS), F.struct(*rank_columns(history))
    )
    return (
        history.where("valid_to IS NULL")
        .groupBy("video_id")
        .agg(latest_version.alias("newest"), F.count("*").alias("open_versions"))
        .select("video_id", "newest.*", "open_versions")
    )


def as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each video's active version at each timestamp in a single scan. If versions overlap, use the latest."""
    active_versions = (
        history.where(HAS_ID_AND_VALID_FROM)
        .where(F.col("valid_from") <= instant(max(timestamps)))
        .where(F.isnull("valid_to") | (F.col("valid_to") > instant(min(timestamps))))
        .withColumn("as_of", F.explode(F.array(*map(instant, sorted(set(timestamps))))))
        .select("as_of", "video_id", *_OUTPUT_COLUMNS, "valid_to")
        .where("valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)")
    )
    return latest(active_versions, ["as_of", "video_id"], _TIME_ORDER)


def core_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Build point-in-time core rows, with `created_at` from the first version and `updated_at` from the active one."""
    started_versions = history.where(HAS_ID_AND_VALID_FROM).where(
        F.col("valid_from") <= instant(timestamp)
    )
    is_active = F.isnull("valid_to") | (F.col("valid_to") > instant(timestamp))
    versions = latest(
        started_versions.where(is_active), ["video_id"], _TIME_ORDER
    ).withColumn("updated_at", F.col("valid_from"))
    first_seen = started_versions.groupBy("video_id").agg(
        F.min("valid_from").alias("created_at")
    )
    return (
        versions.drop("created_at").join(first_seen, "video_id").select(*CORE_COLUMNS)
    )


def check_history_integrity(history: DataFrame) -> DataFrame:
    """Count each video's open, undated and inverted intervals, and the gaps and overlaps between adjacent versions."""
    versions = history.where("video_id IS NOT NULL").select(
        "video_id", *_TIME_ORDER, "valid_to"
    )
    paired = (
        Timeline.of(versions, ["video_id"], _TIME_ORDER)
        .add(next_from=lead("valid_from"))
        .rows
    )
    is_dated_pair = "valid_from IS NOT NULL AND next_from IS NOT NULL"
    counts = paired.groupBy("video_id").agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(valid_to IS NULL) AS open_versions"),
        F.expr("count_if(valid_from IS NULL) AS undated"),
        F.expr("count_if(valid_to < valid_from) AS backward"),
        F.expr(f"count_if({is_dated_pair} AND valid_to < next_from) AS gap_pairs"),
        F.expr(
            f"count_if({is_dated_pair} AND (valid_to IS NULL OR valid_to > next_from)) AS overlap_pairs"
        ),
    )
    return counts.selectExpr(
        "*",
        "open_versions = 1 AND undated + backward + gap_pairs + overlap_pairs = 0 AS sound",
    )


def build_change_log(history: DataFrame) -> DataFrame:
    """Return one row for each tracked column that changed between consecutive versions."""
    versions = history.where(HAS_ID_AND_VALID_FROM).select(
        "video_id", *_TIME_ORDER, *TRACKED_FIELDS
    )
    paired = (
        Timeline.of(versions, ["video_id"], _TIME_ORDER)
        .add(before=previous(F.struct(*TRACKED_FIELDS)))
        .rows
    )
    stack_args = ", ".join(
        f"'{name}', string(before.{name}), string({name})" for name in TRACKED_FIELDS
    )
    return (
        paired.where("before IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(TRACKED_FIELDS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .where("NOT old_value <=> new_value")
        .selectExpr(
            "version_id",
            "column_name",
            "video_id",
            "valid_from AS changed_at",
            "old_value",
            "new_value",
        )
    )


def repair_versions(history: DataFrame) -> DataFrame:
    """Drop undated and unchanged versions and make validity intervals contiguous, leaving the last one open.

    Adds `absorbed`, the number of unchanged versions dropped after each retained version, and `end_changed`.
    """
    tracked_values = F.struct(*TRACKED_FIELDS)
    # Keep each video's last version until the final filter, even if unchanged: it marks the end of the last run.
    changed_versions = (
        Timeline.of(history.where(HAS_ID_AND_VALID_FROM), ["video_id"], _TIME_ORDER)
        .add(
            _place=row_number(),
            _before=previous(tracked_values),
            _goes_on=lead(F.lit(True)),
        )
        .derive(_changes=~F.equal_null("_before", tracked_values))
        .where("_changes OR _goes_on IS NULL")
        .add(_next=lead(F.struct("valid_from", "_place", "_changes")))
        .where("_changes")
    )
    valid_to = F.when(F.col("_next._changes"), F.col("_next.valid_from"))
    repaired = changed_versions.rows.withColumns(
        {
            "valid_to": valid_to,
            "absorbed": F.expr(
                "bigint(zeroifnull(_next._place - _place - int(_next._changes)))"
            ),
            "end_changed": ~F.equal_null("valid_to", valid_to),
        }
    )
    return repaired.select(*history.columns, "absorbed", "end_changed")


def channel_daily_totals(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each channel's start-of-day video, view and like totals and daily view change over a date range."""
    totals = (
        _aggregate_active_versions_by_day(history, first_day, last_day)
        .groupBy("channel_handle", "day")
        .agg(
            F.sum("videos").alias("videos"),
            try_bigint_sum("views").alias("total_views"),
            try_bigint_sum("likes").alias("total_likes"),
        )
    )
    # There is at most one row per channel and day, so window partitions stay small regardless of channel size.
    channel_window = Window.partitionBy("channel_handle").orderBy("day")
    is_consecutive_day = F.lag("day").over(channel_window) == F.date_sub("day", 1)
    views_change = F.try_subtract(
        "total_views", F.lag("total_views").over(channel_window)
    )
    return totals.withColumn("views_change", F.when(is_consecutive_day, views_change))


def _aggregate_active_versions_by_day(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute partial sums per channel and day from each video's latest active version on that day.

    Each version's active days are encoded as a bitmask, with days covered by later versions cleared. Masks are
    exploded into days only after aggregation, which avoids shuffling one row per video and day.
    """
    # Only the latest version per day range can be selected, so the date range bounds the rows per video.
    candidates = latest(
        _version_day_ranges(history, first_day, last_day),
        ["video_id", "start", "stop"],
        _TIME_ORDER,
    )
    later_versions_window = (
        Window.partitionBy("video_id", "offset")
        .orderBy(*map(F.desc, _TIME_ORDER))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_mask = F.zeroifnull(F.bit_or("held").over(later_versions_window))
    effective_versions = _with_day_masks(candidates).withColumn(
        "won", F.col("held").bitwiseAND(F.bitwise_not(superseded_mask))
    )
    partial_sums = effective_versions.groupBy("channel_handle", "offset", "won").agg(
        F.count("*").alias("videos"),
        decimal_sum("view_count").alias("views"),
        decimal_sum("like_count").alias("likes"),
    )
    return (
        partial_sums.selectExpr(
            "*", f"explode(sequence(0, {_DAYS_PER_MASK - 1})) AS bit"
        )
        .where("getbit(won, bit) = 1")
        .withColumn("day", F.date_add(F.lit(first_day), F.col("offset") + F.col("bit")))
    )


def _version_day_ranges(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return versions active at the start of at least one day, with their day index range [`start`, `stop`)."""

    def ceil_to_day_index(timestamp_col: str) -> Column:
        return (
            F.datediff(
                utc_day(F.col(timestamp_col) - timedelta(microseconds=1)),
                F.lit(first_day),
            )
            + 1
        )

    day_ranges = history.where(HAS_ID_AND_VALID_FROM).withColumns(
        {
            "start": F.greatest(ceil_to_day_index("valid_from"), F.lit(0)),
            "stop": F.least(
                ceil_to_day_index("valid_to"), F.lit((last_day - first_day).days + 1)
            ),
        }
    )
    return day_ranges.where("start < stop")


def _with_day_masks(day_ranges: DataFrame) -> DataFrame:
    """Explode each range into chunks starting at day index `offset`, with a bitmask of covered days in `held`."""
    chunk_size = _DAYS_PER_MASK
    chunks = day_ranges.withColumn(
        "offset",
        F.expr(
            f"explode(sequence(int(start div {chunk_size}) * {chunk_size}, stop - 1, {chunk_size}))"
        ),
    )
    mask_expr = f"shiftleft(1L, least(stop - offset, {chunk_size})) - shiftleft(1L, greatest(start - offset, 0))"
    return chunks.withColumn("held", F.expr(mask_expr))
