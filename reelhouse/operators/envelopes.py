"""Build and read envelopes, which nest the records of one extraction under its header.

An envelope is stored in chunks of at most `RECORDS_PER_CHUNK` records, so that writes and loads never hold an
oversized extraction in one row or task. Every chunk has the full envelope header, its chunk index (`sheet_no`) and the
chunk count (`n_sheets`). Use `reassemble_envelopes` to read one envelope per extraction.
"""

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelhouse.functions.names import extraction_key, snapshot_file_name
from reelhouse.functions.timestamps import instant, format_iso_timestamp, utc_day
from reelhouse.operators.skew import find_hot_keys, hot_key_rows
from reelhouse.operators.timeline import Timeline, row_number
from reelhouse.schemas import JSON_OPTIONS, RAW_FIELDS, RAW_VIDEO_TYPE
from reelhouse.scratch import materialize
from reelhouse.session import shuffle_partitions, required_task_count

RECORDS_PER_CHUNK = 10_000

EXTRACTION_KEY = ("extraction_id", "channel_handle", "extracted_at")
ENVELOPE_KEY = (*EXTRACTION_KEY, "sheet_no")
ENVELOPE_SCHEMA = f"""
    extraction_id bigint, channel_handle string, extracted_at timestamp_ntz, sheet_no bigint, n_sheets bigint,
    file_name string, extraction_date string, total_videos bigint, quota_used bigint, videos array<{RAW_VIDEO_TYPE}>"""


def chunk_records(
    records: DataFrame,
    keys: Sequence[str],
    chunk_size: int = RECORDS_PER_CHUNK,
    video: Column | None = None,
) -> DataFrame:
    """Nest records into `videos` arrays of at most `chunk_size` elements, ordered by `list_pos`.

    Duplicates are merged before the shuffle. `video` is the struct for each record, by default its raw fields as text.
    """
    if video is None:
        video = F.struct(*RAW_FIELDS).cast(RAW_VIDEO_TYPE)
    sorted_entries = F.sort_array(
        F.collect_set(F.struct("list_pos", video.alias("video")))
    )
    return records.groupBy(*keys, _chunk_index(chunk_size).alias("sheet_no")).agg(
        sorted_entries["video"].alias("videos")
    )


def _chunk_index(chunk_size: int) -> Column:
    return F.floor(F.col("list_pos") / chunk_size)


def with_header(chunks: DataFrame, quota_used: Column | None = None) -> DataFrame:
    """Add the remaining header columns to chunks that already have their extraction's `n_sheets` and `total_videos`."""
    return chunks.select(
        *ENVELOPE_KEY,
        "n_sheets",
        snapshot_file_name("channel_handle", "extracted_at").alias("file_name"),
        format_iso_timestamp("extracted_at").alias("extraction_date"),
        "total_videos",
        F.lit(quota_used).cast("bigint").alias("quota_used"),
        "videos",
    )


def collect_daily_feed_stats(
    feed: DataFrame, chunk_size: int = RECORDS_PER_CHUNK
) -> list[Row]:
    """Collect the statistics `nest_feed` needs in one pass over the feed's keys: one row per UTC `day`, in order.

    `crowded` flags days with an extraction above the hot key threshold; `beyond` flags days with records outside an
    extraction's first chunk. `rows` includes all duplicates; `records` excludes those a hot extraction must contain.
    """
    extraction_stats = feed.groupBy(*EXTRACTION_KEY).agg(
        F.expr("count(*) AS n"),
        F.expr("bigint(max(list_pos)) - min(list_pos) + 1 AS places"),
        F.expr(f"count(*) > {hot_key_rows(feed.sparkSession)} AS crowded"),
        F.expr(f"min(list_pos) < 0 OR max(list_pos) >= {chunk_size} AS beyond"),
    )
    daily_stats = extraction_stats.groupBy(_epoch_day().alias("day_no")).agg(
        F.max(utc_day("extracted_at")).cast("string").alias("day"),
        F.expr("sum(n) AS rows"),
        F.expr("sum(if(crowded, least(n, places), n)) AS records"),
        F.expr("bool_or(crowded) AS crowded"),
        F.expr("bool_or(beyond) AS beyond"),
    )
    return sorted(daily_stats.collect())


def _epoch_day() -> Column:
    return F.zeroifnull(F.unix_date(utc_day("extracted_at")))


def nest_feed(
    feed: DataFrame,
    chunk_size: int = RECORDS_PER_CHUNK,
    days: Sequence[Row] | None = None,
) -> DataFrame:
    """Nest the feed into envelope chunks, partitioned by time. Pass `days` to reuse `collect_daily_feed_stats` output.

    Only extractions with records outside their first chunk need a separate aggregation for their totals.
    """
    if days is None:
        days = collect_daily_feed_stats(feed, chunk_size)
    chunks = chunk_records(
        _partition_by_time(feed, chunk_size, days),
        [*EXTRACTION_KEY, "_task"],
        chunk_size,
    ).selectExpr("*", "1L AS n_sheets", "bigint(size(videos)) AS total_videos")
    if not any(day.beyond for day in days):
        return with_header(chunks)
    positions = feed.select(*EXTRACTION_KEY, "list_pos")
    overflow_keys = positions.where(f"list_pos < 0 OR list_pos >= {chunk_size}").select(
        *EXTRACTION_KEY
    )
    totals = (
        positions.join(overflow_keys.distinct(), list(EXTRACTION_KEY), "left_semi")
        .distinct()
        .groupBy(*EXTRACTION_KEY)
        .agg(
            F.count_distinct(_chunk_index(chunk_size)).alias("all_sheets"),
            F.count("*").alias("all_videos"),
        )
    )
    return with_header(
        chunks.join(materialize(totals), list(EXTRACTION_KEY), "left").withColumns(
            {
                "n_sheets": F.coalesce("all_sheets", "n_sheets"),
                "total_videos": F.coalesce("all_videos", "total_videos"),
            }
        )
    )


def _partition_by_time(
    feed: DataFrame, chunk_size: int, days: Sequence[Row]
) -> DataFrame:
    """Range-partition records by day without splitting chunks, so one shuffle serves both nesting and daily writes.

    Only hot extractions are deduplicated first, as their duplicates could skew a task. Partition ids (`_task`) come
    from the known daily counts, whereas `repartitionByRange` would scan all records again to find the boundaries.
    """
    spark = feed.sparkSession
    records = feed.select(*EXTRACTION_KEY, "list_pos", *RAW_FIELDS)
    skewed_day_records = records.where(
        _epoch_day().isin([day.day_no for day in days if day.crowded])
    )
    if hot_keys := find_hot_keys(
        skewed_day_records, ["extraction_id"], above=hot_key_rows(spark)
    ):
        regular_records, hot_records = hot_keys.split(records)
        records = regular_records.unionByName(hot_records.distinct())
    total_records = max(sum(day.records for day in days), 1)
    num_partitions = max(
        required_task_count(spark, total_records),
        min(shuffle_partitions(spark), math.ceil(total_records / chunk_size)),
    )
    partition_id = (_place(days, chunk_size) / total_records * num_partitions).cast(
        "int"
    )
    return records.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )


def _place(days: Sequence[Row], chunk_size: int) -> Column:
    """Compute each chunk's global position: the record count of earlier days plus a hashed offset within its day."""

    def look_up_by_day(values: list[int]) -> Column:
        epoch_days = [day.day_no for day in days]
        return F.map_from_arrays(F.lit(epoch_days), F.lit(values)).cast(
            "map<int, bigint>"
        )[_epoch_day()]

    counts = [day.records for day in days]
    offsets = list(accumulate(counts, initial=0))[:-1]
    return look_up_by_day(offsets) + F.pmod(
        F.xxhash64(*EXTRACTION_KEY, _chunk_index(chunk_size)), look_up_by_day(counts)
    )


def explode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes into one row per record; `sheet_no` and `sheet_pos` give its position in the extraction."""
    entries = envelopes.select(
        *ENVELOPE_KEY, F.posexplode("videos").alias("sheet_pos", "video")
    )
    return entries.select(*ENVELOPE_KEY, "sheet_pos", "video.*")


def concat_chunks(array_column: str) -> Column:
    """Return an aggregate that concatenates an array column across an extraction's chunks, in chunk order."""
    return F.expr(
        f"flatten(sort_array(collect_list(struct(sheet_no, {array_column} AS entries))).entries)"
    )


def reassemble_envelopes(
    chunks: DataFrame,
    fields: Sequence[str] = RAW_FIELDS,
    multi_chunk_source: DataFrame | None = None,
) -> DataFrame:
    """Reassemble one envelope per extraction with the given video `fields`. Only multi-chunk envelopes are shuffled.

    Finding them takes a second scan. If a known subset of `chunks` contains them all, pass it as `multi_chunk_source`.
    """
    header_columns = [
        name
        for name in chunks.columns
        if name not in ("sheet_no", "n_sheets", "videos")
    ]
    projected_videos = F.transform(
        "videos", lambda video: F.struct(*(video[name].alias(name) for name in fields))
    )
    multi_chunk = (
        (chunks if multi_chunk_source is None else multi_chunk_source)
        .where("NOT n_sheets <=> 1")
        .withColumn("videos", projected_videos)
    )
    reassembled = multi_chunk.groupBy(*header_columns).agg(
        concat_chunks("videos").alias("videos")
    )
    return (
        chunks.where("n_sheets = 1")
        .select(*header_columns, projected_videos.alias("videos"))
        .unionByName(reassembled)
    )


def staging_to_snapshots(
    staging: DataFrame, snapshot_time: datetime, chunk_size: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Convert staging to snapshot files of each channel's raw rows, ordered by id, at most `chunk_size` per file."""
    numbered = (
        Timeline.of(staging, ["channel_handle"], ["video_id"])
        .add(list_pos=row_number(first=0))
        .rows
    )
    timestamp = instant(snapshot_time)
    # Rows with a null handle get a separate prefix, so their file names cannot collide with those of any channel.
    prefix = F.expr("if(channel_handle IS NULL, 'unassigned', 'staging')")
    document = F.struct(
        "channel_handle",
        format_iso_timestamp(timestamp).alias("extraction_date"),
        F.array_size("videos").alias("total_videos"),
        "videos",
    )
    return chunk_records(numbered, ["channel_handle"], chunk_size).select(
        F.format_string(
            "%s_%s_%s.json",
            prefix,
            extraction_key("channel_handle", timestamp),
            "sheet_no",
        ).alias("file_name"),
        timestamp.alias("modified_at"),
        F.to_json(document, JSON_OPTIONS).alias("body"),
    )
