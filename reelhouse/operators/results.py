"""Transformations for the on-demand service's results.

A result is a document with a header and a list of videos. Writers take results as *chunks*: rows that hold the header
and a slice of the list, starting at `first_pos`. Nearly every result is a single chunk and is processed entirely
within that row. An oversized result is split into many, so that no row or task has to hold all of it. Chunking is a
storage detail: readers get one row per result from `reassemble_results`.

Each chunk carries the result-level totals:

- `n_sheets`, the number of chunks;
- `videos_count`, the length of the list;
- `readable`, which is false if any count fails to parse, in which case core and history skip the result;
- `statistics`, the sums, average views, most viewed title and publication range of a `readable` result with videos.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.counts import (
    floor_divide,
    read_count,
    decimal_array_sum,
    decimal_sum,
)
from reelhouse.functions.names import archive_file_name, channel_slug, extraction_key
from reelhouse.functions.text import or_empty, null_to_empty_array
from reelhouse.functions.timestamps import utc_time, parse_local_timestamp
from reelhouse.operators.keyed import deduplicate_by_key
from reelhouse.schemas import (
    COUNT_FIELDS,
    JSON_OPTIONS,
    RESULT_COLUMNS,
    SAVE_ORDER,
    TABLE_SCHEMAS,
)

CHUNK_KEY = ("result_id", "first_pos")


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Deduplicate results by `result_id`."""
    return deduplicate_by_key(results, ["result_id"])


def to_chunks(results: DataFrame) -> DataFrame:
    """Convert single-row results to one chunk each."""
    return _with_chunk_totals(results.withColumn("first_pos", F.lit(0)))


def get_first_chunks(chunks: DataFrame) -> DataFrame:
    """Return the first chunk of each result."""
    return chunks.where("first_pos = 0")


def with_totals(chunks: DataFrame) -> DataFrame:
    """Add result-level totals to each chunk. This only shuffles if some result has multiple chunks."""
    if chunks.where("first_pos > 0").isEmpty():
        return _with_chunk_totals(chunks)
    return chunks.join(_aggregate_chunk_totals(chunks), "result_id")


def _statistics_struct(
    sums: list[Column], most_viewed: Column, oldest: Column, newest: Column
) -> Column:
    """Build `statistics` from the decimal sums of views, likes and comments. Requires `videos_count` and `readable`."""
    count = F.col("videos_count")
    totals = zip(("total_views", "total_likes", "total_comments"), sums)
    statistics = F.struct(
        count.alias("total_videos"),
        *[total.try_cast("bigint").alias(name) for name, total in totals],
        floor_divide(sums[0], count).alias("average_views"),
        most_viewed.alias("most_viewed_video"),
        oldest.alias("oldest"),
        newest.alias("newest"),
    )
    return F.when((count > 0) & F.col("readable"), statistics)


@cache
def _chunk_total_projections() -> tuple[dict[str, Column], ...]:
    """Return three projections to apply in order. Cached because building them takes many JVM calls."""
    count_arrays = {
        f"_{name}s": F.transform(f"videos.{name}", read_count) for name in COUNT_FIELDS
    }
    views = F.col("_view_counts")
    metadata = {
        "n_sheets": F.expr("1L"),
        "videos_count": F.expr("bigint(zeroifnull(array_size(videos)))"),
        "readable": F.forall(null_to_empty_array(F.concat(*count_arrays)), F.isnotnull),
    }
    published = F.transform("videos.published_at", or_empty)
    statistics = _statistics_struct(
        sums=[decimal_array_sum(counts) for counts in count_arrays],
        most_viewed=F.get(
            "videos.title", F.array_position(views, F.array_max(views)).cast("int") - 1
        ),
        oldest=F.array_min(published),
        newest=F.array_max(published),
    )
    return count_arrays, metadata, {"statistics": statistics}


def _with_chunk_totals(chunks: DataFrame) -> DataFrame:
    count_arrays, metadata, statistics = _chunk_total_projections()
    return (
        chunks.withColumns(count_arrays)
        .withColumns(metadata)
        .withColumns(statistics)
        .drop(*count_arrays)
    )


def _aggregate_chunk_totals(chunks: DataFrame) -> DataFrame:
    videos = _cast_video_fields(
        chunks.select("*", F.posexplode_outer("videos").alias("sheet_pos", "video"))
    )
    totals = videos.groupBy("result_id").agg(
        F.count("list_pos").alias("videos_count"),
        F.bool_and(F.least(*map(F.isnotnull, COUNT_FIELDS))).alias("readable"),
        *[decimal_sum(name).alias(name) for name in COUNT_FIELDS],
        F.expr("max_by(title, struct(view_count, -list_pos)) AS most_viewed"),
        F.min(or_empty("published_at")).alias("oldest"),
        F.max(or_empty("published_at")).alias("newest"),
    )
    statistics = _statistics_struct(
        [*map(F.col, COUNT_FIELDS)],
        F.col("most_viewed"),
        F.col("oldest"),
        F.col("newest"),
    )
    with_chunk_count = totals.join(
        chunks.groupBy("result_id").agg(F.count("*").alias("n_sheets")), "result_id"
    )
    return with_chunk_count.select(
        "result_id",
        "n_sheets",
        "videos_count",
        "readable",
        statistics.alias("statistics"),
    )


def reassemble_results(chunks: DataFrame) -> DataFrame:
    """Merge chunks into one row per result with the full video list. Only multi-chunk results are shuffled."""
    multi_chunk = chunks.where("n_sheets > 1")
    video_lists = multi_chunk.groupBy("result_id").agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(first_pos, videos))).videos) AS videos"
        )
    )
    reassembled = (
        get_first_chunks(multi_chunk).drop("videos").join(video_lists, "result_id")
    )
    return (
        chunks.where("n_sheets = 1")
        .unionByName(reassembled)
        .drop("first_pos", "n_sheets")
    )


def entries(chunks: DataFrame) -> DataFrame:
    """Explode `readable` results into one row per video, with integer counts and defaults for optional fields."""
    return _cast_video_fields(
        chunks.where("readable").select(
            "*", F.posexplode("videos").alias("sheet_pos", "video")
        )
    )


def _cast_video_fields(exploded: DataFrame) -> DataFrame:
    videos = exploded.selectExpr(
        *SAVE_ORDER, "first_pos + sheet_pos AS list_pos", "channel_handle", "video.*"
    )
    return videos.withColumns(
        {
            **{name: read_count(name) for name in COUNT_FIELDS},
            **{name: or_empty(name) for name in ("description", "thumbnail_url")},
            "tags": null_to_empty_array("tags"),
        }
    )


@cache
def _archive_name_columns() -> dict[str, Column]:
    return {
        "channel": F.lower("channel_handle"),
        "slug": channel_slug("channel_handle"),
        "_stamp": F.when(
            utc_time("extraction_date").isNotNull(),
            parse_local_timestamp("extraction_date"),
        ),
    }


def with_archive_names(results: DataFrame) -> DataFrame:
    """Add the archive's `channel`, `slug` and `file_name`.

    The file name uses the local timestamp in `extraction_date`, falling back to `saved_at` if that fails to parse
    (`used_fallback`).
    """
    named = results.withColumns(_archive_name_columns()).withColumns(
        {
            "file_name": archive_file_name("slug", F.coalesce("_stamp", "saved_at")),
            "used_fallback": F.isnull("_stamp"),
        }
    )
    return named.drop("_stamp")


def to_raw_rows(chunks: DataFrame, source: str = "service") -> DataFrame:
    """Convert chunks to raw extraction table rows: a few header fields, plus the full chunk as JSON in `raw_data`."""
    return chunks.select(
        "result_id",
        extraction_key("channel_handle", "saved_at").alias("extraction_key"),
        "channel_handle",
        "saved_at",
        F.zeroifnull("total_videos_requested").alias("total_videos_requested"),
        F.coalesce("total_videos_retrieved", "total_videos", "videos_count").alias(
            "total_videos_retrieved"
        ),
        "quota_status.daily_usage",
        F.to_json(F.struct(*RESULT_COLUMNS), JSON_OPTIONS).alias("raw_data"),
        F.lit(source).alias("data_source"),
        "first_pos",
        "n_sheets",
        "readable",
    )


def from_raw_rows(raw: DataFrame) -> DataFrame:
    """Parse raw extraction table rows into chunks. The generator stops downstream filters from re-parsing the JSON."""
    chunk = F.from_json("raw_data", TABLE_SCHEMAS["service_extractions"], JSON_OPTIONS)
    return raw.select(
        "first_pos", "n_sheets", "readable", F.inline_outer(F.array(chunk))
    )


def reassemble_raw_rows(raw: DataFrame) -> DataFrame:
    """Return the raw table with one row per result. Only multi-chunk results are parsed and reassembled."""
    multi_chunk = raw.where("n_sheets > 1")
    result_json = F.to_json(F.struct(*RESULT_COLUMNS), JSON_OPTIONS).alias("raw_data")
    payloads = reassemble_results(from_raw_rows(multi_chunk)).select(
        "result_id", result_json
    )
    reassembled = (
        get_first_chunks(multi_chunk).drop("raw_data").join(payloads, "result_id")
    )
    return (
        raw.where("n_sheets = 1").unionByName(reassembled).drop("first_pos", "n_sheets")
    )
