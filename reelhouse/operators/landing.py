"""Landing folder reports and document-level standardization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.errors import EmptyInputError
from reelhouse.functions.counts import try_bigint_array_sum
from reelhouse.functions.names import snapshot_channel, snapshot_day
from reelhouse.operators.keyed import latest
from reelhouse.operators.standardize import cast_raw_array
from reelhouse.schemas import RAW_FIELDS
from reelhouse.sources.snapshot_files import (
    STRING_PREFIX,
    parse_documents,
    parse_untyped_records,
)


def audit_files(files: DataFrame) -> DataFrame:
    """Parse each file's name and classify the file as MALFORMED, MISCOUNTED (header count mismatch), EMPTY or OK."""
    with_counts = parse_documents(files).selectExpr(
        "*",
        "try_cast(declared_total AS bigint) AS declared_videos",
        "bigint(array_size(videos)) AS actual_videos",
    )
    return with_counts.select(
        "file_name",
        snapshot_channel("file_name").alias("name_channel"),
        snapshot_day("file_name").alias("name_day"),
        F.expr("""CASE WHEN NOT well_formed THEN 'MALFORMED'
                       WHEN declared_total IS NOT NULL AND NOT declared_videos <=> actual_videos THEN 'MISCOUNTED'
                       WHEN actual_videos = 0 THEN 'EMPTY' ELSE 'OK' END AS status"""),
        "declared_videos",
        "actual_videos",
        F.expr(
            "bigint(array_size(array_compact(array_distinct(videos.video_id)))) AS distinct_ids"
        ),
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return each channel's file count and the content of its latest file by name. Other files are not parsed."""
    channel_files = files.withColumn("channel", snapshot_channel("file_name")).where(
        "channel IS NOT NULL"
    )
    latest_documents = parse_documents(
        latest(channel_files, ["channel"], ["file_name"])
    ).selectExpr(
        "channel",
        "file_name",
        "modified_at",
        "extraction_date",
        "videos.video_id AS video_ids",
    )
    return (
        channel_files.groupBy("channel")
        .agg(F.count("*").alias("files"))
        .join(latest_documents, "channel")
    )


def get_latest_channel_file(files: DataFrame, channel: str) -> DataFrame:
    """Return a channel's latest file as a parsed document. Raise `EmptyInputError` if the channel has no files."""
    file_name = (
        files.where(snapshot_channel("file_name") == channel)
        .agg(F.max("file_name"))
        .first()[0]
    )
    if file_name is None:
        raise EmptyInputError(f"no snapshot file for channel {channel}")
    return parse_documents(files.where(F.col("file_name") == file_name))


def profile_field_types(files: DataFrame) -> DataFrame:
    """Profile schema drift: record count, file count and first-seen time per field and JSON type (or `missing`)."""
    # For duplicate fields in a record, use the last value. The JSON type is inferred from its first character.
    records = parse_untyped_records(files).selectExpr(
        "file_name",
        "modified_at",
        "reverse(names) AS names",
        "reverse(transform(values, value -> left(value, 1))) AS initials",
    )
    fields = records.withColumn(
        "field", F.explode_outer(F.array_union("names", F.lit(list(RAW_FIELDS))))
    )
    json_type = F.expr(f"""if(
        array_contains(names, field),
        CASE coalesce(get(initials, int(array_position(names, field)) - 1), 'n')
            WHEN '{STRING_PREFIX}' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            WHEN '[' THEN 'array' WHEN '{{' THEN 'object' ELSE 'number' END,
        'missing')""")
    counts_per_file = fields.groupBy(
        "field", json_type.alias("json_type"), "file_name", "modified_at"
    ).count()
    return counts_per_file.groupBy("field", "json_type").agg(
        F.sum("count").alias("records"),
        F.count("*").alias("files"),
        F.min("modified_at").alias("first_seen_at"),
    )


def standardize_documents(documents: DataFrame) -> DataFrame:
    """Standardize each document without a shuffle. Any unparseable count marks the whole document as FAILED."""
    typed_documents = documents.withColumn("videos", cast_raw_array("videos"))
    return typed_documents.selectExpr(
        "file_name",
        "channel_handle",
        "extraction_date",
        """CASE WHEN NOT well_formed THEN 'MALFORMED'
                WHEN exists(videos, v -> v.view_count IS NULL OR v.like_count IS NULL OR v.comment_count IS NULL)
                THEN 'FAILED' ELSE 'OK' END AS status""",
        "bigint(array_size(videos)) AS total_videos",
        "videos",
    )


def summarize_documents(standardized: DataFrame) -> DataFrame:
    """Return the video IDs, titles, content types and total duration of each standardized document."""
    return standardized.select(
        "file_name",
        "channel_handle",
        "extraction_date",
        "status",
        "total_videos",
        F.col("videos.video_id").alias("video_ids"),
        F.col("videos.title").alias("titles"),
        F.col("videos.content_type").alias("content_types"),
        try_bigint_array_sum("videos.duration_seconds").alias("total_seconds"),
    )
