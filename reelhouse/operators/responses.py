"""Flatten the API's nested detail responses into video records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.counts import read_count
from reelhouse.functions.text import or_empty, null_to_empty_array
from reelhouse.operators.keyed import latest, deduplicate_by_key
from reelhouse.operators.paging import Listing
from reelhouse.schemas import COUNT_FIELDS, RAW_FIELDS, SERVICE_FIELDS

# Maximum description length (in code points) and number of tags in a service record.
COMPACT_DESCRIPTION_LENGTH = 500
COMPACT_TAGS = 10

ITEM_KEY = ("response_id", "item_pos", "request_id")


def items(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and explode them into one row per `item`."""
    return _explode_items(deduplicate_by_key(responses, ["response_id"]))


def _explode_items(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id",
        "request_id",
        F.posexplode("video_items").alias("item_pos", "item"),
    )


def _passthrough_columns() -> dict[str, Column]:
    return {
        "video_id": F.col("item.id"),
        "duration": F.col("item.content_details.duration"),
        **{
            name: F.col(f"item.snippet.{name}")
            for name in ("title", "published_at", "channel_id", "channel_title")
        },
    }


def full_record_columns() -> list[Column]:
    """Project an `item` to the scheduled extraction's schema: fifteen fields, integer counts, the `high` thumbnail."""
    optional_fields = (
        "description",
        "category_id",
        "default_language",
        "default_audio_language",
    )
    fields = {
        **_passthrough_columns(),
        **{name: or_empty(f"item.snippet.{name}") for name in optional_fields},
        **{name: read_count(f"item.statistics.{name}") for name in COUNT_FIELDS},
        "tags": null_to_empty_array("item.snippet.tags"),
        "thumbnail_url": or_empty("item.snippet.thumbnails.high.url"),
    }
    return [fields[name].alias(name) for name in RAW_FIELDS]


def compact_record_columns() -> list[Column]:
    """Project an `item` to the service's schema: ten fields, string counts, truncated description and tags."""
    fields = {
        **_passthrough_columns(),
        **{
            name: F.coalesce(f"item.statistics.{name}", F.lit("0"))
            for name in COUNT_FIELDS
        },
        "description": or_empty(
            F.substring("item.snippet.description", 1, COMPACT_DESCRIPTION_LENGTH)
        ),
        "tags": null_to_empty_array(F.slice("item.snippet.tags", 1, COMPACT_TAGS)),
        "thumbnail_url": or_empty("item.snippet.thumbnails.medium.url"),
    }
    return [fields[name].alias(name) for name in SERVICE_FIELDS]


def with_items(listing: Listing, responses: DataFrame) -> DataFrame:
    """Join each listed ID to the latest `item` returned for it in the same request, and renumber the matched rows."""
    returned_items = (
        _explode_items(responses)
        .selectExpr("*", "item.id AS video_id")
        .where("video_id IS NOT NULL")
    )
    latest_items = latest(
        returned_items, ["request_id", "video_id"], ["response_id", "item_pos"]
    )
    return listing.with_rows(
        listing.rows.join(latest_items, ["request_id", "video_id"])
    ).numbered()


def unavailable_videos(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Find videos that a request listed but got no details for, with first missed, last missed and last returned times."""
    listed = pages.selectExpr(
        "request_id", "explode(video_ids) AS video_id", "fetched_at AS listed_at"
    )
    returned = responses.selectExpr(
        "request_id", "explode(video_items.id) AS video_id", "fetched_at AS returned_at"
    )
    per_request = (
        listed.unionByName(returned, allowMissingColumns=True)
        .where("video_id IS NOT NULL")
        .groupBy("video_id", "request_id")
        .agg(
            F.min("listed_at").alias("first_listed"),
            F.max("listed_at").alias("last_listed"),
            F.max("returned_at").alias("returned_at"),
        )
    )
    per_video = per_request.groupBy("video_id").agg(
        F.expr("count(first_listed) AS listed_requests"),
        F.expr("count_if(returned_at IS NULL) AS missed_requests"),
        F.expr(
            "min(first_listed) FILTER (WHERE returned_at IS NULL) AS first_missed_at"
        ),
        F.expr("max(last_listed) FILTER (WHERE returned_at IS NULL) AS last_missed_at"),
        F.expr("max(returned_at) AS last_returned_at"),
    )
    return per_video.where("missed_requests > 0")
