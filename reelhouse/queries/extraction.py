"""Queries that turn API pages and responses into video id lists, records and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import fetch, paging, responses
from reelhouse.plans import ingest
from reelhouse.sources import api
from reelhouse.sources.inputs import read_fetches, read_input
from reelhouse.sources.warehouse import Warehouse


def _list_video_ids(spark: SparkSession, data_dir: str) -> paging.Listing:
    requests = read_input(spark, data_dir, "fetch_requests")
    return paging.list_video_ids(
        requests, read_input(spark, data_dir, "playlist_pages")
    )


def playlist_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's video ids in page order, up to its requested limit.

    Pages may be fetched twice, out of order or in a cycle, so the listing must be reconstructed from the page tokens.
    """
    return _list_video_ids(spark, data_dir).rows.drop("page_pos")


def video_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each request's video ids into comma-separated batches of 50 for the detail calls.

    A detail call costs the same for one id as for 50, so full batches save quota.
    """
    return paging.batch_video_ids(_list_video_ids(spark, data_dir))


def flatten_items_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each detail response item into the 15-field record used by the scheduled extraction."""
    items = responses.items(read_input(spark, data_dir, "video_responses"))
    return items.select(*responses.ITEM_KEY, *responses.full_record_columns())


def flatten_items_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each detail response item into the 10-field record used by the service."""
    items = responses.items(read_input(spark, data_dir, "video_responses"))
    return items.select(*responses.ITEM_KEY, *responses.compact_record_columns())


def legacy_channel_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-field records for unpaginated service requests.

    Legacy clients still send these single-page requests, which have no quota check.
    """
    return fetch.get_unpaginated_videos(*read_fetches(spark, data_dir))


def unavailable_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that were listed but returned no details, such as private or deleted ones.

    These videos drop out of snapshots without an error, so their core rows silently go stale.
    """
    pages = read_input(spark, data_dir, "playlist_pages")
    return responses.unavailable_videos(
        pages, read_input(spark, data_dir, "video_responses")
    )


def extract_channel_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a JSON snapshot for each scheduled request and return one row per request with its outcome.

    Snapshots preserve the data returned by the API, so loads can be rerun without using more quota.
    """
    return ingest.extract_snapshots(
        Warehouse.scratch(spark), *read_fetches(spark, data_dir)
    )


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the scheduled snapshots, then return the staging table with each row's action.

    This is the first job of the day. If it fails after landing, a retry only needs to run the load.
    """
    warehouse = Warehouse.scratch(spark).adopt(data_dir, "staging_videos")
    return ingest.ingest(warehouse, *read_fetches(spark, data_dir)).rows


def live_api_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request against recorded API responses and return its status, attempts, quota units and videos.

    This runs the `fetch` job's retry, pagination and quota limit logic without network calls or retry delays.
    """
    tables = [
        read_input(spark, data_dir, name)
        for name in ("fetch_requests", "api_calls", "api_answers")
    ]
    return api.fetch_channels(*tables, api.RetryPolicy(delay_seconds=0)).outcomes()
