"""Scheduled extraction into a landing table of JSON envelopes, and incremental loading into staging."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.operators import envelopes, fetch
from reelhouse.operators.upsert import overwrite_staging_rows
from reelhouse.plans.loads import LoadResult, publish_upsert
from reelhouse.schemas import RAW_FIELDS
from reelhouse.scratch import materialize
from reelhouse.session import sized_for
from reelhouse.sources.tables import DailyTable
from reelhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LANDING_TABLE = "landing"
FEED_ENVELOPES_TABLE = "feed_envelopes"

_LANDING_VERSION_PROPERTY = "landing_version"


def envelope_table(warehouse: Warehouse, name: str = LANDING_TABLE) -> DailyTable:
    """Return an envelope table, partitioned by day and sorted by channel and extraction time.

    Files are gzipped UTF-8 JSON with one chunk per line.
    """
    return warehouse.daily(
        name,
        "extracted_at",
        schema=envelopes.ENVELOPE_SCHEMA,
        file_format="json",
        compression="gzip",
        sort_by=["channel_handle", "extracted_at"],
    )


def find_envelopes(
    warehouse: Warehouse,
    channel: str,
    day: date,
    last_day: date | None = None,
    name: str = LANDING_TABLE,
) -> DataFrame:
    """Return a channel's envelopes for a day or date range, one per extraction. Only matching partitions are read."""
    chunks = envelope_table(warehouse, name).read_days(day, last_day)
    return envelopes.reassemble_envelopes(
        chunks.where(F.col("channel_handle") == channel)
    )


def export_feed(
    warehouse: Warehouse, feed: DataFrame, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Append the feed's new extractions to `feed_envelopes`, and return all envelopes with the given video `fields`."""
    table = envelope_table(warehouse, FEED_ENVELOPES_TABLE)
    daily_stats = envelopes.collect_daily_feed_stats(feed)
    # An existing partition may contain multi-chunk envelopes from an earlier feed.
    single_chunk_days = {stats.day for stats in daily_stats if not stats.beyond} - set(
        table.parts
    )
    with sized_for(feed, sum(stats.rows for stats in daily_stats)):
        chunks = envelopes.nest_feed(feed, days=daily_stats)
        new_chunks = table.new_rows(chunks, envelopes.ENVELOPE_KEY, feed)
        # Chunks are already partitioned by time. Repartition only if a join with existing rows may have shuffled them.
        table.publish(table.draft_days(new_chunks, gather=new_chunks is not chunks))
    multi_chunk_candidates = table.read_parts(
        day for day in table.parts if day not in single_chunk_days
    )
    return envelopes.reassemble_envelopes(table.read(), fields, multi_chunk_candidates)


def export_staging(
    warehouse: Warehouse,
    output_dir: str,
    run_time: datetime,
    chunk_size: int = envelopes.RECORDS_PER_CHUNK,
) -> None:
    """Export staging to a new directory as Parquet bundles of snapshot files that another warehouse can load."""
    envelopes.staging_to_snapshots(
        warehouse.staging.read(), run_time, chunk_size
    ).write.parquet(output_dir)


def extract_snapshots(
    warehouse: Warehouse,
    requests: DataFrame,
    pages: DataFrame,
    details: DataFrame,
    channel: str | None = None,
    max_videos: int | None = None,
) -> DataFrame:
    """Write a snapshot to the landing table for each successful scheduled request, and return all request outcomes.

    `channel` restricts the job to one handle, and `max_videos` overrides each request's `max_results`. Snapshots
    already in the landing table are skipped.
    """
    if channel is not None:
        requests = requests.where(F.col("channel_handle") == channel)
    if max_videos is not None:
        requests = requests.withColumn("max_results", F.lit(max_videos))
    extractions = materialize(
        fetch.build_scheduled_extractions(requests, pages, details)
    )
    _append_to_landing(warehouse, requests, extractions)
    return fetch.summarize_extractions(extractions)


def _append_to_landing(
    warehouse: Warehouse, requests: DataFrame, extractions: DataFrame
) -> None:
    landing = envelope_table(warehouse)
    extraction_times = requests.selectExpr("requested_at AS extracted_at")
    saved = envelopes.with_header(
        extractions.where("status = 'SAVED'"), F.col("quota_used")
    )
    landing.append(landing.new_rows(saved, envelopes.ENVELOPE_KEY, extraction_times))


def load_landed(warehouse: Warehouse) -> LoadResult:
    """Incrementally upsert new envelopes from the landing table into staging.

    Staging records the last processed landing version, so the next run picks up any snapshots that an interrupted
    run did not load.
    """
    staging = warehouse.staging
    landing = envelope_table(warehouse)
    pending = landing.read_since(staging.notes.get(_LANDING_VERSION_PROPERTY, 0))
    observation = Observation()
    pending = pending.observe(
        observation, F.expr("zeroifnull(sum(size(videos))) AS records")
    )
    records = envelopes.explode_envelopes(pending).withColumnRenamed(
        "extracted_at", "ingested_at"
    )
    order_by = ["ingested_at", "extraction_id", "sheet_no", "sheet_pos"]
    merged = overwrite_staging_rows(staging.read_for_upsert(), records, order_by)
    result = publish_upsert(
        staging, merged, {_LANDING_VERSION_PROPERTY: landing.version}
    )
    # Spark prunes empty branches from the plan, along with their observed metrics.
    records_loaded = observation.get["records"] if result.upserted else 0
    log.info("loaded %d landed records", records_loaded)
    return LoadResult({**result.counts, "records_loaded": records_loaded}, result.rows)


def ingest(
    warehouse: Warehouse, requests: DataFrame, pages: DataFrame, details: DataFrame
) -> LoadResult:
    """Run the daily ingest: extract the scheduled requests to the landing table, then load it into staging."""
    _append_to_landing(
        warehouse, requests, fetch.build_scheduled_extractions(requests, pages, details)
    )
    return load_landed(warehouse)
