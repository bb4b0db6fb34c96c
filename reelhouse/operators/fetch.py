"""Build the results of scheduled and on-demand requests from their fetched pages and API responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.counts import try_bigint_sum, decimal_array_sum
from reelhouse.functions.names import snapshot_file_name
from reelhouse.functions.text import null_to_empty_array
from reelhouse.functions.timestamps import format_iso_timestamp
from reelhouse.operators import envelopes, paging, quota, responses, results
from reelhouse.operators.keyed import union_by_name
from reelhouse.operators.skew import HotKeys
from reelhouse.schemas import RESULT_COLUMNS, SERVICE_FIELDS, UNPAGINATED_FIELDS
from reelhouse.scratch import materialize
from reelhouse.session import run_in_parallel


def build_scheduled_extractions(
    requests: DataFrame,
    pages: DataFrame,
    details: DataFrame,
    chunk_size: int = envelopes.RECORDS_PER_CHUNK,
) -> DataFrame:
    """Build each scheduled request's snapshot as chunks of videos (one empty chunk if it has none).

    `status` is NOT_FOUND for an unknown channel, FAILED if a page is missing before enough videos were found,
    and otherwise SAVED. `quota_used` counts the channel lookup, the pages, and a detail call per page with ids.
    The videos are not materialized here, so materialize the result if it is read more than once.
    """
    scheduled = requests.where("origin = 'schedule'").selectExpr(
        "request_id",
        "channel_handle",
        "requested_at",
        "uploads_playlist_id",
        f"coalesce(nullif(max_results, 0), {paging.SCHEDULE_DEFAULT_VIDEOS}) AS wanted",
    )
    request_limits = scheduled.where("uploads_playlist_id IS NOT NULL").select(
        "request_id", "wanted"
    )
    chains = paging.resolve_page_chains(pages, stop_after_empty=True)
    exceeds_chunk_size = F.col("wanted") > chunk_size
    reachable_pages, all_single_chunk = run_in_parallel(
        requests.sparkSession,
        partial(materialize, chains.rows.join(request_limits, "request_id")),
        request_limits.where(exceeds_chunk_size).isEmpty,
    )
    chains = chains.with_rows(reachable_pages)
    paging_stats = chains.rows.groupBy("request_id").agg(
        F.expr("1 + count(*) + count_if(array_size(video_ids) > 0) AS quota_used"),
        F.expr("bool_or(dangling) AS dangling"),
    )
    request_stats = scheduled.join(paging_stats, "request_id", "left")
    total = F.size("videos").cast("bigint")
    if not all_single_chunk:
        # A multi-chunk request's total can't be derived from a single chunk, so count it from the ids alone.
        counts = (
            _get_requested_items(
                chains.with_rows(reachable_pages.where(exceeds_chunk_size)), details
            )
            .groupBy("request_id")
            .count()
        )
        request_stats = request_stats.join(materialize(counts), "request_id", "left")
        total = F.coalesce("count", total)
    records = _get_requested_items(chains, details).select(
        "request_id", "list_pos", *responses.full_record_columns()
    )
    chunks = envelopes.chunk_records(records, ["request_id"], chunk_size)
    return _with_status(
        _join_chunks(request_stats, chunks, chains.hot).withColumn(
            "total_videos", total
        ),
        chunk_size,
    )


def _get_requested_items(chains: paging.Listing, details: DataFrame) -> DataFrame:
    return responses.with_items(chains.ids(), details).where("list_pos < wanted")


def _join_chunks(
    requests: DataFrame, chunks: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join requests to their chunks, one row per chunk. A request without videos gets one empty chunk."""
    if hot_keys:
        # Spark can't split skewed partitions on the right side of a left join, so left-join only the first chunks.
        chunks = materialize(chunks)
        first_chunks = requests.join(chunks.where("sheet_no = 0"), "request_id", "left")
        joined = first_chunks.unionByName(
            chunks.where("sheet_no > 0").join(requests, "request_id")
        )
    else:
        joined = requests.join(chunks, "request_id", "left")
    return joined.withColumns(
        {"sheet_no": F.zeroifnull("sheet_no"), "videos": null_to_empty_array("videos")}
    )


def _with_status(chunks: DataFrame, chunk_size: int) -> DataFrame:
    """Add the request-level chunk count and status to each chunk."""
    return chunks.selectExpr(
        "request_id AS extraction_id",
        "channel_handle",
        "requested_at AS extracted_at",
        "sheet_no",
        f"greatest(ceil(total_videos / {chunk_size}), 1) AS n_sheets",
        """CASE WHEN uploads_playlist_id IS NULL THEN 'NOT_FOUND'
                WHEN coalesce(dangling, true) AND total_videos < wanted THEN 'FAILED' ELSE 'SAVED' END AS status""",
        "total_videos",
        "coalesce(quota_used, 1) AS quota_used",
        "videos",
    )


def summarize_extractions(extractions: DataFrame) -> DataFrame:
    """Return one row per request with its status and, if saved, its snapshot's file name, video ids and totals."""
    views = decimal_array_sum(F.col("videos.view_count").cast("array<bigint>"))
    totals = extractions.groupBy(*envelopes.EXTRACTION_KEY, "status", "quota_used").agg(
        envelopes.concat_chunks("videos.video_id").alias("video_ids"),
        try_bigint_sum(views).alias("total_views"),
    )
    snapshot = F.struct(
        snapshot_file_name("channel_handle", "extracted_at").alias("file_name"),
        "video_ids",
        F.array_size("video_ids").cast("bigint").alias("total_videos"),
        "total_views",
        "quota_used",
    )
    summaries = totals.withColumn(
        "snapshot", F.when(F.col("status") == "SAVED", snapshot)
    )
    return summaries.selectExpr("extraction_id AS request_id", "status", "snapshot.*")


def get_unpaginated_videos(
    requests: DataFrame, pages: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the seven-field records for unpaginated service requests, covering exactly the first page."""
    unpaginated = requests.where("origin = 'service' AND NOT use_pagination")
    items = responses.with_items(
        paging.get_first_pages(unpaginated, pages).ids(), details
    )
    records = items.select(
        "request_id", "list_pos", *responses.compact_record_columns()
    )
    return records.join(unpaginated, "request_id").select(
        "request_id", "list_pos", "channel_handle", *UNPAGINATED_FIELDS
    )


def build_service_responses(
    requests: DataFrame,
    pages: DataFrame,
    details: DataFrame,
    api_calls: DataFrame,
    chunk_size: int = envelopes.RECORDS_PER_CHUNK,
) -> DataFrame:
    """Build each service request's result chunks (one if it has no videos), with its `http_status` and options.

    429 means the account had insufficient quota for the smallest fetch, 400 that a paginated fetch listed no ids,
    and 500 that an unpaginated fetch found no first page.
    """
    service_requests = requests.where("origin = 'service'").fillna(
        True, ["use_pagination", "save_to_file", "save_to_store"]
    )
    ids, requests_with_usage = run_in_parallel(
        requests.sparkSession,
        partial(_list_service_video_ids, service_requests, pages),
        partial(quota.with_usage_before, service_requests, api_calls),
    )
    answered = ids.rows.selectExpr("request_id", "true AS answered").distinct()
    status = F.expr(
        f"""CASE WHEN used_before + {quota.MIN_FETCH_COST} > {quota.DAILY_LIMIT} THEN 429
                             WHEN answered THEN 200 WHEN use_pagination THEN 400 ELSE 500 END"""
    )
    requests_with_status = requests_with_usage.join(
        answered, "request_id", "left"
    ).withColumn("http_status", status)
    chunks = (
        _join_chunks(
            requests_with_status,
            _build_service_chunks(ids, details, chunk_size),
            ids.hot,
        )
        .where("http_status = 200 OR sheet_no = 0")
        .withColumn("videos", F.expr("if(http_status = 200, videos, array())"))
        .withColumn("first_pos", F.expr(f"int(sheet_no * {chunk_size})"))
        .withColumnsRenamed({"request_id": "result_id", "requested_at": "saved_at"})
    )
    return _with_result_header(results.with_totals(materialize(chunks)))


def _list_service_video_ids(asked: DataFrame, pages: DataFrame) -> paging.Listing:
    """List ids for paginated and unpaginated requests. An empty unpaginated page is a valid response with a null id."""
    paginated = paging.list_video_ids(asked.where("use_pagination"), pages)
    unpaginated = paging.get_first_pages(
        asked.where("NOT use_pagination"), pages
    ).rows.select(
        "request_id",
        "page_no",
        F.posexplode_outer("video_ids").alias("page_pos", "video_id"),
    )
    return paginated.with_rows(
        materialize(
            union_by_name(
                paginated.rows.withColumn("paginated", F.lit(True)), unpaginated
            )
        )
    )


def _build_service_chunks(
    ids: paging.Listing, details: DataFrame, chunk_size: int
) -> DataFrame:
    """Group each request's videos into chunks of at most `chunk_size`. Unpaginated requests populate seven fields."""
    items = responses.with_items(ids, details)
    records = items.select(
        "request_id", "list_pos", "paginated", *responses.compact_record_columns()
    )
    fields = [
        name if name in UNPAGINATED_FIELDS else f"if(paginated, {name}, NULL) AS {name}"
        for name in SERVICE_FIELDS
    ]
    return envelopes.chunk_records(
        records, ["request_id"], chunk_size, video=F.struct(*map(F.expr, fields))
    )


def _with_result_header(chunks: DataFrame) -> DataFrame:
    """Add the result header: requested and retrieved counts and quota status if paginated, otherwise just the total."""
    quota_status = f"""struct(string(date(saved_at)) AS usage_date, used_before AS daily_usage,
                              {quota.DAILY_LIMIT}L AS daily_limit, bigint(NULL) AS total_usage)"""
    is_paginated = F.col("use_pagination")
    requested_count = F.coalesce(
        "max_results", F.lit(paging.SERVICE_DEFAULT_VIDEOS)
    ).cast("bigint")
    chunks_with_header = chunks.withColumns(
        {
            "extraction_date": format_iso_timestamp("saved_at"),
            "total_videos_requested": F.when(is_paginated, requested_count),
            "total_videos_retrieved": F.when(is_paginated, F.col("videos_count")),
            "total_videos": F.when(~is_paginated, F.col("videos_count")),
            "quota_status": F.when(is_paginated, F.expr(quota_status)),
        }
    )
    return chunks_with_header.select(
        "http_status",
        "save_to_file",
        "save_to_store",
        *RESULT_COLUMNS,
        "first_pos",
        "n_sheets",
        "videos_count",
        "readable",
        "statistics",
    )
