"""Test operators on a single very large group, using default settings and inputs with known expected results."""

from pyspark.sql import functions as F

from reelhouse.operators import paging, quota
from reelhouse.plans import ingest
from tests.helpers import to_dicts, make_input_df, march_datetime, record


def test_pagination_handles_long_chain_ending_in_cycle(spark):
    num_pages = 5 * paging.MAX_PAGES_IN_ROW
    pages_df = spark.range(num_pages).selectExpr(
        "-id AS page_fetch_id",
        "1L AS request_id",
        "string(nullif(id, 0)) AS page_token",
        f"string(if(id + 1 < {num_pages}, id + 1, 7)) AS next_page_token",
        "array(string(2 * id), string(2 * id + 1)) AS video_ids",
    )
    request = {
        "request_id": 1,
        "origin": "service",
        "max_results": 10**6,
        "uploads_playlist_id": "uploads",
    }
    listing = paging.list_video_ids(
        make_input_df(spark, "fetch_requests", request), pages_df
    )
    assert listing.hot
    actual = sorted(
        (row.list_pos, row.page_no, row.video_id) for row in listing.rows.collect()
    )
    assert actual == [
        (position, position // 2 + 1, str(position))
        for position in range(2 * num_pages)
    ]


def test_admission_enforces_limit_when_calls_far_exceed_quota(spark):
    """The quota admits 3,333 three-unit calls, leaving room for only the first one-unit call."""
    calls_df = spark.range(60_000).selectExpr(
        "id AS call_id",
        "1 AS attempt",
        "1L AS account_id",
        "TIMESTAMP_NTZ'2025-03-01' AS called_at",
        "'videos' AS endpoint",
        "if(id < 50000, 3, 1) AS n_requests",
    )
    decisions = quota.admit_calls(calls_df).toArrow().to_pylist()
    assert (
        len(decisions) == 60_000
        and max(row["used_before"] for row in decisions) == quota.DAILY_LIMIT
    )
    assert sorted(row["call_id"] for row in decisions if row["admitted"]) == [
        *range(3333),
        50_000,
    ]


def test_high_volume_admission_with_refunds_matches_sequential_reference(spark):
    calls_df = spark.range(400_000).selectExpr(
        "id AS call_id",
        "1 AS attempt",
        "1L AS account_id",
        "TIMESTAMP_NTZ'2025-03-01' AS called_at",
        "'videos' AS endpoint",
        "pmod(hash(id), 6) - 2 AS n_requests",
    )
    decisions = quota.admit_calls(calls_df).toArrow().sort_by("call_id")
    used_units = 0
    assert decisions["call_id"].to_pylist() == list(range(400_000))
    for cost, *decision in zip(
        *(decisions[name].to_pylist() for name in ("cost", "used_before", "admitted"))
    ):
        assert decision == [used_units, used_units + cost <= quota.DAILY_LIMIT]
        used_units += cost * decision[1]


def test_large_extraction_is_stored_in_bounded_chunks_and_read_as_one_envelope(
    spark, warehouse
):
    single_record_df = make_input_df(
        spark, "video_snapshots", record(1, "a", 5, march_datetime(1))
    )
    feed_df = single_record_df.withColumn(
        "list_pos", F.explode(F.sequence(F.lit(24_999), F.lit(0)))
    )
    ingest.export_feed(
        warehouse,
        feed_df.union(feed_df).withColumn("video_id", F.col("list_pos").cast("string")),
    )
    chunks_df = ingest.envelope_table(warehouse, ingest.FEED_ENVELOPES_TABLE).read()
    assert sorted(
        chunks_df.selectExpr(
            "sheet_no", "n_sheets", "total_videos", "size(videos)"
        ).collect()
    ) == [(0, 3, 25_000, 10_000), (1, 3, 25_000, 10_000), (2, 3, 25_000, 5_000)]
    (envelope,) = to_dicts(
        ingest.find_envelopes(
            warehouse,
            "Chan",
            march_datetime(1).date(),
            name=ingest.FEED_ENVELOPES_TABLE,
        )
    )
    assert envelope["total_videos"] == 25_000
    assert [video["video_id"] for video in envelope["videos"]] == [
        str(position) for position in range(25_000)
    ]
