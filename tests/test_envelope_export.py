"""Tests that the feed export shuffles each record once and writes compact output. All records are synthetic."""

import gzip
import json
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelhouse.operators import envelopes
from reelhouse.operators.skew import HOT_KEY_SETTING
from reelhouse.plans import ingest
from reelhouse.session import (
    TASK_ROWS_SETTING,
    shuffle_partitions,
    sized_for,
    temporary_settings,
)
from tests.helpers import (
    sorted_column_values,
    to_dicts,
    make_input_df,
    march_datetime,
    record,
)
from tests.test_plans import steps


def test_writes_envelopes_as_gzipped_json_with_one_shuffle(
    spark, warehouse, monkeypatch
):
    shuffle_counts = []
    original_save = DataFrameWriter.save

    def save_spy(writer, *args, **kwargs):
        shuffle_counts.append(steps(writer._df).count("Exchange"))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    title = ' "Füße"\n'
    records = [
        record(n, "a", n, march_datetime(1 + n % 10, n % 24), title=title)
        for n in range(200)
    ]
    assert sorted_column_values(
        ingest.export_feed(
            warehouse, make_input_df(spark, "video_snapshots", *records * 2)
        ),
        "total_videos",
    ) == ([1] * 200)
    assert shuffle_counts == [1]

    files = list(Path(warehouse.path(ingest.FEED_ENVELOPES_TABLE)).rglob("part-*"))
    assert len(files) < 10 + shuffle_partitions(spark)
    exported_rows = [
        json.loads(line)
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert sorted_column_values(exported_rows, "extraction_id") == list(range(200))
    assert {
        video["title"] for envelope in exported_rows for video in envelope["videos"]
    } == {title}


def test_includes_uncompressed_files_from_earlier_exports(spark, warehouse):
    first = record(1, "a", 5, march_datetime(1))
    second = record(2, "a", 6, march_datetime(1))
    uncompressed_table = warehouse.daily(
        ingest.FEED_ENVELOPES_TABLE, "extracted_at", file_format="json"
    )
    uncompressed_table.append(
        envelopes.nest_feed(make_input_df(spark, "video_snapshots", first))
    )
    exported_df = ingest.export_feed(
        warehouse, make_input_df(spark, "video_snapshots", first, second)
    )
    assert sorted_column_values(exported_df, "extraction_id") == [1, 2]


def test_reassembles_single_and_multi_chunk_envelopes(spark, splitting):
    positions_by_extraction = {1: [0, 1], 2: [-1, 0, 1, 2, 7], 3: [4]}
    records = [
        record(n, str(pos), 5, march_datetime(n), list_pos=pos)
        for n, positions in positions_by_extraction.items()
        for pos in positions
    ]
    feed_df = make_input_df(spark, "video_snapshots", *records, *[records[3]] * 50)
    reassembled_rows = to_dicts(
        envelopes.reassemble_envelopes(envelopes.nest_feed(feed_df, 2))
    )
    actual = [
        (row["extraction_id"], [int(video["video_id"]) for video in row["videos"]])
        for row in reassembled_rows
    ]
    assert sorted(actual) == list(positions_by_extraction.items())
    assert sorted_column_values(reassembled_rows, "total_videos") == [1, 2, 5]


def test_scans_feed_twice_and_envelopes_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    feed_df = make_input_df(
        spark,
        "video_snapshots",
        *[record(n, "a", n, march_datetime(1 + n % 10)) for n in range(100)]
    )
    with temporary_settings(spark, {TASK_ROWS_SETTING: "20"}):
        exported_df = ingest.export_feed(
            warehouse, feed_df.where(count_row.asNondeterministic()("extraction_id"))
        )
    assert rows_read.value == 2 * 100
    assert steps(exported_df).count("Scan") == 1 and "Exchange" not in steps(
        exported_df
    )
    assert sorted_column_values(exported_df, "extraction_id") == list(range(100))


def test_partitions_stay_balanced_with_date_skew_and_many_duplicates(spark):
    records = [
        record(n, "a", n, march_datetime(5 if n % 2 else 1 + n % 9))
        for n in range(2000)
    ]
    feed_df = make_input_df(spark, "video_snapshots", *records, *[records[0]] * 2000)
    with temporary_settings(spark, {TASK_ROWS_SETTING: "200", HOT_KEY_SETTING: "100"}):
        nested_df = envelopes.nest_feed(feed_df)
        rows = to_dicts(
            nested_df.select("total_videos", F.spark_partition_id().alias("task"))
        )
    assert sorted_column_values(rows, "total_videos") == [1] * 2000
    assert max(Counter(sorted_column_values(rows, "task")).values()) < 1.25 * 200


def test_reassembles_envelopes_chunked_by_earlier_export(spark, warehouse):
    next_chunk_pos = envelopes.RECORDS_PER_CHUNK
    chunked_records = [
        record(n, str(pos), 5, march_datetime(n), list_pos=pos)
        for n in (1, 2)
        for pos in (0, next_chunk_pos)
    ]
    ingest.export_feed(
        warehouse, make_input_df(spark, "video_snapshots", *chunked_records)
    )
    later_df = make_input_df(
        spark,
        "video_snapshots",
        record(3, "a", 5, march_datetime(1)),
        record(4, "b", 5, march_datetime(3)),
    )
    for feed_df in (later_df, later_df, later_df.limit(0)):
        exported_df = ingest.export_feed(warehouse, feed_df).select(
            "extraction_id", "videos.video_id"
        )
        assert sorted(exported_df.collect()) == [
            (1, ["0", str(next_chunk_pos)]),
            (2, ["0", str(next_chunk_pos)]),
            (3, ["a"]),
            (4, ["b"]),
        ]


def test_export_preserves_null_keys_strings_and_timestamps(spark, warehouse):
    records = [
        record(1, None, 5, march_datetime(1), title=None),
        record(1, None, 5, march_datetime(1), title="", list_pos=1),
        record(2, "a", 5, None),
        record(None, "b", 5, march_datetime(2), channel_handle=None),
        record(3, "c", 5, march_datetime(3), list_pos=None),
        record(4, "d", 5, march_datetime(4), list_pos=-(2**31)),
        record(4, "d", 5, march_datetime(4), list_pos=2**31 - 1),
    ]
    with temporary_settings(spark, {TASK_ROWS_SETTING: "2"}):
        exported_rows = to_dicts(
            ingest.export_feed(
                warehouse, make_input_df(spark, "video_snapshots", *records * 2)
            )
        )
    assert len(exported_rows) == 5
    assert {
        row["extraction_id"]: [
            (video["video_id"], video["title"]) for video in row["videos"]
        ]
        for row in exported_rows
    } == {
        1: [(None, None), (None, "")],
        2: [("a", "Plain")],
        None: [("b", "Plain")],
        3: [("c", "Plain")],
        4: [("d", "Plain")] * 2,
    }


def test_sized_for_scales_shuffle_partitions_and_restores_config(spark):
    with temporary_settings(spark, {TASK_ROWS_SETTING: "10"}):
        original_conf = spark.conf.getAll
        default_partitions = shuffle_partitions(spark)
        for row_count, expected_partitions in (
            (0, default_partitions),
            (10, default_partitions),
            (5000, 500),
        ):
            with sized_for(spark.range(row_count)):
                assert shuffle_partitions(spark) == expected_partitions
            assert spark.conf.getAll == original_conf
