"""Tests that deduplication is exact and does not shuffle unique records. All records are synthetic."""

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import copies
from reelhouse.plans import gated
from reelhouse.session import create_local_df
from tests.helpers import (
    assert_same_rows,
    sorted_column_values,
    make_input_df,
    march_datetime,
    record,
)


@pytest.mark.parametrize("mark_rows", [1, copies._MARK_ROWS])
def test_keeps_one_row_per_key_despite_hash_collisions(spark, monkeypatch, mark_rows):
    monkeypatch.setattr(copies, "_MARK_ROWS", mark_rows)
    rows = [
        {"a": a, "b": b, "text": f"{a} {b}"}
        for a in (None, *range(20))
        for b in (None, *range(20))
    ]
    duplicated_df = create_local_df(
        spark, rows + rows[::10] * 3, "a bigint, b int, text string"
    )
    assert_same_rows(copies.drop_sparse_duplicates(duplicated_df, ["a", "b"]), rows)


def test_screening_does_not_shuffle_or_sort_unique_records(spark, warehouse, tmp_path):
    ids = [n * 37 % 101 for n in range(101)]
    records = [
        record(n, "a" if n % 10 else "", 5, march_datetime(1))
        for n in [*ids, 501, 501, 510, 510]
    ]
    make_input_df(spark, "video_snapshots", *records).coalesce(1).write.parquet(
        str(tmp_path / "feed")
    )
    quarantined_df = gated.screen_feed(
        warehouse, spark.read.parquet(str(tmp_path / "feed"))
    )
    assert sorted_column_values(quarantined_df, "extraction_id") == [
        *range(0, 101, 10),
        510,
    ]

    accepted_df = warehouse.table("screened_records").read_parts([gated.ACCEPTED])
    ids_in_row_order = F.sort_array(
        F.collect_list(F.struct("_metadata.row_index", "extraction_id"))
    )["extraction_id"]
    ids_by_file_df = accepted_df.groupBy("_metadata.file_path").agg(
        ids_in_row_order.alias("ids")
    )
    assert sorted_column_values(ids_by_file_df, "ids") == [
        [n for n in ids if n % 10],
        [501],
    ]
