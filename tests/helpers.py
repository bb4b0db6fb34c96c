"""Helpers for building small test tables and comparing results regardless of row order."""

import json
from collections import Counter
from datetime import datetime
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.operators.skew import HOT_KEY_SETTING
from reelhouse.schemas import TABLE_SCHEMAS
from reelhouse.session import create_local_df
from reelhouse.sources.tables import Table

# Lower the hot-key threshold so that even small test datasets exercise the skew-handling plans.
LOW_HOT_KEY_THRESHOLD_CONF = {HOT_KEY_SETTING: "3"}


def write_tables(folder, tables):
    """Write all input tables to a folder as Parquet. Omitted tables are empty and omitted fields are null."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


@cache
def read_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def make_input_df(spark, table_name, *rows):
    """Create a DataFrame with an input table's schema. Omitted fields are null."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[table_name])


def video(video_id, views=10, **fields):
    """Build a raw video record whose defaults pass all validation checks."""
    return {
        "video_id": video_id,
        "title": "Plain",
        "published_at": "2025-01-01T00:00:00Z",
        "duration": "PT5M",
        "view_count": str(views),
        "like_count": "1",
        "comment_count": "0",
        "channel_handle": "Chan",
        **fields,
    }


def record(extraction_id, video_id, views, extracted_at, landed_at=None, **fields):
    """Build a feed row: a raw video record with extraction metadata."""
    timestamps = {"extracted_at": extracted_at, "landed_at": landed_at or extracted_at}
    return video(
        video_id,
        views,
        **{"extraction_id": extraction_id, "list_pos": 0, **timestamps, **fields},
    )


def march_datetime(day, hour=0, minute=0):
    return datetime(2025, 3, day, hour, minute)


def stage(warehouse, *videos):
    """Overwrite the warehouse's staging table with the given raw records."""
    rows = [{"ingested_at": march_datetime(1), **fields} for fields in videos]
    warehouse.staging.overwrite(make_input_df(warehouse.spark, "staging_videos", *rows))


def fail_next_commit(monkeypatch, table_name):
    """Make the next commit to a table fail, simulating a job crash just before the commit."""
    original_publish = Table.publish
    pending_failures = [True]

    def fail_once(table, *args, **kwargs):
        if (
            table.path.endswith(table_name)
            and pending_failures
            and pending_failures.pop()
        ):
            raise OSError("made-up outage")
        original_publish(table, *args, **kwargs)

    monkeypatch.setattr(Table, "publish", fail_once)


def distinct_tuples(rows, *columns):
    """Return the set of distinct value tuples in the given columns."""
    return {tuple(row[column] for column in columns) for row in to_dicts(rows)}


def to_dicts(rows):
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def sorted_column_values(rows, column):
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        (row[column] for row in to_dicts(rows)),
        key=lambda value: (value is not None, value),
    )


def assert_same_rows(actual, expected):
    def count_rows(rows):
        return Counter(
            json.dumps(
                {
                    name: f"{value + 0:.9e}" if isinstance(value, float) else value
                    for name, value in row.items()
                },
                sort_keys=True,
                default=repr,
            )
            for row in to_dicts(rows)
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert (
        not extra + missing
    ), f"{len(extra)} rows too many: {extra[:2]}\n{len(missing)} rows missing: {missing[:2]}"
