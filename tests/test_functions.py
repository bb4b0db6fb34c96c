"""Tests for column functions, using hand-checked values and fuzzing against a plain Python reference."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from reelhouse.functions import names, timestamps
from reelhouse.functions.counts import (
    try_bigint_sum,
    floor_divide,
    measured_count,
    read_count,
)
from reelhouse.functions.durations import duration_seconds
from reelhouse.functions.text import WHITE_SPACE, content_type, strip_white_space
from reelhouse.session import create_local_df
from tests import odd_tables
from tests.brute_force import values
from tests.helpers import to_dicts, distinct_tuples


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_local_df(
        spark, [{"value": value} for value in inputs], f"value {data_type}"
    ).repartition(2)
    return dict(
        distinct_tuples(df.withColumn("result", column_fn("value")), "value", "result")
    )


def generate_mutations(texts, alphabet, count=4000):
    """Return the non-empty input strings plus random variants with characters replaced, inserted or removed."""
    rng, texts = random.Random(0), [text for text in texts if text]
    for _ in range(count):
        text = rng.choice(texts)
        position = rng.randrange(len(text) + 1)
        texts.append(
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return set(texts)


def test_parses_durations(spark):
    expected = {
        "PT45S": 45,
        "PT1M30S": 90,
        "PT1H": 3600,
        "PT1H2M10S": 3730,
        "P1DT2H": 93_600,
        "P1W": 604_800,
        "PT1,5M": 90,
        "-PT1.5S": -1,
        "PT4.1M": 246,
        "PT0.01666666666666666666666666666667M": 1,
        f"PT0.{'9' * 60}S": 0,
        "P2M": 0,
        "PT": 0,
        "pt4m": 0,
        "123": 0,
        "": 0,
        None: 0,
        "P1000000000D": 0,
        "invalid": 0,
        "PT3M33S": 213,
        "PT2M": 120,
        "P0D": 0,
        "P999999999DT86399.5S": 86_400 * 10**9 - 1,
        "P999999999.5DT12H": 0,
    }
    assert evaluate(spark, duration_seconds, expected) == expected


def test_fuzzed_durations_match_reference(spark):
    texts = generate_mutations(odd_tables.DURATIONS, "0123456789.,PTHMSDWY-")
    assert evaluate(spark, duration_seconds, texts) == {
        text: values.seconds(text) for text in texts
    }


def test_normalizes_timestamps(spark):
    expected = {
        "2023-01-01T12:00:00+00:00": "2023-01-01T12:00:00Z",
        "2023-01-01T00:30:00+01:00": "2022-12-31T23:30:00Z",
        "2023-01-01 12:00": "2023-01-01T12:00:00Z",
        "2023-01-01": "2023-01-01T00:00:00Z",
        "2023-01-01T12:00:00,25": "2023-01-01T12:00:00.250000Z",
        "2023-01-01T12:00:00.000Z": "2023-01-01T12:00:00Z",
        "2023-02-30": "2023-02-30",
        "2023": "2023",
        "": "",
        None: None,
    }
    assert evaluate(spark, timestamps.normalized_time, expected) == expected


def test_fuzzed_timestamps_match_reference(spark):
    texts = generate_mutations(odd_tables.TIMES, "0123456789" * 4 + "TZ:+-., ")
    assert evaluate(spark, timestamps.normalized_time, texts) == {
        text: values.normalized(text) for text in texts
    }
    assert evaluate(spark, timestamps.utc_time, texts) == {
        text: values.parse_local_and_utc(text)[1] for text in texts
    }


def test_parses_counts(spark):
    expected = {
        None: 0,
        "": 0,
        " +012 ": 12,
        "-7": -7,
        " ": None,
        "1,204": None,
        "12.5": None,
        "9" * 19: None,
    }
    assert evaluate(spark, read_count, expected) == expected
    expected_strict = {
        "007": 7,
        "9" * 15: 10**15 - 1,
        "1" * 16: None,
        "+1": None,
        "-0": None,
        " 1": None,
        "": None,
    }
    assert evaluate(spark, measured_count, expected_strict) == expected_strict


def test_fuzzed_counts_match_reference(spark):
    texts = generate_mutations(
        odd_tables.COUNTS + odd_tables.UNREADABLE_COUNTS, "0123456789+- .\t\x00\xa0"
    )
    assert evaluate(spark, read_count, texts) == {
        text: values.count(text) for text in texts
    }


def test_bigint_sum_is_exact_or_null_on_overflow(spark):
    max_bigint = 2**63 - 1
    counts = {
        "fits": [max_bigint, max_bigint, -max_bigint],
        "overflows": [max_bigint, 1],
        "unknown": [None],
    }
    df = create_local_df(
        spark,
        [{"key": key, "n": n} for key, ns in counts.items() for n in ns],
        "key string, n bigint",
    )
    assert dict(df.groupBy("key").agg(try_bigint_sum("n")).collect()) == {
        "fits": max_bigint,
        "overflows": None,
        "unknown": 0,
    }


def test_floor_divide_rounds_toward_negative_infinity(spark):
    assert evaluate(
        spark, lambda column: floor_divide(F.col(column), 2), [7, -7, -8], "bigint"
    ) == {7: 3, -7: -4, -8: -4}


def test_strips_whitespace(spark):
    assert sorted(WHITE_SPACE) == sorted(values.WHITESPACE)
    expected = {"　\t a  b\xa0\r\n": "a  b", "​a​": "​a​", "  ": "", None: None}
    assert evaluate(spark, strip_white_space, expected) == expected


def test_classifies_content_types(spark):
    expected = {
        ("Olive harvest", 30, "live_or_premiere"),
        ("PREMIERE #short", 5000, "live_or_premiere"),
        ("Première", 600, "standard"),
        ("#Shorts", 5000, "short"),
        ("x", 59, "short"),
        ("x", 60, "standard"),
        (None, 1199, "standard"),
        ("x", 1200, "longform"),
        ("x", -5, "short"),
        (None, None, "short"),
    }
    df = create_local_df(
        spark,
        [{"title": title, "n": n} for title, n, _ in expected],
        "title string, n bigint",
    )
    assert (
        distinct_tuples(
            df.withColumn("kind", content_type("title", "n")), "title", "n", "kind"
        )
        == expected
    )


def test_channel_slug_and_snapshot_file_name_parsing(spark):
    assert evaluate(spark, names.channel_slug, ["@Café Ж_1-x.", "?!"]) == {
        "@Café Ж_1-x.": "caféж_1-x",
        "?!": "",
    }
    channels = {
        "video_data_a_b_20250301_101500.json": "a_b",
        "video_data__20250301_101500.json": None,
    }
    assert evaluate(spark, names.snapshot_channel, channels) == channels


def test_preserves_timestamp_in_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 15, 120)
    timestamp_col = timestamps.instant(
        dst_gap_time.replace(tzinfo=timezone.utc).astimezone(
            timezone(timedelta(hours=5))
        )
    )
    (row,) = to_dicts(
        spark.range(1).select(
            timestamps.format_compact_timestamp(timestamp_col).alias("stamp"),
            timestamps.hour_start(timestamp_col).alias("hour"),
            timestamps.seconds_between(
                timestamps.instant(datetime(2025, 3, 9)), timestamp_col
            ).alias("seconds"),
        )
    )
    assert row == {
        "stamp": "20250309_023015",
        "hour": datetime(2025, 3, 9, 2),
        "seconds": 9015.00012,
    }
