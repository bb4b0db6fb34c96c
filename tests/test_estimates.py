"""Tests that compare sketch estimates with exact counts and evaluate models on held-out data."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reelhouse.models.category import predict, suggest_categories, train
from reelhouse.models.forecast import backtest_forecast
from reelhouse.plans import reporting
from reelhouse.queries import analytics
from reelhouse.schemas import EVENT_ORDER
from reelhouse.sources.inputs import read_input
from tests.brute_force.values import group_rows, sort_distinct_rows
from tests.helpers import (
    to_dicts,
    make_input_df,
    march_datetime,
    read_tables,
    distinct_tuples,
)

CUTOFF = datetime(2025, 4, 1)
TEST_SPLIT_START = datetime(2025, 2, 10)


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(params=["odd_dir", "empty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_records_with_valid_views(data_dir):
    records = sort_distinct_rows(read_tables(data_dir)["video_snapshots"], *EVENT_ORDER)
    return [
        {
            **row,
            "views": int(row["view_count"]),
            "category_id": row["category_id"] or "",
        }
        for row in records
        if re.fullmatch("[0-9]{1,15}", row["view_count"] or "")
    ]


def assert_estimate_matches(estimate, rows):
    videos = {row["video_id"] for row in rows} - {None, ""}
    channels = {row["channel_handle"] for row in rows}
    assert estimate["n_rows"] == len(rows)
    assert estimate["approx_videos"] == pytest.approx(len(videos), rel=0.05, abs=2)
    assert estimate["approx_channels"] == pytest.approx(len(channels), rel=0.05, abs=2)


def test_approx_distinct_videos(spark, data_dir):
    feed_rows = [
        {**row, "day": row["extracted_at"].date()}
        for row in read_tables(data_dir)["video_snapshots"]
    ]
    rows_by_period = {}
    first_day = min((row["day"] for row in feed_rows), default=None)
    for row in feed_rows:
        for period in (
            ("day", row["day"]),
            ("week", row["day"] - timedelta(row["day"].weekday())),
            ("all", first_day),
        ):
            rows_by_period.setdefault(period, []).append(row)
    estimates = group_rows(
        to_dicts(analytics.approx_distinct_videos(spark, data_dir)),
        "period",
        "period_start",
    )
    assert estimates.keys() == rows_by_period.keys()
    for period, (estimate,) in estimates.items():
        assert_estimate_matches(estimate, rows_by_period[period])


def test_stored_sketches_estimate_arbitrary_date_range(spark, warehouse, large_dir):
    reporting.update_coverage_sketches(
        warehouse, read_input(spark, large_dir, "video_snapshots")
    )
    start_date = date(2025, 3, 5)
    end_date = date(2025, 3, 19)
    rows = [
        row
        for row in read_tables(large_dir)["video_snapshots"]
        if start_date <= row["extracted_at"].date() <= end_date
    ]
    assert_estimate_matches(
        reporting.estimate_coverage_between(warehouse, start_date, end_date).first(),
        rows,
    )


def test_approx_view_quantiles(spark, data_dir):
    rows_by_category = group_rows(
        read_records_with_valid_views(data_dir), "category_id"
    )
    estimates = group_rows(
        to_dicts(analytics.approx_view_quantiles(spark, data_dir).orderBy("pct")),
        "category_id",
    )
    assert estimates.keys() == rows_by_category.keys()
    for category, rows in estimates.items():
        views = sorted(row["views"] for row in rows_by_category[category])
        assert [(row["pct"], row["records"]) for row in rows] == [
            (pct, len(views)) for pct in (25, 50, 75, 90, 99)
        ]
        assert [row["approx_views"] for row in rows] == sorted(
            row["approx_views"] for row in rows
        )
        for row in rows:
            min_rank = bisect_left(views, row["approx_views"]) + 1
            max_rank = bisect_right(views, row["approx_views"])
            tolerance = 0.005 * len(views) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= len(views) * row["pct"] / 100
                <= max_rank + tolerance
            )


def test_approx_frequent_tags(spark, data_dir):
    records = sort_distinct_rows(read_tables(data_dir)["video_snapshots"], *EVENT_ORDER)
    tag_sets = [
        {(tag or "").strip(" ").lower() for tag in row["tags"] or []} - {""}
        for row in records
    ]
    counts = Counter(tag for tags in tag_sets for tag in tags)
    total = counts.total()
    estimates = to_dicts(analytics.approx_frequent_tags(spark, data_dir))
    assert {tag for tag, n in counts.items() if n >= 0.005 * total} <= {
        row["tag"] for row in estimates
    }
    for row in estimates:
        assert row["total_occurrences"] == total and counts[row["tag"]] >= 0.004 * total
        assert abs(row["approx_records"] - counts[row["tag"]]) <= 0.001 * total


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 1000 < 5 THEN 'frequent' WHEN id % 1000 < 8 THEN 'rarer' ELSE string(id) END"
    feed_df = spark.range(300_000).selectExpr(
        "id AS extraction_id", "0 AS list_pos", f"array({tag_expr}) AS tags"
    )
    (row,) = analytics.sketches.find_frequent_tags(feed_df).collect()
    assert row.tag == "frequent" and row.approx_records == pytest.approx(1500, abs=300)


def test_predicts_known_category_for_every_video(spark, data_dir):
    core_rows = read_tables(data_dir)["core_videos"]
    rows = to_dicts(analytics.learn_video_category(spark, data_dir))

    def get_split(row):
        return (
            "unlabelled"
            if not row["category_id"]
            else "train" if row["created_at"] < TEST_SPLIT_START else "test"
        )

    assert len(rows) == len(core_rows)
    assert distinct_tuples(rows, "video_id", "category_id", "role") == {
        (v["video_id"], v["category_id"], get_split(v)) for v in core_rows
    }
    train_labels = {row["category_id"] for row in rows if row["role"] == "train"}
    assert all(
        row["predicted_category"] in train_labels and 0 <= row["confidence"] <= 1
        for row in rows
    )


def test_classifier_beats_baseline_without_label_leakage(warehouse, large_dir):
    rows = to_dicts(suggest_categories(warehouse.adopt(large_dir), TEST_SPLIT_START))
    ((majority_class, _),) = Counter(
        row["category_id"] for row in rows if row["role"] == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row["role"] == "test"]
    accuracy = sum(
        row["predicted_category"] == row["category_id"] for row in test_rows
    ) / len(test_rows)
    baseline = sum(row["category_id"] == majority_class for row in test_rows) / len(
        test_rows
    )
    assert accuracy >= baseline + 0.2
    scores = {
        "test_rows": len(test_rows),
        "accuracy": accuracy,
        "baseline_accuracy": baseline,
    }
    assert warehouse.table("category_suggestions").notes["scores"] == pytest.approx(
        scores
    )

    masked_labels = F.expr(
        f"if(created_at < TIMESTAMP_NTZ'{TEST_SPLIT_START}', category_id, 'hidden')"
    )
    warehouse.core.overwrite(
        warehouse.core.read().withColumn("category_id", masked_labels)
    )
    rerun_df = suggest_categories(warehouse, TEST_SPLIT_START)
    assert distinct_tuples(
        rerun_df, "video_id", "predicted_category"
    ) == distinct_tuples(rows, "video_id", "predicted_category")


@pytest.mark.parametrize(
    "category, suggestion", [(None, (None, None)), ("7", ("7", 1.0))]
)
def test_classifier_handles_zero_or_one_training_example(
    spark, warehouse, category, suggestion
):
    rows = [
        {"video_id": "a", "category_id": category, "created_at": march_datetime(1)},
        {"video_id": "b", "title": "x"},
    ]
    warehouse.core.overwrite(make_input_df(spark, "core_videos", *rows))
    assert distinct_tuples(
        suggest_categories(warehouse, march_datetime(2)),
        "predicted_category",
        "confidence",
    ) == {suggestion}


def test_classifier_learns_rarest_of_many_categories(spark, warehouse):
    rows = [
        {
            "video_id": str(index),
            "title": f"About topic{topic}",
            "category_id": str(topic),
            "created_at": march_datetime(1),
        }
        for index, topic in enumerate([*range(1001), *range(1000)])
    ]
    warehouse.core.overwrite(make_input_df(spark, "core_videos", *rows))
    suggestions_df = suggest_categories(warehouse, march_datetime(2))
    assert distinct_tuples(suggestions_df, "category_id", "predicted_category") == {
        (str(n), str(n)) for n in range(1001)
    }


def test_classifier_scores_categories_with_no_token_overlap(spark, tmp_path):
    examples = [
        *[("common", "music")] * 60,
        *[("middle", "music news today")] * 5,
        ("rare", "zebra"),
        ("mute", ""),
    ]
    train_rows = [
        {"category_id": category, "title": title} for category, title in examples
    ]
    train(make_input_df(spark, "core_videos", *train_rows), str(tmp_path))
    titles = [
        "zebra",
        "zebra unheard",
        "zebra music",
        "news today",
        "unheard of words",
        "",
    ]
    videos_df = make_input_df(
        spark,
        "core_videos",
        *({"video_id": title or None, "title": title} for title in titles),
    )
    rows = to_dicts(predict(videos_df, str(tmp_path)))
    assert sorted(row["title"] for row in rows) == sorted(titles)

    vocab_size = len({word for _, title in examples for word in title.split()}) + 1
    for row in rows:
        weights = Counter(category for category, _ in examples)
        for category in weights:
            word_counts = Counter(
                word
                for label, title in examples
                if label == category
                for word in title.split()
            )
            for word in row["title"].split():
                weights[category] *= (word_counts[word] + 0.1) / (
                    word_counts.total() + 0.1 * vocab_size
                )
        ((best_category, weight),) = weights.most_common(1)
        assert row["predicted_category"] == best_category
        assert row["confidence"] == pytest.approx(weight / weights.total(), abs=1e-5)


def test_forecasts_every_video_observed_before_and_after_cutoff(spark, data_dir):
    expected = set()
    for video_id, snapshots in group_rows(
        [row for row in read_records_with_valid_views(data_dir) if row["video_id"]],
        "video_id",
    ).items():
        before_cutoff = [row for row in snapshots if row["extracted_at"] < CUTOFF]
        latest = snapshots[-1]
        if before_cutoff and latest["extracted_at"] >= CUTOFF:
            expected.add(
                (
                    video_id,
                    before_cutoff[-1]["views"],
                    latest["extracted_at"],
                    latest["views"],
                )
            )
    rows = to_dicts(analytics.forecast_video_views(spark, data_dir))
    assert len(rows) == len(expected)
    assert (
        distinct_tuples(rows, "video_id", "known_views", "target_at", "actual_views")
        == expected
    )
    assert all(0 <= row["predicted_views"] < math.inf for row in rows)


def test_forecast_beats_baseline_without_future_data_leakage(
    spark, warehouse, large_dir
):
    feed_df = read_input(spark, large_dir, "video_snapshots")
    rows = to_dicts(backtest_forecast(warehouse, feed_df, CUTOFF))
    error, baseline = (
        sum(
            abs(math.log1p(row[prediction_col]) - math.log1p(row["actual_views"]))
            for row in rows
        )
        / len(rows)
        for prediction_col in ("predicted_views", "known_views")
    )
    assert error <= 0.9 * baseline
    scores = {"videos": len(rows), "mean_error": error, "baseline_error": baseline}
    assert warehouse.table("view_forecasts").notes["scores"] == pytest.approx(scores)

    perturbed_views = F.expr(
        f"if(extracted_at < TIMESTAMP_NTZ'{CUTOFF}', view_count, translate(view_count, '123', '789'))"
    )
    rerun_df = backtest_forecast(
        warehouse,
        feed_df.withColumn("view_count", perturbed_views).repartition(5),
        CUTOFF,
    )
    assert distinct_tuples(rerun_df, "video_id", "predicted_views") == distinct_tuples(
        rows, "video_id", "predicted_views"
    )
