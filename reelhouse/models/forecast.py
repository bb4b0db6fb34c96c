"""View count forecasting from a video's past readings and its age.

Each video gets a raw estimate of its log growth: an extrapolation of its trend if it has one, otherwise growth
proportional to age. Actual growth slows by an age-dependent amount, so the model learns a correction factor per
estimate kind and age band: the median ratio of actual to estimated log growth. Medians suit the absolute log error and
are robust to occasional bad counts. Training uses an earlier cutoff to avoid leaking future counts.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import (
    instant,
    seconds_between,
    parse_local_timestamp,
)
from reelhouse.operators.growth import get_view_readings
from reelhouse.schemas import EVENT_ORDER
from reelhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAINING_HORIZON = timedelta(days=10)

# Readings must span at least this many days to estimate a trend.
_MIN_TREND_DAYS = 0.5
# Default age for a video without a valid publication timestamp.
_TYPICAL_AGE_DAYS = 365
# An age band with fewer examples falls back to the overall factor for its kind.
_MIN_EXAMPLES = 10
_DAY_SECONDS = 86_400


def build_examples(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return pre-cutoff features and the last reading (the target) for each video whose readings span the cutoff."""
    reading = F.struct(*EVENT_ORDER, "views")
    known_reading = F.when(F.col("extracted_at") < instant(cutoff), reading)
    videos = (
        get_view_readings(feed)
        .groupBy("video_id")
        .agg(
            F.min(known_reading).alias("first"),
            F.max(known_reading).alias("known"),
            F.max(known_reading["views"]).alias("peak"),
            F.max_by(
                "published_at", F.when(F.col("published_at") != "", known_reading)
            ).alias("published_at"),
            F.max(reading).alias("last"),
        )
    )
    features_df = videos.where("last.extracted_at > known.extracted_at").withColumns(
        {
            "watched": seconds_between("first.extracted_at", "known.extracted_at")
            / _DAY_SECONDS,
            "ahead": seconds_between("known.extracted_at", "last.extracted_at")
            / _DAY_SECONDS,
            "age": seconds_between(
                parse_local_timestamp("published_at"), "known.extracted_at"
            )
            / _DAY_SECONDS,
        }
    )
    age = f"if(age >= 0, age, {_TYPICAL_AGE_DAYS})"
    has_trend = f"watched >= {_MIN_TREND_DAYS}"
    growth = f"if({has_trend}, (peak - first.views) / watched * ahead / (1 + peak), ahead / (1 + {age}))"
    # A count below the video's peak is a data error, so the estimate includes recovery to the peak.
    return features_df.selectExpr(
        "video_id",
        "known.views AS known_views",
        "last.extracted_at AS target_at",
        "last.views AS actual_views",
        f"CASE WHEN peak > known.views THEN 'dip' WHEN {has_trend} THEN 'trend' ELSE 'age' END AS kind",
        f"int(log2(1 + {age})) AS age_band",
        f"log1p(peak) - log1p(known.views) + log1p({growth}) AS guess",
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit a correction `factor` per kind and age band, plus a fallback per kind with a null band."""
    growth_ratio = F.expr("(log1p(actual_views) - log1p(known_views)) / guess")
    factors = (
        examples.where("guess > 0")
        .groupingSets([["kind", "age_band"], ["kind"]], "kind", "age_band")
        .agg(
            F.percentile_approx(growth_ratio, 0.5).alias("factor"),
            F.count("*").alias("examples"),
        )
    )
    return factors.where(F.isnull("age_band") | (F.col("examples") >= _MIN_EXAMPLES))


def predict(videos: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_views` to each example. If its kind has no factor, predict zero growth.

    The model has at most a few dozen rows (three kinds times the log2 age bands), so it is safe to broadcast.
    """
    band_factors = F.broadcast(model.select("kind", "age_band", "factor"))
    kind_factors = F.broadcast(
        model.where("age_band IS NULL").selectExpr("kind", "factor AS kind_factor")
    )
    log_growth = "coalesce(factor, kind_factor, 0) * guess"
    # Counts have at most 15 digits, so clamp to that limit to keep extreme estimates finite.
    predicted = F.expr(
        f"least(greatest(known_views + (1 + known_views) * expm1({log_growth}), 0), 1e15)"
    )
    joined_df = videos.join(band_factors, ["kind", "age_band"], "left").join(
        kind_factors, "kind", "left"
    )
    return joined_df.select(*videos.columns, predicted.alias("predicted_views"))


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the forecasts and of a zero-growth baseline."""
    return forecasts.selectExpr(
        "count(*) AS videos",
        "avg(abs(log1p(predicted_views) - log1p(actual_views))) AS mean_error",
        "avg(abs(log1p(known_views) - log1p(actual_views))) AS baseline_error",
    )


def backtest_forecast(
    warehouse: Warehouse,
    feed: DataFrame,
    cutoff: datetime,
    horizon: timedelta = TRAINING_HORIZON,
) -> DataFrame:
    """Train and save a model on pre-cutoff data, and write forecasts of each video's last count to `view_forecasts`.

    The evaluation metrics are stored in that table's metadata.
    """
    model_table = warehouse.table("models/view_growth")
    model_table.overwrite(
        fit(
            build_examples(
                feed.where(F.col("extracted_at") < instant(cutoff)), cutoff - horizon
            )
        )
    )
    forecasts = predict(build_examples(feed, cutoff), model_table.read())
    table = warehouse.table("view_forecasts")
    staged = table.draft(
        forecasts.select(
            "video_id", "known_views", "target_at", "actual_views", "predicted_views"
        )
    )
    metrics = evaluate(table.read_draft(staged)).first().asDict()
    log.info("view forecast: %s", metrics)
    table.publish(
        staged,
        drop=table.parts,
        notes={"model_version": model_table.version, "scores": metrics},
    )
    return table.read()
