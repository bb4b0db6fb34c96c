"""Approximate aggregates over the whole feed, using small, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.counts import measured_count
from reelhouse.functions.text import distinct_tags, or_empty
from reelhouse.functions.timestamps import utc_day
from reelhouse.operators.keyed import deduplicate_by_key
from reelhouse.schemas import ARRIVAL_ORDER, RECORD_KEY

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Partial tag sketches are merged in this many tasks before the final merge.
_MERGE_GROUPS = 64


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of videos and channels per extraction day.

    Sketches ignore empty strings. That is intended for IDs; handles are hashed first so that an empty one is counted.
    `deliveries` holds a fingerprint of the rows, used to detect duplicate deliveries.
    """
    fingerprint = F.sum(F.xxhash64(*ARRIVAL_ORDER).cast("decimal(28, 0)"))
    return feed.groupBy(utc_day("extracted_at").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.expr("nullif(video_id, '')"), _HLL_BITS).alias("videos"),
        F.hll_sketch_agg(F.xxhash64("channel_handle"), _HLL_BITS).alias("channels"),
        F.array(fingerprint).alias("deliveries"),
    )


def merge_sketches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming daily sketches into the stored ones, skipping deliveries that were already merged."""
    processed = stored.select("day", F.explode("deliveries").alias("delivery"))
    new = incoming.withColumn("delivery", F.col("deliveries")[0]).join(
        processed, ["day", "delivery"], "left_anti"
    )
    return (
        stored.unionByName(new.drop("delivery"))
        .groupBy("day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[F.hll_union_agg(name).alias(name) for name in ("videos", "channels")],
            F.flatten(F.collect_list("deliveries")).alias("deliveries"),
        )
    )


def _coverage_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("videos", "channels")
        ],
    ]


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Return one row with the row count and approximate distinct videos and channels across all given days."""
    return sketches.agg(*_coverage_aggregates())


def estimate_coverage_by_period(sketches: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct videos and channels per day, per week (starting Monday) and overall."""
    periods_sql = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (period, start)"
    periods = sketches.selectExpr("*", periods_sql)
    estimates = periods.groupBy("period", "start").agg(
        F.min("day").alias("first_day"), *_coverage_aggregates()
    )
    return estimates.selectExpr(
        "period",
        "coalesce(start, first_day) AS period_start",
        "n_rows",
        "approx_videos",
        "approx_channels",
    )


def estimate_view_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate the given percentiles of measured view counts per category, over deduplicated records."""
    view_counts = feed.select(
        *RECORD_KEY,
        or_empty("category_id").alias("category_id"),
        measured_count("view_count").alias("views"),
    )
    summaries = (
        view_counts.where("views IS NOT NULL")
        .distinct()
        .groupBy("category_id")
        .agg(
            F.count("*").alias("records"),
            F.percentile_approx(
                "views", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
            ).alias("approx_views"),
        )
    )
    quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "approx_views")
    )
    return summaries.select("category_id", "records", quantiles).select(
        "category_id", "pct", "records", "approx_views"
    )


def find_frequent_tags(
    feed: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every tag with at least `min_share` of all tag occurrences, and none below `min_share - tolerance`.

    A frequent-items sketch of size n has an error below 4 / n of the total. It is sized for half the tolerance, with
    the cutoff midway between the two bounds. Unlike an exact count, it doesn't shuffle the long tail of rare tags.
    """
    sketch_size = math.ceil(8 / tolerance)
    cutoff = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    records = deduplicate_by_key(
        feed.select(*RECORD_KEY, "tags").where("array_size(tags) > 0"), RECORD_KEY
    )
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    tags = records.select(
        merge_group.alias("group"), F.explode(distinct_tags("tags")).alias("tag")
    )
    partial_sketches = tags.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(tag, {sketch_size}) AS sketch"),
        F.expr("count(*) AS n"),
    )
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        F.expr("sum(n) AS total_occurrences"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (tag, approx_records)",
        "total_occurrences",
    ).where(F.col("approx_records") >= F.col("total_occurrences") * cutoff)
