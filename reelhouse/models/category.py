"""Video category prediction from the title, description and tags.

The model is multinomial naive Bayes, stored as two tables: one with a row per category, and one with a row per observed
(word, category) pair. Neither is collected to the driver, so it scales to any number of categories and words.
"""

import logging
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import is_missing
from reelhouse.functions.timestamps import instant
from reelhouse.operators.keyed import null_safe_join
from reelhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Most words are unseen in most categories, so add-one smoothing would dominate the observed counts.
_SMOOTHING = 0.1
# Scores are summed as fixed-point integers, so identical texts score the same regardless of aggregation order.
_FIXED_POINT_SCALE = 1_000_000


def with_train_test_split(core_df: DataFrame, test_from: datetime) -> DataFrame:
    """Add `role`: `unlabelled` without a category, else `train` if created before `test_from`, else `test`."""
    role = F.when(is_missing("category_id"), "unlabelled").when(
        F.col("created_at") < instant(test_from), "train"
    )
    return core_df.withColumn("role", role.otherwise("test"))


def _distinct_words() -> Column:
    """Extract each video's distinct words, so that a long or repetitive description doesn't outweigh the title."""
    text = F.lower(F.concat_ws(" ", "title", "description", "tags"))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))


def train(labelled_df: DataFrame, path: str) -> None:
    """Train on videos with a `category_id` and save the model to a new directory. Empty input gives an empty model.

    A category's score is its `prior`, plus `unseen` for every word, plus a `gain` for each word seen in that category.
    """
    examples = labelled_df.select(
        F.col("category_id").alias("category"), _distinct_words().alias("words")
    )
    word_counts = (
        examples.select("category", F.explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    word_counts.withColumn(
        "gain", F.expr(f"bigint({_FIXED_POINT_SCALE} * ln(1 + count / {_SMOOTHING}D))")
    ).write.parquet(f"{path}/words")

    word_counts = labelled_df.sparkSession.read.parquet(f"{path}/words")
    vocab_size = word_counts.select(F.count_distinct("word") + 1).scalar()
    category_totals = word_counts.groupBy("category").agg(F.sum("count").alias("words"))
    examples.groupBy("category").count().join(
        category_totals, "category", "left"
    ).select(
        "category",
        (_FIXED_POINT_SCALE * F.ln("count")).cast("bigint").alias("prior"),
        (-_FIXED_POINT_SCALE * F.ln(F.zeroifnull("words") / _SMOOTHING + vocab_size))
        .cast("bigint")
        .alias("unseen"),
    ).write.parquet(
        f"{path}/categories"
    )


def predict(videos: DataFrame, path: str) -> DataFrame:
    """Add `predicted_category` and its `confidence` from a saved model; both are null if the model is empty.

    Every category is a candidate for every video, even if they have no words in common.
    """
    word_gains, categories = (
        videos.sparkSession.read.parquet(f"{path}/{name}")
        for name in ("words", "categories")
    )
    tokenized_df = videos.select(
        "video_id", _distinct_words().alias("words")
    ).withColumn("n_words", F.size("words"))
    lengths = tokenized_df.select("video_id", "n_words").distinct()

    # A category's base score (before gains) depends only on the word count, so compute it once per distinct length.
    scores_by_length = (
        lengths.select("n_words")
        .distinct()
        .crossJoin(categories)
        .selectExpr(
            "n_words", "category", "prior + n_words * unseen AS score", "1D AS weight"
        )
    )
    base_scores = lengths.join(
        _select_best_category(scores_by_length, "n_words"), "n_words"
    ).drop("n_words")

    # A category with matching words gets a second entry, weighted by the fraction of its likelihood due to the gains.
    words = tokenized_df.select("video_id", "n_words", F.explode("words").alias("word"))
    gains = (
        words.join(word_gains, "word")
        .groupBy("video_id", "n_words", "category")
        .agg(F.sum("gain").alias("gain"))
    )
    matched_scores = gains.join(categories, "category").selectExpr(
        "video_id",
        "category",
        "prior + n_words * unseen + gain AS score",
        f"-expm1(-gain / {_FIXED_POINT_SCALE}) AS weight",
    )
    predictions = _select_best_category(
        base_scores.unionByName(matched_scores), "video_id"
    ).selectExpr(
        "video_id",
        "category AS predicted_category",
        "least(1 / weight, 1D) AS confidence",
    )
    return null_safe_join(videos, predictions, ["video_id"], "left")


def _select_best_category(candidates: DataFrame, key: str) -> DataFrame:
    """Return each key's best `category`, its `score`, and the candidates' total `weight` relative to its likelihood."""
    ranked_df = candidates.groupBy(key).agg(
        F.expr("min_by(category, struct(-score, category)) AS category"),
        F.expr("sort_array(collect_list(struct(score, weight)), false) AS ranked"),
    )
    merge_expr = f"total + entry.weight * exp((entry.score - ranked[0].score) / {_FIXED_POINT_SCALE})"
    return ranked_df.selectExpr(
        key,
        "category",
        "ranked[0].score AS score",
        f"aggregate(ranked, 0D, (total, entry) -> {merge_expr}) AS weight",
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a baseline predicting the training majority class."""
    counts = predictions.where("role = 'train'").groupBy("category_id").count()
    majority_class = counts.selectExpr(
        "min_by(category_id, struct(-count, category_id))"
    ).scalar()
    return (
        predictions.where("role = 'test'")
        .withColumn("commonest", majority_class)
        .selectExpr(
            "count(*) AS test_rows",
            "avg(int(predicted_category <=> category_id)) AS accuracy",
            "avg(int(commonest <=> category_id)) AS baseline_accuracy",
        )
    )


def suggest_categories(warehouse: Warehouse, test_from: datetime) -> DataFrame:
    """Train on the older labelled core rows, and write a prediction for every row to `category_suggestions`.

    The model path and evaluation metrics are stored in that table's metadata. The core table is not modified.
    """
    videos = with_train_test_split(warehouse.core.read(), test_from)
    model_path = warehouse.path(f"models/category-{uuid.uuid4().hex}")
    train(videos.where("role = 'train'"), model_path)
    table = warehouse.table("category_suggestions")
    predictions = predict(videos, model_path).select(
        "video_id", "category_id", "role", "predicted_category", "confidence"
    )
    staged = table.draft(predictions)
    metrics = evaluate(table.read_draft(staged)).first().asDict()
    log.info("category model %s: %s", model_path, metrics)
    table.publish(
        staged, drop=table.parts, notes={"model": model_path, "scores": metrics}
    )
    return table.read()
