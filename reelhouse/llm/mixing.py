"""Mixing sources to target weights by entropy balancing.

Per-document sampling rates minimize the relative entropy (KL divergence) to a uniform base rate, subject to each source
meeting its target word count and no rate exceeding `max_copies`. The solution is an exponential tilt,

    rate = min(max_copies, base rate * exp(source tilt * document size)),

whose tilts minimize a convex dual, solved here by Newton's method. This changes as few documents as possible, so
upsampling mostly repeats long documents and downsampling mostly drops them. Rates are then rounded to copy counts.

A rate depends only on source and size, so the texts are scanned once and the solver works on cells: document counts
grouped by source and size. Only DataFrame functions are used, and only scalars are collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.errors import ReelhouseError
from reelhouse.llm.frames import (
    pack_original_columns,
    store,
    materialize_with_metrics,
    restore_original_columns,
    with_rank,
    with_sorted_rank,
)
from reelhouse.llm.words import WORD_PATTERN
from reelhouse.operators.keyed import null_safe_join, deduplicate_by_key

# A DataFrame of `source` and `weight`, or a sequence cycled over the sources in code point order, nulls last.
Weights = DataFrame | Sequence[float]

# Convergence tolerance: the relative error between a source's expected word count and its target.
TOLERANCE = 1e-6
_MAX_ITERATIONS = 200
_CELL_BLOCKS = 256
_CORRECTION_PASSES = 2


def plan_mix(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return one row per row of `docs`, with the number of `copies` to include in the mix.

    `budget` times the total word count is allocated to the sources by weight. Each target is capped at `max_copies`
    times the source size, and the excess is redistributed to the other sources. The columns are `doc_id`, `source`,
    `text_hash`, `size` (words), `source_size`, `target`, `rate` and `copies`. A source deviates from its target by at
    most half its longest document, plus `TOLERANCE`.

    Null is treated as a regular source. Documents without words and sources without a positive weight get no copies.
    Duplicate rows and rows with a null id are each counted. Ties are broken by hash, so the result is deterministic.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget may not be negative, and max_copies must be at least 1"
        )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    doc_sizes = store(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            word_count.alias("size"),
        )
    )
    cells = store(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sources = cells.groupBy("source").agg(
        F.expr("sum(size * documents) AS source_size")
    )
    targets = allocate_budget(
        _with_source_weights(sources, weights), budget, max_copies
    )

    base_rate = min(budget, max_copies)
    tilted_cells = null_safe_join(
        cells, _solve_tilts(cells, targets, base_rate, max_copies), ["source"]
    )
    rounded_cells = store(
        _round_cells(
            tilted_cells.withColumn("rate", _sampling_rate(base_rate, max_copies))
        )
    )

    doc_hash = F.xxhash64("doc_id", "text_hash")
    ranked = with_rank(
        doc_sizes,
        ["source", "size"],
        F.pmod(doc_hash, F.lit(_CELL_BLOCKS)),
        [doc_hash],
        rounded_cells,
    )
    return ranked.selectExpr(
        *doc_sizes.columns,
        "source_size",
        "target",
        "rate",
        "int(cell_copies div documents) + int(rank < cell_copies % documents) AS copies",
    )


def mix_sources(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Resample `docs`, emitting each row the number of times given by `plan_mix`.

    Rows with the same id, source and text are deduplicated to one row, which receives the sum of their copies.
    """
    doc_key = F.struct("doc_id", "source", "text_hash").alias("identity")
    plan = plan_mix(docs, weights, budget, max_copies)
    copy_counts = (
        plan.where("copies > 0").groupBy(doc_key).agg(F.sum("copies").alias("copies"))
    )
    packed = pack_original_columns(
        docs, doc_id=docs["doc_id"], source=docs["source"], text_hash=F.xxhash64("text")
    )
    sampled = deduplicate_by_key(packed.select("original", doc_key), ["identity"]).join(
        copy_counts, "identity"
    )
    return restore_original_columns(
        sampled.select("original", F.explode(F.sequence(F.lit(1), "copies")))
    )


def allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add a `target` word count to `sources`, based on `source_size` and `weight`.

    Uses water-filling: the words per unit of weight increase as sources reach their cap, until no new source is capped.
    """
    sources, metrics = materialize_with_metrics(
        sources, words=F.zeroifnull(F.sum("source_size"))
    )
    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_words_per_weight = (
            (budget * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target",
                F.least(cap.cast("double"), F.col("weight") * words_per_weight),
            )
        words_per_weight = next_words_per_weight


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        weighted = null_safe_join(
            sources,
            weights.groupBy("source").agg(F.max("weight").alias("weight")),
            ["source"],
            "left",
        )
    else:
        weight_array = F.lit([float(weight) for weight in weights])
        ranked = with_sorted_rank(sources, [F.asc_nulls_last("source")])
        weighted = ranked.withColumn(
            "weight", F.get(weight_array, (F.col("rank") % len(weights)).cast("int"))
        ).drop("rank")
    return weighted.withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )


def _sampling_rate(base_rate: float, max_copies: int) -> Column:
    tilted_rate = F.least(
        F.lit(float(max_copies)), base_rate * F.exp(F.col("tilt") * F.col("size"))
    )
    return F.when(F.expr("size > 0 AND target > 0"), tilted_rate).otherwise(0.0)


def _solve_tilts(
    cells: DataFrame, targets: DataFrame, base_rate: float, max_copies: int
) -> DataFrame:
    """Solve for each source's `tilt`. One aggregation per iteration computes the dual's gradient and diagonal Hessian.

    The root is bracketed by `low` and `high`; a Newton step that would leave the bracket falls back to bisection.
    """
    max_tilt = math.log(max_copies / base_rate) if base_rate else 0.0
    duals = targets.selectExpr(
        "source",
        "source_size",
        "target",
        f"if(target >= source_size * {max_copies}, {max_tilt}D, 0D) AS tilt",
        f"least(0D, ln(try_divide(target, source_size * {float(base_rate)}D))) AS low",
        f"{max_tilt}D AS high",
    )
    for _ in range(_MAX_ITERATIONS):
        cell_rates = null_safe_join(cells, duals, ["source"]).withColumn(
            "rate", _sampling_rate(base_rate, max_copies)
        )
        derivatives = cell_rates.groupBy(*duals.columns).agg(
            F.expr("sum(documents * rate * size) - target AS gradient"),
            F.expr(
                f"sum(if(rate < {max_copies}, documents * rate * size * size, 0)) AS hessian"
            ),
        )
        bracketed = derivatives.withColumns(
            {
                "low": F.expr("if(gradient < 0, tilt, low)"),
                "high": F.expr("if(gradient > 0, tilt, high)"),
                "newton": F.expr("tilt - try_divide(gradient, hessian)"),
                "settled": F.expr(f"abs(gradient) <= {TOLERANCE} * target"),
            }
        )
        next_tilt = F.expr(
            "if(settled, tilt, if(newton > low AND newton < high, newton, (low + high) / 2))"
        )
        updated, metrics = materialize_with_metrics(
            bracketed.withColumn("tilt", next_tilt),
            open=F.expr("count_if(NOT settled)"),
        )
        duals = updated.select(*duals.columns)
        if not metrics["open"]:
            return duals.drop("low", "high")
    raise ReelhouseError(
        f"the mix has not met its targets after {_MAX_ITERATIONS} steps"
    )


def _round_cells(cells: DataFrame) -> DataFrame:
    """Add `cell_copies`: each cell's expected number of copies, rounded up or down.

    Applies cumulative rounding within each source, from longest documents to shortest, so rounding errors cancel. Each
    correction pass then flips the one rounding decision that most reduces the remaining error.
    """
    source_window = Window.partitionBy("source")
    size_window = source_window.orderBy(F.desc("size"))
    cells = cells.withColumn("remainder", F.expr("documents * rate % 1"))
    cells = cells.withColumn("carried", F.round(F.sum("remainder").over(size_window)))
    cells = cells.withColumn(
        "up", F.col("carried") > F.lag("carried", default=0).over(size_window)
    )
    copies = F.expr("floor(documents * rate) + int(up)")
    for _ in range(_CORRECTION_PASSES):
        cells = cells.withColumn(
            "gap", F.col("target") - F.sum(copies * F.col("size")).over(source_window)
        )
        cells = cells.withColumn(
            "mended", F.expr("if(remainder > 0, abs(gap - if(up, -size, size)), NULL)")
        )
        is_best_flip = (
            F.row_number().over(
                source_window.orderBy(F.asc_nulls_last("mended"), "size")
            )
            == 1
        )
        cells = cells.withColumn(
            "up", F.col("up") != (is_best_flip & F.expr("(mended < abs(gap)) IS TRUE"))
        )
    return cells.select(
        "source",
        "size",
        "documents",
        "source_size",
        "target",
        "rate",
        copies.alias("cell_copies"),
    )
