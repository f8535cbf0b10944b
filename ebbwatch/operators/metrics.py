"""Exact classification metrics over any table of labels, scores and predictions, for many models at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    max_by,
    stack,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from ebbwatch.functions.labels import STATUS_NAMES
from ebbwatch.functions.numbers import rounded_ratio
from ebbwatch.operators.ranking import (
    PARTITION_ID,
    range_partition,
    with_rank,
    with_running_totals,
)
from ebbwatch.operators.score_arrays import count_pairs_within_ranges
from ebbwatch.schemas import FOLD, LABEL, MODEL

METRIC_DECIMAL_PLACES = 4

# Round to this many decimal places when ranking candidates, to ignore floating-point noise.
COMPARISON_DECIMALS = 9

# Maps each cell name to (true label, predicted label).
_CONFUSION_MATRIX_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Return each model's confusion matrix in long format, including cells with a zero count."""
    cells = ", ".join(
        f"{label}, {predicted}, {name}"
        for name, (label, predicted) in _CONFUSION_MATRIX_CELLS.items()
    )
    return _compute_confusion_counts(scored).selectExpr(
        MODEL, f"stack(4, {cells}) AS ({LABEL}, prediction, row_count)"
    )


def per_class_report(scored: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    tn, fp, fn, tp = map(col, _CONFUSION_MATRIX_CELLS)
    active = tn + fp
    churned = tp + fn
    total = tn + fp + fn + tp
    class_metrics = {
        "precision": (_safe_divide(tn, tn + fn), _safe_divide(tp, tp + fp)),
        "recall": (_safe_divide(tn, active), _safe_divide(tp, churned)),
        "f1": (
            _safe_divide(2 * tn, 2 * tn + fp + fn),
            _safe_divide(2 * tp, 2 * tp + fp + fn),
        ),
    }
    # Every report row is a weighted mean of the two classes; a per-class row gives its class a weight of 1.
    report_rows = (
        (STATUS_NAMES[0], lit(0.0), active),
        (STATUS_NAMES[1], lit(1.0), churned),
        ("macro avg", lit(0.5), total),
        ("weighted avg", churned / total, total),
    )
    cells = (
        cell
        for name, weight, support in report_rows
        for cell in (lit(name), weight, support)
    )
    weighted = _compute_confusion_counts(scored).select(
        "*", stack(lit(4), *cells).alias("class_name", "weight", "support")
    )
    weight = col("weight")
    means = (
        ((1 - weight) * negative + weight * positive).alias(name)
        for name, (negative, positive) in class_metrics.items()
    )
    return weighted.select(
        MODEL, "class_name", *means, "support", ((tn + tp) / total).alias("accuracy")
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = (MODEL,)) -> DataFrame:
    """Compute ROC AUC as the fraction of concordant (churned, active) pairs, counting ties as half.

    Null and NaN scores are counted as `unscored_rows`. The AUC is null for a group that is missing either class.

    When many models score the same rows, `score` may be an array with one element per model, which is much cheaper
    than one row per model. Results are then grouped by 0-based array index, and `by` must hold exactly one name
    for that index column.
    """
    auc = try_divide(
        col("half_wins").cast("double"), col("pairs").cast("double") * 2
    ).alias("roc_auc")
    return _count_concordant_pairs(scored, by).select(
        *by, "churned_rows", "active_rows", "unscored_rows", auc
    )


def roc_points(scored: DataFrame) -> DataFrame:
    """Return each model's ROC curve: one point per distinct score, plus the origin with a null threshold."""
    counts = _count_labels_by_score(scored, [MODEL]).filter("score IS NOT NULL")
    totals = with_running_totals(
        counts, [MODEL], desc("score"), ["churned_rows", "active_rows"]
    )
    point = "named_struct('threshold', score, 'hits', churned_rows_so_far, 'alarms', active_rows_so_far)"
    origin = "named_struct('threshold', double(NULL), 'hits', 0L, 'alarms', 0L)"
    is_top_score = (
        "churned_rows_so_far = churned_rows AND active_rows_so_far = active_rows"
    )
    points = totals.selectExpr(
        "*", f"inline(IF({is_top_score}, array({origin}, {point}), array({point})))"
    )
    return points.selectExpr(
        MODEL,
        "threshold",
        "hits AS true_positives",
        "alarms AS false_positives",
        "try_divide(hits, churned_rows_total) AS tpr",
        "try_divide(alarms, active_rows_total) AS fpr",
    )


def find_min_cost_thresholds(
    scored: DataFrame, fn_cost: int, fp_cost: int
) -> DataFrame:
    """Find the decision threshold that minimizes each model's misclassification cost.

    Scores at or above the threshold predict churn; a null threshold means churn is never predicted.
    Ties go to the threshold with the fewest positive predictions.
    """
    savings = col("true_positives") * fn_cost - col("false_positives") * fp_cost
    point = struct("threshold", "true_positives", "false_positives")
    best_points = (
        roc_points(scored)
        .groupBy(MODEL)
        .agg(
            max_by(
                point, struct(savings, -col("true_positives"), -col("false_positives"))
            ).alias("best"),
            F.max("true_positives").alias("churned_rows"),
        )
    )
    errors = best_points.selectExpr(
        MODEL,
        "best.threshold",
        "churned_rows - best.true_positives AS missed",
        "best.false_positives AS false_alarms",
    )
    return errors.withColumn(
        "cost", col("missed") * fn_cost + col("false_alarms") * fp_cost
    )


def build_leaderboard(scored: DataFrame) -> DataFrame:
    """Rank models by AUC, nulls last, reporting five rounded metrics and the row count for each."""
    ratios = {
        "accuracy": ("tn + tp", "tn + fp + fn + tp"),
        "precision": ("tp", "greatest(tp + fp, 1)"),
        "recall": ("tp", "greatest(tp + fn, 1)"),
        "f1": ("2 * tp", "greatest(2 * tp + fp + fn, 1)"),
        "roc_auc": ("half_wins", "2 * pairs"),
    }
    metrics = (
        rounded_ratio(*ratio, METRIC_DECIMAL_PLACES).cast("double").alias(name)
        for name, ratio in ratios.items()
    )
    totals = _compute_confusion_counts(scored).join(
        _count_concordant_pairs(scored, [MODEL]), MODEL
    )
    leaderboard = totals.select(MODEL, expr("tn + fp + fn + tp AS test_rows"), *metrics)
    return with_rank(leaderboard, desc_nulls_last("roc_auc"), asc(MODEL))


def cross_validated_auc(scored: DataFrame, candidate_col: str) -> DataFrame:
    """Compute each candidate's unweighted mean AUC over the folds that contain both classes."""
    fold_aucs = roc_auc(scored, [candidate_col, FOLD])
    # Decimal sums are order-independent, so candidates with the same fold AUCs tie exactly.
    mean_auc = avg(col("roc_auc").cast("decimal(21,20)")).cast("double")
    return fold_aucs.groupBy(candidate_col).agg(
        count("roc_auc").cast("int").alias("fold_count"), mean_auc.alias("cv_auc")
    )


def select_best_candidate(scored: DataFrame) -> DataFrame:
    """Compute each model's cross-validated AUC and flag the best. A model with a null AUC is never selected."""
    rounded_auc = F.round("cv_auc", COMPARISON_DECIMALS)
    ranked = with_rank(
        cross_validated_auc(scored, MODEL), rounded_auc.desc_nulls_last(), asc(MODEL)
    )
    return ranked.withColumn("is_best", expr("place = 1 AND cv_auc IS NOT NULL")).drop(
        "place"
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def _compute_confusion_counts(scored: DataFrame) -> DataFrame:
    counts = (
        expr(f"count_if({LABEL} = {label} AND prediction = {predicted}) AS {name}")
        for name, (label, predicted) in _CONFUSION_MATRIX_CELLS.items()
    )
    return scored.groupBy(MODEL).agg(*counts)


def _count_labels_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count labels per group and distinct score, so that tied scores are aggregated before the shuffle."""
    scores = scored.selectExpr(*by, LABEL, "nanvl(score, NULL) AS score")
    return scores.groupBy(*by, "score").agg(
        expr(f"count(score) FILTER (WHERE {LABEL} = 1) AS churned_rows"),
        expr(f"count(score) FILTER (WHERE {LABEL} = 0) AS active_rows"),
        expr("count_if(score IS NULL) AS unscored_rows"),
    )


def _count_concordant_pairs(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows, (churned, active) `pairs`, and `half_wins`: 2 per concordant pair, 1 per tie.

    Counts are merged within each score range and then across ranges, so no task sorts all of a model's scores.
    """
    churned_count = col("churned_rows").cast("decimal(13,0)")
    pair_count = churned_count * col("active_rows")

    def merge_counts(
        partial_counts: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        concordant_pairs = churned_count * zeroifnull(
            F.sum("active_rows").over(preceding_window)
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("churned_rows", "active_rows", "unscored_rows", "half_wins")
        )
        return (
            partial_counts.withColumn(
                "half_wins", col("half_wins") + 2 * concordant_pairs
            )
            .groupBy(*group_cols)
            .agg(*sums)
        )

    if isinstance(scored.schema["score"].dataType, ArrayType):
        [name] = by
        range_counts = count_pairs_within_ranges(scored).withColumnRenamed(
            "position", name
        )
    else:
        score_counts = range_partition(
            _count_labels_by_score(scored, by), by, col("score")
        ).withColumn("half_wins", pair_count)
        range_counts = merge_counts(score_counts, [PARTITION_ID, *by], "score")
    return merge_counts(range_counts, by, PARTITION_ID).withColumn("pairs", pair_count)
