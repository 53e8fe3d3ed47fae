"""Model-agnostic evaluation of binary classification scores.

Operators take a DataFrame with ``label`` and ``score`` and group by the ``by`` columns, so any number of models,
folds or subgroups can be evaluated in one pass. No group is ever collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    rank,
    rint,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from wardflow.functions.columns import constant
from wardflow.functions.metrics import CONFUSION, class_metrics, metrics
from wardflow.functions.numbers import ratio_or_zero
from wardflow.operators.dedup import keep_first
from wardflow.operators.ranking import with_running_totals
from wardflow.operators.sketches import QUANTILE_ACCURACY, limit_partitions

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds, in percent, and the accuracy that the selected threshold must exceed.
THRESHOLD_PERCENTS = range(20, 81)
ACCURACY_FLOOR = 0.70

# F1 of the previous model, used as the baseline for lift.
BASELINE_F1 = 0.0373

CLASS_NAMES = ("No Readmit", "Readmit")

# Number of quantiles per class. This keeps the approximate AUC within 0.003 of the exact value.
AUC_SKETCH_POINTS = 500


def has_valid_score() -> Column:
    return expr("score IS NOT NULL AND NOT isnan(score)")


def filter_evaluable_rows(scored: DataFrame) -> DataFrame:
    """Keep rows with a valid score and a 0/1 label."""
    return scored.filter(has_valid_score()).filter("label IN (0, 1)")


def apply_threshold(
    scored: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    *,
    strictly_above: bool = False,
) -> DataFrame:
    """Add ``prediction``: 1 if ``score >= threshold`` (``>`` with ``strictly_above``), otherwise 0."""
    score = col("score")
    return scored.withColumn(
        "prediction",
        (score > threshold if strictly_above else score >= threshold).cast("int"),
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` from ``label`` and ``prediction``. Supports streaming DataFrames."""
    cells = dict(zip(CONFUSION, [(0, 0), (0, 1), (1, 0), (1, 1)]))
    return predictions.groupBy(*by).agg(
        *(
            expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
            for cell, (label, prediction) in cells.items()
        )
    )


def binary_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, accuracy, and the precision, recall and F1 of the positive class."""
    return confusion_matrix(predictions, by).select("*", *metrics())


def with_lift(metrics_df: DataFrame, baseline_f1: float = BASELINE_F1) -> DataFrame:
    """Add ``lift``, the difference between ``f1`` and the baseline F1."""
    return metrics_df.withColumn("lift", col("f1") - baseline_f1)


def classification_report(
    confusion_df: DataFrame,
    by: Sequence[str] = (),
    class_names: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Expand each confusion matrix into the five rows of :func:`classification_report_entries`."""
    return confusion_df.select(*by, inline(classification_report_entries(class_names)))


def classification_report_entries(class_names: Sequence[str] = CLASS_NAMES) -> Column:
    """Return an array of structs with precision, recall, F1 and support.

    There is one entry per class, followed by accuracy (reported under ``f1``) and the macro and weighted averages.
    """
    metric_names = ("precision", "recall", "f1")
    negative = class_metrics(0)
    positive = class_metrics(1)
    total_support = negative["support"] + positive["support"]
    null_double = lit(None).cast("double")

    def weighted_average(
        negative_weight: Column, positive_weight: Column
    ) -> dict[str, Column]:
        total_weight = negative_weight + positive_weight
        sums = {
            name: negative[name] * negative_weight + positive[name] * positive_weight
            for name in metric_names
        }
        return {
            name: ratio_or_zero(weighted_sum, total_weight)
            for name, weighted_sum in sums.items()
        }

    entries = {
        class_names[0]: negative,
        class_names[1]: positive,
        "accuracy": {
            "precision": null_double,
            "recall": null_double,
            "f1": positive["accuracy"],
            "support": total_support,
        },
        "macro avg": {**weighted_average(lit(1), lit(1)), "support": total_support},
        "weighted avg": {
            **weighted_average(negative["support"], positive["support"]),
            "support": total_support,
        },
    }
    structs = [
        struct(
            lit(entry).alias("entry"),
            *(values[name].alias(name) for name in (*metric_names, "support")),
        )
        for entry, values in entries.items()
    ]
    return array(*structs)


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` (ties count half; null if a class is missing)."""
    return (
        _cumulative_counts_by_score(scored, by)
        .groupBy(*by)
        .agg(*_class_count_aggregates(), _auc_aggregate().alias("auc"))
    )


def evaluate_scores(
    scored: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    *,
    strictly_above: bool = False,
) -> DataFrame:
    """Return the ``threshold``, confusion matrix, metrics and exact ``auc`` from a single scan of the scores."""
    ranked = apply_threshold(
        _cumulative_counts_by_score(scored, by),
        threshold,
        strictly_above=strictly_above,
    )
    counts = ranked.groupBy(*by).agg(
        *_confusion_aggregates(col("prediction") == 1), _auc_aggregate().alias("auc")
    )
    return counts.select(
        *by, lit(threshold).alias("threshold"), *CONFUSION, *metrics(), "auc"
    )


def compare_paired_auc(scored: DataFrame, model_col: str, id_col: str) -> DataFrame:
    """Compute each model pair's AUCs on their shared samples and the standard error of the difference (DeLong, 1988).

    ``scored`` must have one row per model and sample, so the self-join yields only one row per sample and model pair.
    A sample's placement value is the fraction of the opposite class that it is correctly ranked against. Averaging the
    rankings from both tie-break directions counts ties as half and avoids a join on scores, which may all be equal.
    """
    scores = scored.select(id_col, "label", model_col, "score")
    left, right = (scores.toDF(id_col, "label", f"model_{side}", side) for side in "ab")
    pair_cols = ["model_a", "model_b"]
    paired_scores = (
        left.join(right, [id_col, "label"])
        .filter("model_a < model_b")
        .unpivot([*pair_cols, id_col, "label"], ["a", "b"], "side", "score")
        .selectExpr(
            "*",
            "explode(array(1, -1)) AS tie_break",
            "label AS pos",
            "1 - label AS neg",
        )
    )
    order_by = ["score", col("label") * col("tie_break"), id_col]
    ranked = with_running_totals(
        paired_scores, [*pair_cols, "side", "tie_break"], order_by, ["pos", "neg"]
    )
    placement = expr(
        "if(label = 1, try_divide(neg_before, neg_total), 1 - try_divide(pos_before, pos_total))"
    )
    placements_df = ranked.groupBy(*pair_cols, id_col, "label").agg(
        *(avg(when(col("side") == side, placement)).alias(side) for side in "ab")
    )

    is_positive = col("label") == 1
    is_negative = col("label") == 0
    difference = col("a") - col("b")
    variance_terms = [
        try_divide(var_samp(when(in_class, difference)), count_if(in_class))
        for in_class in (is_positive, is_negative)
    ]
    return placements_df.groupBy(*pair_cols).agg(
        count_if(is_positive).alias("positives"),
        count_if(is_negative).alias("negatives"),
        *(avg(when(is_positive, col(side))).alias(f"auc_{side}") for side in "ab"),
        sqrt(variance_terms[0] + variance_terms[1]).alias("std_error"),
    )


def approx_roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact class counts and an ``auc_estimate`` in one scan, shuffling only a quantile sketch per class.

    Unlike fixed-width bins, quantiles adapt to clustered or tied scores.
    """
    midpoints = constant(
        [(i + 0.5) / AUC_SKETCH_POINTS for i in range(AUC_SKETCH_POINTS)],
        "array<double>",
    )
    sketches = (
        limit_partitions(scored)
        .groupBy(*by, "label")
        .agg(
            F.count("*").alias("size"),
            percentile_approx("score", midpoints, QUANTILE_ACCURACY).alias("points"),
        )
    )
    quantiles = sketches.select(*by, "label", "size", explode("points").alias("score"))

    # Each group has at most 2 * AUC_SKETCH_POINTS rows here. Derive the AUC from their mid-ranks (Mann-Whitney U).
    window = Window.partitionBy(*by).orderBy("score")
    ranked = quantiles.withColumn(
        "mid_rank", (rank().over(window) + F.count("*").over(window)) / 2
    )
    is_positive = col("label") == 1
    summary = ranked.groupBy(*by).agg(
        coalesce(F.max(when(is_positive, col("size"))), lit(0)).alias("positives"),
        coalesce(F.max(when(~is_positive, col("size"))), lit(0)).alias("negatives"),
        avg(when(is_positive, col("mid_rank"))).alias("mean_rank"),
    )
    estimate = (col("mean_rank") - (AUC_SKETCH_POINTS + 1) / 2) / AUC_SKETCH_POINTS
    return summary.withColumn(
        "auc_estimate", when(col("negatives") > 0, estimate)
    ).drop("mean_rank")


def threshold_sweep(
    scored: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute the confusion matrix, ``accuracy`` and ``f1`` at each integer ``threshold_percent``.

    Rows are pre-aggregated by the highest percent their score reaches, so the thresholds are applied to only about
    a hundred buckets.
    """
    score = col("score")
    nearest = rint(
        least(greatest(score * 100, lit(min(percents) - 1)), lit(max(percents) + 1))
    )
    bucket = when(score >= nearest / 100, nearest).otherwise(nearest - 1)
    bucket_counts = _count_labels(scored, [*by, bucket.alias("reached")])
    return (
        bucket_counts.withColumn(
            "threshold_percent", explode(constant(list(percents), "array<int>"))
        )
        .groupBy(*by, "threshold_percent")
        .agg(*_confusion_aggregates(col("reached") >= col("threshold_percent")))
        .select("*", *metrics("accuracy", "f1"))
    )


def find_best_threshold(
    scored: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = THRESHOLD_PERCENTS,
    accuracy_floor: float = ACCURACY_FLOOR,
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 with accuracy above ``accuracy_floor``, along with its metrics.

    Ties go to the lowest threshold. If no candidate exceeds the floor with a positive F1, ``feasible`` is false and
    the default threshold is used.
    """
    percent = col("threshold_percent")
    default_percent = int(DEFAULT_THRESHOLD * 100)
    is_candidate = array_contains(constant(list(percents), "array<int>"), percent)
    is_feasible = is_candidate & (col("accuracy") > accuracy_floor) & (col("f1") > 0)
    sweep = threshold_sweep(
        scored, by, sorted({*percents, default_percent})
    ).withColumn("feasible", is_feasible)
    eligible_df = sweep.filter(col("feasible") | (percent == default_percent))
    best_df = keep_first(eligible_df, by, [desc("feasible"), desc("f1"), percent])
    return best_df.select(
        *by, (percent / 100).alias("threshold"), "feasible", *CONFUSION, *metrics()
    )


def build_final_report(
    scored: DataFrame, by: Sequence[str], accuracy_floor: float = ACCURACY_FLOOR
) -> DataFrame:
    """Join the result of :func:`find_best_threshold` with each group's exact ``auc``."""
    join_key = struct(*by).alias("_group")
    best_df = find_best_threshold(scored, by, accuracy_floor=accuracy_floor).select(
        "*", join_key
    )
    return best_df.join(roc_auc(scored, by).select(join_key, "auc"), "_group").drop(
        "_group"
    )


def calibration_curve(
    scored: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate per equal-width score bin (``band``, numbered from 0).

    Scores outside [0, 1] are clamped to the nearest bin.
    """
    bin_index = floor(
        least(greatest(col("score") * num_bins, lit(0)), lit(num_bins - 1))
    ).cast("int")
    return scored.groupBy(*by, bin_index.alias("band")).agg(
        F.count("*").alias("row_count"),
        avg("score").alias("mean_score"),
        avg("label").alias("observed_rate"),
    )


def _count_labels(scored: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    return scored.groupBy(*by).agg(
        expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg")
    )


def _cumulative_counts_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per group and distinct score, with a running total of lower-scoring negatives."""
    return with_running_totals(
        _count_labels(scored, [*by, "score"]), by, ["score"], ["neg"]
    )


def _total(count_col: Column | str) -> Column:
    return coalesce(F.sum(count_col), lit(0))


def _class_count_aggregates() -> list[Column]:
    return [_total("pos").alias("positives"), _total("neg").alias("negatives")]


def _confusion_aggregates(prediction: Column) -> list[Column]:
    cell_specs = [
        (count, cond)
        for count in (col("neg"), col("pos"))
        for cond in (~prediction, prediction)
    ]
    return [
        _total(when(cond, count)).alias(cell)
        for cell, (count, cond) in zip(CONFUSION, cell_specs)
    ]


def _auc_aggregate() -> Column:
    """Return the fraction of positive-negative pairs ranked correctly. Uses doubles to avoid 64-bit overflow."""
    return expr(
        "try_divide(sum(pos * (neg_before + neg / 2)), double(sum(pos)) * sum(neg))"
    )
