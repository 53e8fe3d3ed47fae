"""Jobs that evaluate the models in the score log. Rows without a score or a known label are excluded from metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from wardflow.functions.clinical import UNKNOWN
from wardflow.functions.metrics import CONFUSION
from wardflow.functions.numbers import is_finite
from wardflow.operators import evaluation
from wardflow.operators.dedup import keep_first
from wardflow.operators.encounters import (
    deduplicate_encounters,
    staging_category_columns,
)
from wardflow.operators.evaluation import ACCURACY_FLOOR, BASELINE_F1, DEFAULT_THRESHOLD
from wardflow.operators.joins import join_lookup
from wardflow.operators.quantiles import frequency_distribution, summarize_distributions
from wardflow.schema import ENCOUNTER_ID
from wardflow.sources import inputs

PER_MODEL = ("model_name",)

# z-score for a two-sided 95% confidence interval.
CONFIDENCE_REACH = 1.96


def apply_threshold(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Convert every valid logged score to a prediction, including rows that have no label yet."""
    valid_scores = inputs.risk_scores(spark, data_dir).filter(
        evaluation.has_valid_score()
    )
    return evaluation.apply_threshold(valid_scores.drop("scored_at"), threshold)


def binary_metrics(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    return evaluation.binary_metrics(
        evaluation.apply_threshold(_load_evaluable_scores(spark, data_dir), threshold),
        PER_MODEL,
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, along with their averages."""
    predictions = evaluation.apply_threshold(
        _load_evaluable_scores(spark, data_dir), threshold
    )
    return evaluation.classification_report(
        evaluation.confusion_matrix(predictions, PER_MODEL), PER_MODEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return evaluation.roc_auc(_load_evaluable_scores(spark, data_dir), PER_MODEL)


def paired_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairs of models for a significant AUC difference, using their latest scores on the same encounters."""
    scores_with_id = _load_evaluable_scores(spark, data_dir).filter(
        isnotnull(ENCOUNTER_ID)
    )
    latest_scores = keep_first(
        scores_with_id,
        [*PER_MODEL, ENCOUNTER_ID],
        [desc("scored_at"), desc("score"), desc("label")],
    )
    auc_diff = col("auc_a") - col("auc_b")
    margin_of_error = CONFIDENCE_REACH * col("std_error")
    model_pairs = evaluation.compare_paired_auc(latest_scores, *PER_MODEL, ENCOUNTER_ID)
    return model_pairs.withColumns(
        {"ci_low": auc_diff - margin_of_error, "ci_high": auc_diff + margin_of_error}
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's area under the ROC curve in one scan, without shuffling the scores."""
    return evaluation.approx_roc_auc(_load_evaluable_scores(spark, data_dir), PER_MODEL)


def compare_models(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    baseline_f1: float = BASELINE_F1,
) -> DataFrame:
    """Compare metrics across all models, including each model's F1 lift over the baseline."""
    return evaluation.with_lift(
        evaluation.evaluate_scores(
            _load_evaluable_scores(spark, data_dir), PER_MODEL, threshold
        ),
        baseline_f1,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and F1 at thresholds from 0.20 to 0.80."""
    return evaluation.threshold_sweep(
        _load_evaluable_scores(spark, data_dir), PER_MODEL
    )


def final_report(
    spark: SparkSession, data_dir: str, accuracy_floor: float = ACCURACY_FLOOR
) -> DataFrame:
    """Report each model's metrics at the threshold that maximizes F1 subject to ``accuracy_floor``."""
    return evaluation.build_final_report(
        _load_evaluable_scores(spark, data_dir), PER_MODEL, accuracy_floor
    )


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's score distribution per label with exact quartiles, to show class separation."""
    group_by = [*PER_MODEL, "label"]
    finite_scores = _load_evaluable_scores(spark, data_dir).filter(
        is_finite(col("score"))
    )
    return summarize_distributions(
        frequency_distribution(finite_scores, group_by, "score"), group_by
    ).withColumnRenamed("non_null_count", "row_count")


def score_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compute each model's calibration curve. Class-weighted models overestimate the probability of readmission."""
    return evaluation.calibration_curve(
        _load_evaluable_scores(spark, data_dir), PER_MODEL, bands
    )


def metrics_by_subgroup(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's metrics by race and gender. Scores with no matching encounter are grouped as ``Unknown``."""
    subgroup_columns = ["race", "gender"]
    category_exprs = staging_category_columns()
    demographics = deduplicate_encounters(inputs.encounters(spark, data_dir)).select(
        ENCOUNTER_ID, *(category_exprs[name].alias(name) for name in subgroup_columns)
    )
    enriched_scores = join_lookup(
        _load_evaluable_scores(spark, data_dir), demographics, ENCOUNTER_ID, "left"
    ).fillna(UNKNOWN, subgroup_columns)
    group_by = [*PER_MODEL, *subgroup_columns]
    return evaluation.evaluate_scores(enriched_scores, group_by, threshold).select(
        *group_by, *CONFUSION, "precision", "recall", "auc"
    )


def _load_evaluable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_evaluable_rows(inputs.risk_scores(spark, data_dir))
