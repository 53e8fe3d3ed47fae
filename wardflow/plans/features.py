"""Feature engineering jobs. Each runs a single step so that its output can be inspected or reused."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    try_divide,
)

from wardflow.functions.text import tidy
from wardflow.models.encoders import MISSING_CATEGORY, FeatureEncoder
from wardflow.models.risk_model import prepare_labeled_rows
from wardflow.operators import features, history, imputation, splitting
from wardflow.operators.cleaning import map_columns, strip_strings, clean_strings
from wardflow.operators.encounters import (
    deduplicate_messages,
    deduplicate_encounters,
    model_ready,
)
from wardflow.operators.features import LABEL, DOSE_ENCODED_DRUGS
from wardflow.operators.profiling import value_counts
from wardflow.operators.quantiles import compute_medians
from wardflow.operators.vocabulary import Vocabulary
from wardflow.schema import (
    DIAGNOSIS_FIELDS,
    PRIOR_VISIT_FIELDS,
    INTEGER_PREDICTORS,
    MESSAGE_ID,
    PATIENT_ID,
    ROW_ID,
    TEXT_PREDICTORS,
    UNIDENTIFIED_PATIENT_ID,
)
from wardflow.session import materialize, repartition_if_small
from wardflow.sources.inputs import encounter_feed, encounters

# Multipliers of the class ratio, used as candidate positive-class weights in hyperparameter search.
POSITIVE_WEIGHT_FACTORS = {
    "positive_weight_low": 0.5,
    "positive_weight": 1.0,
    "positive_weight_high": 1.5,
}


def diagnosis_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the three diagnosis codes of every record to clinical groups."""
    return features.with_diagnosis_groups(
        strip_strings(encounters(spark, data_dir).select(ROW_ID, *DIAGNOSIS_FIELDS))
    )


def visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's total prior visits and a utilization index that weights inpatient stays double."""
    visits_df = encounters(spark, data_dir).select(ROW_ID, *PRIOR_VISIT_FIELDS)
    return features.with_visit_features(visits_df).drop(*PRIOR_VISIT_FIELDS)


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ten most common drugs as dose levels and count each record's dose changes."""
    return features.with_medication_features(
        strip_strings(encounters(spark, data_dir).select(ROW_ID, *DOSE_ENCODED_DRUGS))
    )


def patient_history_features(
    spark: SparkSession, data_dir: str, placeholder: int = UNIDENTIFIED_PATIENT_ID
) -> DataFrame:
    """Build history features for each encounter from the patient's prior stays only, to avoid look-ahead leakage."""
    return history.build_history_features(
        model_ready(encounters(spark, data_dir)), placeholder
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the 30-day readmission label."""
    return splitting.compute_class_balance(_load_labels(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each encounter training weights that compensate for class imbalance."""
    labels_df = materialize(_load_labels(spark, data_dir))
    class_counts = splitting.ClassCounts.of(labels_df)
    positive_weights = {
        name: class_counts.positive_weight(factor)
        for name, factor in POSITIVE_WEIGHT_FACTORS.items()
    }
    return labels_df.withColumns(
        {"balanced_weight": class_counts.balanced_weight(), **positive_weights}
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of each label's encounters as the test set. All model jobs use this split."""
    return splitting.stratified_split(materialize(_load_labels(spark, data_dir)))


def patient_level_split(
    spark: SparkSession, data_dir: str, placeholder: int = UNIDENTIFIED_PATIENT_ID
) -> DataFrame:
    """Hold out 20% of each label's encounters, grouped by patient; each unidentified encounter is its own group."""
    deduped_df = deduplicate_encounters(
        features.with_label(encounters(spark, data_dir))
    )
    labels_df = materialize(
        deduped_df.select(
            ROW_ID,
            PATIENT_ID,
            history.is_identified_patient(placeholder).alias("identified"),
            LABEL,
        )
    )
    return splitting.grouped_split(
        labels_df, expr(f"struct(identified, if(identified, {PATIENT_ID}, {ROW_ID}))")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign encounters to stratified folds for 3-fold and 5-fold cross-validation."""
    return splitting.stratified_folds(
        materialize(_load_labels(spark, data_dir)), {"fold_of_3": 3, "fold_of_5": 5}
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per label, the test encounters whose patient also has a training encounter.

    The split is by encounter, so these patients leak from training into the test set and inflate the test metrics.
    """
    labels_df = deduplicate_encounters(
        features.with_label(encounters(spark, data_dir))
    ).select(ROW_ID, LABEL, PATIENT_ID)
    test_counts = [
        count_if((col("split") == splitting.TEST) & (col(LABEL) == label))
        for label in (0, 1)
    ]
    patients_df = (
        splitting.stratified_split(materialize(labels_df))
        .groupBy(PATIENT_ID)
        .agg(
            bool_or(col("split") == splitting.TRAIN).alias("in_training"),
            array(*test_counts).alias("tested"),
        )
    )
    seen_in_training = (isnotnull(PATIENT_ID) & col("in_training")).alias("seen")
    return (
        patients_df.select(seen_in_training, posexplode("tested").alias(LABEL, "rows"))
        .groupBy(LABEL)
        .agg(
            F.sum("rows").alias("test_rows"),
            expr("sum(if(seen, rows, 0)) AS rows_of_seen_patients"),
        )
        .withColumn("seen_share", try_divide("rows_of_seen_patients", "test_rows"))
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in each integer predictor with its exact median."""
    numeric_df = encounters(spark, data_dir).selectExpr(ROW_ID, *INTEGER_PREDICTORS)
    return imputation.impute_numeric(
        numeric_df, INTEGER_PREDICTORS, compute_medians(numeric_df, INTEGER_PREDICTORS)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the integer predictors to z-scores."""
    numeric_df = encounters(spark, data_dir).selectExpr(ROW_ID, *INTEGER_PREDICTORS)
    return imputation.standardize(
        numeric_df, imputation.fit_scaler(numeric_df, INTEGER_PREDICTORS)
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each text predictor with its mode."""
    raw_df = encounters(spark, data_dir)
    return _clean_text_predictors(raw_df, tidy).fillna(
        imputation.modes(value_counts(raw_df, TEXT_PREDICTORS, tidy))
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each text predictor in sorted value order, treating missing values as a separate category."""

    def to_category(column: Column) -> Column:
        return coalesce(tidy(column), lit(MISSING_CATEGORY))

    raw_df = encounters(spark, data_dir)
    return Vocabulary.learn(raw_df, TEXT_PREDICTORS, to_category).encode(
        _clean_text_predictors(raw_df, to_category)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot vocabulary on the extract and return the active indices for each feed message."""
    vocabulary = Vocabulary.learn(encounters(spark, data_dir), TEXT_PREDICTORS, tidy)
    encoded_df = vocabulary.encode(
        clean_strings(deduplicate_messages(encounter_feed(spark, data_dir)))
    )
    width = lit(vocabulary.width)
    active_indices = vocabulary.indicator_positions()
    return encoded_df.select(
        MESSAGE_ID, width.alias("width"), active_indices.alias("active")
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed categories absent from the extract. Models ignore them, so a large number calls for retraining."""
    feed_counts_df = value_counts(
        deduplicate_messages(encounter_feed(spark, data_dir)), TEXT_PREDICTORS, tidy
    )
    extract_counts_df = value_counts(encounters(spark, data_dir), TEXT_PREDICTORS, tidy)
    unseen_df = feed_counts_df.filter("value IS NOT NULL").join(
        extract_counts_df, ["column_name", "value"], "left_anti"
    )
    return unseen_df.toDF("column_name", "category", "messages")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble sparse vectors for the logistic, tree and forest models: numeric features, then one-hot indicators."""
    labeled_df = prepare_labeled_rows(model_ready(encounters(spark, data_dir)))
    return FeatureEncoder.fit(labeled_df, one_hot=True).sparse(
        labeled_df, [ROW_ID, LABEL]
    )


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 50 derived, imputed, encoded and scaled features used to train the final model."""
    labeled_df = prepare_labeled_rows(model_ready(encounters(spark, data_dir)))
    encoded_df = FeatureEncoder.fit_engineered(labeled_df).encode(labeled_df)
    return encoded_df.selectExpr(
        ROW_ID, LABEL, *features.get_predictor_columns(encoded_df)
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_encounters(
        features.with_label(encounters(spark, data_dir))
    ).select(ROW_ID, LABEL)


def _clean_text_predictors(
    raw_df: DataFrame, clean_fn: Callable[[Column], Column]
) -> DataFrame:
    return map_columns(
        repartition_if_small(raw_df, ROW_ID).selectExpr(ROW_ID, *TEXT_PREDICTORS),
        TEXT_PREDICTORS,
        clean_fn,
    )
