"""Unit tests for operators, using inputs small enough to verify by hand."""

import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from wardflow.errors import DataQualityError
from wardflow.operators import (
    cleaning,
    evaluation,
    features,
    imputation,
    joins,
    outliers,
    quantiles,
    ranking,
)
from wardflow.operators.dedup import deduplicate_unordered
from wardflow.operators.profiling import value_counts


@pytest.fixture
def scored(spark):
    rows = zip([0, 0, 0, 1, 0, 1, 0, 1], [0.1, 0.2, 0.3, 0.4, 0.5, 0.5, 0.7, 0.9])
    return spark.createDataFrame(list(rows), "label int, score double")


def test_classification_metrics_match_expected_values(scored):
    expected = (0.5, 3, 2, 1, 2, 5 / 8, 1 / 2, 2 / 3, 4 / 7, 11.5 / 15)
    assert tuple(evaluation.evaluate_scores(scored).first()) == pytest.approx(expected)
    assert evaluation.confusion_matrix(
        evaluation.apply_threshold(scored, strictly_above=True)
    ).first() == (4, 1, 2, 1)


def test_find_best_threshold_picks_lowest_on_ties_or_falls_back_to_default(scored):
    assert evaluation.find_best_threshold(scored).first()[:6] == (
        0.31,
        True,
        3,
        2,
        0,
        3,
    )
    assert evaluation.find_best_threshold(scored, accuracy_floor=0.75).first()[:6] == (
        0.5,
        False,
        3,
        2,
        1,
        2,
    )
    assert evaluation.find_best_threshold(
        scored, percents=[95], accuracy_floor=0
    ).first()[:2] == (0.5, False)


@pytest.mark.parametrize("rows_per_slice", [7, 1000])
def test_grouped_summary_statistics_match_numpy(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", rows_per_slice)
    rng = np.random.default_rng(1)
    groups = {
        None: 5e9 + rng.normal(size=60),
        "tied": rng.integers(3, size=41) / 10,
        "pair": np.array([1, 4.0]),
    }
    rows = [
        (group, float(value))
        for group, values in groups.items()
        for value in [*values, math.nan]
    ]
    df = spark.createDataFrame(rows, "g string, v double")
    summary_df = quantiles.summarize_distributions(
        quantiles.frequency_distribution(df, ["g"], "v"), ["g"]
    )
    expected = [
        (
            group,
            len(values),
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        for group, values in groups.items()
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_zero_iqr_flags_any_deviation_as_outlier(spark):
    df = spark.createDataFrame(
        [(0.0,)] * 4 + [(1.0,), (None,), (math.nan,)], "v double"
    )
    bounds = outliers.fit_outlier_bounds(df, ["v"])
    assert bounds == {"v": (0, 0)}
    assert [
        row.outlier_v for row in outliers.flag_outliers(df, bounds).collect()[3:]
    ] == [False, True, None, None]
    assert (
        outliers.flag_outliers(df, bounds, null_as_false=True)
        .collect()[-1]
        .flagged_outlier
        is False
    )


def test_imputation_values_and_standardization(spark):
    rows = zip([1, 2, 3, 4, None], ["b", "a", "b", "a", None], [7] * 5, [None] * 5)
    df = spark.createDataFrame(
        list(rows), "number int, text string, constant int, blank int"
    )
    assert quantiles.compute_medians(df, ["number", "blank"]) == {"number": 2.5}
    assert imputation.modes(value_counts(df, ["text"])) == {"text": "a"}
    scaled_df = imputation.standardize(
        df, imputation.fit_scaler(df, ["number", "constant", "blank"])
    )
    assert tuple(scaled_df.first()) == pytest.approx(
        (-1.5 / math.sqrt(1.25), "b", 0, None)
    )


def test_constant_column_scales_to_zero_despite_rounding_error(spark):
    df = spark.range(1001, numPartitions=7).selectExpr(
        "0.1D AS tenth", "0.7D AS more", "1234567890123456789 AS huge"
    )
    assert imputation.standardize(
        df, imputation.fit_scaler(df, df.columns)
    ).distinct().collect() == [(0, 0, 0)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    key_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS k"
    fact_df = spark.range(9000, numPartitions=6).selectExpr(key_expr, "id % 5 AS v")
    lookup_df = spark.range(0, 5000, 2).selectExpr(
        "nullif(id, 0) AS k", "id * 10 AS found"
    )
    assert_same_rows(
        joins.join_lookup(fact_df, lookup_df, "k", how).collect(),
        fact_df.join(lookup_df, "k", how).collect(),
    )


def test_deduplicate_unordered_keeps_whole_rows_and_is_idempotent(spark):
    rows = [(1, "a", None), (1, None, "b"), (None, "c", "c"), (None, "c", "c")]
    df = spark.createDataFrame(rows, "k int, x string, y string")
    deduped_df = deduplicate_unordered(df, ["k"])
    assert_same_rows(deduped_df.collect(), [(1, None, "b", 2), (None, "c", "c", 2)])
    assert (
        deduplicate_unordered(deduped_df.drop("copies"), ["k"])
        .filter("copies = 1")
        .count()
        == 2
    )


def test_coerce_numeric_skips_numeric_and_missing_columns(spark):
    df = spark.createDataFrame([(1, " 4.5 ", "7d")], "a bigint, `b.c` string, d string")
    assert cleaning.coerce_numeric(df, ["a", "b.c", "d", "absent"]).first() == (
        1,
        4.5,
        None,
    )
    with pytest.raises(DataQualityError, match="colliding"):
        cleaning.normalize_column_names(df.withColumnRenamed("d", "B/C"))


def test_label_uses_target_column_and_falls_back_to_outcome(spark):
    df = spark.createDataFrame(
        [(0, "\t<30", 5, 9, 1)],
        ["readmit_30d", "readmitted", "encounter_id", "age", "row_id"],
    )
    assert features.with_label(df).first().label == 0
    assert features.with_label(df.drop("readmit_30d")).first().label == 1
    assert features.get_predictor_columns(features.with_label(df)) == ["age"]
    with pytest.raises(DataQualityError, match="readmit_30d or readmitted"):
        features.with_label(df.select("age"))


def test_features_with_missing_input_columns_are_skipped(spark):
    df = spark.createDataFrame(
        [("411", 2, "Up")], "diag_1 string, number_inpatient int, insulin string"
    )
    actual = features.engineer_features(df).first().asDict()
    assert actual == {
        "diag_1": "411",
        "number_inpatient": 2,
        "insulin": 2,
        "num_med_changes": 1,
    }
    assert features.engineer_features(df.drop("insulin")).columns == [
        "diag_1",
        "number_inpatient",
    ]


def test_visit_features_preserve_bigint_and_double_precision(spark):
    schema_template = (
        "number_outpatient {0}, number_emergency {0}, number_inpatient {0}"
    )
    bigint_df = spark.createDataFrame(
        [(2**63 - 1, 5, -5), (None, 1, 2**62)], schema_template.format("bigint")
    )
    assert [row[3:] for row in features.with_visit_features(bigint_df).collect()] == [
        (2**63 - 1, -5),
        (None, None),
    ]
    double_df = spark.createDataFrame(
        [(0.5, 1.0, 0.25)], schema_template.format("double")
    )
    assert features.with_visit_features(double_df).first()[3:] == (1.75, 1.5)
