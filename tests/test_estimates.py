"""Tests that sketch-based jobs stay within their documented error bounds."""

import math

import pytest

from tests.comparison import fetch_sql_rows
from wardflow.operators import evaluation as evaluation_operators
from wardflow.operators.sketches import approx_frequent_values
from wardflow.plans import evaluation, evaluation_sql, profiling, shared_sql
from wardflow.schema import FIELDS, MEASURE_FIELDS

parametrize_datasets = pytest.mark.parametrize(
    "data", ["medium_data", "awkward_data", "empty_data"]
)


@parametrize_datasets
def test_approx_quartiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = profiling.approx_iqr_bounds(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(MEASURE_FIELDS)
    for name, count, q1, q3, lower, upper in estimates:
        query = f"SELECT {name} FROM encounters WHERE {shared_sql.HAS_DIAGNOSES} AND {name} NOT NULL ORDER BY 1"
        values = [value for (value,) in fetch_sql_rows(data_dir, query)]
        assert count == len(values)
        if not values:
            assert (q1, q3, lower, upper) == (None,) * 4
            continue
        for p, estimate in ((0.25, q1), (0.75, q3)):
            min_rank = max(math.floor((p - 0.001) * count), 1)
            max_rank = min(math.ceil((p + 0.001) * count + 1), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


@parametrize_datasets
def test_approx_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = fetch_sql_rows(
        data_dir,
        shared_sql.union(
            "SELECT '@', count(@), count(DISTINCT @) FROM encounters", FIELDS
        ),
    )
    estimates = profiling.approx_column_cardinality(spark, data_dir).collect()
    for (*actual, estimate), (*expected, distinct_count) in zip(
        sorted(estimates), sorted(exact), strict=True
    ):
        assert actual == expected
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


@parametrize_datasets
def test_approx_auc_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = evaluation.approx_roc_auc(spark, data_dir).collect()
    exact = fetch_sql_rows(data_dir, evaluation_sql.ROC_AUC)
    for actual, expected in zip(sorted(estimates), sorted(exact), strict=True):
        assert tuple(actual) == pytest.approx(expected, abs=0.003)


def test_approx_auc_handles_clustered_and_tied_scores(spark):
    noise_expr = "pmod(hash(id), 1000) + 300 * int(id % 9 = 0)"
    scores_df = spark.range(200_000, numPartitions=6).selectExpr(
        "int(id % 9 = 0) AS label",
        f"stack(2, 'crowded', 0.97 + ({noise_expr}) * 1e-13, 'tied', floor(({noise_expr}) / 400) / 4D) AS (model, score)",
    )
    exact = {
        row.model: row.auc
        for row in evaluation_operators.roc_auc(scores_df, ["model"]).collect()
    }
    approx_df = evaluation_operators.approx_roc_auc(scores_df, ["model"])
    estimates = {row.model: row.auc_estimate for row in approx_df.collect()}
    assert estimates == pytest.approx(exact, abs=0.003)


def test_finds_frequent_value_at_exact_threshold_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 1000 = 1 THEN -1 WHEN id BETWEEN 2 AND 200 THEN -2 WHEN id % 3 = 0 THEN NULL ELSE id END AS k"
    frequent_df = approx_frequent_values(
        spark.range(200_000, numPartitions=5).selectExpr(key_expr), ["k"], 0.001
    )
    assert frequent_df.collect() == [("k", -1, 200, 200_000)]
