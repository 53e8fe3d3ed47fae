"""Tests that splits and folds are exactly sized, pseudo-random and independent of row order and partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tests.comparison import assert_same_rows, fetch_sql_rows
from wardflow.operators import splitting
from wardflow.plans import features


def labels(spark, num_negatives: int, num_positives: int):
    return spark.range(num_negatives + num_positives).selectExpr(
        "id * 7 - 50 AS row_id", f"int(id >= {num_negatives}) AS label"
    )


@pytest.mark.parametrize("sizes", [(0, 0), (1, 2), (3, 7), (8, 0), (1003, 98)])
def test_split_and_fold_sizes_are_exact_for_any_class_size(spark, sizes):
    split_df = splitting.stratified_split(labels(spark, *sizes))
    rows = splitting.stratified_folds(split_df, {"three": 3, "five": 5}).collect()
    for label, class_size in enumerate(sizes):
        class_rows = [row for row in rows if row.label == label]
        assert sum(row.split == "test" for row in class_rows) == round(class_size / 5)
        for fold_col, num_folds in (("three", 3), ("five", 5)):
            fold_sizes = [
                sum(row[fold_col] == fold for row in class_rows)
                for fold in range(num_folds)
            ]
            assert (
                sum(fold_sizes) == class_size and max(fold_sizes) - min(fold_sizes) <= 1
            )


def test_split_depends_on_seed_but_not_row_order_partitions_or_buckets(
    spark, monkeypatch
):
    df = labels(spark, 900, 100)
    baseline_split = set(splitting.stratified_split(df).collect())
    assert set(splitting.stratified_split(df, seed=1).collect()) != baseline_split
    monkeypatch.setattr(splitting, "BUCKET_BITS", 2)
    assert (
        set(
            splitting.stratified_split(
                df.orderBy(desc("row_id")).repartition(7)
            ).collect()
        )
        == baseline_split
    )


def test_split_supports_custom_test_share_and_composite_key(spark):
    df = labels(spark, 90, 10).selectExpr(
        "label", "string(row_id % 3) AS file", "row_id AS line"
    )
    test_df = splitting.stratified_split(df, ["file", "line"], test_share=0.3).where(
        "split = 'test'"
    )
    assert Counter(row.label for row in test_df.collect()) == {0: 27, 1: 3}


def test_invalid_test_share_or_fold_count_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splitting.stratified_split(labels(spark, 5, 5), test_share=1.5)
    with pytest.raises(ValueError, match="two folds"):
        splitting.stratified_folds(labels(spark, 5, 5), {"fold": 1})


def test_holdout_rows_are_evenly_distributed_across_extract(spark, medium_data):
    split_pdf = features.stratified_split(spark, medium_data).toPandas()
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert 0.45 <= (test_pdf.row_id <= split_pdf.row_id.median()).mean() <= 0.55
    assert (
        test_pdf.label.value_counts().to_dict()
        == (split_pdf.label.value_counts() / 5).round().to_dict()
    )


def test_every_encounter_is_assigned_to_folds(spark, awkward_data):
    folds_pdf = features.stratified_folds(spark, awkward_data).toPandas()
    class_counts = features.class_balance(spark, awkward_data).first()
    assert folds_pdf.label.value_counts().to_dict() == {
        0: class_counts.negatives,
        1: class_counts.positives,
    }
    assert (set(folds_pdf.fold_of_3), set(folds_pdf.fold_of_5)) == (
        set(range(3)),
        set(range(5)),
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_split_leakage_counts_test_rows_of_patients_seen_in_training(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    patient_by_row_id = dict(
        fetch_sql_rows(data_dir, "SELECT row_id, patient_nbr FROM encounters")
    )
    split_rows = features.stratified_split(spark, data_dir).collect()
    train_patients = {
        patient_by_row_id[row.row_id] for row in split_rows if row.split == "train"
    } - {None}
    expected = []
    for label in (0, 1):
        leak_flags = [
            patient_by_row_id[row.row_id] in train_patients
            for row in split_rows
            if (row.split, row.label) == ("test", label)
        ]
        expected.append(
            (label, len(leak_flags), sum(leak_flags), sum(leak_flags) / len(leak_flags))
        )
    assert_same_rows(features.split_leakage(spark, data_dir).collect(), expected)
