"""Tests for training set partitioning."""

from wardflow.models.learners import TrainingSet
from wardflow.operators.splitting import ClassCounts


def test_sparse_partition_count_depends_on_row_count_not_feature_count(spark):
    training_set = TrainingSet(
        spark.range(1000, numPartitions=400),
        2000,
        ClassCounts(11_000_000, 1_000_000),
        400,
        1,
    )
    assert (
        training_set.sparse_rows.rdd.getNumPartitions() == 46
        and training_set.sparse_rows.count() == 1000
    )
