"""Tests that batch-assembled feature vectors match the encoder's native column expressions."""

import re

import pytest

from wardflow.models.encoders import FeatureEncoder
from wardflow.operators import vocabulary


@pytest.mark.parametrize("inline_values", [2, vocabulary.MAX_INLINE_VALUES])
def test_vectors_match_sparse_entries_without_json_serialization(
    spark, monkeypatch, capsys, inline_values
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_VALUES", inline_values)
    records = [
        (1, 0, "b", "x"),
        (2, -1, "é", None),
        (3, None, "a", "y"),
        (4, 7, None, "y"),
        (5, 2, "unseen", "z"),
    ]
    df = spark.createDataFrame(
        records, "row_id long, number_inpatient long, race string, gender string"
    )
    encoder = FeatureEncoder.fit(df.filter("row_id < 5"), one_hot=True)
    vectors_df = encoder.vectors(df, ["row_id"])
    actual = [
        (key, vector.size, list(vector.indices), list(vector.values))
        for key, vector in vectors_df.collect()
    ]
    assert sorted(actual) == sorted(encoder.sparse(df, ["row_id"]).collect())
    vectors_df.explain()
    assert "json" not in capsys.readouterr().out.lower()


@pytest.mark.parametrize("columns", [["a", "b"], ["c", "d"], ["a", "b", "c", "d"]])
def test_passes_numeric_and_categorical_features_to_udf_as_arrays(
    spark, capsys, columns
):
    records = [(1, 5, None, "x", "p"), (2, 6, 8, "y", None)]
    df = spark.createDataFrame(
        records, "row_id long, a long, b long, c string, d string"
    ).select("row_id", *columns)
    vectors_df = FeatureEncoder.fit(df, one_hot=False).vectors(df, ["row_id"])
    expected = {"a": (5, 6), "b": (8, 8), "c": (0, 1), "d": (0, 0)}
    assert list(
        zip(*(vector.toArray() for _, vector in sorted(vectors_df.collect())))
    ) == [*map(expected.get, columns)]
    vectors_df.explain()
    assert re.search(r"assemble\((array\(|\[\])", capsys.readouterr().out)
