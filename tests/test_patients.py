"""Tests for patient-level jobs that span multiple encounters."""

import pytest
from pyspark.sql.functions import col

from tests import learning, tables
from tests.runs import Run, parametrize_runs
from wardflow.operators.splitting import grouped_split
from wardflow.plans import cohorts, features


@parametrize_runs(
    *(
        Run(features.patient_level_split, data)
        for data in ("medium_data", "awkward_data", "empty_data")
    )
)
def test_patient_level_split_is_stratified_with_no_patient_overlap(run):
    split_pdf = run.result.toPandas().set_index("row_id").sort_index()
    assert (
        split_pdf.label.to_dict()
        == learning.load_model_ready(run.data_dir).readmit_30d.to_dict()
    )
    patient_splits = split_pdf[split_pdf.identified].groupby("patient_nbr").split
    assert (patient_splits.nunique() == 1).all()
    for _, splits in split_pdf.groupby("label").split:
        assert (
            abs((splits == "test").sum() - len(splits) / 5)
            <= patient_splits.size().max()
        )
    if len(split_pdf) > 10_000:
        subsets = [
            split_pdf.split[~split_pdf.identified],
            patient_splits.first()[patient_splits.size() > 1],
            split_pdf.split.iloc[: len(split_pdf) // 2],
        ]
        assert [(subset == "test").mean() for subset in subsets] == pytest.approx(
            [0.2] * 3, abs=0.04
        )


def test_grouped_split_stratifies_mixed_label_groups_regardless_of_partitioning(spark):
    is_positive = "id % 20 <= pmod(hash(id DIV 20), 19)"
    input_df = spark.range(40_000).selectExpr(
        "id", "id DIV 20 AS patient", f"int({is_positive}) AS label"
    )
    original_rows, repartitioned_rows = (
        sorted(grouped_split(df, col("patient")).collect())
        for df in (input_df, input_df.repartition(3))
    )
    assert original_rows == repartitioned_rows
    for label in (0, 1):
        splits = [row.split for row in original_rows if row.label == label]
        assert abs(splits.count("test") - len(splits) / 5) <= 20


def test_total_days_is_exact_beyond_double_precision(spark, tmp_path):
    encounters = [
        tables.make_encounter(row_id=i, encounter_id=i, time_in_hospital=2**53 + i)
        for i in (0, 1)
    ]
    (patient,) = cohorts.repeat_patients(
        spark, tables.write_tables(tmp_path, {"encounters": encounters})
    ).collect()
    assert patient.total_days == 2**54 + 1
