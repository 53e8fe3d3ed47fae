"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from wardflow.cli import discover_jobs
from wardflow.operators import joins, landing, ranking
from wardflow.operators.encounters import clean_for_models, model_ready, build_staging
from wardflow.operators.outliers import OutlierBounds, flag_outliers
from wardflow.operators.splitting import stratified_split
from wardflow.schema import MEASURE_FIELDS, RECORD_SCHEMA
from wardflow.sources import csv, inputs
from wardflow.streaming.messages import deduplicate_messages


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text: str) -> list[str]:
    """Return the operator names in a formatted plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def fixed_shuffles(spark):
    """Force 16 shuffle partitions with AQE and auto-broadcast off, to mimic data too large to coalesce or broadcast."""
    overrides = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
    }
    original_conf = {name: spark.conf.get(f"spark.sql.{name}") for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(f"spark.sql.{name}", value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(f"spark.sql.{name}", value)


def test_staging_and_outlier_flagging_use_single_filtered_scan(spark, small_data, plan):
    plan_text = plan(
        flag_outliers(
            build_staging(inputs.encounters(spark, small_data)),
            dict.fromkeys(MEASURE_FIELDS, OutlierBounds(0.0, 9.0)),
        )
    )
    assert set(parse_plan_operators(plan_text)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }
    assert "IsNotNull(diag_3)" in plan_text and "medical_specialty" not in plan_text


def test_deduplication_prunes_columns_and_applies_group_limit_before_single_shuffle(
    spark, small_data, plan
):
    plan_text = plan(
        model_ready(inputs.encounters(spark, small_data)).select("readmit_30d")
    )
    operators = parse_plan_operators(plan_text)
    assert operators.count("Exchange") == 1 and operators.index(
        "WindowGroupLimit"
    ) < operators.index("Exchange")
    assert (
        "ReadSchema: struct<row_id:bigint,encounter_id:bigint,readmitted:string>"
        in plan_text
    )


def test_cleaning_codegen_stays_under_jit_method_size_limit(spark, small_data, capsys):
    clean_for_models(inputs.encounter_feed(spark, small_data)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < 8000


def test_line_is_split_once_with_multiple_field_predicates(spark, small_data, plan):
    validated_df = landing.validate_lines(
        inputs.landing_lines(spark, small_data), RECORD_SCHEMA
    )
    plan_text = plan(
        landing.parse_valid_records(validated_df, RECORD_SCHEMA).filter(
            "race = 'A' AND time_in_hospital > 1"
        )
    )
    assert plan_text.count("regexp_extract_all") == 1 and "Exchange" not in plan_text


def test_multiline_records_are_not_reassembled_on_every_action(spark, tmp_path, plan):
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n2,"one"\n')
    records_df = csv.read_records(spark, str(tmp_path)).select("record_no", "line_text")
    assert "collect_list" not in plan(records_df)
    assert sorted(records_df.collect()) == [
        (1, "id,note"),
        (2, '1,"two\nlines"'),
        (3, '2,"one"'),
    ]


def test_counting_records_prunes_text_column(spark, tmp_path, capsys):
    (tmp_path / "notes.csv").write_text("id,note\n1,one\n")
    csv.read_records(spark, str(tmp_path)).groupBy("file_path").agg(
        {"record_no": "max"}
    ).explain("formatted")
    (read_schema,) = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
    assert "records_begun" in read_schema and "line:" not in read_schema


def test_duplicate_messages_are_prefiltered_by_id_before_shuffle(
    spark, small_data, plan
):
    plan_text = plan(deduplicate_messages(inputs.encounter_feed(spark, small_data)))
    operators = parse_plan_operators(plan_text)
    assert (
        "Exchange" in operators[operators.index("ArrowEvalPython") :]
        and "MapInArrow" not in operators
    )
    assert re.search(r"Arguments: \[first_in_batch\(message_id#\w+\)", plan_text)


def test_split_assignment_does_not_shuffle(spark, plan):
    assert "Exchange" not in plan(
        stratified_split(spark.range(100).selectExpr("id AS row_id", "id % 2 AS label"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "schema_profile",
        "null_counts",
        "missing_rates",
        "key_cardinality",
        "threshold_sweep",
        "approx_roc_auc",
    ]
    + [
        "classification_report",
        "approx_column_cardinality",
        "cleaning_reconciliation",
        "readmission_by_cohort",
    ],
)
def test_job_scans_input_once_without_joins_or_python_udfs(
    spark, small_data, plan, name
):
    plan_text = plan(discover_jobs()[name](spark, small_data))
    assert plan_text.count("ReadSchema") == 1
    assert not re.search("Join|Cartesian|Python|Arrow", plan_text)


def test_shuffle_join_spreads_hot_and_null_keys_across_partitions(
    spark, monkeypatch, fixed_shuffles
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    fact_df = spark.range(30_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    joined_df = joins.join_lookup(
        fact_df, spark.range(30_000).selectExpr("id AS k"), "k", "left"
    )
    assert max_partition_rows(joined_df) < 5000


def test_large_group_is_ranked_across_multiple_partitions(
    spark, monkeypatch, fixed_shuffles
):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 1000)
    ranked_df = ranking.with_row_number(
        spark.range(30_000).selectExpr("'only' AS g", "id"),
        ["g"],
        [desc("id")],
        "place",
    )
    assert max_partition_rows(ranked_df.filter("place > 0")) < 8000
    assert ranked_df.filter("place != 30000 - id").count() == 0
