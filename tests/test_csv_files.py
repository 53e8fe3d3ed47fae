"""Tests for reading and writing CSV files on disk."""

import bz2
import csv
import gzip
import io
import itertools
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index
from pyspark.sql.types import StructType

from tests import tables
from tests.comparison import assert_matches_sql, assert_same_rows
from wardflow.errors import DataQualityError
from wardflow.operators.cleaning import normalize_column_names
from wardflow.plans import (
    cleaning,
    cleaning_sql,
    layers,
    layers_sql,
    loading,
    profiling,
)
from wardflow.schema import FIELDS, INTEGER_PREDICTORS
from wardflow.session import scratch_table
from wardflow.sources import inputs
from wardflow.sources.csv import (
    read_csv_inferred,
    read_csv_text,
    read_csv_typed,
    read_export,
    read_lines,
    write_csv,
)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_export_round_trips_through_spark_and_stdlib_csv(spark, tmp_path):
    texts = tables.EDGE_CASE_STRINGS + [
        "".join(chars) for chars in itertools.product('a ,"\\\r\n\t#\x00', repeat=3)
    ]
    rows = [(text or None, i, text or None) for i, text in enumerate(texts)] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(rows, "first string, number bigint, last string")
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_export(spark, str(tmp_path / "out"), df.schema).collect(), rows
    )

    stdlib_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="") as file:
            header, *records = csv.reader(file)
        assert header == df.columns
        stdlib_rows += records
    assert sorted(stdlib_rows) == sorted(
        [str("" if value is None else value) for value in row] for row in rows
    )


def test_preserves_line_numbers_across_splits(spark, tmp_path, tiny_splits):
    lines_by_file = {
        "a.csv": [f"line {i}" * (i % 4) for i in range(500)],
        "b.csv": ["only", "", "three"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(line + "\r\n" for line in lines).encode())
    actual = [
        (Path(path).name, line_no, text)
        for path, line_no, text in read_lines(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]


def test_reads_single_multiline_csv_in_parallel(spark, tmp_path, tiny_splits):
    rng, buffer = random.Random(1), io.StringIO()
    rows = [
        ["".join(rng.choices('ab ,""\n\r', k=rng.randint(1, 12))) for _ in "xy"]
        for _ in range(400)
    ]
    rows[200][0] = "longer than a split,\n" * 200
    csv.writer(buffer).writerows([["x", "y"], *rows])
    (tmp_path / "one.csv").write_bytes(buffer.getvalue().encode() + b'5" tall,last')

    records_df = read_csv_text(spark, str(tmp_path / "one.csv"), numbered=True)
    actual = sorted(records_df.withColumn("task", spark_partition_id()).collect())
    assert [row[:3] for row in actual] == [
        (row_id, *row) for row_id, row in enumerate([*rows, ['5" tall', "last"]], 1)
    ]
    assert len({row.task for row in actual}) > 10


@pytest.mark.parametrize(
    ("content", "error"),
    [("b,a\n3,4\n", "common header"), ('a,b\n3,"4\n', "2.csv ends inside")],
)
def test_rejects_mismatched_header_or_unclosed_quote(spark, tmp_path, content, error):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(content)
    with pytest.raises(DataQualityError, match=error):
        read_csv_inferred(spark, str(tmp_path))


def write_landing_files(data_dir: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = data_dir / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            {".gz": gzip.compress, ".bz2": bz2.compress}.get(path.suffix, bytes)(
                text.encode()
            )
        )


def test_manifest_lists_all_landing_files_regardless_of_name(spark, tmp_path):
    names = ["1/a.csv", "1/B.CSV", "1/late/d.csv.gz", "batch_2/c", "loose.csv.bz2"]
    write_landing_files(tmp_path, dict.fromkeys(names, f"header\n{tables.line()}\n"))
    manifest = loading.load_manifest(spark, str(tmp_path)).collect()
    assert sorted(
        f"1/{row.file_name}" if row.batch_id == 1 else row.file_name for row in manifest
    ) == sorted(names)
    assert len({row.batch_id for row in manifest}) == 3 and {
        row.data_lines for row in manifest
    } == {1}


def test_distributes_compressed_files_across_partitions_alongside_large_uncompressed_file(
    spark, tmp_path, monkeypatch
):
    names = [f"{i}.csv.{extension}" for extension in ("bz2", "gz") for i in range(4)]
    write_landing_files(
        tmp_path,
        {
            **dict.fromkeys(names, "a,b\n" + "1,2\n" * 500),
            "plain.csv": "a,b\n" + "3,4\n" * 5000,
        },
    )
    partitions_by_extension = {}

    def scratch_table_spy(lines_df):
        partitions_df = lines_df.select(
            substring_index("split.file_path", ".", -1).alias("ending"),
            spark_partition_id(),
        )
        for extension, partition_id in partitions_df.distinct().collect():
            partitions_by_extension.setdefault(extension, set()).add(partition_id)
        return scratch_table(lines_df)

    monkeypatch.setattr("wardflow.sources.records.scratch_table", scratch_table_spy)
    settings = {
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.files.minPartitionNum": 4,
    }
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        counts = (
            read_csv_text(spark, str(tmp_path / "landing"))
            .groupBy("a", "b")
            .count()
            .collect()
        )
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted(counts) == [("1", "2", 4000), ("3", "4", 5000)]
    assert partitions_by_extension["bz2"] == {0, 1, 2, 3} and partitions_by_extension[
        "gz"
    ] == {4, 5, 6, 7}


def test_landing_area_load_is_atomic(spark, tmp_path, warehouse):
    record = "7," + tables.line(race='"two\r\nlines"')
    write_landing_files(
        tmp_path,
        {"a b/c+d.gz": f"header\n{record}\n", "bare": "header\n", "x/empty.csv": ""},
    )
    (row,) = loading.landing_area_load(spark, str(tmp_path), warehouse.root).collect()
    assert (row.row_id, row.folder, row.compression, row.race) == (
        7,
        "a b",
        "gzip",
        "two\r\nlines",
    )
    file_size = (tmp_path / "landing/a b/c+d.gz").stat().st_size
    expected = [("a b/c+d.gz", file_size, 1), ("bare", 7, 0), ("x/empty.csv", 0, 0)]
    assert_same_rows(warehouse.table("monitoring", "loaded_files").collect(), expected)

    # These corrupt files are synthetic test data.
    for name, content in (
        ("short.csv", b"header\n1,2\n"),
        ("broken.csv.gz", b"not gzip"),
    ):
        (tmp_path / "landing" / name).write_bytes(content)
        with pytest.raises(Exception, match=name):
            loading.landing_area_load(spark, str(tmp_path), warehouse.root)
    assert warehouse.table("raw", "raw").collect() == [row]


def test_cleans_and_profiles_extract_with_custom_schema(spark, tmp_path, warehouse):
    header = "seq,encounter_id,ward.name,num_procedures,readmitted"
    (tmp_path / "extract.csv").write_text(
        f"{header}\n2,5,B,1,NO\n1,5, A ,?,<30\n3,6,?,-2,NO"
    )
    cleaned_df = cleaning.clean_any_extract(
        spark, str(tmp_path), warehouse.root, order_by="seq"
    )
    assert_same_rows(
        cleaned_df.collect(), [(1, 5, "A", None, "<30", 1), (3, 6, None, -2.0, "NO", 0)]
    )
    report = warehouse.read_report("clean_extract")
    assert report.pop("missing_shares")["ward.name"] == 0.5
    assert report.pop("negative_measures") == {"num_procedures": 1}
    assert report == {"distinct_ids": {"encounter_id": 2}, "removed_repeats": 1}
    with pytest.raises(DataQualityError, match="lacks row_id"):
        cleaning.clean_any_extract(spark, str(tmp_path))

    profile = {
        row.column_name: row
        for row in profiling.profile_any_table(
            spark, str(tmp_path), ["extract"]
        ).collect()
    }
    assert (
        profile["seq"].median,
        profile["ward.name"].sentinel_count,
        profile["readmitted"].top_value,
    ) == (2, 1, "NO")


def test_typed_read_validates_unselected_columns(spark, tmp_path):
    schema = StructType.fromDDL("id bigint, name string")
    (tmp_path / "good.csv").write_text('ID,Name\n 1 , "a, b"\nNULL,?\n')
    records_df = read_csv_typed(spark, str(tmp_path), schema).select("id", "name")
    assert_same_rows(records_df.collect(), [(1, "a, b"), (None, "?")])
    (tmp_path / "worse.csv").write_text("ID,Name\n2,c\nthree,d\n")
    with pytest.raises(
        DataQualityError, match=r"worse.csv, line 3: bad_integer \(id\)"
    ):
        read_csv_typed(spark, str(tmp_path), schema)


def test_infers_types_after_replacing_null_markers(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        'No. of `Beds`,Score (%),Remark,Unused\n7,N/A,"two\nlines",\nNA,2.5,7d,null\n'
    )
    (tmp_path / "2.csv").write_text(
        "No. of `Beds`,Score (%),Remark,Unused\r\n 9 ,1,1,\r\n"
    )
    df = normalize_column_names(read_csv_inferred(spark, str(tmp_path), numbered=True))
    assert df.columns == ["row_id", "no_of_beds", "score_", "remark", "unused"]
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "string",
        "string",
    ]
    expected = [
        (1, 7, None, "two\nlines", None),
        (2, None, 2.5, "7d", None),
        (3, 9, 1.0, "1", None),
    ]
    assert_same_rows(df.collect(), expected)


def test_accepts_csv_directories_in_place_of_line_tables(spark, tmp_path, awkward_data):
    edge_case_tables = tables.make_edge_case_tables()
    tables.write_line_files(tmp_path / "landing", edge_case_tables["landing_lines"])
    tables.write_line_files(tmp_path / "hospital", edge_case_tables["hospital_lines"])
    assert_matches_sql(
        layers.warehouse_rebuild(spark, str(tmp_path)),
        awkward_data,
        layers_sql.WAREHOUSE_REBUILD,
    )
    cleaned_df = cleaning.clean_hospital_quality(spark, str(tmp_path))
    assert_matches_sql(cleaned_df, awkward_data, cleaning_sql.CLEAN_HOSPITAL_QUALITY)


def test_file_names_are_url_decoded(spark, tmp_path):
    tables.write_line_files(
        tmp_path / "hospital", tables.make_line_rows(["A"], file_name="a b+c%.csv")
    )
    assert inputs.hospital_lines(spark, str(tmp_path)).first().file_name == "a b+c%.csv"


def test_accepts_csv_files_for_extract_and_lookup_table(spark, tmp_path):
    header = ",".join(name.upper().replace("_", "-") for name in FIELDS)
    records = [
        tables.line(encounter_id=5, race="first", a1cresult="None"),
        tables.line(encounter_id=5, race="second"),
    ]
    (tmp_path / "encounters.csv").write_text("\n".join([header, *records]))
    (tmp_path / "discharge_codes.csv").write_bytes(
        b'id,description\r\n2,NULL\r\n1,"Home, with help "\r\n'
    )

    (deduped_row,) = cleaning.clean_model_ready(spark, str(tmp_path)).collect()
    assert (
        deduped_row.row_id,
        deduped_row.encounter_id,
        deduped_row.race,
        deduped_row.a1cresult,
    ) == (1, 5, "first", None)
    assert_same_rows(
        cleaning.clean_lookup(spark, str(tmp_path)).collect(),
        [(1, "Home, with help"), (2, None)],
    )


def test_rejects_extract_with_unexpected_columns(spark, tmp_path):
    (tmp_path / "encounters.csv").write_text("a,b\n1,2\n")
    with pytest.raises(DataQualityError, match="expected"):
        inputs.encounters(spark, str(tmp_path))


def test_model_ready_export_round_trips(spark, awkward_data, warehouse):
    written_df = cleaning.clean_model_ready(spark, awkward_data, warehouse.root)
    loaded_df = inputs.read_model_ready_export(
        spark, warehouse.current("exports", "clean_model_ready")
    )
    assert_same_rows(
        loaded_df.drop(*INTEGER_PREDICTORS).collect(),
        written_df.drop(*INTEGER_PREDICTORS).collect(),
    )
