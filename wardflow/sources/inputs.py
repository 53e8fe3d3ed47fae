"""Readers for the input tables in a data directory.

Each table is read from ``<name>.parquet``, a file or a directory. If it is missing, these text files are the fallback:

===================  ==========================================================
``encounters``       ``encounters.csv``, a file or a directory
``discharge_codes``  ``discharge_codes.csv``
``landing_lines``    all files under ``landing/``, one directory per batch
``hospital_lines``   all files under ``hospital/``
===================  ==========================================================
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    length,
    shiftrightunsigned,
    substr,
    substring_index,
    trim,
    when,
    xxhash64,
)

from wardflow.errors import DataQualityError
from wardflow.functions.numbers import parse_integer
from wardflow.operators.cleaning import (
    coerce_numeric,
    get_columns_by_kind,
    map_columns,
    sentinel_to_null,
)
from wardflow.schema import (
    ID_FIELDS,
    INPUT_SCHEMAS,
    INTEGER_FIELDS,
    INTEGER_PREDICTORS,
    MISSING_VALUE_MARKERS,
    ROW_ID,
    TARGET,
)
from wardflow.sources.csv import (
    relative_file_path,
    read_csv_inferred,
    read_csv_text,
    read_lines,
)
from wardflow.sources.storage import Storage


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def landing_path(data_dir: str) -> str:
    return f"{data_dir}/landing"


def hospital_path(data_dir: str) -> str:
    return f"{data_dir}/hospital"


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Storage(spark).exists(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input and cast it to its declared schema. Raises an error if a declared column is missing."""
    cast_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
        for field in INPUT_SCHEMAS[name]
    ]
    return spark.read.parquet(table_path(data_dir, name)).selectExpr(*cast_exprs)


def read_any_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` without enforcing a schema, falling back to ``<name>.csv`` with inferred types."""
    if table_exists(spark, data_dir, name):
        return spark.read.parquet(table_path(data_dir, name))
    return read_csv_inferred(spark, f"{data_dir}/{name}.csv")


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw extract: ``row_id`` (the row number in file order) and the 50 fields, typed but not cleaned."""
    if table_exists(spark, data_dir, "encounters"):
        return read_table(spark, data_dir, "encounters")
    raw_df = sentinel_to_null(
        _read_csv_by_position(spark, data_dir, "encounters"), MISSING_VALUE_MARKERS
    )
    return map_columns(raw_df, [ROW_ID, *INTEGER_FIELDS], _parse_integer_lenient)


def discharge_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table from discharge code to description, without cleaning it."""
    if table_exists(spark, data_dir, "discharge_codes"):
        return read_table(spark, data_dir, "discharge_codes")
    raw_df = _read_csv_by_position(spark, data_dir, "discharge_codes")
    return map_columns(raw_df, ["discharge_disposition_id"], _parse_integer_lenient)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the landed encounter files. A batch is one delivery, and line 1 of each file is its header."""
    if table_exists(spark, data_dir, "landing_lines"):
        return read_table(spark, data_dir, "landing_lines")
    return to_landing_lines(read_lines(spark, landing_path(data_dir)), data_dir)


def hospital_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the hospital quality files."""
    if table_exists(spark, data_dir, "hospital_lines"):
        return read_table(spark, data_dir, "hospital_lines")
    root = hospital_path(data_dir)
    return read_lines(spark, root).select(
        relative_file_path(spark, root).alias("file_name"), "line_no", "line_text"
    )


def encounter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages sent after the extract, each a full record. Rows sharing a ``message_id`` are redeliveries."""
    return read_table(spark, data_dir, "encounter_feed")


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of model scores for encounters, with the outcome label where known."""
    return read_table(spark, data_dir, "risk_scores")


def read_model_ready_export(spark: SparkSession, path: str) -> DataFrame:
    """Read model-ready encounters from CSV, taking the columns from the header. ``row_id`` is added if missing."""
    raw_df = read_csv_text(spark, path, numbered=True)
    integer_columns = get_columns_by_kind(raw_df, "text", [ROW_ID, *ID_FIELDS, TARGET])
    return coerce_numeric(
        map_columns(raw_df, integer_columns, _parse_integer_lenient), INTEGER_PREDICTORS
    )


def to_landing_lines(lines_df: DataFrame, data_dir: str) -> DataFrame:
    """Derive ``batch_id`` and ``file_name`` for numbered lines from their path relative to the landing directory.

    A top-level directory with a numeric name uses that number as its batch ID. Any other top-level directory or file is
    also a batch: its ID is a negative hash of its name, and the name is kept in ``file_name``.
    """
    path = relative_file_path(lines_df.sparkSession, landing_path(data_dir))
    first_segment = substring_index(path, "/", 1)
    parsed_id = when(first_segment != path, parse_integer(first_segment))
    return lines_df.select(
        coalesce(parsed_id, -1 - shiftrightunsigned(xxhash64(first_segment), 1)).alias(
            "batch_id"
        ),
        when(parsed_id.isNull(), path)
        .otherwise(substr(path, length(first_segment) + 2))
        .alias("file_name"),
        "line_no",
        "line_text",
    )


def _parse_integer_lenient(text: Column) -> Column:
    return parse_integer(trim(text.cast("string")))


def _read_csv_by_position(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a CSV input and assign its declared column names by position, as headers vary in case and punctuation."""
    column_names = INPUT_SCHEMAS[name].names
    raw_df = read_csv_text(
        spark, f"{data_dir}/{name}.csv", numbered=ROW_ID in column_names
    )
    if len(raw_df.columns) != len(column_names):
        raise DataQualityError(
            f"{name}.csv has the columns {raw_df.columns}; expected {column_names}"
        )
    return raw_df.toDF(*column_names)
