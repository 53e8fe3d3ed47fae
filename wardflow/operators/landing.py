"""Parsing and validation of numbered CSV lines into records.

The input has ``line_no``, ``line_text`` and any lineage columns that identify the source file. Line 1 is the header.
Lines are parsed independently without a shuffle, so one large file or batch parallelizes as well as many small ones.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    octet_length,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wardflow.functions.columns import constant, quoted
from wardflow.functions.delimited import passes_fast_schema_check, split_fields
from wardflow.functions.numbers import parse_integer
from wardflow.functions.text import normalized_name, null_if_in
from wardflow.operators.cleaning import narrowest_type, validate_column_names
from wardflow.schema import LANDING_NULL_MARKERS, MISSING_VALUE_MARKERS

logger = logging.getLogger(__name__)

WRONG_FIELD_COUNT = "field_count"
BAD_INTEGER = "bad_integer"

_IS_HEADER = "line_no = 1"
_IS_DATA = "line_no != 1"
_NON_LINEAGE_COLUMNS = ("line_text", "fields", "field_count", "column_name", "reason")


def data_lines(lines_df: DataFrame, *, skip_empty: bool = False) -> DataFrame:
    """Return the lines after each file's header."""
    return lines_df.filter(
        f"{_IS_DATA} AND line_text != ''" if skip_empty else _IS_DATA
    )


def split_lines(
    lines_df: DataFrame,
    null_markers: Sequence[str] = LANDING_NULL_MARKERS,
    *,
    trim: bool = True,
) -> DataFrame:
    """Split each data line into a ``fields`` array."""
    return _with_column_no_inline(
        data_lines(lines_df),
        "fields",
        split_fields("line_text", trim=trim, null_marks=null_markers),
    )


def map_fields_to_columns(split_df: DataFrame, schema: StructType) -> DataFrame:
    """Map ``fields`` to the columns of ``schema`` by position, keeping lineage columns. Missing fields become null."""
    field_exprs = [
        f"try_cast(get(fields, {position}) AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for position, field in enumerate(schema)
    ]
    return split_df.selectExpr(*_lineage_columns(split_df), *field_exprs)


def validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Validate data lines against ``schema``, adding ``fields``, ``field_count`` and a ``reason`` for invalid lines.

    If a line has invalid integers, ``column_name`` identifies the first such field.
    """
    unsupported = [
        field.name
        for field in schema
        if field.dataType not in (LongType(), StringType())
    ]
    if unsupported:
        raise TypeError(
            f"Landed files hold bigint and string fields only, unlike {unsupported}"
        )

    def get_name_if_invalid(value: Column, name: Column) -> Column:
        return when(
            name.isNotNull() & value.isNotNull() & parse_integer(value).isNull(), name
        )

    names = [field.name if field.dataType == LongType() else None for field in schema]
    integer_names = constant(names, "array<string>")
    first_invalid_column = get(
        array_compact(zip_with("fields", integer_names, get_name_if_invalid)), 0
    )
    field_count_matches = size("fields") == len(schema)
    validated_df = _with_column_no_inline(
        split_lines(lines_df),
        "column_name",
        when(field_count_matches, first_invalid_column),
    )
    reason = when(~field_count_matches, WRONG_FIELD_COUNT).when(
        col("column_name").isNotNull(), BAD_INTEGER
    )
    return validated_df.withColumns({"field_count": size("fields"), "reason": reason})


def parse_valid_records(validated_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the lines that passed :func:`validate_lines` into typed records."""
    return map_fields_to_columns(validated_df.filter("reason IS NULL"), schema)


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed :func:`validate_lines`, with their raw text and failure details."""
    invalid_df = validated_df.filter("reason IS NOT NULL")
    return invalid_df.select(
        *_lineage_columns(validated_df),
        "reason",
        "field_count",
        "column_name",
        "line_text",
    )


def find_invalid_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the :func:`bad_lines` in ``lines_df``, fully parsing only the few that fail a fast schema check."""
    passes_fast_check = passes_fast_schema_check(
        "line_text",
        [field.dataType == LongType() for field in schema],
        LANDING_NULL_MARKERS,
    )
    return bad_lines(validate_lines(lines_df.filter(~passes_fast_check), schema))


def parse_complete_records(
    lines_df: DataFrame,
    names: Sequence[str],
    null_markers: Sequence[str] = LANDING_NULL_MARKERS,
) -> DataFrame:
    """Parse lines with exactly one field per name into string columns. Values are not validated."""
    return map_fields_to_columns(
        split_lines(lines_df, null_markers).filter(size("fields") == len(names)),
        _string_schema(names),
    )


def parse_records_by_header(
    lines_df: DataFrame, default_names: Sequence[str] = ()
) -> DataFrame:
    """Parse non-empty data lines into string columns named after the header. Extra fields are ignored."""
    names = get_header_names(lines_df) or default_names
    validate_column_names([*_lineage_columns(lines_df), *names])
    return map_fields_to_columns(
        split_lines(
            data_lines(lines_df, skip_empty=True), MISSING_VALUE_MARKERS, trim=False
        ),
        _string_schema(names),
    )


def get_header_names(lines_df: DataFrame) -> list[str]:
    """The normalised header that most files have. Raises if any file's header has empty or colliding names."""
    names = col("names")
    is_invalid = array_contains(names, "") | (size(array_distinct(names)) < size(names))
    headers = (
        lines_df.filter(_IS_HEADER)
        .groupBy(
            transform(split_fields("line_text", trim=False), normalized_name).alias(
                "names"
            )
        )
        .count()
        .orderBy(is_invalid.desc(), desc("count"), names)
        .take(2)
    )
    if not headers:
        return []
    validate_column_names(headers[0].names)
    if len(headers) > 1:
        logger.warning(
            "Fields bind by position to %s, but some files have the header %s",
            *(h.names for h in headers),
        )
    return headers[0].names


def manifest(lines_df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return each file's line, data line and byte counts, assuming one byte per line terminator."""
    return lines_df.groupBy(*file_key).agg(
        count("*").alias("line_count"),
        count_if(expr(_IS_DATA)).alias("data_lines"),
        F.sum(octet_length("line_text") + 1).alias("byte_count"),
    )


def infer_schemas(
    lines_df: DataFrame,
    file_key: Sequence[str],
    null_markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Return one row per file and header field, with its name and the narrowest type that fits all its values."""
    fields_df = lines_df.select(
        *file_key,
        "line_no",
        posexplode(split_fields("line_text", trim=False)).alias("position", "field"),
    )
    value = when(expr(_IS_DATA), null_if_in(col("field"), null_markers))
    field_key = [*file_key, "position"]
    field_stats_df = fields_df.groupBy(*field_key).agg(
        narrowest_type(value).alias("inferred_type"),
        count(value).alias("non_null_count"),
    )
    return (
        fields_df.filter(_IS_HEADER)
        .join(field_stats_df, field_key)
        .select(
            *file_key,
            (col("position") + 1).alias("ordinal"),
            col("field").alias("header_text"),
            normalized_name(col("field")).alias("column_name"),
            "inferred_type",
            "non_null_count",
        )
    )


def _lineage_columns(lines_df: DataFrame) -> list[str]:
    """Return the names of the columns that identify a line's source."""
    return [name for name in lines_df.columns if name not in _NON_LINEAGE_COLUMNS]


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a single-row generator, so Catalyst does not inline it into every filter on it."""
    return df.withColumn(name, explode(array(value)))
