"""Tests for CSV line parsing and validation against a character-by-character reference parser."""

import itertools
import re

import pytest
from pyspark.sql.types import StructType

from tests.tables import EDGE_CASE_CSV_FIELDS, EDGE_CASE_INTEGER_STRINGS, make_line_rows
from wardflow.errors import DataQualityError
from wardflow.functions.delimited import split_fields
from wardflow.operators import landing
from wardflow.schema import INPUT_SCHEMAS, LANDING_NULL_MARKERS

# All lines of up to six characters from those that affect parsing: digit, space, comma and quote.
SHORT_LINES = [
    "".join(characters)
    for length in range(7)
    for characters in itertools.product('1 ,"', repeat=length)
]


def walk(line: str, trim: bool) -> list[str]:
    fields = []
    while True:
        if line.lstrip(" ").startswith('"'):
            value, line = "", line.lstrip(" ")[1:]
            while line and (line[0] != '"' or line.startswith('""')):
                value = value + line[0]
                line = line[2 if line[0] == '"' else 1 :]
            _, comma, line = line.partition(",")
        else:
            value, comma, line = line.partition(",")
            value = value.strip(" ") if trim else value
            value = value.replace('""', '"')
        fields.append(value)
        if not comma:
            return fields


def make_lines_df(spark, *files: list[str]):
    rows = [
        row
        for i, lines in enumerate(files)
        for row in make_line_rows(lines, file_name=f"{i}.csv")
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["hospital_lines"])


@pytest.mark.parametrize("trim", [True, False])
def test_split_fields_matches_reference_parser(spark, trim):
    long_lines = [
        '"' + 'x""' * 50_000 + '",end',
        "a " * 50_000,
        " " * 50_000 + ",\\",
        "tab\t,\r\n",
    ]
    parsed_df = make_lines_df(spark, SHORT_LINES + long_lines).select(
        "line_text", split_fields("line_text", trim=trim)
    )
    for line, fields in parsed_df.collect():
        assert fields == walk(line, trim), line


@pytest.mark.parametrize(
    "columns",
    ["a bigint, b string", "a string, b bigint", "a string, b string, c bigint"],
)
def test_fast_path_validation_misses_no_invalid_lines(spark, columns):
    schema = StructType.fromDDL(columns)
    values = EDGE_CASE_INTEGER_STRINGS + EDGE_CASE_CSV_FIELDS
    lines = SHORT_LINES + [
        ",".join(pair) for pair in itertools.product(values, repeat=2)
    ]

    def matches_schema(line: str) -> bool:
        fields = walk(line, trim=True)
        integer_values = [
            value
            for value, field in zip(fields, schema)
            if field.dataType.simpleString() == "bigint"
        ]
        return len(fields) == len(schema) and all(
            value in LANDING_NULL_MARKERS
            or (re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63)
            for value in integer_values
        )

    invalid_df = landing.find_invalid_lines(
        make_lines_df(spark, ["header", *lines]), schema
    )
    assert sorted(row.line_text for row in invalid_df.collect()) == sorted(
        line for line in lines if not matches_schema(line)
    )


@pytest.mark.parametrize("header", ["Site ID,site_id", "Name,%"])
def test_fails_if_any_file_has_empty_or_colliding_column_names(spark, header):
    with pytest.raises(DataQualityError, match="empty or colliding"):
        landing.parse_records_by_header(
            make_lines_df(spark, ["A,B"], ["A,B"], [header])
        )


def test_maps_fields_by_position_to_most_common_header(spark, caplog):
    records_df = landing.parse_records_by_header(
        make_lines_df(spark, ["X,Y", "1,2"], [" x ,y", "3"], ["a,b", "5,6,7"])
    )
    assert {(row.x, row.y) for row in records_df.collect()} == {
        ("1", "2"),
        ("3", None),
        ("5", "6"),
    }
    assert "['a', 'b']" in caplog.text


def test_rejects_schema_types_other_than_integer_and_string(spark):
    with pytest.raises(TypeError, match="price"):
        landing.validate_lines(
            make_lines_df(spark, []), StructType.fromDDL("price double")
        )
