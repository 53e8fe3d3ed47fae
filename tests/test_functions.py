"""Tests for column functions against hand-computed expected values."""

import pytest
from pyspark.sql.functions import col, regexp_replace

from tests.tables import MAX_BIGINT, EDGE_CASE_STRINGS
from wardflow.functions import clinical, numbers, text
from wardflow.functions.columns import any_of

CASES = {
    "strip": (
        text.strip,
        {
            "\t a b\xa0\n": "a b",
            "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
            " ": "",
            None: None,
        },
    ),
    "tidy": (
        text.tidy,
        {"?": None, " ? ": "?", "\t": None, "": None, " None ": "None"},
    ),
    "category": (
        lambda value: text.clean_category(value, "Unknown"),
        {" ? ": "Unknown", "": "Unknown", None: "Unknown", " A ": "A", "\tA": "\tA"},
    ),
    "integer": (
        numbers.parse_integer,
        {
            "+7": 7,
            "-0": 0,
            str(MAX_BIGINT): MAX_BIGINT,
            str(MAX_BIGINT + 1): None,
            " 7": None,
            "7\n": None,
            "4.0": None,
        },
    ),
    "decimal": (
        numbers.parse_decimal,
        {
            "4.5": 4.5,
            ".5": 0.5,
            "4.": 4.0,
            "-1E1": -10.0,
            **dict.fromkeys([".", "7d", "NaN", "1e999", "0x1"]),
        },
    ),
    "midpoint": (
        numbers.range_midpoint,
        {
            "[0-10)": 5,
            "[1-2)": 1,
            "45-50 or 50-55": 47,
            "90+": None,
            f"{MAX_BIGINT}-{MAX_BIGINT}": MAX_BIGINT,
            "9" * 50 + "-1": None,
        },
    ),
    "gender": (
        clinical.standardize_gender,
        {
            " MALE ": "M",
            "female": "F",
            "M": "Unknown",
            "\tMale": "Unknown",
            "male\n": "Unknown",
            None: "Unknown",
        },
    ),
    "padded gender": (
        lambda value: clinical.standardize_gender(value, any_padding=True),
        {"\tMale\xa0": "M"},
    ),
    "outcome": (
        clinical.recode_readmitted,
        {"NO": "False", ">30": "False", " <30": "True", "x": None, None: None},
    ),
    "target": (clinical.readmit_flag, {"<30": 1, ">30": 0, None: 0}),
    "dose": (
        clinical.dose_level,
        {"No": 0, "Steady": 1, "Up": 2, "Down": 2, "up": 0, None: 0},
    ),
    "diagnosis": (
        lambda code: clinical.diagnosis_group(numbers.parse_decimal(code)),
        {
            **dict.fromkeys(["390", "459", "785", "4.11e2"], "Circulatory"),
            **dict.fromkeys(["250", "250.", "250.9999"], "Diabetes"),
            **dict.fromkeys(
                ["459.81", "785.1", "251", "V57", "E888", "428d", "nan", "-400", None],
                "Other",
            ),
            **{
                "786": "Respiratory",
                "579": "Digestive",
                "999": "Injury",
                "710": "Musculoskeletal",
            },
            **{"788": "Genitourinary", "140": "Neoplasms"},
        },
    ),
}


def apply_column_function(spark, func, values) -> dict:
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", func(col("value"))).collect())


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    func, expected = CASES[name]
    assert apply_column_function(spark, func, expected) == expected


def test_whitespace_constant_matches_unicode_property(spark):
    characters = "".join(chr(code_point) for code_point in range(1, 0xD800))
    actual = apply_column_function(
        spark,
        lambda value: regexp_replace(value, r"\P{IsWhite_Space}", ""),
        [characters],
    )
    assert actual[characters] == text.WHITE_SPACE


def test_is_missing_is_true_exactly_when_tidy_returns_null(spark):
    values = [*EDGE_CASE_STRINGS, *text.WHITE_SPACE, "~ ", "!", "\x00"]
    assert apply_column_function(
        spark, text.is_missing, values
    ) == apply_column_function(spark, lambda value: text.tidy(value).isNull(), values)


def test_name_normalization_matches_between_spark_and_python(spark):
    headers = [
        " Site ID ",
        "Score (%)",
        "Sample  Size",
        "\N{KELVIN SIGN}elvin",
        *filter(None, EDGE_CASE_STRINGS),
    ]
    assert apply_column_function(spark, text.normalized_name, headers) == {
        header: text.normalize_name(header) for header in headers
    }
    assert [text.normalize_name(header) for header in headers[:3]] == [
        "site_id",
        "score_",
        "sample__size",
    ]


def test_any_of_uses_three_valued_logic(spark):
    df = spark.createDataFrame(
        [(True, None), (False, None), (False, False)], "a boolean, b boolean"
    )
    assert [row[0] for row in df.select(any_of([df.a, df.b])).collect()] == [
        True,
        None,
        False,
    ]
