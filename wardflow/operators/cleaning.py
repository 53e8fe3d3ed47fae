"""Generic cleaning transformations. Each is a single projection, regardless of how many columns it changes."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, trim, when
from pyspark.sql.types import NumericType, StringType

from wardflow.errors import DataQualityError
from wardflow.functions.columns import column
from wardflow.functions.numbers import is_decimal, parse_decimal, parse_integer
from wardflow.functions.text import normalize_name, null_if_in, strip, tidy
from wardflow.operators.frames import aggregate_per_column
from wardflow.schema import MISSING_PLACEHOLDER

_TYPES_BY_KIND = {"numeric": NumericType, "text": StringType}


def get_columns_by_kind(
    df: DataFrame, kind: Literal["numeric", "text"], subset: Iterable[str] | None = None
) -> list[str]:
    """Return the names of the numeric or string columns in schema order, optionally restricted to ``subset``."""
    names = set(df.columns if subset is None else subset)
    return [
        field.name
        for field in df.schema
        if field.name in names and isinstance(field.dataType, _TYPES_BY_KIND[kind])
    ]


def map_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to each of ``columns``, keeping their names and order."""
    return df.withColumns({name: func(column(name)) for name in columns})


def sentinel_to_null(
    df: DataFrame, marks: Sequence[str] = (MISSING_PLACEHOLDER,)
) -> DataFrame:
    """Replace string values that exactly match a sentinel in ``marks`` with null."""
    return map_columns(
        df, get_columns_by_kind(df, "text"), lambda text: null_if_in(text, marks)
    )


def trim_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim leading and trailing spaces, but no other whitespace, from the given string columns (default: all)."""
    return map_columns(df, get_columns_by_kind(df, "text", columns), trim)


def strip_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from the given string columns (default: all)."""
    return map_columns(df, get_columns_by_kind(df, "text", columns), strip)


def clean_strings(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    marks: Sequence[str] = (MISSING_PLACEHOLDER,),
) -> DataFrame:
    """Strip the given string columns (default: all), replacing blanks and the sentinels in ``marks`` with null."""
    return map_columns(
        df, get_columns_by_kind(df, "text", columns), lambda text: tidy(text, marks)
    )


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as doubles, with null for unparseable values. Numeric columns are left unchanged."""
    return map_columns(
        df,
        get_columns_by_kind(df, "text", columns),
        lambda text: parse_decimal(trim(text)),
    )


def validate_column_names(names: Sequence[str]) -> None:
    """Raise ``DataQualityError`` if any normalised column name is empty or duplicated."""
    invalid_names = sorted(
        name for name, count in Counter(names).items() if count > 1 or not name
    )
    if invalid_names:
        raise DataQualityError(
            f"The normalised header {list(names)} has empty or colliding names: {invalid_names}"
        )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to plain lower-case identifiers."""
    names = [normalize_name(name) for name in df.columns]
    validate_column_names(names)
    return df.toDF(*names)


def narrowest_type(text: Column) -> Column:
    """Return an aggregate expression that infers the type of a string column.

    The result is ``bigint`` or ``double`` if every non-null value parses as that type, otherwise ``string``. A column
    with no non-null values is also ``string``.
    """
    value = trim(text)
    type_rank = (
        when(parse_integer(value).isNotNull(), 0)
        .when(is_decimal(value), 1)
        .when(value.isNotNull(), 2)
    )
    return get(lit(["bigint", "double", "string"]), coalesce(F.max(type_rank), lit(2)))


def apply_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values. Types are inferred in a single scan."""
    string_cols = get_columns_by_kind(df, "text")
    if not string_cols:
        return df
    inferred = aggregate_per_column(df, string_cols, data_type=narrowest_type).filter(
        col("data_type") != "string"
    )
    return df.withColumns(
        {
            row.column_name: trim(column(row.column_name)).cast(row.data_type)
            for row in inferred.collect()
        }
    )
