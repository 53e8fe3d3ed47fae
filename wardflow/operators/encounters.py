"""Cleaning of encounter records for three downstream consumers.

* **Staging**, for the warehouse: trims spaces and fills a few categorical columns, but accepts ``?`` as a diagnosis.
* **Analysis**, for analysts: treats ``?`` as missing, drops rows with missing diagnoses and recodes the outcome.
* **Model-ready**, for the models: deduplicates by encounter and keeps every column, with missing values as nulls.

Columns other than the 50 source fields, such as ``row_id`` or ``message_id``, pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from wardflow.errors import DataQualityError
from wardflow.functions.clinical import (
    NOT_TESTED,
    UNKNOWN,
    readmit_flag,
    recode_readmitted,
    standardize_gender,
)
from wardflow.functions.columns import all_of, column
from wardflow.functions.text import clean_category, strip
from wardflow.operators.cleaning import (
    coerce_numeric,
    sentinel_to_null,
    clean_strings,
    trim_strings,
)
from wardflow.operators.dedup import deduplicate_wide_table
from wardflow.schema import (
    DIAGNOSIS_FIELDS,
    ENCOUNTER_ID,
    LAB_RESULT_FIELDS,
    MEASURE_FIELDS,
    MESSAGE_ID,
    OUTCOME,
    MISSING_PLACEHOLDER,
    ROW_ID,
    SPARSE_FIELDS,
    TARGET,
    TEXT_FIELDS,
)

# Fill values for missing data in categorical columns.
CATEGORY_DEFAULTS = {"race": UNKNOWN, **dict.fromkeys(LAB_RESULT_FIELDS, NOT_TESTED)}

# Columns dropped from the full and minimal staging tables.
STAGING_EXCLUDED_COLUMNS = (*SPARSE_FIELDS, "citoglipton")
MINIMAL_STAGING_EXCLUDED_COLUMNS = (
    *STAGING_EXCLUDED_COLUMNS,
    "metformin_rosiglitazone",
)

_EMPTY_OR_PLACEHOLDER = ("", MISSING_PLACEHOLDER)


def has_diagnoses() -> Column:
    """Return the staging filter: true if no diagnosis is null."""
    return all_of(isnotnull(name) for name in DIAGNOSIS_FIELDS)


def has_usable_diagnoses() -> Column:
    """Return the analysis filter: true if no diagnosis is null, empty or ``?``. Never evaluates to null."""
    return has_diagnoses() & all_of(
        ~col(name).isin(*_EMPTY_OR_PLACEHOLDER) for name in DIAGNOSIS_FIELDS
    )


def is_readmitted_within_30d() -> Column:
    """Derive the 0/1 target from the outcome of a raw record."""
    return readmit_flag(strip(OUTCOME))


def deduplicate_encounters(
    raw_df: DataFrame, order_by: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Keep the first record of each encounter, in file order by default. Null ids are treated as equal."""
    return deduplicate_wide_table(raw_df, [ENCOUNTER_ID], order_by)


def deduplicate_messages(feed_df: DataFrame) -> DataFrame:
    """Deduplicate the feed by message id. Redeliveries are exact duplicates, so it does not matter which is kept."""
    return deduplicate_wide_table(feed_df, [MESSAGE_ID], [MESSAGE_ID])


def staging_category_columns(
    marks: Sequence[str] = _EMPTY_OR_PLACEHOLDER,
) -> dict[str, Column]:
    """Return the expressions that clean race, the lab results and gender for the staging table."""
    filled = {
        name: clean_category(col(name), default, marks)
        for name, default in CATEGORY_DEFAULTS.items()
    }
    return {**filled, "gender": standardize_gender(col("gender"))}


def build_staging(raw_df: DataFrame) -> DataFrame:
    """Drop rows with null diagnoses, trim strings, fill categories and add the target. Does not deduplicate."""
    trimmed = trim_strings(
        raw_df.filter(has_diagnoses()).drop(*STAGING_EXCLUDED_COLUMNS), TEXT_FIELDS
    )
    return trimmed.withColumns(
        {**staging_category_columns(), TARGET: readmit_flag(col(OUTCOME))}
    )


def build_minimal_staging(raw_df: DataFrame) -> DataFrame:
    """Return the same rows as :func:`build_staging`, but keep ``?`` and leave the drugs and outcome untrimmed."""
    trimmed = trim_strings(
        raw_df.filter(has_diagnoses()).drop(*MINIMAL_STAGING_EXCLUDED_COLUMNS),
        ["age", *DIAGNOSIS_FIELDS],
    )
    return trimmed.withColumns(
        {**staging_category_columns(marks=[""]), TARGET: readmit_flag(col(OUTCOME))}
    )


def clean_for_analysis(raw_df: DataFrame) -> DataFrame:
    """Keep rows with usable diagnoses, drop the sparse fields and recode gender and outcome. Does not deduplicate."""
    valid_df = raw_df.filter(has_usable_diagnoses()).drop(*SPARSE_FIELDS)
    recoded = {
        "gender": standardize_gender(col("gender"), any_padding=True),
        OUTCOME: recode_readmitted(col(OUTCOME)),
    }
    return (
        sentinel_to_null(valid_df, _EMPTY_OR_PLACEHOLDER)
        .fillna(CATEGORY_DEFAULTS)
        .withColumns(recoded)
    )


def clean_for_models(
    df: DataFrame, marks: Sequence[str] = (MISSING_PLACEHOLDER,)
) -> DataFrame:
    """Strip strings, replace blanks and the sentinels in ``marks`` with null, and add the target. Keeps all rows."""
    return clean_strings(df, TEXT_FIELDS, marks).withColumn(
        TARGET, readmit_flag(col(OUTCOME))
    )


def model_ready(raw_df: DataFrame) -> DataFrame:
    """Build the input table for all models by deduplicating encounters and applying :func:`clean_for_models`."""
    return clean_for_models(deduplicate_encounters(raw_df))


def clean_extract(extract: DataFrame, order_by: str) -> DataFrame:
    """Like :func:`model_ready`, for an arbitrary schema: cast measures to numbers and clean all other strings."""
    if missing_cols := [
        name
        for name in (ENCOUNTER_ID, OUTCOME, order_by)
        if name not in extract.columns
    ]:
        raise DataQualityError(
            f"The extract lacks {', '.join(missing_cols)}; it has only {extract.columns}"
        )
    deduplicated = deduplicate_wide_table(
        extract, [ENCOUNTER_ID], [column(order_by).asc_nulls_last()]
    )
    cleaned = clean_strings(coerce_numeric(deduplicated, MEASURE_FIELDS))
    return cleaned.withColumn(TARGET, readmit_flag(col(OUTCOME).cast("string")))
