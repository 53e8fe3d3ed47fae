"""Label derivation, predictor selection and feature engineering.

String inputs must already be stripped. A feature is skipped if its input columns are missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from wardflow.errors import DataQualityError
from wardflow.functions.clinical import (
    DOSE_CHANGED,
    diagnosis_group,
    dose_level,
    service_utilization_index,
    total_visits,
)
from wardflow.functions.columns import count_equal
from wardflow.functions.numbers import parse_decimal, widen_to_decimal
from wardflow.operators.cleaning import map_columns
from wardflow.operators.encounters import is_readmitted_within_30d
from wardflow.schema import (
    DIAGNOSIS_FIELDS,
    PRIOR_VISIT_FIELDS,
    ID_FIELDS,
    LINEAGE_COLUMNS,
    MESSAGE_ID,
    OUTCOME,
    ROW_ID,
    TARGET,
)

LABEL = "label"

# Drugs that are encoded as dose levels; the others remain categorical.
DOSE_ENCODED_DRUGS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "glipizide",
    "glyburide",
    "pioglitazone",
    "rosiglitazone",
    "insulin",
)

# Excluded from training: ids invite overfitting, outcome columns leak the target, and metadata carries no signal.
_METADATA_COLUMNS = (
    ROW_ID,
    *LINEAGE_COLUMNS,
    MESSAGE_ID,
    "sent_at",
    "action",
    "split",
    "fold",
)
NON_PREDICTOR_COLUMNS = frozenset(
    {*ID_FIELDS, OUTCOME, TARGET, LABEL, *_METADATA_COLUMNS}
)


def with_label(df: DataFrame) -> DataFrame:
    """Add ``label`` from the 30-day target column if present, otherwise derive it from the outcome."""
    if TARGET in df.columns:
        return df.withColumn(LABEL, col(TARGET).cast("int"))
    if OUTCOME in df.columns:
        return df.withColumn(LABEL, is_readmitted_within_30d())
    raise DataQualityError(
        f"A model needs the column {TARGET} or {OUTCOME}, but the table has only {df.columns}"
    )


def get_predictor_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns usable as model inputs, in schema order."""
    return [name for name in df.columns if name not in NON_PREDICTOR_COLUMNS]


def with_diagnosis_groups(
    df: DataFrame, columns: Sequence[str] = DIAGNOSIS_FIELDS
) -> DataFrame:
    """Replace each high-cardinality diagnosis code column with ``<column>_group``, which has nine categories."""
    if not set(columns) <= set(df.columns):
        return df
    parsed_df = map_columns(
        df, columns, lambda code: parse_decimal(code.cast("string"))
    )
    return parsed_df.withColumns(
        {f"{name}_group": diagnosis_group(col(name)) for name in columns}
    ).drop(*columns)


def with_visit_features(df: DataFrame) -> DataFrame:
    """Add ``total_visits`` and ``service_utilization_index``. Each is null on a null input or 64-bit overflow."""
    if not set(PRIOR_VISIT_FIELDS) <= set(df.columns):
        return df
    is_integral = all(
        isinstance(df.schema[name].dataType, IntegralType)
        for name in PRIOR_VISIT_FIELDS
    )
    outpatient, emergency, inpatient = (
        widen_to_decimal(col(name)) if is_integral else col(name)
        for name in PRIOR_VISIT_FIELDS
    )
    features = {
        "total_visits": total_visits(outpatient, emergency, inpatient),
        "service_utilization_index": service_utilization_index(emergency, inpatient),
    }
    return df.withColumns(
        {
            name: expr.try_cast("bigint" if is_integral else "double")
            for name, expr in features.items()
        }
    )


def with_medication_features(df: DataFrame) -> DataFrame:
    """Encode ``DOSE_ENCODED_DRUGS`` as dose levels and add ``num_med_changes``, the number of changed doses."""
    drugs = [name for name in DOSE_ENCODED_DRUGS if name in df.columns]
    if not drugs:
        return df
    encoded_df = map_columns(df, drugs, dose_level)
    return encoded_df.withColumn("num_med_changes", count_equal(drugs, DOSE_CHANGED))


def engineer_features(df: DataFrame) -> DataFrame:
    """Apply all feature transformations, which turn the 47 predictors into 50."""
    return (
        df.transform(with_diagnosis_groups)
        .transform(with_visit_features)
        .transform(with_medication_features)
    )
